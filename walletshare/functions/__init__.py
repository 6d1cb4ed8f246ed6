"""Column expressions shared by the jobs: fingerprints, parsing and labels.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from walletshare.functions.columns import (
    AMOUNT_PATTERN,
    ISO_DATE_PATTERN,
    csv_field_count,
    is_iso_date,
    month_of,
    null_tokens,
    parse_amount,
    row_hash,
    title_case,
)

__all__ = [
    "AMOUNT_PATTERN",
    "ISO_DATE_PATTERN",
    "csv_field_count",
    "is_iso_date",
    "month_of",
    "null_tokens",
    "parse_amount",
    "row_hash",
    "title_case",
]
