"""Scalar column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal text accepted as an amount: optional surrounding spaces, optional
#: sign, digits with an optional point and fraction, optional exponent.
#: Thousands marks, decimal commas, currency symbols, tabs and words fail.
AMOUNT_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"

#: A calendar date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(columns: Iterable[str | Column], sep: str = "||") -> Column:
    """Lowercase hex SHA-256 of the fields joined by ``sep``, a null taken as ''.

    The separator is not escaped, so the hash is a lineage fingerprint and a
    tie-break, never a key.
    """
    parts = [F.coalesce(_col(c), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def parse_amount(c: str | Column, dtype: str = "decimal(12,2)") -> Column:
    """Signed decimal value of amount text, rounded half-up to the type's scale.

    Null when the text is not a number or does not fit the type (for
    decimal(12,2): at least 10^10 after rounding). A failure is never 0 and a
    refund keeps its sign.
    """
    text = _col(c)
    return F.when(text.rlike(AMOUNT_PATTERN), F.trim(text).try_cast(dtype))


def is_iso_date(c: str | Column) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD."""
    text = _col(c)
    return F.coalesce(text.rlike(ISO_DATE_PATTERN) & text.try_cast("date").isNotNull(), F.lit(False))


def month_of(c: str | Column) -> Column:
    """The YYYY-MM period key: the first seven characters of a date text."""
    return F.substring(_col(c), 1, 7)


def title_case(c: str | Column) -> Column:
    """Trim spaces (only spaces) and title-case each word: ' fast-FOOD' -> 'Fast-food'."""
    return F.initcap(F.trim(_col(c)))


def null_tokens(c: str | Column, tokens: Iterable[str] = ("NULL",)) -> Column:
    """Turn the empty string and the given tokens into null."""
    out = F.nullif(_col(c), F.lit(""))
    for token in tokens:
        out = F.nullif(out, F.lit(token))
    return out


def csv_field_count(c: str | Column) -> Column:
    """Number of comma-separated fields in a CSV line, commas inside quotes ignored."""
    unquoted = F.regexp_replace(_col(c), '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))
