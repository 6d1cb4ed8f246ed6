"""Staged mart export files: parsing lines and checking the serving contract.

Staged files arrive as lines (file_name, staged_at, line_no, line). A staged
*copy* is one (file_name, staged_at); line 1 is the header. Parsing uses
Spark's own CSV reader on each line (``from_csv``), so it runs inside the
JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletshare.functions import csv_field_count, null_tokens
from walletshare.schema import MART_COLUMNS, SERVING_CONTRACT, ServingContract

COPY_KEY = ("file_name", "staged_at")
LINE_KEY = ("file_name", "staged_at", "line_no")

#: Numeric text accepted by the serving contract: optional sign, digits, optional point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_staged_exports(staged: DataFrame, columns=MART_COLUMNS) -> DataFrame:
    """One row per data line with the eleven fields as text; '' and NULL become null.

    Fields split on commas outside double quotes; a quoted field loses its
    quotes and a doubled quote reads as one; nothing is trimmed. A data line
    with another number of fields raises an error.
    """
    data = staged.filter(F.col("line_no") > 1)
    n = len(columns)
    checked = F.when(csv_field_count("line") == n, F.col("line")).otherwise(
        F.raise_error(F.concat(F.lit(f"staged line does not have {n} fields: "), F.col("file_name"),
                               F.lit(" line "), F.col("line_no").cast("string")))
    )
    ddl = ", ".join(f"{c} string" for c in columns)
    parsed = F.from_csv(checked, ddl, {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return data.select(*LINE_KEY, parsed.alias("_f")).select(
        *LINE_KEY, *[null_tokens(F.col(f"_f.{c}")).alias(c) for c in columns]
    )


def field_problem(column: str, value: Column, contract: ServingContract = SERVING_CONTRACT) -> Column:
    """The first contract problem of one field, or null: null, too_long, not_a_number, out_of_range."""
    for rule in contract.texts:
        if rule.name == column:
            return (F.when(value.isNull(), F.lit("null"))
                    .when(F.length(value) > rule.max_chars, F.lit("too_long")))
    for rule in contract.decimals:
        if rule.name == column:
            return (F.when(value.isNull(), F.lit("null"))
                    .when(~value.rlike(NUMBER_PATTERN), F.lit("not_a_number"))
                    .when(value.try_cast(rule.sql_type).isNull(), F.lit("out_of_range")))
    raise KeyError(column)


def serving_contract_violations(parsed: DataFrame, contract: ServingContract = SERVING_CONTRACT) -> DataFrame:
    """One row per staged field that breaks the serving contract, with its first problem."""
    stacked = parsed.select(
        *LINE_KEY,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                     field_problem(c, F.col(c), contract).alias("problem"))
            for c in contract.columns
        ])).alias("_v"),
    ).select(*LINE_KEY, "_v.*")
    return stacked.filter(F.col("problem").isNotNull())


def row_is_valid(contract: ServingContract = SERVING_CONTRACT) -> Column:
    """True when no field of a parsed row breaks the contract."""
    ok = F.lit(True)
    for c in contract.columns:
        ok = ok & field_problem(c, F.col(c), contract).isNull()
    return ok


def typed_row(contract: ServingContract = SERVING_CONTRACT) -> list[Column]:
    """The serving table's typed columns from a valid parsed row (decimals rounded half-up)."""
    return [F.col(r.name) for r in contract.texts] + [
        F.col(r.name).try_cast(r.sql_type).alias(r.name) for r in contract.decimals
    ]
