"""Landing delivered files unchanged as the raw layer, with provenance.

Fields are read as text exactly as delivered: no inference, no trimming, no
case change; 'NA', signs, empty strings and repeated rows are kept. Each
landed row gets the delivering file's name, the run's ingestion time (one
value per run) and a SHA-256 fingerprint of its business fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from walletshare.functions import row_hash
from walletshare.schema import text_schema
from walletshare.sources.store import read_table, write_table
from walletshare.sources.tables import spread_small_scan


class HeaderMismatch(ValueError):
    """The delivered columns differ in names or order from the expected ones."""


class LandingCountMismatch(RuntimeError):
    """The landed table does not hold exactly the rows that were read."""


def verify_header(actual: Sequence[str], expected: Sequence[str]) -> None:
    """Raise unless the first columns are exactly ``expected``, in order."""
    head = list(actual[: len(expected)])
    if head != list(expected):
        raise HeaderMismatch(f"expected columns {list(expected)}, found {list(actual)}")


def read_csv_feed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headed CSV files as text with a declared schema.

    The header is checked against the schema (``enforceSchema=false``), so
    swapped or renamed columns fail instead of binding by position. Quoted
    fields may hold commas, line breaks and doubled quotes.
    """
    return (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_parquet_feed(spark: SparkSession, path: str, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Read a Parquet feed, checking its stored column names and order first.

    Only the file footers are consulted for the check; the scan itself uses
    the declared text schema for the business columns.
    """
    verify_header(spark.read.parquet(path).columns, list(columns))
    scan = spread_small_scan(spark.read.parquet(path))
    return scan.select(*[F.col(c).cast("string").alias(c) for c in columns], *extra)


def with_provenance(df: DataFrame, columns: Sequence[str], source: F.Column) -> DataFrame:
    """Business columns plus ``_source_file``, ``_ingested_at`` and ``_row_hash``.

    ``current_timestamp`` is fixed once per query, so every row of a run
    carries the same ingestion time.
    """
    return df.select(
        *columns,
        source.alias("_source_file"),
        F.current_timestamp().alias("_ingested_at"),
        row_hash(columns).alias("_row_hash"),
    )


def land(df: DataFrame, columns: Sequence[str], source: F.Column, path: str) -> DataFrame:
    """Write the raw layer at ``path`` (replacing it) and check rows in equal rows out.

    The rows read are counted by an ``Observation`` during the write itself,
    so the check costs no second pass over the input.
    """
    seen = Observation("landed")
    observed = with_provenance(df, columns, source).observe(seen, F.count(F.lit(1)).alias("rows"))
    write_table(observed, path)
    landed = read_table(df.sparkSession, path)
    rows_read = seen.get["rows"]
    rows_landed = landed.count()
    if rows_read != rows_landed:
        raise LandingCountMismatch(f"read {rows_read} rows but landed {rows_landed}")
    return landed
