"""Input tables of the workload, read from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` and is read with its declared
schema, so nothing is inferred and column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare import schema as S

SCHEMAS = {
    "card_txns": S.CARD_TXNS_SCHEMA,
    "cardholders": S.CARDHOLDERS_SCHEMA,
    "category_list": S.CATEGORY_LIST_SCHEMA,
    "staged_exports": S.STAGED_EXPORTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Tables large enough that their scan should use every core.
FACT_TABLES = ("card_txns",)


def spread_small_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A feed delivered as a few large files with one row group each is read
    by one task per row group, which would leave hashing, parsing and
    partial aggregation on one core. Such a scan is redistributed by a hash
    of a per-row id: ids are unique, so no key or group of copies can
    concentrate, and they are fixed by the scan's split layout, so a retried
    task sends every row where it went before (no sort needed, unlike
    round-robin). A scan that already has enough partitions, the normal case
    for a large table, is returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.monotonically_increasing_id())


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; known tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    if name in FACT_TABLES:
        df = spread_small_scan(df)
    return df


@dataclass(frozen=True)
class Inputs:
    """The workload's raw inputs as lazy DataFrames."""

    card_txns: DataFrame
    cardholders: DataFrame
    category_list: DataFrame
    staged_exports: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        card_txns=read_input(spark, folder, "card_txns"),
        cardholders=read_input(spark, folder, "cardholders"),
        category_list=read_input(spark, folder, "category_list"),
        staged_exports=read_input(spark, folder, "staged_exports"),
    )
