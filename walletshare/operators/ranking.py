"""Top-1 per group and rank flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order``.

    The filter sits directly on ``row_number`` so Spark plans a group limit
    before the window. Groups here are small (one customer-month holds at most
    one row per category), so a window partition never grows with the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def flag_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Keep every row and flag (1/0) exactly one per group: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) == 1).cast("int"))
