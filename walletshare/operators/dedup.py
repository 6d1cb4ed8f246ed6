"""Deterministic survivor per key, and shuffles that bring the rows of each key together."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_smallest(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    count_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    Fields compare as they are stored (text byte order for strings), ascending,
    nulls first. Columns not named in ``order`` are appended to it as further
    tie-breaks, so exact copies give the same survivor and the result never
    depends on row order or partitioning.

    Without counts this is one window: ``row_number`` over the key, filtered
    to 1. Spark plans that filter as a group limit on both sides of the
    shuffle, so each task first keeps only its best row per key; a key
    repeated any number of times leaves each task as one row, and the fact
    table is shuffled once.

    With ``count_col`` (how many input rows each survivor stood for) or
    ``weight`` (each input row stands for that many rows, for merging
    survivors that already carry counts), exact copies are first collapsed
    in a hash aggregate, which combines map-side as well, and the remaining
    variants are ranked.

    A null key forms one group like any other value; filter it out first if
    it should not.
    """
    rest = [c for c in df.columns if c != key and c not in order and c != weight]
    fields = list(order) + rest
    by_order = [F.col(c).asc_nulls_first() for c in fields]
    if not count_col and not weight:
        first = F.row_number().over(Window.partitionBy(key).orderBy(*by_order))
        return df.withColumn("_rank", first).filter(F.col("_rank") == 1).drop("_rank")
    n = F.sum(weight) if weight else F.count(F.lit(1))
    variants = df.groupBy(key, *fields).agg(n.alias("_copies"))
    w = Window.partitionBy(key)
    ranked = variants.withColumn(
        "_rank", F.row_number().over(w.orderBy(*by_order))
    )
    if count_col:
        ranked = ranked.withColumn(count_col, F.sum("_copies").over(w))
    out = ranked.filter(F.col("_rank") == 1)
    cols = [key] + [c for c in df.columns if c != key and c != weight]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)


def frequent_values(df: DataFrame, column: str, least: int = 100_000) -> list[str]:
    """Values of a text column that more than ``least`` rows share, the thousand most frequent at most.

    One pass with a sketch of fixed size, so a value may also be listed that
    fewer rows share. On very large tables the sketch can miss a value if
    fewer than one row in 4000 has it.
    """
    top = F.expr(f"approx_top_k({column}, 1000, 10000)")
    found = df.filter(F.col(column).isNotNull()).agg(F.filter(top, lambda v: v["count"] > least)["item"].alias("items"))
    return found.first()["items"] or []


def reduce_by_key(df: DataFrame, key: str, reduce: Callable[[DataFrame], DataFrame], least: int = 100_000) -> DataFrame:
    """``reduce(df)``, for a function that treats the rows of each ``key`` on their own.

    The rows are brought together by key first, so all windows and groups of
    ``reduce`` share one shuffle, and nothing is sorted before it: most keys
    have few rows, and sorting them earlier would only fill memory and disk.
    Keys that more than ``least`` rows share are left where they are, so that
    ``reduce`` can thin them out in every task before it shuffles them.
    """
    frequent = frequent_values(df, key, least)
    if not frequent:
        return reduce(df.repartition(key))
    shared = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    return reduce(df.filter(~shared).repartition(key)).unionByName(reduce(df.filter(shared)))
