"""Customers grouped by how their purchases divide over the categories (k-means on spend shares).

Grouping starts from each customer's greatest shares and then moves customers
to the nearest centre until the centres rest. Every step lowers the squared
distances, so the result is never worse than grouping by greatest share, and
reruns start alike. Each step is one pass with a partial aggregate; only the
centres, at most ``k`` rows, reach Spark's driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Centres rest when none moves further. No customer is then nearer to another centre by more than twice this.
REST = 0.0004


def spend_profiles(accepted: DataFrame, categories: list[str]) -> DataFrame:
    """Per customer with purchases: the share of their amount in each category, in the given order; refunds are left out."""
    purchases = accepted.filter("amount > 0")
    sums = purchases.groupBy("customer_id").agg(
        F.sum("amount").cast("double").alias("_total"),
        *[F.coalesce(F.sum(F.when(F.col("merchant_category") == c, F.col("amount"))), F.lit(0)).cast("double").alias(f"_{i}")
          for i, c in enumerate(categories)])
    return sums.select("customer_id", F.array(*[F.col(f"_{i}") / F.col("_total") for i in range(len(categories))]).alias("profile"))


def _first_segment(n: int, k: int) -> Column:
    """Customers by their greatest share, split further by the second greatest where ``k`` allows; joined where it is small."""
    shares = F.array(*[F.struct((-F.get("profile", F.lit(i))).alias("share"), F.lit(i).alias("place")) for i in range(n)])
    places = F.sort_array(shares)["place"]
    parts = max(1, k // n)
    second = F.coalesce(F.get(places, F.lit(1)), F.lit(0))
    return (places[0] * parts + second % parts) % k


def _nearest(centres: dict[int, list[float]]) -> Column:
    """The segment whose centre is nearest, ties to the smallest number."""
    def distance(centre: list[float]) -> Column:
        return sum(((F.get("profile", F.lit(i)) - F.lit(x)) * (F.get("profile", F.lit(i)) - F.lit(x)) for i, x in enumerate(centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(s).alias("segment")) for s, c in sorted(centres.items())]))["segment"]


def customer_spend_clusters(profiles: DataFrame, n_categories: int, k: int = 8) -> DataFrame:
    """``profiles`` with a ``segment`` from 0 to ``k - 1``; some segments may stay unused.

    ``profiles`` is read once per step and should be a stored table.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def means(segment: Column) -> dict[int, list[float]]:
        rows = profiles.groupBy(segment.alias("segment")).agg(
            F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(n_categories)]).alias("centre")).collect()
        return {r.segment: r.centre for r in rows}

    segment = _first_segment(n_categories, k)
    centres, resting = means(segment), False
    while centres and not resting:
        segment = _nearest(centres)
        moved = means(segment)
        resting = all(math.dist(centres[s], c) <= REST for s, c in moved.items())
        centres = moved
    return profiles.withColumn("segment", segment.cast("int"))
