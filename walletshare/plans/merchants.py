"""Transactions booked under another category than their merchant's usual one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletshare.functions import month_of
from walletshare.operators.ranking import first_in_group


def usual_categories(accepted: DataFrame) -> DataFrame:
    """Each merchant's category with the most accepted transactions, ties to the alphabetically first.

    Merchants are told apart by ``merchant_id`` as stored; null is no merchant.
    """
    counts = accepted.filter("merchant_id is not null").groupBy("merchant_id", "merchant_category").count()
    top = first_in_group(counts, ["merchant_id"], [F.desc("count"), F.asc("merchant_category")])
    return top.select("merchant_id", F.col("merchant_category").alias("usual_category"))


def merchant_category_review(accepted: DataFrame, usual: DataFrame) -> DataFrame:
    """Accepted transactions outside their merchant's usual category, and whether they decide a month's leader.

    ``leader`` is the category with the greatest spend in the transaction's
    customer-month; ``leader_if_moved`` is the same once every listed
    transaction, of any customer, counts under its usual category. Transactions
    without a merchant stay where they are.
    """
    month = ["customer_id", "month"]
    judged = accepted.withColumn("month", month_of("txn_date")).join(usual, "merchant_id", "left")
    listed = judged.filter("usual_category <> merchant_category")

    cells = judged.groupBy(*month, "merchant_category", F.coalesce("usual_category", "merchant_category").alias("_moved")).agg(
        F.sum("amount").alias("spend"))
    both = cells.select(*month, "spend", F.explode(F.create_map(
        F.lit("leader"), "merchant_category", F.lit("leader_if_moved"), "_moved")).alias("_side", "category"))
    spend = both.groupBy("_side", *month, "category").agg(F.sum("spend").alias("spend"))
    top = first_in_group(spend, ["_side", *month], [F.desc("spend"), F.asc("category")])
    leaders = top.groupBy(*month).agg(*[F.max(F.when(F.col("_side") == side, F.col("category"))).alias(side)
                                        for side in ("leader", "leader_if_moved")])
    return listed.join(leaders, month).select(
        "txn_id", "customer_id", "txn_date", "merchant_id", "merchant_category", "usual_category", "amount", "leader", "leader_if_moved")
