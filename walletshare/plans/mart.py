"""The spend mart: one row per customer x month x category with accepted rows.

Plan shape, chosen for skewed customers:

1. ``groupBy(customer, month, category)`` counts and sums accepted rows. The
   aggregate is partial, so even a customer holding a third of all rows
   leaves each task as at most one row per cell.
2. The cells (at most months x categories per customer) join the customer
   attributes on customer_id. After step 1 no key is heavy.
3. The month total, share and dominant flag are windows over (customer,
   month), which the join's customer partitioning already satisfies, so
   they add no shuffle.

Absent months and categories are not filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletshare.functions import month_of
from walletshare.operators.dedup import reduce_by_key
from walletshare.operators.ranking import flag_first
from walletshare.schema import MART_COLUMNS


def aggregate_cells(accepted: DataFrame) -> DataFrame:
    """``txns`` and net signed ``spend`` per (customer_id, month, merchant_category).

    A refund counts as a transaction and lowers spend.
    """
    return (
        accepted.select("customer_id", month_of("txn_date").alias("month"), "merchant_category", "amount")
        .groupBy("customer_id", "month", "merchant_category")
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("spend"))
    )


def share_and_dominant(cells: DataFrame) -> DataFrame:
    """Add the customer-month total, the exact share and one dominant flag per customer-month.

    ``spend_share`` is spend / total rounded half-up to 16 places, null when the
    total is zero, never clamped. The dominant row has the greatest spend,
    ties to the alphabetically first category.
    """
    order = [F.col("spend").desc(), F.col("merchant_category").asc()]
    flagged = flag_first(cells, ["customer_id", "month"], order, "is_dominant")  # first, since its sort also serves the totals
    total = F.sum("spend").over(Window.partitionBy("customer_id", "month"))
    return flagged.withColumn("customer_month_spend", total).withColumn(
        "spend_share", F.try_divide(F.col("spend"), F.col("customer_month_spend")))


def mart_of_cells(cells: DataFrame, customers: DataFrame) -> DataFrame:
    """The 11-column mart from whole customer-months of ``aggregate_cells`` and the customer dimension."""
    enriched = cells.join(customers.select("customer_id", "city", "card_type", "age_band"), "customer_id", "inner")
    return share_and_dominant(enriched).select(*MART_COLUMNS)


def build_mart(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """The mart from accepted transactions and the customer dimension.

    Customers without accepted rows do not appear; attributes keep nulls.
    """
    return mart_of_cells(aggregate_cells(accepted), customers)


def build_mart_of_stored(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """``build_mart`` over stored transactions, which it can afford to read twice.

    Customers with very many rows are found first. The rows of all others are
    shuffled by customer once, for the cells, the attributes and the windows.
    Only the month of each date takes part, as the mart needs no more of it.
    """
    rows = accepted.select("customer_id", month_of("txn_date").alias("txn_date"), "merchant_category", "amount")
    return reduce_by_key(rows, "customer_id", lambda some: build_mart(some, customers))
