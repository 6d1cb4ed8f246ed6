"""The four business questions and the leader analytics around them.

All functions take the spend mart (``build_mart`` output or the stored mart
table). A customer-month's *spend leader* is its cell with the greatest
spend, ties to the alphabetically first category; its *count leader* is the
cell with the most transactions, same tie-break. Both are ranked afresh from
the mart's measures.

Leaders are computed with windows or aggregates over (customer, month), whose
groups hold at most one row per category, and every per-customer roll-up is an
ordinary partial aggregate, so no step depends on how many rows a customer
has in the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletshare.operators.ranking import first_in_group

CM = ("customer_id", "month")


def _spend_order():
    return [F.col("spend").desc(), F.col("merchant_category").asc()]


def _count_order():
    return [F.col("txns").desc(), F.col("merchant_category").asc()]


def category_share_profile(mart: DataFrame) -> DataFrame:
    """Question 1: each customer's typical monthly spend share per category.

    The mean, over the pair's months with a non-null share, of the share
    rounded half-up to 6 places; the mean itself rounded half-up to 6 places.
    Months where the category is absent are not counted, so this is a mean of
    shares, not a ratio of sums.
    """
    share6 = F.round(F.col("spend_share"), 6)
    out = mart.groupBy("customer_id", "merchant_category").agg(
        F.sum(share6).alias("_share_sum"),
        F.count(share6).alias("_share_n"),
        F.count(F.lit(1)).alias("months_present"),
        F.sum("spend").alias("total_spend_across_months"),
        F.sum("txns").alias("total_txns_across_months"),
    )
    mean = F.try_divide(F.col("_share_sum"), F.col("_share_n").cast("decimal(20,0)"))
    return out.select(
        "customer_id", "merchant_category",
        F.round(mean, 6).cast("decimal(18,6)").alias("avg_monthly_spend_share"),
        F.col("months_present").cast("long"),
        F.col("total_spend_across_months").cast("decimal(32,2)"),
        F.col("total_txns_across_months").cast("long"),
    ).orderBy("customer_id", "merchant_category")


def spend_leaders(mart: DataFrame) -> DataFrame:
    """Each customer-month's spend leader: (customer_id, month, dominant_category, spend, spend_share)."""
    top = first_in_group(mart.select(*CM, "merchant_category", "spend", "spend_share"), CM, _spend_order())
    return top.select(*CM, F.col("merchant_category").alias("dominant_category"), "spend", "spend_share")


def monthly_dominant_category(mart: DataFrame) -> DataFrame:
    """Question 2: the dominant category of every active customer-month, ordered."""
    return spend_leaders(mart).orderBy(*CM)


def count_leaders(mart: DataFrame) -> DataFrame:
    """Each customer-month's leader by number of transactions; spend plays no part."""
    top = first_in_group(mart.select(*CM, "merchant_category", "txns", "spend"), CM, _count_order())
    return top.select(*CM, F.col("merchant_category").alias("count_leader"), "txns", "spend")


def leader_comparison(mart: DataFrame) -> DataFrame:
    """Spend leader and count leader per customer-month, and whether they disagree.

    Both come from one aggregate, so each task sends at most one row per
    customer-month through the shuffle, whatever the number of categories.
    """
    def leader(measure: str):
        return F.min_by("merchant_category", F.struct(-F.col(measure), "merchant_category"))

    leaders = mart.groupBy(*CM).agg(leader("spend").alias("spend_leader"), leader("txns").alias("count_leader"))
    return leaders.withColumn("disagrees", F.col("spend_leader") != F.col("count_leader"))


def leader_endpoints(mart: DataFrame) -> DataFrame:
    """Per customer: first and last active month and the spend leader of each."""
    leaders = spend_leaders(mart)
    return leaders.groupBy("customer_id").agg(
        F.min("month").alias("first_month"),
        F.min_by("dominant_category", "month").alias("first_month_dominant"),
        F.max("month").alias("last_month"),
        F.max_by("dominant_category", "month").alias("last_month_dominant"),
    )


def category_switchers(mart: DataFrame) -> DataFrame:
    """Question 3 detail: customers whose first-month and last-month leaders differ.

    Only a customer's own first and last active months are compared, so A, B, A
    is no switch and a single-month customer never switches.
    """
    ends = leader_endpoints(mart)
    return ends.filter(F.col("first_month_dominant") != F.col("last_month_dominant")).select(
        "customer_id", "first_month_dominant", "last_month_dominant"
    ).orderBy("customer_id")


def category_switcher_count(mart: DataFrame) -> DataFrame:
    """Question 3: one row, the number of customers who switched (0 if none)."""
    ends = leader_endpoints(mart)
    return ends.agg(
        F.count_if(F.col("first_month_dominant") != F.col("last_month_dominant")).cast("long").alias("customers_who_switched")
    )


def persistent_disagreement(mart: DataFrame, periods: int | None = None) -> DataFrame:
    """Question 4: customers whose spend and count leaders differ in every month of the data.

    ``periods`` defaults to the number of distinct months in the whole mart,
    evaluated as a scalar subquery. A customer missing any month cannot qualify.
    """
    per_customer = leader_comparison(mart).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("months_checked"),
        F.count_if(F.col("disagrees")).cast("long").alias("months_disagreeing"),
    )
    target = F.lit(periods) if periods is not None else mart.select(F.count_distinct("month")).scalar()
    return per_customer.filter(F.col("months_disagreeing") == target).orderBy("customer_id")


def switchers_between_months(mart: DataFrame, month_before: str = "2025-03", month_after: str = "2025-04") -> DataFrame:
    """Customers active in both months whose spend leaders differ between them."""
    leaders = spend_leaders(mart.filter(F.col("month").isin(month_before, month_after)))
    pairs = leaders.groupBy("customer_id").agg(
        F.max(F.when(F.col("month") == month_before, F.col("dominant_category"))).alias("leader_before"),
        F.max(F.when(F.col("month") == month_after, F.col("dominant_category"))).alias("leader_after"),
    )
    return pairs.filter(
        F.col("leader_before").isNotNull() & F.col("leader_after").isNotNull()
        & (F.col("leader_before") != F.col("leader_after"))
    )


def month_index(mart: DataFrame) -> DataFrame:
    """The mart's distinct months numbered in calendar order.

    Months are YYYY-MM keys of valid dates, so there are at most twelve per
    year in the data: a list small by construction, numbered in one task and
    broadcast.
    """
    months = mart.select("month").distinct()
    return months.withColumn("_idx", F.row_number().over(Window.orderBy("month")))


def adjacent_leader_changes(mart: DataFrame, allowed: tuple[str, str] = ("2025-03", "2025-04")) -> DataFrame:
    """Per customer, leader changes between adjacent months other than the allowed transition.

    Adjacent means neighbours in the mart's sorted month list; both months
    must be present for the customer, so A, gap, B is no change.
    """
    leaders = spend_leaders(mart).join(F.broadcast(month_index(mart)), "month")
    w = Window.partitionBy("customer_id").orderBy("_idx")
    steps = leaders.select(
        "customer_id", "month", "_idx", "dominant_category",
        F.lag("_idx").over(w).alias("_prev_idx"),
        F.lag("month").over(w).alias("_prev_month"),
        F.lag("dominant_category").over(w).alias("_prev_leader"),
    )
    counted = steps.filter(
        (F.col("_prev_idx") == F.col("_idx") - 1)
        & (F.col("_prev_leader") != F.col("dominant_category"))
        & ~((F.col("_prev_month") == allowed[0]) & (F.col("month") == allowed[1]))
    )
    return counted.groupBy("customer_id").agg(F.count(F.lit(1)).cast("long").alias("unexpected_changes"))


def dominant_category_mix(mart: DataFrame) -> DataFrame:
    """How many customers each category leads in each month."""
    return spend_leaders(mart).groupBy("month", "dominant_category").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )


def switchers_by_card_type(mart: DataFrame) -> DataFrame:
    """Active customers and first-to-last switchers per stored card_type value."""
    ends = leader_endpoints(mart)
    card = mart.select("customer_id", "card_type").distinct()
    joined = ends.join(card, "customer_id")
    return joined.groupBy("card_type").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.count_if(F.col("first_month_dominant") != F.col("last_month_dominant")).cast("long").alias("switchers"),
    )


def disagreement_by_month(mart: DataFrame) -> DataFrame:
    """Per month, active customers and those whose spend and count leaders differ."""
    return leader_comparison(mart).groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("customer_months"),
        F.count_if(F.col("disagrees")).cast("long").alias("disagreeing"),
    )


def nonpositive_month_totals(mart: DataFrame) -> DataFrame:
    """Customer-months whose net spend is zero or negative, with their number of cells."""
    return mart.filter(F.col("customer_month_spend") <= 0).groupBy(*CM).agg(
        F.max("customer_month_spend").alias("customer_month_spend"),
        F.count(F.lit(1)).cast("long").alias("cells"),
    )


def leader_pivot(mart: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """One row per customer, one column per month, holding that month's spend leader.

    ``periods`` names the month columns; by default they are the mart's
    distinct months, listed first (a list bounded by the calendar, at most
    twelve per year). A month in which the customer was inactive is null.
    """
    if periods is None:
        periods = sorted(r["month"] for r in mart.select("month").distinct().collect())
    leaders = spend_leaders(mart.filter(F.col("month").isin(periods)))
    return leaders.groupBy("customer_id").pivot("month", periods).agg(F.max("dominant_category"))


def customer_segments(mart: DataFrame) -> DataFrame:
    """One row per active customer: attributes, leading categories over all months, and how its leaders behave.

    ``switched`` compares the spend leaders of the first and last active month;
    ``always_disagrees`` means that spend and count leader differ in every
    month of the data.
    """
    attributes = ["customer_id", "city", "card_type", "age_band"]
    per_category = mart.groupBy(*attributes, "merchant_category").agg(F.sum("spend").alias("_spend"), F.sum("txns").alias("_txns"))
    totals = per_category.groupBy(*attributes).agg(
        F.sum("_spend").cast("decimal(32,2)").alias("total_spend"),
        F.min_by("merchant_category", F.struct(-F.col("_spend"), "merchant_category")).alias("spend_leader"),
        F.min_by("merchant_category", F.struct(-F.col("_txns"), "merchant_category")).alias("visit_leader"),
    )
    leaders = leader_comparison(mart).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("months_active"),
        (F.min_by("spend_leader", "month") != F.max_by("spend_leader", "month")).alias("switched"),
        F.count_if("disagrees").alias("_disagreeing"),
    )
    months = mart.select(F.count_distinct("month")).scalar()
    return totals.join(leaders, "customer_id").select(
        *attributes, "months_active", "total_spend", "spend_leader", "visit_leader", "switched",
        (F.col("_disagreeing") == months).alias("always_disagrees"),
    )


def spend_by_customer_attribute(mart: DataFrame) -> DataFrame:
    """Customers, transactions, net spend and spend share per category for every city, card type and age band.

    Rows are reduced to one per customer and category before they are
    repeated for the three attributes.
    """
    columns = ["city", "card_type", "age_band"]
    per_customer = mart.groupBy("customer_id", *columns, "merchant_category").agg(F.sum("spend").alias("spend"), F.sum("txns").alias("txns"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    cells = per_customer.select(values.alias("_v"), "merchant_category", "spend", "txns").groupBy(
        "_v.column_name", "_v.value", "merchant_category"
    ).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("txns").cast("long").alias("txns"),
        F.sum("spend").cast("decimal(32,2)").alias("spend"),
    )
    total = F.sum("spend").over(Window.partitionBy("column_name", "value"))
    return cells.withColumn("spend_share", F.try_divide(F.col("spend"), total).cast("decimal(38,6)"))
