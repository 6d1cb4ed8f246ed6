"""Data-quality checks over the stored layers.

Scalar checks on one table are fused into a single aggregate per table, and
the per-group checks on the mart share one aggregate over (customer, month),
so validation costs a handful of scans instead of one job per check. Only
the report (one row per check) is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletshare.functions import month_of, parse_amount
from walletshare.operators.aggregates import duplicate_surplus
from walletshare.session import run_concurrently
from walletshare.operators.setops import bag_diff
from walletshare.plans import profiling, questions
from walletshare.schema import AMOUNT_TYPE, REJECT_REASONS

CM = ("customer_id", "month")


def cell_count_violations(mart: DataFrame, n: int = 4) -> DataFrame:
    """Customer-months whose number of category rows differs from ``n`` (a report, not a gate)."""
    cells = mart.groupBy(*CM).agg(F.count(F.lit(1)).cast("long").alias("cells"))
    return cells.filter(F.col("cells") != n)


def share_sum_violations(mart: DataFrame, tolerance: str = "0.0001") -> DataFrame:
    """Customer-months whose shares miss 1 by more than ``tolerance`` or include a null."""
    sums = mart.groupBy(*CM).agg(
        F.sum("spend_share").alias("_sum"),
        F.count_if(F.col("spend_share").isNull()).alias("_nulls"),
    )
    share_sum = F.when(F.col("_nulls") == 0, F.col("_sum")).cast("decimal(38,16)")
    out = sums.select(*CM, share_sum.alias("share_sum"))
    return out.filter(F.col("share_sum").isNull() | (F.abs(F.col("share_sum") - F.lit(1)) > F.lit(tolerance).cast("decimal(10,6)")))


def dominant_flag_violations(mart: DataFrame) -> DataFrame:
    """Customer-months without exactly one row flagged dominant, none included."""
    flags = mart.groupBy(*CM).agg(F.count_if(F.col("is_dominant") == 1).cast("long").alias("dominant_rows"))
    return flags.filter(F.col("dominant_rows") != 1)


def category_domain_check(accepted: DataFrame, categories: list[str]) -> DataFrame:
    """Distinct raw and normalised categories, and normalised values outside the list."""
    raw = accepted.groupBy("merchant_category_raw").agg(F.lit(1).alias("_one")).agg(
        F.count(F.lit(1)).cast("long").alias("distinct_raw")
    )
    norm = accepted.groupBy("merchant_category").agg(F.lit(1).alias("_one")).agg(
        F.count(F.lit(1)).cast("long").alias("distinct_normalised"),
        F.count_if(~F.coalesce(F.col("merchant_category").isin(categories), F.lit(False))).cast("long").alias("outside_domain"),
    )
    # Two one-row aggregates side by side; the second is a scalar subquery.
    return norm.select(
        raw.select("distinct_raw").scalar().alias("distinct_raw"),
        "distinct_normalised", "outside_domain",
        (F.col("outside_domain") == 0).alias("passed"),
    )


def customer_month_spend_reconciliation(mart: DataFrame, accepted: DataFrame) -> DataFrame:
    """Customer-months where the mart's total or transaction count disagrees with accepted rows."""
    mart_cm = mart.groupBy(*CM).agg(
        F.min("customer_month_spend").alias("_min_total"),
        F.max("customer_month_spend").alias("_max_total"),
        F.sum("txns").alias("_mart_txns"),
    ).select(
        *CM,
        F.when(F.col("_min_total") == F.col("_max_total"), F.col("_min_total")).cast("decimal(32,2)").alias("mart_total"),
        "_mart_txns",
    )
    facts_cm = accepted.groupBy("customer_id", month_of("txn_date").alias("month")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("accepted_total"),
        F.count(F.lit(1)).cast("long").alias("accepted_rows"),
    )
    both = mart_cm.join(facts_cm, list(CM), "full_outer")
    bad = (
        F.col("mart_total").isNull()
        | ~F.col("mart_total").eqNullSafe(F.col("accepted_total"))
        | ~F.col("_mart_txns").eqNullSafe(F.col("accepted_rows"))
    )
    return both.filter(bad).select(*CM, "mart_total", "accepted_total", "accepted_rows")


def key_range(spark, fmt: str, start: int, end: int) -> DataFrame:
    """Relation ``key`` of ``fmt`` applied to every integer in [start, end), built on the executors."""
    return spark.range(start, end).select(F.format_string(fmt, F.col("id")).alias("key"))


def customer_key_check(cardholders: DataFrame, start: int | None = None, end: int | None = None,
                       fmt: str = "CUST%010d") -> DataFrame:
    """Differences between cardholder ids and ``fmt`` applied to every integer in [start, end).

    The expected ids are generated with ``spark.range`` on the executors,
    never listed on the driver; the comparison is a bag difference.
    """
    spark = cardholders.sparkSession
    first = 1 if start is None else start
    last = first + cardholders.count() if end is None else end
    expected = key_range(spark, fmt, first, last).withColumnRenamed("key", "customer_id")
    actual = cardholders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return bag_diff(expected, actual).select("side", "customer_id")


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """(layer, rows) for each named layer."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("layer"), "rows")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Order of the checks in the report.
CHECK_ORDER = ("customer_key_unique", "accepted_key_unique", "funnel_balances", "reasons_known",
               "categories_canonical", "mart_txns_conserved", "mart_spend_conserved", "one_dominant", "share_sum")


def layer_facts(
    customers: DataFrame,
    raw: DataFrame,
    accepted: DataFrame,
    rejects: DataFrame,
    mart: DataFrame,
    categories: list[str],
) -> dict[str, DataFrame]:
    """Single-row aggregates holding every number the checks need.

    Each is one job with one partially aggregated shuffle at most. Accepted
    rows have two, so that only their ids are shuffled. Nothing but these rows
    is ever collected.
    """
    outside = ~F.coalesce(F.col("merchant_category").isin(categories), F.lit(False))
    return {
        "customers": customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n")).otherwise(F.col("_n") - 1)),
                       F.lit(0)).cast("long").alias("bad_customer_keys")),
        "accepted": accepted.agg(
            F.count(F.lit(1)).cast("long").alias("accepted_rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("accepted_amount"),
            F.count_if(outside).cast("long").alias("outside_domain"),
        ),
        "accepted_keys": duplicate_surplus(accepted, "txn_id").withColumnRenamed("surplus", "repeated_accepted"),
        "rejects": rejects.agg(
            F.count(F.lit(1)).cast("long").alias("reject_rows"),
            F.count_if(~F.coalesce(F.col("reason").isin(list(REJECT_REASONS)), F.lit(False))).cast("long")
            .alias("unknown_reasons"),
        ),
        "raw": raw.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
            F.coalesce(F.sum(F.when(F.col("txn_id").isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("long")
            .alias("dropped_copies"),
        ),
        "mart": mart.groupBy(*CM).agg(
            F.count_if(F.col("is_dominant") == 1).alias("_flags"),
            F.sum("spend_share").alias("_sum"),
            F.count_if(F.col("spend_share").isNull()).alias("_nulls"),
            F.sum("txns").alias("_txns"),
            F.sum("spend").alias("_spend"),
        ).agg(
            F.coalesce(F.sum("_txns"), F.lit(0)).cast("long").alias("mart_txns"),
            F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(38,2)").alias("mart_spend"),
            F.count_if(F.col("_flags") != 1).cast("long").alias("bad_dominant"),
            F.count_if((F.col("_nulls") > 0) | F.col("_sum").isNull()
                       | (F.abs(F.col("_sum") - F.lit(1)) > F.lit("0.0001").cast("decimal(10,6)"))).cast("long")
            .alias("bad_share_sum"),
        ),
    }


def report_rows(facts: dict[str, dict]) -> list[tuple[str, str, str, bool]]:
    """The nine (check, observed, expected, passed) rows from the collected layer facts."""
    c, a, r, w, m = facts["customers"], facts["accepted"], facts["rejects"], facts["raw"], facts["mart"]
    observed = {
        "customer_key_unique": c["bad_customer_keys"],
        "accepted_key_unique": facts["accepted_keys"]["repeated_accepted"],
        "funnel_balances": w["raw_rows"] - w["dropped_copies"] - r["reject_rows"] - a["accepted_rows"],
        "reasons_known": r["unknown_reasons"],
        "categories_canonical": a["outside_domain"],
        "mart_txns_conserved": m["mart_txns"] - a["accepted_rows"],
        "mart_spend_conserved": m["mart_spend"] - a["accepted_amount"],
        "one_dominant": m["bad_dominant"],
        "share_sum": m["bad_share_sum"],
    }
    return [(name, str(observed[name]), "0", observed[name] == 0) for name in CHECK_ORDER]


def validation_report(
    customers: DataFrame,
    raw: DataFrame,
    accepted: DataFrame,
    rejects: DataFrame,
    mart: DataFrame,
    categories: list[str],
) -> DataFrame:
    """One row per check (check, observed, expected, passed), every check always reported.

    Observed and expected are plain decimal text. The layer aggregates run
    side by side as one job each; the report is built from their single rows.
    """
    facts = layer_facts(customers, raw, accepted, rejects, mart, categories)
    values = run_concurrently({name: (lambda df=df: df.first().asDict()) for name, df in facts.items()})
    spark = mart.sparkSession
    return spark.createDataFrame(report_rows(values), "check string, observed string, expected string, passed boolean")



#: Counts of the published sample feed, per measure.
SAMPLE_COUNTS = {
    "customers": 2000, "silver_customers": 1000, "gold_customers": 500, "platinum_customers": 500,
    "raw_rows": 121900, "surplus_rows": 1500, "orphan_rows": 400, "na_amounts": 800, "negative_amounts": 600,
    "spelling_anomalies": 250, "raw_categories": 11, "accepted_rows": 119200, "categories": 8, "mart_rows": 48000,
    "switchers": 300, "always_disagreeing": 500,
}


def expected_counts_check(cardholders: DataFrame, raw: DataFrame, accepted: DataFrame, mart: DataFrame,
                          categories: list[str], expected: dict[str, int] = SAMPLE_COUNTS) -> DataFrame:
    """Observed against expected count of every measure (measure, observed, expected, passed).

    ``accepted`` and ``mart`` are read several times and should be stored
    tables. Only one row of counts per aggregate reaches the driver.
    """
    per_category = raw.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("_n"))
    canonical = F.coalesce(F.col("merchant_category").isin(categories), F.lit(False))
    aggregates = {
        "cardholders": cardholders.agg(
            F.count(F.lit(1)).alias("customers"),
            *[F.count_if(F.col("card_type") == t).alias(f"{t.lower()}_customers") for t in ("Silver", "Gold", "Platinum")]),
        "raw": raw.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("customer_id") == profiling.ORPHAN_ID).alias("orphan_rows"),
            F.count_if(F.col("amount") == profiling.NA_AMOUNT).alias("na_amounts"),
            F.count_if(parse_amount("amount", AMOUNT_TYPE) < 0).alias("negative_amounts")),
        "surplus": duplicate_surplus(raw, "txn_id").withColumnRenamed("surplus", "surplus_rows"),
        "spellings": per_category.agg(
            F.coalesce(F.sum(F.when(~canonical, F.col("_n"))), F.lit(0)).alias("spelling_anomalies"),
            F.count("merchant_category").alias("raw_categories")),
        "accepted": accepted.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("accepted_rows"), F.count(F.lit(1)).alias("categories")),
        "mart": mart.agg(F.count(F.lit(1)).alias("mart_rows")),
        "switchers": questions.switchers_between_months(mart).agg(F.count(F.lit(1)).alias("switchers")),
        "disagreeing": questions.persistent_disagreement(mart).agg(F.count(F.lit(1)).alias("always_disagreeing")),
    }
    rows = run_concurrently({name: (lambda df=df: df.first().asDict()) for name, df in aggregates.items()})
    observed = {measure: n for row in rows.values() for measure, n in row.items()}
    return mart.sparkSession.createDataFrame(
        [(m, observed[m], expected[m], observed[m] == expected[m]) for m in expected],
        "measure string, observed bigint, expected bigint, passed boolean")
