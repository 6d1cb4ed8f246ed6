"""A planted feed, built from arithmetic alone, whose counts and cohorts are known exactly.

All customers, ids, merchants and amounts are made up for the test. For
customer n (0-1999), month m (1-6) and slot s (1-10), with k = 6n + m - 1:
slot groups pick the category offset and the amount base; customers below
300 shift categories from April; customers from 1500 have one large slot-10
purchase. Planted defects: exact copies (s=2, k%8=2), orphan copies (s=3,
k%30=3), NA amounts (s=5, k%15=0), refunds (s=8, k%20=1) and case/space
misspellings on the first slot-1 rows of three categories.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import CATEGORIES
from walletshare.plans import cleaning, mart as mart_plan, profiling, questions, validation
from walletshare.schema import CARD_TXNS_SCHEMA

CITIES = ["Delhi", "Mumbai", "Chennai", "Kolkata", "Pune", "Jaipur", "Kochi", "Surat", "Indore", "Patna"]
AGES = ["18-25", "26-35", "36-45", "46-55", "56plus"]
TIERS = ["Silver", "Silver", "Gold", "Platinum"]


def _arr(values):
    return F.array(*[F.lit(v) for v in values])


@pytest.fixture(scope="module")
def golden(spark):
    ids = spark.range(2000 * 6 * 10)
    n = (F.col("id") / 60).cast("long")
    m = ((F.col("id") % 60) / 10).cast("long") + 1
    s = F.col("id") % 10 + 1
    base = ids.select(n.alias("n"), m.alias("m"), s.alias("s")).withColumn("k", 6 * F.col("n") + F.col("m") - 1)
    slot = F.col("s")
    offset = F.when(slot <= 4, 0).when(slot <= 7, 1).when(slot <= 9, 2).otherwise(3)
    cents_base = (F.when(slot <= 4, 100000).when(slot <= 7, 40000).when(slot <= 9, 30000)
                  .otherwise(F.when(F.col("n") >= 1500, 900000).otherwise(20000)))
    cents = cents_base + (31 * F.col("n") + 17 * F.col("m") + 7 * slot) % 10000
    shift = F.when((F.col("n") < 300) & (F.col("m") >= 4), 4).otherwise(0)
    category = F.element_at(_arr(CATEGORIES), ((F.col("n") + shift + offset) % 8 + 1).cast("int"))
    text = F.format_string("%d.%02d", (cents / 100).cast("long"), cents % 100)
    amount = (F.when((slot == 5) & (F.col("k") % 15 == 0), F.lit("NA"))
              .when((slot == 8) & (F.col("k") % 20 == 1), F.concat(F.lit("-"), text))
              .otherwise(text))
    rows = base.select(
        "n", "s", "k",
        F.format_string("T%04d%d%02d", "n", "m", "s").alias("txn_id"),
        F.format_string("CUST%04d", "n").alias("customer_id"),
        F.format_string("2025-%02d-%02d", "m", "s").alias("txn_date"),
        F.format_string("M%03d", (F.col("n") + 7 * F.col("m") + 13 * slot) % 200).alias("merchant_id"),
        category.alias("merchant_category"),
        amount.alias("amount"),
    )
    first_rank = F.row_number().over(Window.partitionBy("s", "merchant_category").orderBy("txn_id"))
    rows = rows.withColumn("_r", F.when(F.col("s") == 1, first_rank))
    spelled = (F.when((F.col("merchant_category") == "Groceries") & (F.col("_r") <= 100), F.lit("groceries "))
               .when((F.col("merchant_category") == "Dining") & (F.col("_r") <= 100), F.lit("DINING"))
               .when((F.col("merchant_category") == "Fuel") & (F.col("_r") <= 50), F.lit(" Fuel"))
               .otherwise(F.col("merchant_category")))
    rows = rows.withColumn("merchant_category", spelled)
    cols = ["txn_id", "customer_id", "txn_date", "merchant_id", "merchant_category", "amount"]
    copies = rows.filter((F.col("s") == 2) & (F.col("k") % 8 == 2)).select(*cols)
    orphans = rows.filter((F.col("s") == 3) & (F.col("k") % 30 == 3)).select(
        F.concat(F.lit("X"), "txn_id").alias("txn_id"), F.lit(profiling.ORPHAN_ID).alias("customer_id"), *cols[2:])
    feed = rows.select(*cols).unionByName(copies).unionByName(orphans).select(
        *cols, F.lit("feed_2025.csv").alias("source_file"), F.current_timestamp().alias("received_at"))
    feed = spark.createDataFrame(feed.collect(), CARD_TXNS_SCHEMA).cache()
    people = spark.range(2000).select(
        F.format_string("CUST%04d", "id").alias("customer_id"),
        F.element_at(_arr(CITIES), (F.col("id") % 10 + 1).cast("int")).alias("city"),
        F.element_at(_arr(TIERS), (F.col("id") % 4 + 1).cast("int")).alias("card_type"),
        F.element_at(_arr(AGES), (F.col("id") % 5 + 1).cast("int")).alias("age_band"),
    ).cache()
    classified = cleaning.classify_transactions(feed, people).cache()
    accepted = cleaning.accepted_transactions(classified, CATEGORIES)
    mart = mart_plan.build_mart(accepted, people).cache()
    return feed, people, classified, mart


def test_funnel(golden):
    feed, _, classified, _ = golden
    f = cleaning.cleaning_funnel(classified, feed).first().asDict()
    assert f == {"raw_rows": 121900, "missing_key": 0, "duplicates_dropped": 1500, "unknown_customer": 400,
                 "unparseable_amount": 800, "unparseable_date": 0, "accepted": 119200}


def test_spellings_and_amounts(golden):
    feed = golden[0]
    anomalies = {r.raw_value: (r.normalised, r.in_domain, r.rows)
                 for r in profiling.category_spelling_anomalies(feed, CATEGORIES).collect()}
    assert anomalies == {"groceries ": ("Groceries", True, 100), "DINING": ("Dining", True, 100),
                         " Fuel": ("Fuel", True, 50)}
    p = profiling.amount_profile(feed).first()
    assert (p.negative, p.unparseable, p.null_amount) == (600, 800, 0)


def test_mart_shape(golden):
    mart = golden[3]
    assert mart.count() == 48000
    assert validation.cell_count_violations(mart, 4).count() == 0
    assert validation.share_sum_violations(mart).count() == 0
    assert validation.dominant_flag_violations(mart).count() == 0
    assert questions.category_share_profile(mart).count() == 9200


def test_cohorts(golden):
    mart = golden[3]
    switchers = [r.customer_id for r in questions.category_switchers(mart).collect()]
    assert switchers == [f"CUST{n:04d}" for n in range(300)]
    assert questions.category_switcher_count(mart).first()[0] == 300
    between = {r.customer_id for r in questions.switchers_between_months(mart).collect()}
    assert between == set(switchers)
    assert questions.adjacent_leader_changes(mart).count() == 0
    persistent = [(r.customer_id, r.months_checked, r.months_disagreeing)
                  for r in questions.persistent_disagreement(mart).collect()]
    assert persistent == [(f"CUST{n:04d}", 6, 6) for n in range(1500, 2000)]


def test_every_expected_count_is_met(golden):
    feed, people, classified, mart = golden
    accepted = cleaning.accepted_transactions(classified, CATEGORIES)
    report = validation.expected_counts_check(people, feed, accepted, mart, CATEGORIES).collect()
    assert len(report) == 16 and [tuple(r) for r in report if not r.passed] == []
    wrong = validation.expected_counts_check(people, feed, accepted, mart, CATEGORIES, {"mart_rows": 1}).first()
    assert tuple(wrong) == ("mart_rows", 48000, 1, False)
