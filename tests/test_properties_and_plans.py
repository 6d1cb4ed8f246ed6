"""Properties of the cleaning and mart plans, and checks on their physical plans."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import CATEGORIES, holders, txns
from walletshare import jobs
from walletshare.operators.dedup import frequent_values, keep_smallest, reduce_by_key
from walletshare.plans import cleaning, mart as mart_plan, questions, validation

# Made-up field values, including empties, spaces, case variants and bad amounts.
IDS = st.sampled_from(["T1", "T2", "T3", None])
CUSTOMERS = st.sampled_from(["C1", "C2", "c1", " C2", None])
DATES = st.sampled_from(["2025-01-05", "2025-02-10", "2025-02-30", "", None])
MERCHANTS = st.sampled_from(["M1", "M2", None])
CATS = st.sampled_from(["Fuel", " dining", "TRAVEL", "health "])
AMOUNTS = st.sampled_from(["10.00", "100", "20", "-5.50", "NA", "", None, "1e2"])
ROW = st.tuples(IDS, CUSTOMERS, DATES, MERCHANTS, CATS, AMOUNTS)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25), st.randoms())
def test_order_and_partitioning_do_not_matter(spark, rows, rnd):
    customers = holders(spark, ["C1", "C2"])
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = cleaning.classify_transactions(txns(spark, rows).repartition(1), customers)
    b = cleaning.classify_transactions(txns(spark, shuffled).repartition(5), customers)
    assert _sorted(a) == _sorted(b)
    funnel = cleaning.cleaning_funnel(a, txns(spark, rows)).first()
    parts = sum(funnel[c] for c in ("missing_key", "duplicates_dropped", "unknown_customer",
                                     "unparseable_amount", "unparseable_date", "accepted"))
    assert funnel["raw_rows"] == len(rows) == parts
    survivors = cleaning.deduplicate(txns(spark, rows))
    again = cleaning.deduplicate(txns(spark, [tuple(r) for r in survivors.collect()]))
    assert _sorted(survivors) == _sorted(again)
    accepted = cleaning.accepted_transactions(a, CATEGORIES)
    mart = mart_plan.build_mart(accepted, customers)
    totals = mart.agg({"txns": "sum", "spend": "sum"}).first()
    acc = accepted.agg({"amount": "sum", "txn_id": "count"}).first()
    assert (totals["sum(txns)"] or 0) == acc["count(txn_id)"]
    assert totals["sum(spend)"] == acc["sum(amount)"]


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_plans_stay_in_the_jvm_without_pair_joins(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    layers = jobs.Layers(spark, folder)
    frames = {
        "classified": layers.classified,
        "mart": layers.mart,
        "q1": questions.category_share_profile(layers.mart),
        "q2": questions.monthly_dominant_category(layers.mart),
        "q3": questions.category_switchers(layers.mart),
        "q4": questions.persistent_disagreement(layers.mart),
        "adjacent": questions.adjacent_leader_changes(layers.mart),
    }
    for name, df in frames.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in FORBIDDEN:
            assert node not in plan, (name, node)
    scan = layers.mart._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_id:string,customer_id:string,txn_date:string,merchant_id:string," in scan
    assert "_row_hash" not in scan and "received_at" not in scan


def _before_shuffles(df):
    """The parts of the physical plan from each shuffle by key down to the next."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1:]


def test_survivors_are_not_sorted_before_their_shuffle(spark):
    (below,) = _before_shuffles(cleaning.deduplicate(txns(spark, [("T1", "C1", "2025-01-05", "M1", "Fuel", "10.00")])))
    assert "Sort" not in below and "WindowGroupLimit" not in below


def test_frequent_keys_give_the_same_rows(spark):
    rows = spark.createDataFrame([("often", i % 7, "x") for i in range(60)] + [(f"k{i % 9}", i, "y") for i in range(20)] + [(None, 3, "z"), (None, 2, "z")],
                                 "k string, a long, b string")
    assert frequent_values(rows, "k", least=50) == ["often"] and frequent_values(rows.limit(0), "k") == []
    expected = _sorted(keep_smallest(rows, "k", ["a"]))
    for least in (1, 50, 1000):
        assert _sorted(reduce_by_key(rows, "k", lambda part: keep_smallest(part, "k", ["a"]), least)) == expected


def test_stored_transactions_reach_the_mart_by_one_shuffle(spark):
    accepted = spark.createDataFrame([("C1", "2025-01-05", "Fuel", 10)], "customer_id string, txn_date string, merchant_category string, amount int")
    accepted = accepted.withColumn("amount", accepted.amount.cast("decimal(12,2)"))
    shuffles = _before_shuffles(mart_plan.build_mart_of_stored(accepted, holders(spark, ["C1"])))
    assert shuffles and all(below.startswith("(customer_id#") and "txn_date" not in below.split(")")[0] and "month" not in below.split(")")[0] for below in shuffles)


def _small_layers(spark):
    raw, customers = txns(spark, [("T1", "C1", "2025-01-05", "M1", "Fuel", "10.00")]), holders(spark, ["C1"])
    classified = cleaning.classify_transactions(raw, customers)
    accepted = cleaning.accepted_transactions(classified, CATEGORIES).localCheckpoint()
    return customers, raw, accepted, cleaning.rejected_transactions(classified), mart_plan.build_mart(accepted, customers).localCheckpoint()


def test_dates_are_cut_to_months_before_the_mart_shuffles_them(spark):
    customers, _, accepted, _, _ = _small_layers(spark)
    shuffles = _before_shuffles(mart_plan.build_mart_of_stored(accepted, customers))
    assert any("substring(txn_date" in below for below in shuffles)
    assert _sorted(mart_plan.build_mart_of_stored(accepted, customers)) == _sorted(mart_plan.build_mart(accepted, customers))


def test_checks_shuffle_only_the_ids_of_accepted_rows(spark):
    facts = validation.layer_facts(*_small_layers(spark), CATEGORIES)
    assert not _before_shuffles(facts["accepted"])
    assert "amount" not in _before_shuffles(facts["accepted_keys"])[0].split("Scan")[0]


def test_leaders_are_chosen_before_the_shuffle(spark):
    *_, mart = _small_layers(spark)
    (below,) = _before_shuffles(questions.leader_comparison(mart))
    assert "partial_min_by" in below
