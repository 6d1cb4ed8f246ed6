"""Cleaning verdicts on small rows built for each rule."""

import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.builders import CATEGORIES, holders, txns
from walletshare.functions import parse_amount, row_hash, title_case
from walletshare.plans import cleaning


def _classify(spark, rows, ids=("C1", "C2"), **kw):
    return cleaning.classify_transactions(txns(spark, rows), holders(spark, list(ids)), **kw)


def test_unknown_customer_wins_over_bad_amount(spark):
    out = _classify(spark, [("T1", "C9", "2025-01-05", "M1", "Fuel", "NA")]).collect()
    assert [(r.txn_id, r.reason) for r in out] == [("T1", "unknown_customer")]


def test_survivor_compares_amount_as_text(spark):
    rows = [("T1", "C1", "2025-01-05", "M1", "Fuel", "20"), ("T1", "C1", "2025-01-05", "M1", "Fuel", "100")]
    out = cleaning.deduplicate(txns(spark, rows)).collect()
    assert [r.amount for r in out] == ["100"]


def test_null_first_and_invalid_copy_can_win(spark):
    rows = [("T1", "C1", "2025-01-05", "M1", "Fuel", "12.00"), ("T1", "C1", None, "M1", "Fuel", "9.00"),
            ("T2", "C1", "2025-01-05", "M1", "Fuel", "5.00"), ("T2", "C1", "2025-01-05", "M1", "Fuel", "$1")]
    out = {r.txn_id: r for r in _classify(spark, rows).collect()}
    assert out["T1"].txn_date is None and out["T1"].reason == "unparseable_date"
    assert out["T2"].amount == "$1" and out["T2"].reason == "unparseable_amount"
    assert cleaning.deduplicate(txns(spark, rows), count_col="copies").filter("txn_id = 'T1'").first().copies == 2


def test_null_keys_each_rejected_and_bad_dates(spark):
    rows = [(None, "C1", "2025-01-05", "M1", "Fuel", "1.00"), (None, "C1", "2025-01-05", "M1", "Fuel", "1.00"),
            ("T1", "C1", "2025-13-40", "M1", "Fuel", "1.00"), ("T2", "C1", "2025-02-30", "M1", "Fuel", "1.00"),
            ("T3", "C1", "2025/03/07", "M1", "Fuel", "1.00"), ("T4", "C1", "2025-3-7", "M1", "Fuel", "1.00"),
            ("T5", "C1", "2025-01-05\n", "M1", "Fuel", "1.00"), ("T6", "C1", "2024-02-29", "M1", "Fuel", "1.00")]
    out = _classify(spark, rows)
    reasons = sorted((r.txn_id or "", r.reason or "ok") for r in out.collect())
    assert reasons == [("", "missing_key"), ("", "missing_key"), ("T1", "unparseable_date"),
                       ("T2", "unparseable_date"), ("T3", "unparseable_date"), ("T4", "unparseable_date"),
                       ("T5", "unparseable_date"), ("T6", "ok")]


def test_customer_match_is_exact(spark):
    rows = [("T1", "c1", "2025-01-05", "M1", "Fuel", "1.00"), ("T2", " C1", "2025-01-05", "M1", "Fuel", "1.00"),
            ("T3", None, "2025-01-05", "M1", "Fuel", "1.00"), ("T4", "C1", "2025-01-05", "M1", "Fuel", "1.00")]
    out = {r.txn_id: r.reason for r in _classify(spark, rows).collect()}
    assert out == {"T1": "unknown_customer", "T2": "unknown_customer", "T3": "unknown_customer", "T4": None}


def test_heavy_customer_and_missing_ids_without_broadcast(spark):
    rows = [(f"T{i}", "C1" if i % 3 else f"C{i % 7}", "2025-01-05", "M1", "Fuel", "1.00") for i in range(300)]
    rows += [(f"N{i}", None, "2025-01-05", "M1", "Fuel", "1.00") for i in range(100)]
    ids = [f"C{i}" for i in range(5)]
    small = sorted(tuple(map(str, r)) for r in _classify(spark, rows, ids=ids).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _classify(spark, rows, ids=ids)
        assert sorted(tuple(map(str, r)) for r in shuffled.collect()) == small
        plan = shuffled._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Window [") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_null_and_empty_hash_alike(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    hashes = {r[0] for r in df.select(row_hash(["x", "y"])).collect()}
    assert len(hashes) == 1


@pytest.mark.parametrize("text,expected", [
    (" 12.5 ", "12.50"), ("1e3", "1000.00"), ("1.25e2", "125.00"), ("12.345", "12.35"), ("-45.10", "-45.10"),
    ("NA", None), ("", None), ("1,200", None), ("$5", None), ("99999999999", None), ("12,5", None),
    ("\t12", None), ("12.5\n", None), ("12.5\r", None), ("9999999999.995", None), ("9999999999.994", "9999999999.99"),
])
def test_amount_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "a string").select(parse_amount("a").alias("v")).first().v
    assert got == (decimal.Decimal(expected) if expected is not None else None)


def test_title_case_trims_spaces_only(spark):
    df = spark.createDataFrame([(" FUEL ",), ("fast-FOOD",), ("\tfuel",), ("  travel  ",)], "c string")
    assert [r[0] for r in df.select(title_case("c")).collect()] == ["Fuel", "Fast-food", "\tfuel", "Travel"]


def test_category_outside_list_fails(spark):
    classified = _classify(spark, [("T1", "C1", "2025-01-05", "M1", "Fast Food", "1.00")])
    with pytest.raises(Exception, match="canonical"):
        cleaning.accepted_transactions(classified, CATEGORIES).collect()


def test_funnel_balances(spark):
    rows = [(None, "C1", "2025-01-05", "M1", "Fuel", "1.00"), ("T1", "C1", "2025-01-05", "M1", "Fuel", "1.00"),
            ("T1", "C1", "2025-01-05", "M1", "Fuel", "1.00"), ("T1", "C1", "2025-01-05", "M1", "Fuel", "1.00"),
            ("T2", "C9", "2025-01-05", "M1", "Fuel", "1.00"), ("T3", "C1", "2025-01-05", "M1", "Fuel", "x")]
    f = cleaning.cleaning_funnel(_classify(spark, rows), txns(spark, rows)).first().asDict()
    assert f == {"raw_rows": 6, "missing_key": 1, "duplicates_dropped": 2, "unknown_customer": 1,
                 "unparseable_amount": 1, "unparseable_date": 0, "accepted": 1}


def test_keep_smallest_matches_brute_force(spark):
    import random

    from walletshare.operators.dedup import keep_smallest

    rnd = random.Random(7)
    vals = [None, "", "a", "b", "10", "9"]
    rows = [(f"k{rnd.randint(0, 30)}", rnd.choice(vals), rnd.choice(vals), rnd.choice(vals)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    got = {r.k: (r.a, r.b, r.c, r.n) for r in keep_smallest(df, "k", ["a", "b"], count_col="n").collect()}

    def key(t):
        return tuple((x is not None, x or "") for x in t)

    want = {}
    for k, a, b, c in rows:
        best = want.get(k)
        if best is None or key((a, b, c)) < key(best[:3]):
            want[k] = (a, b, c, 0)
    counts = {}
    for k, *_ in rows:
        counts[k] = counts.get(k, 0) + 1
    assert got == {k: v[:3] + (counts[k],) for k, v in want.items()}


def test_unparseable_text_forms_are_not_zero(spark):
    df = spark.createDataFrame([("abc",), ("0",), ("-0.00",)], "a string")
    assert [r[0] for r in df.select(parse_amount("a")).collect()] == [None, decimal.Decimal("0.00"), decimal.Decimal("0.00")]
    assert df.select(F.count_if(parse_amount("a") == 0)).first()[0] == 2


def test_late_arrivals_use_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from walletshare.plans.profiling import late_arrivals_by_month

    # Made-up delivery: one row dated 2025-01-30 arriving 2025-02-01 00:30 UTC.
    df = spark.createDataFrame(
        [("T1", "C1", "2025-01-30", "M1", "Fuel", "1.00", "f.csv", dt.datetime(2025, 2, 1, 0, 30, tzinfo=dt.timezone.utc))],
        "txn_id string, customer_id string, txn_date string, merchant_id string, merchant_category string, "
        "amount string, source_file string, received_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = [tuple(r) for r in late_arrivals_by_month(df).collect()]
            assert rows == [("2025-01", "2025-02", 1, 1)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_survivors_are_chosen_without_shuffling_fingerprints(spark):
    rows = [("T1", f"C{i}", "2025-01-05", "M1", "Fuel", "10.00") for i in range(40)]
    kept = cleaning.deduplicate(txns(spark, rows))
    smallest = min(rows, key=lambda r: hashlib.sha256("||".join(r).encode()).hexdigest())
    assert tuple(kept.first()) == smallest
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "hash_order" in plan and "row_hash" not in plan
