"""Stored pipeline: landing checks, export round trip, restart safety and stored layers."""

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import CATEGORIES, category_list, holders, txns
from tests.compare import assert_same
from walletshare import jobs
from walletshare.plans import pipeline, publishing, reference_sql as R, validation
from walletshare.sources import landing, store


def _tables(spark, folder, txn_rows, ids):
    txns(spark, txn_rows).write.parquet(f"{folder}/card_txns.parquet")
    holders(spark, ids).write.parquet(f"{folder}/cardholders.parquet")
    category_list(spark).write.parquet(f"{folder}/category_list.parquet")
    return folder


ROWS = [("T1", "C1", "2025-01-05", "M1", "Fuel", "10.00"), ("T2", "C1", "2025-01-06", "M1", " dining", "30.00"),
        ("T3", "C2", "2025-02-05", "M1", "Travel", "5.00"), ("T3", "C2", "2025-02-05", "M1", "Travel", "5.00"),
        ("T4", "C9", "2025-02-05", "M1", "Travel", "5.00"), (None, "C1", "2025-02-05", "M1", "Fuel", "1.00")]


def test_header_must_match(spark, tmp_path):
    path = str(tmp_path / "swapped.parquet")
    holders(spark, ["C1"]).select("city", "customer_id", "card_type", "age_band").write.parquet(path)
    with pytest.raises(landing.HeaderMismatch):
        landing.read_parquet_feed(spark, path, ["customer_id", "city", "card_type", "age_band"])
    csv_path = str(tmp_path / "swapped.csv")
    with open(csv_path, "w") as f:
        f.write("city,customer_id,card_type,age_band\nX,C1,Gold,26-35\n")
    with pytest.raises(Exception):
        landing.read_csv_feed(spark, csv_path, ["customer_id", "city", "card_type", "age_band"]).collect()


def test_repeated_customer_id_fails_cleaning(spark, tmp_path):
    folder = _tables(spark, str(tmp_path / "t"), ROWS, ["C1", "C1", "C2"])
    ws = pipeline.Workspace(str(tmp_path / "ws"))
    pipeline.land_customers(spark, pipeline.feed_paths(folder), ws)
    with pytest.raises(pipeline.DuplicateCustomerKey):
        pipeline.clean_customers(spark, ws)


def test_full_run_is_restart_safe_and_loads_once(spark, tmp_path):
    folder = _tables(spark, str(tmp_path / "t"), ROWS, ["C1", "C2"])
    ws = pipeline.Workspace(str(tmp_path / "ws"))
    feeds = pipeline.feed_paths(folder)
    cats = ["Groceries", "Fuel", "Dining", "Travel", "Electronics", "Apparel", "Utilities", "Health"]
    first = pipeline.run_all(spark, feeds, ws, cats)
    assert first.publish.status == "LOADED"
    served = pipeline.serving_rows(spark, ws).count()
    assert served == 3
    counts = {r.layer: r.rows for r in pipeline.layer_row_counts(spark, ws).collect()}
    assert counts == {"raw_customers": 2, "raw_transactions": 6, "clean_customers": 2,
                      "accepted_transactions": 3, "rejected_transactions": 2, "mart": 3}
    answers = sorted(map(tuple, first.answers["monthly_dominant_category"].collect()))
    # A stop after the mart, then a restart from the start.
    pipeline.land_customers(spark, feeds, ws)
    pipeline.land_transactions(spark, feeds, ws)
    second = pipeline.run_all(spark, feeds, ws, cats)
    assert sorted(map(tuple, second.answers["monthly_dominant_category"].collect())) == answers
    assert pipeline.serving_rows(spark, ws).count() == served
    assert second.publish.status == "SKIPPED"


def test_failed_check_blocks_publishing_only(spark, tmp_path):
    rows = ROWS + [("T8", "C2", "2025-03-05", "M1", "Fuel", "50.00"), ("T9", "C2", "2025-03-06", "M1", "Dining", "-50.00")]
    folder = _tables(spark, str(tmp_path / "t"), rows, ["C1", "C2"])
    ws = pipeline.Workspace(str(tmp_path / "ws"))
    cats = ["Groceries", "Fuel", "Dining", "Travel", "Electronics", "Apparel", "Utilities", "Health"]
    result = pipeline.run_all(spark, pipeline.feed_paths(folder), ws, cats)
    assert (result.publish.status, result.publish.failed_checks, result.publish.failed_columns) == ("BLOCKED", ["share_sum"], ["spend_share"])
    assert pipeline.serving_rows(spark, ws).count() == 0
    # Customer-months: (C1, 2025-01), (C2, 2025-02) and the zero-total (C2, 2025-03).
    assert result.answers["monthly_dominant_category"].count() == 3


@pytest.mark.parametrize("name,sql", [
    ("clean_transactions", R.ACCEPTED_TRANSACTIONS_SQL),
    ("quarantine_transactions", R.REJECTED_TRANSACTIONS_SQL),
    ("build_spend_mart", R.SPEND_MART_SQL),
    ("raw_to_answers_run", R.MONTHLY_DOMINANT_CATEGORY_SQL),
])
def test_stored_jobs_match_reference(spark, name, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_validation_report_reports_every_check(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = {r.check: r.passed for r in jobs.validation_report(spark, folder).collect()}
    assert len(report) == 9 and all(report.values())


def test_customer_key_check_lists_both_sides(spark):
    from walletshare.plans.validation import customer_key_check

    df = holders(spark, ["CUST0000000001", "CUST0000000003", "cust0000000002"])
    out = sorted(tuple(r) for r in customer_key_check(df).collect())
    assert out == [("missing", "CUST0000000002"), ("unexpected", "cust0000000002")]


def test_mart_that_breaks_the_contract_is_not_exported(spark, tmp_path):
    folder = _tables(spark, str(tmp_path / "t"), ROWS, ["C1", "C2"])
    ws = pipeline.Workspace(str(tmp_path / "ws"))
    cats = ["Groceries", "Fuel", "Dining", "Travel", "Electronics", "Apparel", "Utilities", "Health"]
    pipeline.run_all(spark, pipeline.feed_paths(folder), ws, cats)
    mart = pipeline.read_table(spark, ws.mart)
    other = pipeline.Workspace(str(tmp_path / "other"))
    # A made-up city with a line break: the export quotes it, and it is served whole.
    pipeline.write_table(mart.withColumn("city", F.lit('Port "Old",\nNorth')), other.mart)
    assert pipeline.publish(spark, other, []).status == "LOADED"
    assert {r.city for r in pipeline.serving_rows(spark, other).collect()} == {'Port "Old",\nNorth'}
    pipeline.write_table(mart.withColumn("city", F.lit(None).cast("string")), other.mart)
    result = pipeline.publish(spark, other, ["one_dominant"])
    assert (result.status, result.failed_checks, result.failed_columns, result.rows_served) == ("BLOCKED", ["one_dominant"], ["city"], mart.count())
    assert {r.city for r in pipeline.serving_rows(spark, other).collect()} == {'Port "Old",\nNorth'}
    # A changed mart takes the place of all served rows.
    pipeline.write_table(mart.limit(1), other.mart)
    assert pipeline.publish(spark, other, []).status == "LOADED" and pipeline.serving_rows(spark, other).count() == 1
    assert [r.status for r in publishing.read_record(spark, other.published).collect()] == ["LOADED", "BLOCKED", "LOADED"]


def test_table_stays_until_the_next_one_is_complete(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(store.NoSuchTable):
        store.read_table(spark, path)
    store.write_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        store.write_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), path)
    spark.range(5).limit(2).write.parquet(store.new_version(path))  # complete, but not yet the current one
    assert store.read_table(spark, path).count() == 3
    store.write_table(store.read_table(spark, path).filter("id > 0"), path)
    assert store.read_table(spark, path).count() == 2


def test_every_check_finds_its_own_fault(spark, tmp_path):
    folder = _tables(spark, str(tmp_path / "t"), ROWS, ["C1", "C2"])
    ws = pipeline.Workspace(str(tmp_path / "ws"))
    pipeline.run_all(spark, pipeline.feed_paths(folder), ws, CATEGORIES)
    layers = {"customers": pipeline.read_table(spark, ws.clean_customers), "raw": pipeline.read_table(spark, ws.raw_transactions),
              "accepted": pipeline.accepted(spark, ws), "rejects": pipeline.rejects(spark, ws), "mart": pipeline.read_table(spark, ws.mart)}
    failed = lambda **changed: {r.check for r in validation.validation_report(**(layers | changed), categories=CATEGORIES).collect() if not r.passed}
    set_to = lambda layer, column, value: layers[layer].withColumn(column, F.expr(value).cast(layers[layer].schema[column].dataType))
    assert failed() == set()
    assert failed(customers=layers["customers"].unionAll(layers["customers"])) == {"customer_key_unique"}
    assert failed(accepted=set_to("accepted", "txn_id", "'T1'")) == {"accepted_key_unique"}
    assert failed(raw=layers["raw"].filter("txn_id is null or txn_id != 'T1'")) == {"funnel_balances"}
    assert failed(rejects=set_to("rejects", "reason", "'other'")) == {"reasons_known"}
    assert failed(accepted=set_to("accepted", "merchant_category", "'Toys'")) == {"categories_canonical"}
    assert failed(mart=set_to("mart", "txns", "txns + 1")) == {"mart_txns_conserved"}
    assert failed(mart=set_to("mart", "spend", "spend + 1")) == {"mart_spend_conserved"}
    assert failed(mart=set_to("mart", "is_dominant", "0")) == {"one_dominant"}
    assert failed(mart=set_to("mart", "spend_share", "spend_share / 2")) == {"share_sum"}
    domain = validation.category_domain_check(set_to("accepted", "merchant_category", "'Toys'"), CATEGORIES)
    assert not all(r.passed for r in domain.collect())


def test_csv_feed_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    text = 'txn_id,merchant_id,amount\r\n"T1","say ""hi"", all","NA"\r\nT2," edge ",1.00\r\nT3,"two\nlines",2.00\r\n'
    (tmp_path / "feed.csv").write_bytes(text.encode())
    rows = landing.read_csv_feed(spark, str(tmp_path / "feed.csv"), ["txn_id", "merchant_id", "amount"]).collect()
    assert [tuple(r) for r in rows] == [("T1", 'say "hi", all', "NA"), ("T2", " edge ", "1.00"), ("T3", "two\nlines", "2.00")]
