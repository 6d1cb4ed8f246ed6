"""Reports on corrections and on publish attempts."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from walletshare import jobs
from walletshare.schema import MART_COLUMNS, TXN_COLUMNS
from walletshare.sources.tables import read_input


def _rank(row):
    """A copy's place among the copies of its transaction, nulls first."""
    text = "||".join(row[c] or "" for c in TXN_COLUMNS)
    order = [row.txn_date, row.merchant_id, row.amount, hashlib.sha256(text.encode()).hexdigest(), row.customer_id, row.merchant_category]
    return [(v is not None, v or "") for v in order]


def test_correction_audit_equals_a_replay_of_all_deliveries(spark, tables_dir):
    rows = [r for name in ("card_txns", "txn_corrections")
            for r in read_input(spark, tables_dir, name).filter("txn_id is not null").collect()]
    survivor, expected = {}, {}
    rows.sort(key=lambda r: (r.received_at, r.source_file))
    for delivery, batch in groupby(rows, key=lambda r: (r.received_at, r.source_file)):
        before = {}
        for r in batch:
            old = survivor.get(r.txn_id)
            before.setdefault(r.txn_id, old)
            if old is None or _rank(r) < _rank(old):
                survivor[r.txn_id] = r
        for txn_id, old in before.items():
            new = survivor[txn_id]
            if old is not None and _rank(new) != _rank(old):
                same_category = (old.merchant_category or "").strip(" ").lower() == (new.merchant_category or "").strip(" ").lower()
                expected[txn_id, *delivery] = ([v for c in TXN_COLUMNS[1:] for v in (old[c], new[c])]
                                               + [(old.txn_date or "")[:7] != (new.txn_date or "")[:7], not same_category])
    got = {(r.txn_id, r.received_at, r.source_file): list(r)[3:] for r in jobs.correction_audit(spark, tables_dir).collect()}
    assert got == expected and len(got) > 0


def _version(spark, day, city="Springfield", flags=(1, 0), spends=("30.00", "10.00")):
    """A made-up mart version: one customer-month with two categories."""
    rows = [("C1", city, "Gold", "26-35", "2025-01", c, 1, s, "40.00", share, f)
            for c, s, share, f in zip(("Dining", "Fuel"), spends, ("0.75", "0.25"), flags)]
    types = {"spend": "decimal(22,2)", "customer_month_spend": "decimal(32,2)", "spend_share": "decimal(38,16)", "is_dominant": "int"}
    df = spark.createDataFrame(rows, list(MART_COLUMNS))
    return df.select(F.lit(f"2025-07-{day:02d} 05:00:00").cast("timestamp").alias("offered_at"),
                     *[F.col(c).cast(types.get(c, df.schema[c].dataType.simpleString())).alias(c) for c in MART_COLUMNS])
