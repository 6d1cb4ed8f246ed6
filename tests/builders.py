"""Small hand-built inputs for rule tests. All ids, names and amounts are made up."""

from __future__ import annotations

import datetime as dt

from walletshare.schema import CARD_TXNS_SCHEMA, CARDHOLDERS_SCHEMA, CATEGORY_LIST_SCHEMA

CATEGORIES = ["Groceries", "Fuel", "Dining", "Travel", "Electronics", "Apparel", "Utilities", "Health"]
ARRIVED = dt.datetime(2025, 7, 1, 6, 0)


def txns(spark, rows):
    """rows: tuples (txn_id, customer_id, txn_date, merchant_id, merchant_category, amount[, source_file])."""
    full = [tuple(r[:6]) + ((r[6] if len(r) > 6 else "feed_001.csv"), ARRIVED) for r in rows]
    return spark.createDataFrame(full, CARD_TXNS_SCHEMA)


def holders(spark, ids, card_type="Gold"):
    return spark.createDataFrame([(i, "Springfield", card_type, "26-35") for i in ids], CARDHOLDERS_SCHEMA)


def category_list(spark):
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(CATEGORIES)], CATEGORY_LIST_SCHEMA)
