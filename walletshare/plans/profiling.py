"""Profiles of the raw feeds and of the cleaned facts.

These answer "what is in the data" questions that guide the cleaning rules
and explain the funnel: how amounts parse, which ids are orphans, which
category spellings occur, how late deliveries are, and per-category activity.
Every report is one or two aggregates; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletshare.functions import is_iso_date, month_of, parse_amount, row_hash, title_case
from walletshare.operators.aggregates import distinct_counts, duplicate_surplus, value_counts
from walletshare.schema import AMOUNT_TYPE, TXN_COLUMNS

#: Texts with which the feed marks a missing amount and an unknown customer.
NA_AMOUNT = "NA"
ORPHAN_ID = "CUST9999999999"


def row_fingerprints(raw: DataFrame) -> DataFrame:
    """Every raw row, copies included, with its content fingerprint ``row_hash``."""
    return raw.select(*TXN_COLUMNS, row_hash(TXN_COLUMNS).alias("row_hash"))


def amount_parsing(raw: DataFrame) -> DataFrame:
    """Each distinct raw amount text (null is one), its parsed decimal(12,2) and its row count."""
    counts = raw.groupBy(F.col("amount").alias("amount_raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("amount_raw", parse_amount("amount_raw", AMOUNT_TYPE).alias("amount"), "rows")


def amount_profile(raw: DataFrame) -> DataFrame:
    """One row: raw amounts that are negative, zero, positive, unparseable or null."""
    value = parse_amount("amount", AMOUNT_TYPE)
    return raw.agg(
        F.count_if(value < 0).alias("negative"),
        F.count_if(value == 0).alias("zero"),
        F.count_if(value > 0).alias("positive"),
        F.count_if(F.col("amount").isNotNull() & value.isNull()).alias("unparseable"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
    )


def orphan_id_counts(survivors: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Survivor customer_id values matching no cardholder exactly, with their counts.

    Survivors are first reduced to one row per customer_id (a partial
    aggregate), so the anti-join never sees a heavy key.
    """
    per_id = survivors.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    known = cardholders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return per_id.join(known, "customer_id", "left_anti")


def category_spelling_anomalies(raw: DataFrame, categories: list[str]) -> DataFrame:
    """Raw category texts that are not exactly canonical, what each normalises to, and counts."""
    counts = raw.groupBy(F.col("merchant_category").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    anomalies = counts.filter(~F.coalesce(F.col("raw_value").isin(categories), F.lit(False)))
    normalised = title_case("raw_value")
    return anomalies.select(
        "raw_value",
        normalised.alias("normalised"),
        F.coalesce(normalised.isin(categories), F.lit(False)).alias("in_domain"),
        "rows",
    )


def sentinel_counts(
    raw: DataFrame,
    cardholders: DataFrame,
    na_token: str = NA_AMOUNT,
    orphan_id: str = ORPHAN_ID,
) -> DataFrame:
    """Rows holding the feed's sentinels: NA amounts, the orphan id in facts and in the master.

    Always three rows, zeros included; matching is exact.
    """
    facts = raw.agg(
        F.count_if(F.col("amount") == na_token).alias("na"),
        F.count_if(F.col("customer_id") == orphan_id).alias("orphan"),
    )
    master = cardholders.agg(F.count_if(F.col("customer_id") == orphan_id).alias("orphan"))
    rows = facts.select(F.explode(F.array(
        F.struct(F.lit("card_txns").alias("table_name"), F.lit("amount").alias("column_name"),
                 F.lit(na_token).alias("value"), F.col("na").alias("rows")),
        F.struct(F.lit("card_txns").alias("table_name"), F.lit("customer_id").alias("column_name"),
                 F.lit(orphan_id).alias("value"), F.col("orphan").alias("rows")),
    )).alias("r")).select("r.*")
    master_row = master.select(
        F.lit("cardholders").alias("table_name"), F.lit("customer_id").alias("column_name"),
        F.lit(orphan_id).alias("value"), F.col("orphan").alias("rows"),
    )
    return rows.unionByName(master_row)


def raw_distinct_values(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Exact distinct values per column of the raw feed, null counted once."""
    return distinct_counts(raw, list(columns))


def key_surplus(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_column, surplus) for each named (table, key)."""
    parts = [
        duplicate_surplus(df, key).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "surplus")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attribute_value_counts(cardholders: DataFrame, columns=("city", "card_type", "age_band")) -> DataFrame:
    """Frequency of every stored value of the customer attributes, null as a value."""
    return value_counts(cardholders, list(columns))


def attribute_distribution_check(
    cardholders: DataFrame,
    expected: list[tuple[str, str | None, int]],
) -> DataFrame:
    """Observed versus expected counts of attribute values.

    ``expected`` lists (column_name, value, count). Rows cover listed values and
    every value stored under a listed column; unlisted values fail.
    """
    spark = cardholders.sparkSession
    columns = sorted({c for c, _, _ in expected})
    observed = value_counts(cardholders, columns).withColumnRenamed("rows", "observed")
    wanted = spark.createDataFrame(expected, "column_name string, value string, expected bigint")
    joined = observed.join(
        wanted,
        (observed["column_name"] == wanted["column_name"]) & observed["value"].eqNullSafe(wanted["value"]),
        "full_outer",
    )
    return joined.select(
        F.coalesce(observed["column_name"], wanted["column_name"]).alias("column_name"),
        F.coalesce(observed["value"], wanted["value"]).alias("value"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
        F.col("expected").cast("long").alias("expected"),
        F.coalesce(F.col("observed"), F.lit(0)).eqNullSafe(F.col("expected")).alias("passed"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per reason that occurs, plus a row 'all' with the total."""
    per_reason = rejects.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rejects"))
    total = per_reason.agg(F.coalesce(F.sum("rejects"), F.lit(0)).cast("long").alias("rejects"))
    return per_reason.unionByName(total.select(F.lit("all").alias("reason"), "rejects"))


def received_in_utc(raw: DataFrame) -> Column:
    """``received_at`` shifted so that rendering it in the session's zone shows UTC wall time."""
    return F.to_utc_timestamp(F.col("received_at"), raw.sparkSession.conf.get("spark.sql.session.timeZone", "UTC"))


def late_arrivals_by_month(raw: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Raw rows per (transaction month, arrival month) and how many arrived late.

    A row is late when its file's UTC arrival date is more than
    ``late_after_days`` after a valid txn_date; invalid dates have a null month.
    """
    valid = is_iso_date("txn_date")
    txn_date = F.when(valid, F.col("txn_date").try_cast("date"))
    received_utc = received_in_utc(raw)
    arrival_date = F.to_date(received_utc)
    late = F.coalesce(F.datediff(arrival_date, txn_date) > late_after_days, F.lit(False))
    return raw.select(
        F.when(valid, month_of("txn_date")).alias("txn_month"),
        F.date_format(received_utc, "yyyy-MM").alias("arrival_month"),
        late.alias("_late"),
    ).groupBy("txn_month", "arrival_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_late").alias("late_rows"),
    )


def landed_rows_per_file(landed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per delivered file: arrival time, rows, distinct non-null txn_ids and null txn_ids.

    ``landed`` is the raw layer (its ``_source_file`` names the file);
    ``arrivals`` maps ``source_file`` to ``received_at``. Distinct ids are
    counted by first reducing to (file, txn_id) pairs, a partial aggregate.
    """
    per_pair = landed.groupBy("_source_file", "txn_id").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_pair.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("txn_id").cast("long").alias("distinct_txn_ids"),
        F.coalesce(F.sum(F.when(F.col("txn_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_txn_ids"),
    )
    arrived = arrivals.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    return per_file.join(arrived, "source_file", "left").select(
        "source_file", "received_at", "rows", "distinct_txn_ids", "null_txn_ids"
    )


def refund_summary(accepted: DataFrame) -> DataFrame:
    """Per (month, category): refunds and their (non-positive) sum, purchases and their sum."""
    amount = F.col("amount")
    return accepted.groupBy(month_of("txn_date").alias("month"), "merchant_category").agg(
        F.count_if(amount < 0).alias("refunds"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast("decimal(22,2)").alias("refund_amount"),
        F.count_if(amount > 0).alias("purchases"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("decimal(22,2)").alias("purchase_amount"),
    )


def category_month_summary(accepted: DataFrame) -> DataFrame:
    """Per (month, category): exact distinct customers, transactions and net spend.

    The distinct count is planned as a two-level aggregate (first by month,
    category and customer), so a heavy customer is reduced before the shuffle.
    """
    per_customer = accepted.groupBy(month_of("txn_date").alias("month"), "merchant_category", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")
    )
    return per_customer.groupBy("month", "merchant_category").agg(
        F.count("customer_id").cast("long").alias("customers"),
        F.sum("_n").cast("long").alias("txns"),
        F.sum("_s").cast("decimal(22,2)").alias("spend"),
    )


def approx_distinct_customers(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (month, category): HyperLogLog++ estimate of distinct customers.

    ``rsd`` is the target relative standard deviation; at 0.01 the estimate
    stays well inside 5% of the exact count. Sketches merge map-side, so the
    cost is one small sketch per task and group.
    """
    return accepted.groupBy(month_of("txn_date").alias("month"), "merchant_category").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )
