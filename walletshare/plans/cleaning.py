"""Cleaning: from the raw feed to accepted transactions and a quarantine.

Every raw row gets exactly one verdict, applied in this order:

1. ``missing_key``: the txn_id is null (every such copy is a reject).
2. One survivor per txn_id: the smallest (txn_date, merchant_id, amount,
   row_hash) compared as raw text, nulls first. Other copies are dropped,
   not rejected.
3. ``unknown_customer``: the survivor's customer_id equals no cardholder id
   exactly (case and spaces count; null never matches).
4. ``unparseable_amount``: the amount is not decimal text that fits decimal(12,2).
5. ``unparseable_date``: txn_date is not a real date written YYYY-MM-DD.

Survivors that pass are accepted with the category trimmed and title-cased
(the original kept in ``merchant_category_raw``) and the amount as a signed
decimal. A normalised category outside the canonical list fails the job.

The verdicts are computed once in ``classify_transactions``; accepted rows,
rejects and the funnel are projections of that one relation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletshare.functions import is_iso_date, parse_amount, row_hash, title_case
from walletshare.operators.dedup import keep_smallest, reduce_by_key
from walletshare.schema import AMOUNT_TYPE, CUSTOMER_COLUMNS, TXN_COLUMNS

#: Survivor order among copies of one txn_id, compared as raw text; ``hash_order`` sorts as row_hash does.
SURVIVOR_ORDER = ("txn_date", "merchant_id", "amount", "hash_order")


def with_hash_order(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Attach ``hash_order``, the first 60 bits of the content fingerprint as a number.

    It tells copies apart and sorts them as the whole fingerprint does, but
    takes an eighth of its room wherever rows are sorted or shuffled. With
    ``where``, rows outside it get null.
    """
    number = F.conv(F.substring(row_hash(TXN_COLUMNS), 1, 15), 16, 10).cast("long")
    return raw.withColumn("hash_order", number if where is None else F.when(where, number))


def deduplicate(raw: DataFrame, count_col: str | None = None) -> DataFrame:
    """One survivor per non-null txn_id, fields unchanged (rule 2).

    Orphans, bad amounts and bad dates are kept; only copies go.
    """
    def survivors(rows: DataFrame) -> DataFrame:
        return keep_smallest(with_hash_order(rows), "txn_id", SURVIVOR_ORDER, count_col=count_col).drop("hash_order")

    return reduce_by_key(raw.select(*TXN_COLUMNS).filter(F.col("txn_id").isNotNull()), "txn_id", survivors)


def canonical_categories(category_list: DataFrame) -> list[str]:
    """The canonical category names. The list is a fixed business vocabulary, not data that grows."""
    rows = category_list.select("category").dropna().distinct().collect()
    return sorted(r["category"] for r in rows)


def known_customer_keys(cardholders: DataFrame) -> DataFrame:
    """Distinct non-null cardholder ids, marked for the existence test."""
    return (
        cardholders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
        .withColumn("_known", F.lit(True))
    )


def parse_amount_value() -> Column:
    """The survivor's amount as decimal(12,2), null when unparseable (rule 4)."""
    return parse_amount("amount", AMOUNT_TYPE)


def assign_verdicts(survivors: DataFrame, cardholders: DataFrame, keep: tuple[str, ...] = ("copies",)) -> DataFrame:
    """Apply rules 3 to 5 to survivors, or to any copies (columns of ``keep`` stay if present).

    One left join to the distinct customer ids, which Spark broadcasts if they
    are small and otherwise splits where a customer is heavy. Rows without a
    customer id match nobody; a key of their own spreads them over all tasks.
    """
    key = F.coalesce("customer_id", F.concat(F.lit("no id "), row_hash(TXN_COLUMNS)))
    known = known_customer_keys(cardholders).withColumnRenamed("customer_id", "_key")
    checked = survivors.withColumn("_key", key).join(known, "_key", "left")
    amount_value = parse_amount_value()
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(amount_value.isNull(), F.lit("unparseable_amount"))
        .when(~is_iso_date("txn_date"), F.lit("unparseable_date"))
    )
    extra = [c for c in keep if c in survivors.columns]
    return checked.select(
        *TXN_COLUMNS, row_hash(TXN_COLUMNS).alias("row_hash"), *extra,
        amount_value.alias("amount_value"),
        reason.alias("reason"),
    )


def classify_transactions(raw: DataFrame, cardholders: DataFrame) -> DataFrame:
    """One row per survivor and per null-key raw row, with its verdict.

    Columns: the six raw fields, ``row_hash``, ``amount_value`` (parsed
    decimal) and ``reason`` (null when accepted). Dropped copies are not
    rows here; ``cleaning_funnel`` counts them from the raw feed.
    """
    missing = raw.filter(F.col("txn_id").isNull()).select(
        *TXN_COLUMNS, row_hash(TXN_COLUMNS).alias("row_hash"),
        parse_amount_value().alias("amount_value"),
        F.lit("missing_key").alias("reason"),
    )
    verdicts = assign_verdicts(deduplicate(raw), cardholders)
    return verdicts.unionByName(missing)


def canonical_category(categories: list[str]) -> Column:
    """The normalised category; raises during execution if it is outside ``categories``."""
    normalised = title_case("merchant_category")
    return F.when(normalised.isin(categories), normalised).otherwise(
        F.raise_error(F.concat(
            F.lit("merchant category outside the canonical list: "),
            F.coalesce(F.col("merchant_category"), F.lit("<null>")),
        ))
    )


def accepted_transactions(classified: DataFrame, categories: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted fact table: one row per txn_id that passed every rule, and the columns of ``keep``.

    Raises during execution if a normalised category is outside ``categories``.
    """
    checked = canonical_category(categories)
    return classified.filter(F.col("reason").isNull()).select(
        "txn_id", "customer_id", "txn_date", "merchant_id",
        checked.alias("merchant_category"),
        F.col("merchant_category").alias("merchant_category_raw"),
        F.col("amount_value").alias("amount"),
        *keep,
    )


def rejected_transactions(classified: DataFrame) -> DataFrame:
    """Quarantine: the six raw fields of each rejected row plus its first failed rule.

    A null-key row appears once per raw copy; a survivor at most once.
    """
    return classified.filter(F.col("reason").isNotNull()).select(*TXN_COLUMNS, "reason")


def transactions_by_outcome(classified: DataFrame, categories: list[str]) -> DataFrame:
    """Accepted and rejected rows as one table, to be written once and split by ``outcome``.

    ``accepted_part`` and ``rejected_part`` read it back. Raises during
    execution if an accepted category is outside ``categories``.
    """
    passed = F.col("reason").isNull()
    return classified.select(
        "txn_id", "customer_id", "txn_date", "merchant_id",
        F.when(passed, canonical_category(categories)).alias("merchant_category"),
        F.col("merchant_category").alias("merchant_category_raw"),
        F.when(passed, F.col("amount_value")).alias("amount"),
        F.when(~passed, F.col("amount")).alias("amount_raw"),
        "reason", F.when(passed, "accepted").otherwise("rejected").alias("outcome"),
    )


def accepted_part(by_outcome: DataFrame) -> DataFrame:
    """The accepted fact table, as ``accepted_transactions`` defines it."""
    return by_outcome.filter("outcome = 'accepted'").drop("amount_raw", "reason", "outcome")


def rejected_part(by_outcome: DataFrame) -> DataFrame:
    """The quarantine, as ``rejected_transactions`` defines it."""
    return by_outcome.filter("outcome = 'rejected'").select(
        "txn_id", "customer_id", "txn_date", "merchant_id", F.col("merchant_category_raw").alias("merchant_category"),
        F.col("amount_raw").alias("amount"), "reason")


def cleaning_funnel(classified: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """One row of counts through cleaning; raw_rows equals the sum of the other six.

    Dropped copies are the keyed raw rows minus the survivors. They are
    counted from ``raw`` (the feed the verdicts came from) or, for verdicts
    that carry ``copies``, from those counts.
    """
    reason = F.col("reason")
    keyed = F.col("txn_id").isNotNull()
    verdicts = classified.agg(
        F.count_if(keyed).cast("long").alias("survivors"),
        (F.sum(F.col("copies")) if "copies" in classified.columns else F.lit(None)).cast("long").alias("_copies"),
        F.count_if(reason == "missing_key").cast("long").alias("missing_key"),
        F.count_if(reason == "unknown_customer").cast("long").alias("unknown_customer"),
        F.count_if(reason == "unparseable_amount").cast("long").alias("unparseable_amount"),
        F.count_if(reason == "unparseable_date").cast("long").alias("unparseable_date"),
        F.count_if(reason.isNull()).cast("long").alias("accepted"),
    )
    if raw is not None:
        raw_rows = raw.select(F.count(F.lit(1)).cast("long")).scalar()
        keyed_rows = raw.select(F.count_if(F.col("txn_id").isNotNull()).cast("long")).scalar()
    else:
        raw_rows = F.col("_copies")
        keyed_rows = F.col("_copies") - F.col("missing_key")
    return verdicts.select(
        raw_rows.alias("raw_rows"),
        "missing_key",
        (keyed_rows - F.col("survivors")).cast("long").alias("duplicates_dropped"),
        "unknown_customer", "unparseable_amount", "unparseable_date", "accepted",
    )


def clean_customers(cardholders: DataFrame) -> DataFrame:
    """The customer dimension: the four business columns exactly as delivered."""
    return cardholders.select(*CUSTOMER_COLUMNS)


def customer_key_violations(customers: DataFrame) -> DataFrame:
    """One row: null ids and surplus repeats of customer_id (both must be 0)."""
    per_key = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("long").alias("repeated_ids"),
    )
