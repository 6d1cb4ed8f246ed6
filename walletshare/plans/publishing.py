"""Publishing versions of the mart one after another, with a stored record of every attempt.

A version is exported and served only if it passes the mart checks and fits
the serving contract. Served rows live in a folder of their own per version,
and the stored record of attempts names the folder to read. An attempt is
recorded last, so readers see the old rows or the new ones, never a mixture.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from walletshare.schema import MART_COLUMNS, SERVING_CONTRACT, ServingContract
from walletshare.sources.csv_export import export_csv, read_export
from walletshare.sources.staged import typed_row
from walletshare.sources.store import current_version, read_table, write_table

RECORD = ("offered_at timestamp, status string, failed_checks array<string>, failed_columns array<string>, "
          "rows_offered bigint, rows_served bigint, export_path string, served_path string, served_digest string")


def _names(failed: dict[str, Column]) -> Column:
    """The sorted names of the conditions that hold for any row of a group."""
    return F.array_compact(F.array(*[F.when(F.max(failed[name]), F.lit(name)) for name in sorted(failed)]))


def judge_versions(versions: DataFrame, contract: ServingContract = SERVING_CONTRACT) -> DataFrame:
    """Per ``offered_at``: rows, failed checks, columns that break the contract, and a digest of the served rows."""
    breaks = {r.name: F.col(r.name).isNull() | (F.length(r.name) > r.max_chars) for r in contract.texts}
    breaks |= {r.name: F.col(r.name).try_cast(r.sql_type).isNull() for r in contract.decimals}
    served = F.struct(*typed_row(contract))
    by_rows = versions.groupBy("offered_at").agg(
        F.count(F.lit(1)).alias("rows_offered"), _names(breaks).alias("failed_columns"),
        *[F.sum(F.xxhash64(F.lit(seed), served).cast("decimal(38,0)")).alias(f"digest_{seed}") for seed in (1, 2)],
    )
    months = versions.groupBy("offered_at", "customer_id", "month").agg(
        F.count_if(F.col("is_dominant") == 1).alias("_flags"), F.sum("spend_share").alias("_sum"),
        F.count_if(F.col("spend_share").isNull()).alias("_nulls"))
    checks = {
        "one_dominant": F.col("_flags") != 1,
        "share_sum": (F.col("_nulls") > 0) | (F.abs(F.col("_sum") - 1) > F.lit("0.0001").cast("decimal(10,6)")),
    }
    return by_rows.join(months.groupBy("offered_at").agg(_names(checks).alias("failed_checks")), "offered_at")


def read_record(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt recorded under ``root``, the oldest first."""
    if current_version(spark, root) is None:
        return spark.createDataFrame([], RECORD)
    return read_table(spark, root).orderBy("offered_at")


def offer(mart: DataFrame, root: str, judged: Row, failed_checks: list[str] | None = None) -> Row:
    """Offer one mart, judged by ``judge_versions``, to the serving table under ``root``; returns the attempt as recorded.

    BLOCKED if a check or column failed, SKIPPED if the same rows are served
    already, else LOADED: the mart is exported, and the rows of that file
    replace all served rows. ``failed_checks`` stands in for the judged ones.
    """
    spark, record = mart.sparkSession, read_record(mart.sparkSession, root)
    last = record.orderBy(F.desc("offered_at")).first()
    rows_served, export_path, served_path, served = (last.rows_served, None, last.served_path, last.served_digest) if last else (0, None, None, None)
    checks = judged.failed_checks if failed_checks is None else sorted(failed_checks)
    digest = f"{judged.rows_offered} {judged.digest_1} {judged.digest_2}"
    status = "BLOCKED" if checks or judged.failed_columns else "SKIPPED" if digest == served else "LOADED"
    if status == "LOADED":
        export_path = export_csv(mart.select(*MART_COLUMNS), f"{root}/exports", expected_rows=judged.rows_offered)
        write_table(read_export(spark, export_path, MART_COLUMNS).select(*typed_row()), f"{root}/served")
        served_path, served = current_version(spark, f"{root}/served"), digest
        rows_served = spark.read.parquet(served_path).count()
    outcome = (judged["at"], status, checks, judged.failed_columns, judged.rows_offered, rows_served, export_path, served_path, served)
    attempt = spark.createDataFrame([outcome], RECORD.replace("offered_at timestamp", "offered_at bigint"))
    attempt = attempt.withColumn("offered_at", F.timestamp_micros("offered_at"))
    write_table(record.unionByName(attempt).coalesce(1), root)
    return attempt.first()


def _judged(versions: DataFrame) -> list[Row]:
    return judge_versions(versions).withColumn("at", F.unix_micros("offered_at")).drop("offered_at").orderBy("at").collect()


def publish_versions(versions: DataFrame, root: str) -> DataFrame:
    """Offer every version (mart rows with ``offered_at``) in turn to the serving table under ``root``.

    Returns the record, one row per attempt. All versions are judged in one
    pass; the loop below runs once per attempt.
    """
    for judged in _judged(versions):
        offer(versions.filter(F.unix_micros("offered_at") == judged["at"]), root, judged)
    return read_record(versions.sparkSession, root).drop("served_path", "served_digest")


def publish_mart(mart: DataFrame, root: str, failed_checks: list[str]) -> Row:
    """Offer a mart whose checks have been run; its columns are examined whatever they say."""
    now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    judged = _judged(mart.select(*MART_COLUMNS, now.alias("offered_at")))
    nothing = Row(at=time.time_ns() // 1000, rows_offered=0, failed_columns=[], failed_checks=[], digest_1=0, digest_2=0)
    return offer(mart, root, judged[0] if judged else nothing, failed_checks)


def served_rows(spark: SparkSession, root: str) -> DataFrame:
    """The serving table: what the last recorded attempt left served, nothing before the first load."""
    last = read_record(spark, root).orderBy(F.desc("offered_at")).first()
    rows = spark.read.schema(SERVING_CONTRACT.row_type)
    return rows.parquet(last.served_path) if last and last.served_path else spark.createDataFrame([], SERVING_CONTRACT.row_type)


def served_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each mart row was served in which form; stored under ``root`` and returned.

    One row per cell and unbroken period with the same values. ``valid_from``
    is the load that brought them, ``valid_to`` the load that changed or removed
    the cell, null while it is served. All served versions are read in one
    scan; a row's folder tells its load.
    """
    in_turn = Window.orderBy("valid_from")  # one row per load
    loads = read_record(spark, root).filter("status = 'LOADED'").select(
        "served_path", F.element_at(F.split("served_path", "/"), -1).alias("_version"), F.col("offered_at").alias("valid_from"))
    loads = loads.withColumns({"_load": F.row_number().over(in_turn), "valid_to": F.lead("valid_from").over(in_turn)})
    paths = [r.served_path for r in loads.select("served_path").collect()]
    reader = spark.read.schema(SERVING_CONTRACT.row_type)
    served = reader.parquet(*paths).withColumn("_version", F.element_at(F.split("_metadata.file_path", "/"), -2)) if paths else (
        spark.createDataFrame([], SERVING_CONTRACT.row_type).withColumn("_version", F.lit("")))
    cell = ["customer_id", "month", "merchant_category"]
    by_load = Window.partitionBy(*cell).orderBy("_load")
    values = F.struct(*SERVING_CONTRACT.columns)
    goes_on = (F.lag("_load").over(by_load) == F.col("_load") - 1) & F.lag(values).over(by_load).eqNullSafe(values)
    periods = served.join(F.broadcast(loads.drop("served_path")), "_version").withColumn("_starts", ~F.coalesce(goes_on, F.lit(False)))
    periods = periods.withColumn("_period", F.count_if("_starts").over(by_load))
    history = periods.groupBy(*SERVING_CONTRACT.columns, "_period").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(F.count("valid_to") == F.count(F.lit(1)), F.max("valid_to")).alias("valid_to"))
    write_table(history.drop("_period"), f"{root}/history")
    return read_table(spark, f"{root}/history")
