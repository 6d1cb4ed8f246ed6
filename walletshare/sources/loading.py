"""Load staged mart exports into the typed serving table, each unchanged file once.

Layout under a serving folder:

* ``rows/load_id=<id>/``: the rows appended by one load, written first;
* ``ledger/load_id=<id>/``: one row per copy that load appended, written
  after its rows; a load is *committed* exactly when its ledger entry exists;
* ``history/run_id=<id>/``: one row per offered copy with its status.

Readers see only committed loads (``serving_table``), so a stop at any point
leaves nothing half visible: rows written for an unrecorded load are ignored
and the rerun writes them again under a new id. Copies are identified by
file name plus a digest of their bag of data lines (line count and two sums
of independent 64-bit line hashes), so a merely reordered copy counts as
unchanged and a changed one loads again in full.

Each run decides every copy's status in one distributed pass: a copy with
any contract violation is ``LOAD_FAILED``; otherwise the first copy (by
staged_at, then file_name) of each (file_name, digest) not already in the
ledger is ``LOADED`` and later ones are ``SKIPPED``. Equal digests mean equal
content and so equal validity, which makes this the same as offering the
copies one by one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletshare.schema import SERVING_CONTRACT, ServingContract
from walletshare.sources.staged import COPY_KEY, parse_staged_exports, row_is_valid, typed_row

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("digest_a", T.DecimalType(38, 0)),
    T.StructField("digest_b", T.DecimalType(38, 0)),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass(frozen=True)
class ServingStore:
    """Folders of one serving table."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def history(self) -> str:
        return f"{self.root}/history"


def read_ledger(spark: SparkSession, store: ServingStore) -> DataFrame:
    if not _exists(spark, store.ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger)


def serving_table(spark: SparkSession, store: ServingStore, contract: ServingContract = SERVING_CONTRACT) -> DataFrame:
    """The serving table as readers see it: rows of committed loads only."""
    if not _exists(spark, store.rows):
        return spark.createDataFrame([], contract.row_type)
    committed = read_ledger(spark, store).select("load_id").distinct()
    # The declared schema also reads a folder in which a first load stopped before its rows were complete.
    rows = spark.read.schema(T.StructType(contract.row_type.fields + [T.StructField("load_id", T.StringType())])).parquet(store.rows)
    return rows.join(committed, "load_id", "left_semi").select(*contract.columns)


def serving_table_checks(spark: SparkSession, store: ServingStore, expected_rows: int | None = None, n: int = 4) -> DataFrame:
    """Two checks after loading (check, observed, expected, passed): row count, and customer-months without ``n`` rows.

    Without ``expected_rows``, the ledger's sum of loaded rows is expected.
    """
    table = serving_table(spark, store)
    if expected_rows is None:
        expected_rows = read_ledger(spark, store).agg(F.coalesce(F.sum("rows_loaded"), F.lit(0))).first()[0]
    groups = table.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("rows"))
    found = groups.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.count_if(F.col("rows") != n).alias("groups_not_n"))
    check = lambda name, expected: F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("observed"), F.lit(expected).cast("long").alias("expected"))
    rows = found.select(F.explode(F.array(check("row_count", expected_rows), check("groups_not_n", 0))).alias("c")).select("c.*")
    return rows.withColumn("passed", F.col("observed") == F.col("expected"))


def copy_digests(staged: DataFrame, contract: ServingContract = SERVING_CONTRACT) -> DataFrame:
    """Per staged copy: data line count, bag digest and whether every row is valid."""
    parsed = parse_staged_exports(staged)
    lines = staged.filter(F.col("line_no") > 1)
    digests = lines.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("digest_a"),
        F.sum(F.xxhash64(F.concat(F.lit("\u0001"), F.col("line"))).cast("decimal(38,0)")).alias("digest_b"),
    )
    validity = parsed.groupBy(*COPY_KEY).agg(F.min(row_is_valid(contract).cast("int")).alias("_valid"))
    copies = staged.select(*COPY_KEY).distinct()
    return (
        copies.join(digests, list(COPY_KEY), "left").join(validity, list(COPY_KEY), "left")
        .select(
            *COPY_KEY,
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
            F.coalesce("digest_a", F.lit(0).cast("decimal(38,0)")).alias("digest_a"),
            F.coalesce("digest_b", F.lit(0).cast("decimal(38,0)")).alias("digest_b"),
            F.coalesce(F.col("_valid") == 1, F.lit(True)).alias("valid"),
        )
    )


def plan_load(spark: SparkSession, staged: DataFrame, store: ServingStore,
              contract: ServingContract = SERVING_CONTRACT) -> DataFrame:
    """Status of every offered copy against the ledger: LOADED, SKIPPED or LOAD_FAILED."""
    copies = copy_digests(staged, contract)
    ident = ["file_name", "line_count", "digest_a", "digest_b"]
    done = read_ledger(spark, store).select(*ident).distinct().withColumn("_done", F.lit(True))
    marked = copies.join(done, ident, "left")
    rank = F.row_number().over(Window.partitionBy(*ident).orderBy("staged_at", "file_name"))
    status = (
        F.when(~F.col("valid"), F.lit("LOAD_FAILED"))
        .when(F.col("_done").isNotNull(), F.lit("SKIPPED"))
        .when(rank == 1, F.lit("LOADED"))
        .otherwise(F.lit("SKIPPED"))
    )
    return marked.select(
        *COPY_KEY, "line_count", "digest_a", "digest_b", status.alias("status"),
        F.when(status == "SKIPPED", F.lit(0)).otherwise(F.col("line_count")).cast("long").alias("rows_parsed"),
        F.when(status == "LOADED", F.col("line_count")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


@dataclass
class LoadRun:
    """One load run: its ids and the per-copy plan it stored."""

    run_id: str
    load_id: str
    plan: DataFrame


def start_load(spark: SparkSession, staged: DataFrame, store: ServingStore,
               contract: ServingContract = SERVING_CONTRACT) -> LoadRun:
    """Decide and store this run's per-copy statuses (the run's history)."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    plan = plan_load(spark, staged, store, contract).withColumn("offered_at", F.current_timestamp())
    path = f"{store.history}/run_id={run_id}"
    plan.write.mode("errorifexists").parquet(path)
    return LoadRun(run_id=run_id, load_id=run_id, plan=spark.read.parquet(path))


def write_rows(spark: SparkSession, staged: DataFrame, store: ServingStore, run: LoadRun,
               contract: ServingContract = SERVING_CONTRACT) -> None:
    """Append the typed rows of this run's LOADED copies (not yet visible to readers)."""
    loaded = run.plan.filter(F.col("status") == "LOADED").select(*COPY_KEY)
    parsed = parse_staged_exports(staged).join(loaded, list(COPY_KEY), "left_semi")
    parsed.select(*typed_row(contract)).write.mode("errorifexists").parquet(f"{store.rows}/load_id={run.load_id}")


def record_load(spark: SparkSession, store: ServingStore, run: LoadRun) -> None:
    """Commit the run: write its ledger entry after its rows."""
    entries = run.plan.filter(F.col("status") == "LOADED").select(
        *COPY_KEY, "line_count", "digest_a", "digest_b", "rows_loaded",
        F.current_timestamp().alias("loaded_at"), F.lit(run.load_id).alias("load_id"),
    )
    entries.coalesce(1).write.mode("errorifexists").parquet(f"{store.ledger}/load_id={run.load_id}")


def load_once(spark: SparkSession, staged: DataFrame, store: ServingStore,
              contract: ServingContract = SERVING_CONTRACT) -> LoadRun:
    """Offer every staged copy once: plan, append rows, then record them in the ledger."""
    run = start_load(spark, staged, store, contract)
    write_rows(spark, staged, store, run, contract)
    record_load(spark, store, run)
    return run


def load_history(spark: SparkSession, store: ServingStore, since=None) -> DataFrame:
    """Per offered copy: status, rows parsed and rows loaded, newest first."""
    if not _exists(spark, store.history):
        return spark.createDataFrame([], "file_name string, staged_at timestamp, status string, "
                                         "rows_parsed bigint, rows_loaded bigint")
    hist = spark.read.parquet(store.history)
    if since is not None:
        hist = hist.filter(F.col("staged_at") >= F.lit(since))
    return hist.select("file_name", "staged_at", "status", "rows_parsed", "rows_loaded").orderBy(
        F.col("staged_at").desc(), F.col("file_name")
    )
