"""The stored pipeline: raw feeds to landed, clean, mart, validation, publish and answers.

Each stage reads only what earlier stages stored and replaces its own
outputs, so a run stopped at any point and restarted from the start ends
with the same tables; publishing attempts are recorded, so a rerun loads
nothing twice. Stored layers live in a ``Workspace`` folder, which on a
cluster must be shared storage (see ``session.checkpoint_root``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from walletshare.plans import cleaning, mart as mart_plan, publishing, questions, validation
from walletshare.schema import CUSTOMER_COLUMNS, REJECT_REASONS, TXN_COLUMNS
from walletshare.session import run_concurrently
from walletshare.sources import delivered, landing
from walletshare.sources.store import read_table, write_table
from walletshare.sources.tables import spread_small_scan


class DuplicateCustomerKey(RuntimeError):
    """The customer master has a null or repeated customer_id."""


class FunnelImbalance(RuntimeError):
    """Raw rows do not equal dropped copies plus rejects plus accepted rows."""


class DominantFlagViolation(RuntimeError):
    """Some customer-month does not have exactly one dominant row."""


@dataclass(frozen=True)
class Workspace:
    """Folders of one pipeline's stored layers."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_customers(self) -> str:
        return self.path("raw_customers")

    @property
    def raw_transactions(self) -> str:
        return self.path("raw_transactions")

    @property
    def clean_customers(self) -> str:
        return self.path("clean_customers")

    @property
    def refused_files(self) -> str:
        return self.path("refused_files")

    @property
    def clean_transactions(self) -> str:
        """Accepted and rejected transactions, split by outcome; ``accepted`` and ``rejects`` read them."""
        return self.path("clean_transactions")

    @property
    def mart(self) -> str:
        return self.path("spend_mart")

    @property
    def report(self) -> str:
        return self.path("validation_report")

    @property
    def exports(self) -> str:
        return self.path("exports")

    @property
    def published(self) -> str:
        """The serving table, its exports and the record of all attempts."""
        return self.path("published")

    def answer(self, name: str) -> str:
        return self.path(f"answers/{name}")


@dataclass(frozen=True)
class FeedPaths:
    """Where the raw feeds are delivered."""

    card_txns: str
    cardholders: str
    category_list: str
    fmt: str = "parquet"


def feed_paths(tables_dir: str) -> FeedPaths:
    base = tables_dir.rstrip("/")
    return FeedPaths(f"{base}/card_txns.parquet", f"{base}/cardholders.parquet", f"{base}/category_list.parquet")


# --- landing ---------------------------------------------------------------------

def land_transactions(spark: SparkSession, feeds: FeedPaths, ws: Workspace) -> DataFrame:
    """Land the transaction feed: business fields as text, provenance, fingerprint."""
    if feeds.fmt == "csv":
        df = landing.read_csv_feed(spark, feeds.card_txns, TXN_COLUMNS)
        source = F.col("_metadata.file_name")
        df = df.select(*TXN_COLUMNS, source.alias("_src"))
    else:
        df = landing.read_parquet_feed(spark, feeds.card_txns, TXN_COLUMNS, extra=["source_file", "received_at"])
        df = df.withColumnRenamed("source_file", "_src")
    landed = landing.land(df, TXN_COLUMNS, F.col("_src"), ws.raw_transactions)
    return landed


def land_transaction_files(files: DataFrame, ws: Workspace) -> DataFrame:
    """Land transaction files given as whole texts (file_name, content); malformed ones are refused and listed with the reason."""
    read = delivered.read_files(spread_small_scan(files.select("file_name", "content")), TXN_COLUMNS)
    write_table(delivered.refused_files(read), ws.refused_files)
    return landing.land(delivered.taken_rows(read, TXN_COLUMNS), TXN_COLUMNS, F.col("file_name"), ws.raw_transactions)


def land_customers(spark: SparkSession, feeds: FeedPaths, ws: Workspace) -> DataFrame:
    """Land the customer master: four text fields, the file read, ingestion time, fingerprint."""
    if feeds.fmt == "csv":
        df = landing.read_csv_feed(spark, feeds.cardholders, CUSTOMER_COLUMNS)
    else:
        df = landing.read_parquet_feed(spark, feeds.cardholders, CUSTOMER_COLUMNS)
    df = df.select(*CUSTOMER_COLUMNS, F.col("_metadata.file_path").alias("_src"))
    return landing.land(df, CUSTOMER_COLUMNS, F.col("_src"), ws.raw_customers)


def land_feeds(spark: SparkSession, feeds: FeedPaths, ws: Workspace) -> None:
    """Land both feeds; the two landings are independent and run side by side."""
    run_concurrently({
        "customers": lambda: land_customers(spark, feeds, ws),
        "transactions": lambda: land_transactions(spark, feeds, ws),
    })


# --- cleaning ---------------------------------------------------------------------

def clean_customers(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Store the customer dimension; fail, writing nothing, on a null or repeated id."""
    raw = read_table(spark, ws.raw_customers)
    bad = cleaning.customer_key_violations(raw).first()
    if bad["null_ids"] or bad["repeated_ids"]:
        raise DuplicateCustomerKey(
            f"customer master has {bad['null_ids']} null and {bad['repeated_ids']} repeated ids"
        )
    write_table(cleaning.clean_customers(raw), ws.clean_customers)
    return read_table(spark, ws.clean_customers)


def clean_transactions(spark: SparkSession, ws: Workspace, categories: list[str]) -> tuple[DataFrame, DataFrame]:
    """Store accepted and rejected transactions in one write, split by outcome.

    The verdicts are computed once, and the funnel is counted while they are
    written. Fails on a category outside ``categories`` or an unbalanced funnel.
    """
    raw = read_table(spark, ws.raw_transactions)
    classified = cleaning.classify_transactions(raw, read_table(spark, ws.clean_customers))
    seen = Observation("outcomes")
    by_outcome = cleaning.transactions_by_outcome(classified, categories).observe(
        seen, F.count_if(F.col("txn_id").isNotNull()).alias("survivors"), F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECT_REASONS])
    write_table(by_outcome, ws.clean_transactions, partition_by=("outcome",))
    n, (raw_rows, keyed) = seen.get, raw.agg(F.count(F.lit(1)), F.count("txn_id")).first()
    parts = keyed - n["survivors"] + n["accepted"] + sum(n[reason] for reason in REJECT_REASONS)
    if raw_rows != parts:
        raise FunnelImbalance(f"raw rows {raw_rows} but parts add up to {parts}")
    return accepted(spark, ws), rejects(spark, ws)


def accepted(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The stored accepted transactions."""
    return cleaning.accepted_part(read_table(spark, ws.clean_transactions))


def rejects(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The stored quarantine."""
    return cleaning.rejected_part(read_table(spark, ws.clean_transactions))


# --- mart -------------------------------------------------------------------------

def build_mart(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Store the spend mart; fail when a customer-month lacks exactly one dominant row."""
    customers = read_table(spark, ws.clean_customers)
    write_table(mart_plan.build_mart_of_stored(accepted(spark, ws), customers), ws.mart)
    stored = read_table(spark, ws.mart)
    violations = validation.dominant_flag_violations(stored).count()
    if violations:
        raise DominantFlagViolation(f"{violations} customer-months without exactly one dominant row")
    return stored


# --- validation and publishing ---------------------------------------------------------

def validate_layers(spark: SparkSession, ws: Workspace, categories: list[str]) -> tuple[DataFrame, list[str]]:
    """Evaluate every check over the stored layers and store the report.

    Returns the stored report and the names of failed checks; raising is left
    to the caller so that the report is always complete first.
    """
    report = validation.validation_report(
        customers=read_table(spark, ws.clean_customers),
        raw=read_table(spark, ws.raw_transactions),
        accepted=accepted(spark, ws),
        rejects=rejects(spark, ws),
        mart=read_table(spark, ws.mart),
        categories=categories,
    )
    write_table(report.coalesce(1), ws.report)
    stored = read_table(spark, ws.report)
    failed = [r["check"] for r in stored.filter(~F.col("passed")).select("check").collect()]
    return stored, failed


def publish(spark: SparkSession, ws: Workspace, failed_checks: list[str]) -> Row:
    """Export the stored mart and serve its rows, or do neither; returns the attempt as recorded, with what failed."""
    return publishing.publish_mart(read_table(spark, ws.mart), ws.published, failed_checks)


def publish_mart(spark: SparkSession, ws: Workspace, categories: list[str]) -> Row:
    """Validation gate, then export and load; nothing is exported or loaded on failure."""
    _, failed = validate_layers(spark, ws, categories)
    return publish(spark, ws, failed)


# --- answers -------------------------------------------------------------------------

ANSWERS = {
    "category_share_profile": questions.category_share_profile,
    "monthly_dominant_category": questions.monthly_dominant_category,
    "category_switchers": questions.category_switchers,
    "category_switcher_count": questions.category_switcher_count,
    "persistent_disagreement": questions.persistent_disagreement,
}


def answer_questions(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """Store the four questions' results computed over the stored mart."""
    stored_mart = read_table(spark, ws.mart)
    run_concurrently({
        name: (lambda name=name, fn=fn: write_table(fn(stored_mart), ws.answer(name)))
        for name, fn in ANSWERS.items()
    })
    return {name: read_table(spark, ws.answer(name)) for name in ANSWERS}


@dataclass
class RunResult:
    """What one full run stored and decided."""

    workspace: Workspace
    report: DataFrame
    publish: Row
    answers: dict[str, DataFrame]


def run_all(spark: SparkSession, feeds: FeedPaths, ws: Workspace, categories: list[str]) -> RunResult:
    """Land, clean, build the mart, validate, publish (if valid) and answer the questions.

    Errors in landing, cleaning or the mart stop the run. A failed check
    blocks only export and load; the questions are still answered, and the
    recorded attempt says what blocked publishing.
    """
    land_feeds(spark, feeds, ws)
    clean_customers(spark, ws)
    clean_transactions(spark, ws, categories)
    build_mart(spark, ws)
    report, failed = validate_layers(spark, ws, categories)
    published = publish(spark, ws, failed)
    answers = answer_questions(spark, ws)
    return RunResult(workspace=ws, report=report, publish=published, answers=answers)


def layer_row_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Row counts of every stored layer."""
    return validation.layer_row_counts({
        "raw_customers": read_table(spark, ws.raw_customers),
        "raw_transactions": read_table(spark, ws.raw_transactions),
        "clean_customers": read_table(spark, ws.clean_customers),
        "accepted_transactions": accepted(spark, ws),
        "rejected_transactions": rejects(spark, ws),
        "mart": read_table(spark, ws.mart),
    })


def serving_rows(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The serving table as the last publishing attempt left it."""
    return publishing.served_rows(spark, ws.published)
