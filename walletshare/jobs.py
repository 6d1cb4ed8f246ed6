"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the workload's
tables (``card_txns``, ``cardholders``, ``category_list``, ``staged_exports``
as ``<name>.parquet``) and returns a DataFrame. Analytic jobs compose the
layers lazily so Catalyst plans raw feed to answer as one query; jobs that
store layers (landing, cleaning, mart, export, load) write under the
session's ``spark.checkpoint.dir`` and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletshare.operators.quality import ChecksFailed
from walletshare.operators.setops import bag_diff
from walletshare.plans import (
    cleaning, corrections, mart as mart_plan, merchants, pipeline, profiling, publishing, questions, segments, validation,
)
from walletshare.schema import CARD_TXNS_SCHEMA, MART_COLUMNS, TXN_COLUMNS
from walletshare.session import ensure_checkpoint_dir, new_run_folder
from walletshare.sources import loading, staged as staged_src
from walletshare.sources.csv_export import as_text, export_csv, read_export
from walletshare.sources.store import read_table, write_table
from walletshare.sources.tables import Inputs, read_input, read_inputs


class Layers:
    """Lazy layers of one input folder, each built once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.inputs: Inputs = read_inputs(spark, tables_dir)
        self._categories: list[str] | None = None
        self._classified: DataFrame | None = None

    @property
    def raw(self) -> DataFrame:
        return self.inputs.card_txns

    @property
    def cardholders(self) -> DataFrame:
        return self.inputs.cardholders

    @property
    def categories(self) -> list[str]:
        if self._categories is None:
            self._categories = cleaning.canonical_categories(self.inputs.category_list)
        return self._categories

    @property
    def classified(self) -> DataFrame:
        if self._classified is None:
            self._classified = cleaning.classify_transactions(self.raw, self.cardholders)
        return self._classified

    @property
    def accepted(self) -> DataFrame:
        return cleaning.accepted_transactions(self.classified, self.categories)

    @property
    def rejects(self) -> DataFrame:
        return cleaning.rejected_transactions(self.classified)

    @property
    def mart(self) -> DataFrame:
        return mart_plan.build_mart(self.accepted, cleaning.clean_customers(self.cardholders))

    def stored_mart(self) -> DataFrame:
        """The mart computed once and cut from its lineage in the shared checkpoint folder.

        For questions that read the mart more than once (for example to count
        its months), so the cleaning and mart plan is not run twice.
        """
        ensure_checkpoint_dir(self.raw.sparkSession)
        return self.mart.checkpoint(eager=True)


# --- raw feed profiles -------------------------------------------------------

def row_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw transaction row with its SHA-256 content fingerprint."""
    return profiling.row_fingerprints(Layers(spark, tables_dir).raw)


def amount_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw amount text with its parsed decimal(12,2) value and row count."""
    return profiling.amount_parsing(Layers(spark, tables_dir).raw)


def amount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw amounts that are negative, zero, positive, unparseable or null."""
    return profiling.amount_profile(Layers(spark, tables_dir).raw)


def deduplicated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One deterministic survivor per non-null txn_id, fields unchanged."""
    return cleaning.deduplicate(Layers(spark, tables_dir).raw).select(*TXN_COLUMNS)


def orphan_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivor customer ids that match no cardholder exactly, with counts."""
    layers = Layers(spark, tables_dir)
    return profiling.orphan_id_counts(cleaning.deduplicate(layers.raw), layers.cardholders)


def category_spelling_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-canonical raw category spellings, their normal form and counts."""
    layers = Layers(spark, tables_dir)
    return profiling.category_spelling_anomalies(layers.raw, layers.categories)


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows holding the NA amount and the orphan customer id sentinels."""
    layers = Layers(spark, tables_dir)
    return profiling.sentinel_counts(layers.raw, layers.cardholders)


def distinct_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values per raw transaction column, null counted once."""
    layers = Layers(spark, tables_dir)
    return profiling.raw_distinct_values(layers.raw, list(TXN_COLUMNS) + ["source_file", "received_at"])


def duplicate_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus key occurrences in the raw feed, the master and accepted rows."""
    layers = Layers(spark, tables_dir)
    return profiling.key_surplus({
        "card_txns": (layers.raw, "txn_id"),
        "cardholders": (layers.cardholders, "customer_id"),
        "clean_transactions": (layers.accepted, "txn_id"),
    })


def attribute_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every stored city, card type and age band value."""
    return profiling.attribute_value_counts(Layers(spark, tables_dir).cardholders)


def late_arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per transaction month and arrival month, with late rows."""
    return profiling.late_arrivals_by_month(Layers(spark, tables_dir).raw)


# --- cleaning ------------------------------------------------------------------

def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts through cleaning; raw rows equal the sum of the other six."""
    layers = Layers(spark, tables_dir)
    return cleaning.cleaning_funnel(layers.classified, layers.raw)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per reason and in total."""
    return profiling.reject_summary(Layers(spark, tables_dir).rejects)


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds and purchases of accepted rows per month and category."""
    return profiling.refund_summary(Layers(spark, tables_dir).accepted)


def category_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers, transactions and spend per month and category."""
    return profiling.category_month_summary(Layers(spark, tables_dir).accepted)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct customers per month and category."""
    return profiling.approx_distinct_customers(Layers(spark, tables_dir).accepted)


def category_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised category cardinalities and values outside the list."""
    layers = Layers(spark, tables_dir)
    return validation.category_domain_check(layers.accepted, layers.categories)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late deliveries changed each month's spend per category after the month had closed."""
    layers = Layers(spark, tables_dir)
    return corrections.month_close_restatement(layers.raw, layers.cardholders, layers.categories)


def _corrected_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transactions and the corrections sent after them, as one feed."""
    feeds = [read_input(spark, tables_dir, name).select(*CARD_TXNS_SCHEMA.names) for name in ("card_txns", "txn_corrections")]
    return feeds[0].unionByName(feeds[1])


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose surviving copy a later delivery replaced, corrections included."""
    return corrections.correction_audit(_corrected_feed(spark, tables_dir))


def delivery_withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What taking back each delivered file would change in transactions, spend and leading categories."""
    layers = Layers(spark, tables_dir)
    return corrections.delivery_withdrawal_impact(layers.raw, layers.cardholders, layers.categories)


def merchant_category_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions outside their merchant's usual category; stores accepted rows and each merchant's usual category."""
    folder, layers = new_run_folder(spark, "merchant-review"), Layers(spark, tables_dir)
    classified = cleaning.classify_transactions(_corrected_feed(spark, tables_dir), layers.cardholders)
    write_table(cleaning.accepted_transactions(classified, layers.categories), f"{folder}/accepted")
    accepted = read_table(spark, f"{folder}/accepted")
    write_table(merchants.usual_categories(accepted), f"{folder}/usual_categories")
    return merchants.merchant_category_review(accepted, read_table(spark, f"{folder}/usual_categories"))


def customer_spend_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Customers in up to ``k`` segments of similar spending, with the category shares that decide them."""
    folder, layers = new_run_folder(spark, "spend-clusters"), Layers(spark, tables_dir)
    write_table(segments.spend_profiles(layers.accepted, layers.categories), folder)
    return segments.customer_spend_clusters(read_table(spark, folder), len(layers.categories), k)


# --- questions over the mart ----------------------------------------------------

def category_share_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question 1: mean monthly share per customer and category."""
    return questions.category_share_profile(Layers(spark, tables_dir).mart)


def monthly_dominant_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question 2: each active customer-month's dominant category."""
    return questions.monthly_dominant_category(Layers(spark, tables_dir).mart)


def category_switcher_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question 3: number of customers whose first and last month leaders differ."""
    return questions.category_switcher_count(Layers(spark, tables_dir).mart)


def category_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question 3 detail: the switchers with both leaders."""
    return questions.category_switchers(Layers(spark, tables_dir).mart)


def persistent_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question 4: customers whose spend and count leaders differ in every month."""
    return questions.persistent_disagreement(Layers(spark, tables_dir).stored_mart())


def count_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer-month's leader by transaction count."""
    return questions.count_leaders(Layers(spark, tables_dir).mart)


def leader_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend leader versus count leader per customer-month."""
    return questions.leader_comparison(Layers(spark, tables_dir).mart)


def leader_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last active month per customer with their leaders."""
    return questions.leader_endpoints(Layers(spark, tables_dir).mart)


def switchers_between_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose leader differs between March and April 2025."""
    return questions.switchers_between_months(Layers(spark, tables_dir).mart)


def adjacent_leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader changes between adjacent months other than March to April 2025."""
    return questions.adjacent_leader_changes(Layers(spark, tables_dir).stored_mart())


def dominant_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers led by each category per month."""
    return questions.dominant_category_mix(Layers(spark, tables_dir).mart)


def switchers_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers and switchers per stored card type."""
    return questions.switchers_by_card_type(Layers(spark, tables_dir).stored_mart())


def disagreement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, customers whose spend and count leaders differ."""
    return questions.disagreement_by_month(Layers(spark, tables_dir).mart)


def leader_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with the spend leader of every month as columns."""
    return questions.leader_pivot(Layers(spark, tables_dir).stored_mart())


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active customer's leading categories by money and by visits, and how its leaders behave."""
    return questions.customer_segments(Layers(spark, tables_dir).stored_mart())


def spend_by_customer_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each city, card type and age band spends on."""
    return questions.spend_by_customer_attribute(Layers(spark, tables_dir).mart)


def nonpositive_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months netting to zero or below."""
    return questions.nonpositive_month_totals(Layers(spark, tables_dir).mart)


# --- mart checks --------------------------------------------------------------------

def cell_count_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months without exactly four category rows."""
    return validation.cell_count_violations(Layers(spark, tables_dir).mart)


def share_sum_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months whose shares do not add up to one."""
    return validation.share_sum_violations(Layers(spark, tables_dir).mart)


def dominant_flag_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months without exactly one dominant row."""
    return validation.dominant_flag_violations(Layers(spark, tables_dir).mart)


def customer_month_spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months whose mart totals disagree with accepted transactions."""
    layers = Layers(spark, tables_dir)
    return validation.customer_month_spend_reconciliation(layers.mart, layers.accepted)


def customer_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardholder ids versus the formatted range CUST0000000001 upward."""
    return validation.customer_key_check(Layers(spark, tables_dir).cardholders)


def attribute_distribution_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tiers against the expected split: half Silver, a quarter each Gold and Platinum."""
    layers = Layers(spark, tables_dir)
    n = layers.cardholders.count()
    expected = [("card_type", "Silver", n // 2), ("card_type", "Gold", n // 4), ("card_type", "Platinum", n - n // 2 - n // 4)]
    return profiling.attribute_distribution_check(layers.cardholders, expected)


# --- stored jobs ---------------------------------------------------------------------

def _workspace(spark: SparkSession, kind: str) -> pipeline.Workspace:
    return pipeline.Workspace(new_run_folder(spark, kind))


def land_raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the transaction feed unchanged with provenance; returns the raw layer."""
    ws = _workspace(spark, "land-transactions")
    return pipeline.land_transactions(spark, pipeline.feed_paths(tables_dir), ws)


def land_raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the customer master unchanged with provenance; returns the raw layer."""
    ws = _workspace(spark, "land-customers")
    return pipeline.land_customers(spark, pipeline.feed_paths(tables_dir), ws)


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the master and store the customer dimension (unique, non-null ids)."""
    ws = _workspace(spark, "clean-customers")
    pipeline.land_customers(spark, pipeline.feed_paths(tables_dir), ws)
    return pipeline.clean_customers(spark, ws)


def _cleaned(spark: SparkSession, tables_dir: str, kind: str) -> tuple[pipeline.Workspace, list[str]]:
    ws = _workspace(spark, kind)
    feeds = pipeline.feed_paths(tables_dir)
    categories = Layers(spark, tables_dir).categories
    pipeline.land_feeds(spark, feeds, ws)
    pipeline.clean_customers(spark, ws)
    pipeline.clean_transactions(spark, ws, categories)
    return ws, categories


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accepted transactions and the quarantine; returns the accepted table."""
    ws, _ = _cleaned(spark, tables_dir, "clean-transactions")
    return pipeline.accepted(spark, ws)


def quarantine_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accepted transactions and the quarantine; returns the quarantine."""
    ws, _ = _cleaned(spark, tables_dir, "quarantine-transactions")
    return pipeline.rejects(spark, ws)


def _with_mart(spark: SparkSession, tables_dir: str, kind: str) -> tuple[pipeline.Workspace, list[str]]:
    ws, categories = _cleaned(spark, tables_dir, kind)
    pipeline.build_mart(spark, ws)
    return ws, categories


def build_spend_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the spend mart (after landing and cleaning); returns it."""
    ws, _ = _with_mart(spark, tables_dir, "spend-mart")
    return read_table(spark, ws.mart)


def csv_feed_to_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction files as delivered, in comma-separated text, to the stored spend mart; malformed files are refused whole."""
    ws = _workspace(spark, "csv-feed")
    pipeline.land_customers(spark, pipeline.feed_paths(tables_dir), ws)
    pipeline.land_transaction_files(read_input(spark, tables_dir, "txn_files"), ws)
    pipeline.clean_customers(spark, ws)
    pipeline.clean_transactions(spark, ws, Layers(spark, tables_dir).categories)
    return pipeline.build_mart(spark, ws)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every stored layer after a run up to the mart."""
    ws, _ = _with_mart(spark, tables_dir, "layer-counts")
    return pipeline.layer_row_counts(spark, ws)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data-quality checks over the stored layers, reported without raising."""
    ws, categories = _with_mart(spark, tables_dir, "validation-report")
    report, _ = pipeline.validate_layers(spark, ws, categories)
    return report


def expected_counts_check(spark: SparkSession, tables_dir: str, expected: dict[str, int] = validation.SAMPLE_COUNTS) -> DataFrame:
    """Counts of every layer and both customer cohorts against the expected ones."""
    ws, categories = _with_mart(spark, tables_dir, "expected-counts")
    layers = Layers(spark, tables_dir)
    return validation.expected_counts_check(
        layers.cardholders, layers.raw, pipeline.accepted(spark, ws), read_table(spark, ws.mart), categories, expected)


def publish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of publishing every offered version of the mart in turn, and why a version was refused."""
    return publishing.publish_versions(read_input(spark, tables_dir, "mart_versions"), new_run_folder(spark, "publish-report"))


def served_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each mart row was served in which form, over all offered versions."""
    folder = new_run_folder(spark, "served-history")
    publishing.publish_versions(read_input(spark, tables_dir, "mart_versions"), folder)
    return publishing.served_history(spark, folder)


def validate_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data-quality checks; raises once naming every failure after storing the report."""
    ws, categories = _with_mart(spark, tables_dir, "validate-layers")
    report, failed = pipeline.validate_layers(spark, ws, categories)
    if failed:
        raise ChecksFailed(failed)
    return report


def export_mart_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored mart as one headed CSV file; returns the file read back as text."""
    ws, _ = _with_mart(spark, tables_dir, "export-mart")
    mart = read_table(spark, ws.mart).select(*MART_COLUMNS)
    folder = export_csv(mart, ws.exports, expected_rows=mart.count())
    return read_export(spark, folder, MART_COLUMNS)


def export_roundtrip_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lost or altered by exporting the mart and reading it back (empty when exact); part files keep both parallel."""
    ws, _ = _with_mart(spark, tables_dir, "export-roundtrip")
    mart = read_table(spark, ws.mart).select(*MART_COLUMNS)
    folder = export_csv(mart, ws.exports, single_file=False)
    back = read_export(spark, folder, MART_COLUMNS)
    return bag_diff(as_text(mart), back)


def publish_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, export and load once; returns the serving table (unchanged when blocked)."""
    ws, categories = _with_mart(spark, tables_dir, "publish-mart")
    pipeline.publish_mart(spark, ws, categories)
    return pipeline.serving_rows(spark, ws)


def raw_to_answers_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run from raw feeds to the stored answers; returns the monthly dominant categories."""
    ws = _workspace(spark, "raw-to-answers")
    categories = Layers(spark, tables_dir).categories
    result = pipeline.run_all(spark, pipeline.feed_paths(tables_dir), ws, categories)
    return result.answers["monthly_dominant_category"]


def landed_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file of the landed raw layer: arrival, rows and distinct ids."""
    ws = _workspace(spark, "landed-per-file")
    landed = pipeline.land_transactions(spark, pipeline.feed_paths(tables_dir), ws)
    arrivals = Layers(spark, tables_dir).raw.select("source_file", "received_at")
    return profiling.landed_rows_per_file(landed, arrivals)


# --- staged exports and the serving load ---------------------------------------------------

def parse_staged_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged export lines parsed into the eleven named text fields."""
    return staged_src.parse_staged_exports(Layers(spark, tables_dir).inputs.staged_exports)


def serving_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged field that breaks the serving contract, with its problem."""
    parsed = staged_src.parse_staged_exports(Layers(spark, tables_dir).inputs.staged_exports)
    return staged_src.serving_contract_violations(parsed)


def _loaded(spark: SparkSession, tables_dir: str, kind: str) -> tuple[loading.ServingStore, loading.LoadRun]:
    store = loading.ServingStore(new_run_folder(spark, kind))
    run = loading.load_once(spark, Layers(spark, tables_dir).inputs.staged_exports, store)
    return store, run


def load_mart_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every staged copy once into a fresh serving table; returns the table."""
    store, _ = _loaded(spark, tables_dir, "load-once")
    return loading.serving_table(spark, store)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, rows parsed and rows loaded of every staged copy, newest first."""
    store, _ = _loaded(spark, tables_dir, "load-history")
    return loading.load_history(spark, store)


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after writing rows but before recording them, then rerun from the start.

    The unrecorded rows stay invisible and the rerun loads every copy once,
    so the table equals one uninterrupted load.
    """
    staged = Layers(spark, tables_dir).inputs.staged_exports
    store = loading.ServingStore(new_run_folder(spark, "resume-load"))
    stopped = loading.start_load(spark, staged, store)
    loading.write_rows(spark, staged, store, stopped)
    loading.load_once(spark, staged, store)
    loading.load_once(spark, staged, store)
    return loading.serving_table(spark, store)


def serving_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count against loaded lines, and customer-months without exactly four rows."""
    store, _ = _loaded(spark, tables_dir, "serving-checks")
    return loading.serving_table_checks(spark, store)
