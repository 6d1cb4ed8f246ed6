"""Jobs over the shared tables match the reference SQL row for row."""

import pytest

from tests.compare import assert_same
from walletshare import jobs
from walletshare.plans import reference_sql as R

CASES = {
    "row_fingerprints": R.ROW_FINGERPRINTS_SQL,
    "amount_parsing": R.AMOUNT_PARSING_SQL,
    "amount_profile": R.AMOUNT_PROFILE_SQL,
    "deduplicated_transactions": R.DEDUPLICATED_TRANSACTIONS_SQL,
    "orphan_id_counts": R.ORPHAN_ID_COUNTS_SQL,
    "sentinel_counts": R.SENTINEL_COUNTS_SQL,
    "attribute_value_counts": R.ATTRIBUTE_VALUE_COUNTS_SQL,
    "late_arrivals_by_month": R.LATE_ARRIVALS_BY_MONTH_SQL,
    "cleaning_funnel": R.CLEANING_FUNNEL_SQL,
    "reject_summary": R.REJECT_SUMMARY_SQL,
    "refund_summary": R.REFUND_SUMMARY_SQL,
    "category_month_summary": R.CATEGORY_MONTH_SUMMARY_SQL,
    "category_share_profile": R.CATEGORY_SHARE_PROFILE_SQL,
    "monthly_dominant_category": R.MONTHLY_DOMINANT_CATEGORY_SQL,
    "count_leaders": R.COUNT_LEADERS_SQL,
    "leader_comparison": R.LEADER_COMPARISON_SQL,
    "leader_endpoints": R.LEADER_ENDPOINTS_SQL,
    "category_switchers": R.CATEGORY_SWITCHERS_SQL,
    "category_switcher_count": R.CATEGORY_SWITCHER_COUNT_SQL,
    "persistent_disagreement": R.PERSISTENT_DISAGREEMENT_SQL,
    "dominant_category_mix": R.DOMINANT_CATEGORY_MIX_SQL,
    "disagreement_by_month": R.DISAGREEMENT_BY_MONTH_SQL,
    "switchers_between_months": R.SWITCHERS_BETWEEN_MONTHS_SQL,
    "switchers_by_card_type": R.SWITCHERS_BY_CARD_TYPE_SQL,
    "nonpositive_month_totals": R.NONPOSITIVE_MONTH_TOTALS_SQL,
    "distinct_value_counts": R.DISTINCT_VALUE_COUNTS_SQL,
    "duplicate_surplus": R.DUPLICATE_SURPLUS_SQL,
    "category_spelling_anomalies": R.CATEGORY_SPELLING_ANOMALIES_SQL,
    "adjacent_leader_changes": R.ADJACENT_LEADER_CHANGES_SQL,
    "cell_count_violations": R.CELL_COUNT_VIOLATIONS_SQL,
    "share_sum_violations": R.SHARE_SUM_VIOLATIONS_SQL,
    "dominant_flag_violations": R.DOMINANT_FLAG_VIOLATIONS_SQL,
    "customer_month_spend_reconciliation": R.CUSTOMER_MONTH_SPEND_RECONCILIATION_SQL,
    "category_domain_check": R.CATEGORY_DOMAIN_CHECK_SQL,
    "landed_rows_per_file": R.LANDED_ROWS_PER_FILE_SQL,
    "customer_key_check": R.CUSTOMER_KEY_CHECK_SQL,
    "customer_segments": R.CUSTOMER_SEGMENTS_SQL,
    "spend_by_customer_attribute": R.SPEND_BY_CUSTOMER_ATTRIBUTE_SQL,
    "month_close_restatement": R.MONTH_CLOSE_RESTATEMENT_SQL,
    "merchant_category_review": R.MERCHANT_CATEGORY_REVIEW_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, tables_dir, name):
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, CASES[name])


@pytest.mark.parametrize("name", ["cleaning_funnel", "monthly_dominant_category", "category_share_profile",
                                  "persistent_disagreement", "orphan_id_counts", "deduplicated_transactions",
                                  "merchant_category_review"])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])


def test_approx_customers_within_five_percent(spark, tables_dir):
    exact = {(r.month, r.merchant_category): r.customers
             for r in jobs.category_month_summary(spark, tables_dir).collect()}
    approx = {(r.month, r.merchant_category): r.approx_customers
              for r in jobs.approx_distinct_customers(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_attribute_distribution_marks_unlisted_and_null_values(spark):
    from tests.builders import holders
    from walletshare.plans.profiling import attribute_distribution_check

    df = holders(spark, ["C1", "C2"], card_type="Gold").unionByName(
        spark.createDataFrame([("C3", "X", None, "18-25"), ("C4", "X", "gold ", "18-25")],
                              "customer_id string, city string, card_type string, age_band string"))
    expected = [("card_type", "Gold", 2), ("card_type", None, 1), ("card_type", "Platinum", 0)]
    out = {(r.value): (r.observed, r.expected, r.passed) for r in attribute_distribution_check(df, expected).collect()}
    assert out == {"Gold": (2, 2, True), None: (1, 1, True), "Platinum": (0, 0, True), "gold ": (1, None, False)}
