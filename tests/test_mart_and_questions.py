"""Mart shares, dominant flags and the questions on small accepted rows built per case."""

import decimal

from walletshare.plans import mart as mart_plan, questions, validation
from tests.builders import holders

D = decimal.Decimal


def _accepted(spark, rows):
    """rows: (txn_id, customer_id, txn_date, category, amount text)."""
    full = [(t, c, d, "M1", cat, cat, D(a)) for t, c, d, cat, a in rows]
    return spark.createDataFrame(
        full, "txn_id string, customer_id string, txn_date string, merchant_id string, "
              "merchant_category string, merchant_category_raw string, amount decimal(12,2)")


def _mart(spark, rows, ids=("C1", "C2", "C3")):
    return mart_plan.build_mart(_accepted(spark, rows), holders(spark, list(ids)))


def test_zero_total_gives_null_shares_and_positive_cell_leads(spark):
    m = _mart(spark, [("T1", "C1", "2025-01-02", "Fuel", "50.00"), ("T2", "C1", "2025-01-03", "Dining", "-50.00")])
    rows = {r.merchant_category: r for r in m.collect()}
    assert rows["Fuel"].spend_share is None and rows["Dining"].spend_share is None
    assert rows["Fuel"].is_dominant == 1 and rows["Dining"].is_dominant == 0
    assert rows["Fuel"].customer_month_spend == D("0.00")
    lead = questions.spend_leaders(m).first()
    assert lead.dominant_category == "Fuel" and lead.spend_share is None
    bad = validation.share_sum_violations(m).collect()
    assert len(bad) == 1 and bad[0].share_sum is None


def test_tie_goes_to_first_category_and_shares_are_exact(spark):
    m = _mart(spark, [("T1", "C1", "2025-01-02", "Fuel", "10.00"), ("T2", "C1", "2025-01-03", "Dining", "10.00"),
                      ("T3", "C1", "2025-01-04", "Travel", "10.00")])
    rows = {r.merchant_category: r for r in m.collect()}
    assert rows["Dining"].is_dominant == 1 and rows["Fuel"].is_dominant == 0
    assert rows["Fuel"].spend_share == D("0.3333333333333333")
    assert m.schema["spend_share"].dataType.simpleString() == "decimal(38,16)"


def test_negative_total_flips_signs(spark):
    m = _mart(spark, [("T1", "C1", "2025-01-02", "Fuel", "10.00"), ("T2", "C1", "2025-01-03", "Dining", "-30.00")])
    rows = {r.merchant_category: r for r in m.collect()}
    assert rows["Fuel"].spend_share == D("-0.5") and rows["Dining"].spend_share == D("1.5")


def test_share_profile_is_mean_of_present_months(spark):
    m = _mart(spark, [("T1", "C1", "2025-01-02", "Fuel", "10.00"), ("T2", "C1", "2025-01-03", "Dining", "90.00"),
                      ("T3", "C1", "2025-02-02", "Fuel", "900.00"), ("T4", "C1", "2025-02-03", "Dining", "100.00"),
                      ("T5", "C1", "2025-03-02", "Dining", "5.00")])
    prof = {r.merchant_category: r for r in questions.category_share_profile(m).collect()}
    assert prof["Fuel"].avg_monthly_spend_share == D("0.500000") and prof["Fuel"].months_present == 2
    assert prof["Dining"].avg_monthly_spend_share == D("0.666667") and prof["Dining"].months_present == 3


def _leader_rows(spark, plan):
    """plan: {customer: [(month, leader), ...]}; each month gets the leader at 100 and Health at 1."""
    rows, n = [], 0
    for cust, months in plan.items():
        for month, leader in months:
            n += 1
            rows.append((f"T{n}", cust, f"{month}-05", leader, "100.00"))
            n += 1
            rows.append((f"T{n}", cust, f"{month}-06", "Health", "1.00"))
    return _mart(spark, rows)


def test_switchers_and_adjacent_changes(spark):
    m = _leader_rows(spark, {
        "C1": [("2025-01", "Fuel"), ("2025-02", "Dining"), ("2025-03", "Fuel")],
        "C2": [("2025-01", "Fuel"), ("2025-03", "Dining")],
        "C3": [("2025-01", "Fuel"), ("2025-02", "Fuel"), ("2025-03", "Fuel")],
    })
    assert questions.category_switcher_count(m).first()[0] == 1
    assert [r.customer_id for r in questions.category_switchers(m).collect()] == ["C2"]
    changes = {r.customer_id: r.unexpected_changes for r in questions.adjacent_leader_changes(m).collect()}
    assert changes == {"C1": 2}
    allowed = {r.customer_id: r.unexpected_changes
               for r in questions.adjacent_leader_changes(m, allowed=("2025-01", "2025-02")).collect()}
    assert allowed == {"C1": 1}
    between = questions.switchers_between_months(m, "2025-02", "2025-03").collect()
    assert [(r.customer_id, r.leader_before, r.leader_after) for r in between] == [("C1", "Dining", "Fuel")]


def test_persistent_disagreement_needs_every_month(spark):
    rows, n = [], 0
    for cust, months in (("C1", 6), ("C2", 5)):
        for m in range(1, months + 1):
            n += 1
            rows.append((f"T{n}", cust, f"2025-0{m}-05", "Travel", "500.00"))
            for k in range(3):
                n += 1
                rows.append((f"T{n}", cust, f"2025-0{m}-06", "Groceries", "10.00"))
    n += 1
    rows.append((f"T{n}", "C3", "2025-01-05", "Fuel", "1.00"))
    m = _mart(spark, rows)
    out = [(r.customer_id, r.months_checked, r.months_disagreeing) for r in questions.persistent_disagreement(m).collect()]
    assert out == [("C1", 6, 6)]
    comp = {(r.customer_id, r.month): r.disagrees for r in questions.leader_comparison(m).collect()}
    assert comp[("C1", "2025-01")] is True and comp[("C3", "2025-01")] is False


def test_dominant_flag_violation_catches_missing_flag(spark):
    m = _mart(spark, [("T1", "C1", "2025-01-02", "Fuel", "10.00"), ("T2", "C1", "2025-01-03", "Dining", "5.00")])
    broken = m.withColumn("is_dominant", m.is_dominant * 0)
    out = validation.dominant_flag_violations(broken).collect()
    assert [(r.customer_id, r.dominant_rows) for r in out] == [("C1", 0)]
    assert validation.dominant_flag_violations(m).count() == 0


def test_reconciliation_is_empty_on_a_correct_mart(spark):
    acc = _accepted(spark, [("T1", "C1", "2025-01-02", "Fuel", "10.00"), ("T2", "C1", "2025-01-03", "Dining", "-5.00")])
    m = mart_plan.build_mart(acc, holders(spark, ["C1"]))
    assert validation.customer_month_spend_reconciliation(m, acc).count() == 0
    tampered = m.withColumn("customer_month_spend", m.customer_month_spend + 1)
    assert validation.customer_month_spend_reconciliation(tampered, acc).count() == 1


def test_conservation_laws(spark):
    rows = [(f"T{i}", f"C{1 + i % 3}", f"2025-0{1 + i % 6}-1{i % 9}", ["Fuel", "Dining", "Travel"][i % 3],
             f"{(i * 37) % 500 - 60}.{i % 100:02d}") for i in range(200)]
    acc = _accepted(spark, rows)
    m = mart_plan.build_mart(acc, holders(spark, ["C1", "C2", "C3"]))
    got = m.agg({"txns": "sum", "spend": "sum"}).first()
    want = acc.agg({"amount": "sum"}).first()[0]
    assert got["sum(txns)"] == 200 and got["sum(spend)"] == want
    assert validation.dominant_flag_violations(m).count() == 0


def test_leader_pivot_matches_leaders(spark):
    m = _leader_rows(spark, {"C1": [("2025-01", "Fuel"), ("2025-03", "Dining")], "C2": [("2025-02", "Travel")]})
    wide = {r.customer_id: r.asDict() for r in questions.leader_pivot(m).collect()}
    assert wide["C1"] == {"customer_id": "C1", "2025-01": "Fuel", "2025-02": None, "2025-03": "Dining"}
    assert wide["C2"]["2025-02"] == "Travel" and wide["C2"]["2025-01"] is None
    fixed = questions.leader_pivot(m, ["2025-03"]).columns
    assert fixed == ["customer_id", "2025-03"]


def test_share_and_flag_need_one_sort(spark):
    cells = spark.createDataFrame([("C1", "2025-01", "Fuel", 1, D(1)), ("C1", "2025-01", "Dining", 1, D(3))],
                                  "customer_id string, month string, merchant_category string, txns bigint, spend decimal(22,2)")
    mart = mart_plan.share_and_dominant(cells)
    assert mart._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
