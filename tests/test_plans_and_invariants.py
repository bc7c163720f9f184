"""Physical plans stay JVM-side and pushed down; results keep their invariants."""

import math
import re
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cohorts, constraints, quality, revenue
from orderlens.plans import audit, profiles, revenue_reports
from orderlens.plans.inputs import ReportInputs
from orderlens.sources.raw import RawTables
from tests.support import assert_rows_equal, data_dir, spark_rows

BATCH_JOBS = {
    "revenue_by_customer": revenue_reports.revenue_by_customer,
    "revenue_monthly_by_customer": revenue_reports.revenue_monthly_by_customer,
    "cohort_monthly_revenue": revenue_reports.cohort_monthly_revenue,
    "cohort_retention_proxy": revenue_reports.cohort_retention_proxy,
    "cohort_retention_matrix": revenue_reports.cohort_retention_matrix,
    "customer_rfm_segments": revenue_reports.customer_rfm_segments,
    "customer_reactivation": revenue_reports.customer_reactivation,
    "cohort_revenue_by_signup_month": revenue_reports.cohort_revenue_by_signup_month,
    "top_customers_by_net_revenue": revenue_reports.top_customers_by_net_revenue,
    "approx_top_products_by_units": revenue_reports.approx_top_products_by_units,
    "approx_customer_net_quantiles": revenue_reports.approx_customer_net_quantiles,
    "dq_issues": audit.issue_log,
    "dq_issues_summary": audit.dq_issues_summary,
    "check_foreign_key": audit.check_foreign_key,
    "table_row_counts": profiles.table_row_counts,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_has_no_cartesian_product_or_python(spark, name):
    plan = _plan(BATCH_JOBS[name](spark, data_dir("sf0.001")))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, f"{name} plans {operator}"


def test_period_filter_and_pruning_reach_the_scans(spark):
    plan = _plan(revenue_reports.revenue_by_customer(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    headers = [s for s in scans if "order_headers" in s]
    lines = [s for s in scans if "order_lines" in s]
    assert headers and lines
    assert all("IsNotNull(order_date)" in s and "status" in s for s in headers)
    # The arrival time is not needed by the report, so it is never read from the order lines.
    assert all("loaded_at" not in s.split("ReadSchema:")[1] for s in lines)


def test_paid_orders_push_the_period_into_the_scan(spark):
    plan = _plan(revenue_reports.paid_orders(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "order_headers" in line)
    assert "PushedFilters" in scan and "order_date" in scan.split("PushedFilters:")[1]


def test_the_issue_log_takes_more_tasks_for_more_items(spark, monkeypatch):
    monkeypatch.setattr(quality, "ITEMS_PER_TASK", 20)
    base = ReportInputs.read(spark, data_dir("sf0.001")).base
    tasks = math.ceil(base.items.count() / 20)
    assert tasks > 8
    assert f"hashpartitioning(order_id, {tasks})" in re.sub(r"#\d+L?", "", _plan(audit.issue_log(spark, data_dir("sf0.001"))))


def test_missing_parents_are_found_without_sorting_or_joining(spark):
    plan = _plan(audit.check_foreign_key(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "Sort " not in plan


def test_the_reference_check_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 20)
    raw = ReportInputs.read(spark, data_dir("sf0.001")).raw
    plan = re.sub(r"#\d+L?", "", _plan(constraints.check_foreign_key(raw)))
    for child, parent in ((raw.order_headers, raw.shoppers), (raw.order_lines, raw.order_headers), (raw.return_lines, raw.order_headers)):
        tasks = math.ceil((child.count() + parent.count()) / 20)
        assert tasks > 8
        assert f"hashpartitioning(key_value, {tasks})" in plan


def test_valuing_lines_shuffles_them_once(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = _plan(revenue_reports.line_amounts(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(setting, before)
    # One exchange for the order records, one for lines and returns together.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_valuing_lines_takes_more_tasks_for_more_lines(spark, monkeypatch):
    orders = spark.range(60).selectExpr("id as order_id", "id % 7 as customer_id", "date'2024-03-01' as order_date", "'paid' as status")
    items = spark.range(240).selectExpr(
        "if(id = 0, null, id % 80) as order_id", "id % 3 as product_id", "nullif(id % 5, 4) as qty", "cast(id as decimal(18,2)) as unit_price"
    )
    returns = spark.range(30).selectExpr("id * 2 as order_id", "id * 2 % 3 as product_id", "1L as returned_qty")
    expected = spark_rows(revenue.valued_lines(orders, items, returns))
    assert expected
    monkeypatch.setattr(revenue, "LINES_PER_TASK", 20)
    lines = revenue.valued_lines(orders, items, returns)
    plan = re.sub(r"#\d+L?", "", _plan(lines))
    assert plan.count("hashpartitioning(order_id, 12)") == plan.count("Exchange hashpartitioning") == 2, plan
    assert_rows_equal(spark_rows(lines), expected, "valued lines")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_customer_scores_equal_direct_counts(spark, reuse):
    setting = "spark.sql.exchange.reuse"
    before = spark.conf.get(setting)
    spark.conf.set(setting, reuse)
    try:
        rows = revenue_reports.customer_rfm_segments(spark, data_dir("sf0.01")).collect()
    finally:
        spark.conf.set(setting, before)
    for value, score, sign in (("recency_days", "r_score", -1), ("frequency", "f_score", 1), ("monetary", "m_score", 1)):
        ordered = sorted(sign * r[value] for r in rows)
        assert all(r[score] == 1 + 5 * bisect_left(ordered, sign * r[value]) // len(rows) for r in rows), score


@pytest.fixture(scope="module")
def sf001_inputs(spark):
    return ReportInputs.read(spark, data_dir("sf0.01"))


def test_reports_reconcile_net_revenue(spark, sf001_inputs):
    rows = revenue_reports.revenue_reconciliation(spark, data_dir("sf0.01")).collect()
    totals = {r.report_name: r.total_net for r in rows}
    assert len(totals) == 3 and len(set(totals.values())) == 1, totals


def test_cohort_running_totals_and_first_month(spark, sf001_inputs):
    report = cohorts.cohort_monthly_revenue(sf001_inputs.customer_months).collect()
    by_cohort = {}
    for r in report:
        by_cohort.setdefault(r.cohort_month, []).append(r)
    assert by_cohort
    for cohort, rows in by_cohort.items():
        rows.sort(key=lambda r: r.year_month)
        assert rows[0].year_month == cohort
        assert rows[0].active_customers_in_month == rows[0].customers_in_cohort
        assert math.isclose(rows[-1].cohort_cum_net_revenue, sum(r.cohort_net_revenue for r in rows), abs_tol=1e-6)


def test_retention_starts_at_one(spark, sf001_inputs):
    active = cohorts.customer_active_months(sf001_inputs.paid)
    first = cohorts.cohort_retention_proxy(active).where(F.col("year_month") == F.col("cohort_month")).collect()
    assert first and all(r.active_rate == 1.0 for r in first)


def test_summary_counts_add_up_to_the_issue_log(spark):
    base = data_dir("sf0.01")
    total = audit.dq_issues_summary(spark, base).agg(F.sum("cnt")).first()[0]
    assert total == audit.issue_log(spark, base).count() > 0


def test_repartitioned_input_changes_nothing(spark):
    base = data_dir("sf0.01")
    raw = RawTables.read(spark, base)
    shuffled = RawTables(
        shoppers=raw.shoppers.repartition(13),
        order_headers=raw.order_headers.repartition(17, "customer_id"),
        order_lines=raw.order_lines.repartition(23),
        return_lines=raw.return_lines.repartition(3),
    )
    expected = spark_rows(revenue.revenue_monthly_by_customer(ReportInputs(raw).lines))
    assert expected
    assert_rows_equal(spark_rows(revenue.revenue_monthly_by_customer(ReportInputs(shuffled).lines)), expected, "revenue")
    assert_rows_equal(
        spark_rows(cohorts.cohort_monthly_revenue(ReportInputs(shuffled).customer_months)),
        spark_rows(cohorts.cohort_monthly_revenue(ReportInputs(raw).customer_months)),
        "cohorts",
    )


def test_issue_log_shuffles_order_lines_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = audit.issue_log(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("order_lines.parquet") <= 2
    assert plan.count("Exchange hashpartitioning") <= 7
