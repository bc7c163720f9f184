"""Every revenue, cohort and profile job equals its reference SQL on the generated tables."""

import pytest

from orderlens.plans import profiles, report_sql, revenue_reports
from tests.support import assert_matches_sql

CASES = [
    ("stored_customers", revenue_reports.stored_customers, report_sql.STORED_CUSTOMERS),
    ("stored_orders", revenue_reports.stored_orders, report_sql.STORED_ORDERS),
    ("paid_orders", revenue_reports.paid_orders, report_sql.PAID_ORDERS),
    ("order_items_agg", revenue_reports.order_items_agg, report_sql.ORDER_ITEMS_AGG),
    ("returns_agg", revenue_reports.returns_agg, report_sql.RETURNS_AGG),
    ("line_amounts", revenue_reports.line_amounts, report_sql.LINE_AMOUNTS),
    ("revenue_by_customer", revenue_reports.revenue_by_customer, report_sql.REVENUE_BY_CUSTOMER),
    ("revenue_monthly_by_customer", revenue_reports.revenue_monthly_by_customer, report_sql.REVENUE_MONTHLY_BY_CUSTOMER),
    ("customer_cohort_by_revenue", revenue_reports.customer_cohort_by_revenue, report_sql.CUSTOMER_COHORT_BY_REVENUE),
    ("customer_active_months", revenue_reports.customer_active_months, report_sql.CUSTOMER_ACTIVE_MONTHS),
    ("customer_cohort_by_order", revenue_reports.customer_cohort_by_order, report_sql.CUSTOMER_COHORT_BY_ORDER),
    ("cohort_sizes", revenue_reports.cohort_sizes, report_sql.COHORT_SIZES),
    ("cohort_monthly_activity", revenue_reports.cohort_monthly_activity, report_sql.COHORT_MONTHLY_ACTIVITY),
    ("cohort_monthly_revenue", revenue_reports.cohort_monthly_revenue, report_sql.COHORT_MONTHLY_REVENUE),
    ("cohort_retention_proxy", revenue_reports.cohort_retention_proxy, report_sql.COHORT_RETENTION_PROXY),
    ("report_preview", revenue_reports.report_preview, report_sql.REPORT_PREVIEW),
    ("top_customers_by_net_revenue", revenue_reports.top_customers_by_net_revenue, report_sql.TOP_CUSTOMERS_BY_NET_REVENUE),
    ("monthly_revenue_totals", revenue_reports.monthly_revenue_totals, report_sql.MONTHLY_REVENUE_TOTALS),
    ("product_return_rates", revenue_reports.product_return_rates, report_sql.PRODUCT_RETURN_RATES),
    ("product_monthly_revenue", revenue_reports.product_monthly_revenue, report_sql.PRODUCT_MONTHLY_REVENUE),
    ("cohort_retention_matrix", revenue_reports.cohort_retention_matrix, report_sql.COHORT_RETENTION_MATRIX),
    ("customer_month_over_month_net", revenue_reports.customer_month_over_month_net, report_sql.CUSTOMER_MONTH_OVER_MONTH_NET),
    ("customer_lifetime_summary", revenue_reports.customer_lifetime_summary, report_sql.CUSTOMER_LIFETIME_SUMMARY),
    ("cohort_definition_mismatch", revenue_reports.cohort_definition_mismatch, report_sql.COHORT_DEFINITION_MISMATCH),
    ("revenue_reconciliation", revenue_reports.revenue_reconciliation, report_sql.REVENUE_RECONCILIATION),
    ("customer_rfm_segments", revenue_reports.customer_rfm_segments, report_sql.CUSTOMER_RFM_SEGMENTS),
    ("revenue_by_customer_year", revenue_reports.revenue_by_customer_year, report_sql.REVENUE_BY_CUSTOMER_YEAR),
    ("revenue_as_of_load_time", revenue_reports.revenue_as_of_load_time, report_sql.REVENUE_AS_OF_LOAD_TIME),
    ("customer_reactivation", revenue_reports.customer_reactivation, report_sql.CUSTOMER_REACTIVATION),
    ("cohort_revenue_by_signup_month", revenue_reports.cohort_revenue_by_signup_month, report_sql.COHORT_REVENUE_BY_SIGNUP_MONTH),
    ("table_row_counts", profiles.table_row_counts, report_sql.TABLE_ROW_COUNTS),
    ("orders_by_status", profiles.orders_by_status, report_sql.ORDERS_BY_STATUS),
    ("orders_in_period", profiles.orders_in_period, report_sql.ORDERS_IN_PERIOD),
    ("orders_per_day", profiles.orders_per_day, report_sql.ORDERS_PER_DAY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, scale):
    from tests.support import data_dir

    base = data_dir(scale)
    rows = assert_matches_sql(job(spark, base), base, sql, context=f"{name}@{scale}")
    assert rows > 0, f"{name} returned no rows at {scale}"


def test_reactivation_over_a_period_spanning_years(spark):
    """Idle gaps that cross year ends are counted in months, over a 30-month period."""
    import datetime as dt

    from orderlens.functions.expressions import ReportPeriod
    from tests.support import data_dir

    base = data_dir("sf0.01")
    period = ReportPeriod(dt.date(2023, 1, 1), dt.date(2025, 7, 1))
    job = revenue_reports.customer_reactivation(spark, base, period)
    rows = assert_matches_sql(job, base, report_sql.customer_reactivation_sql("2023-01-01", "2025-07-01"), "wide")
    assert rows == 30
