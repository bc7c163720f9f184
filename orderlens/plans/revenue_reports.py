"""Revenue and cohort report jobs over the raw feed in ``base_dir``.

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame; nothing runs until the
caller acts on it, except that the customer scores store their measures first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators import cohorts, customers, estimates, revenue
from orderlens.plans.inputs import ReportInputs
from orderlens.plans.storage import TableStore, new_version


def stored_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportInputs.read(spark, base_dir).base.customers


def stored_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportInputs.read(spark, base_dir).base.orders


def paid_orders(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return ReportInputs.read(spark, base_dir, period).paid


def order_items_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.order_items_agg(ReportInputs.read(spark, base_dir).base.items)


def returns_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.returns_agg(ReportInputs.read(spark, base_dir).base.returns)


def line_amounts(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return revenue.line_amounts(ReportInputs.read(spark, base_dir, period).lines)


def revenue_by_customer(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return revenue.revenue_by_customer(ReportInputs.read(spark, base_dir, period).lines)


def revenue_monthly_by_customer(
    spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    return revenue.revenue_monthly_by_customer(ReportInputs.read(spark, base_dir, period).lines)


def revenue_as_of_load_time(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | str = "2025-01-15 00:00:00"
) -> DataFrame:
    """The per-customer revenue report as it stood at ``as_of``, from the rows arrived by then."""
    return revenue.revenue_by_customer(ReportInputs.read(spark, base_dir, as_of=as_of).lines)


def revenue_by_customer_year(spark: SparkSession, base_dir: str) -> DataFrame:
    base = ReportInputs.read(spark, base_dir).base
    return revenue.revenue_by_customer_year(base.orders, base.items, base.returns)


def monthly_revenue_totals(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return revenue.monthly_revenue_totals(ReportInputs.read(spark, base_dir, period).customer_months)


def product_return_rates(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return revenue.product_return_rates(ReportInputs.read(spark, base_dir, period).lines)


def product_monthly_revenue(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return revenue.product_monthly_revenue(ReportInputs.read(spark, base_dir, period).lines)


def customer_cohort_by_revenue(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.customer_cohort_by_revenue(ReportInputs.read(spark, base_dir, period).customer_months)


def customer_active_months(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.customer_active_months(ReportInputs.read(spark, base_dir, period).paid)


def customer_cohort_by_order(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.customer_cohort_by_order(ReportInputs.read(spark, base_dir, period).paid)


def cohort_sizes(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    inputs = ReportInputs.read(spark, base_dir, period)
    return cohorts.cohort_sizes(
        cohorts.customer_cohort_by_revenue(inputs.customer_months),
        cohorts.customer_cohort_by_order(inputs.paid),
    )


def cohort_monthly_activity(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.cohort_monthly_activity(ReportInputs.read(spark, base_dir, period).customer_months)


def cohort_monthly_revenue(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.cohort_monthly_revenue(ReportInputs.read(spark, base_dir, period).customer_months)


def cohort_retention_proxy(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.cohort_retention_proxy(cohorts.customer_active_months(ReportInputs.read(spark, base_dir, period).paid))


def cohort_retention_matrix(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return cohorts.cohort_retention_matrix(cohort_retention_proxy(spark, base_dir, period))


def cohort_definition_mismatch(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    inputs = ReportInputs.read(spark, base_dir, period)
    return cohorts.cohort_definition_mismatch(
        cohorts.customer_cohort_by_revenue(inputs.customer_months),
        cohorts.customer_cohort_by_order(inputs.paid),
    )


def customer_reactivation(
    spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD, min_idle_months: int = 3
) -> DataFrame:
    """Win-back counts per month of the period; all earlier purchases count as history."""
    paid = ReportInputs.read(spark, base_dir, ReportPeriod(dt.date(1000, 1, 1), period.end)).paid
    return cohorts.customer_reactivation(cohorts.customer_active_months(paid), min_idle_months, f"{period.start:%Y-%m}")


def cohort_revenue_by_signup_month(
    spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    inputs = ReportInputs.read(spark, base_dir, period)
    return cohorts.cohort_revenue_by_signup_month(inputs.customer_months, inputs.base.customers)


def report_preview(
    spark: SparkSession,
    base_dir: str,
    rows: int = 10,
    report: str = "cohort_monthly_revenue",
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """The first rows of a cohort report (``cohort_monthly_revenue`` or ``cohort_retention_proxy``)
    in cohort and month order, as a distributed top-k."""
    reports = {"cohort_monthly_revenue": cohort_monthly_revenue, "cohort_retention_proxy": cohort_retention_proxy}
    return reports[report](spark, base_dir, period).orderBy("cohort_month", "year_month").limit(rows)


def top_customers_by_net_revenue(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return customers.top_customers_by_net_revenue(ReportInputs.read(spark, base_dir, period).lines)


def customer_month_over_month_net(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return customers.customer_month_over_month_net(ReportInputs.read(spark, base_dir, period).customer_months)


def customer_lifetime_summary(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    inputs = ReportInputs.read(spark, base_dir, period)
    return customers.customer_lifetime_summary(inputs.lines, inputs.customer_months)


def customer_rfm_segments(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Stores the customers' measures first, since finding the score cuts reads them several times."""
    lines = ReportInputs.read(spark, base_dir, period).lines
    store = TableStore.for_dataset(spark, base_dir, f"rfm/{new_version()}")
    store.write("measures", customers.customer_rfm_measures(lines, period.end - dt.timedelta(days=1)))
    return customers.customer_rfm_segments(store.read("measures"))


def revenue_reconciliation(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return customers.revenue_reconciliation(
        revenue_by_customer(spark, base_dir, period),
        revenue_monthly_by_customer(spark, base_dir, period),
        cohort_monthly_revenue(spark, base_dir, period),
    )


def approx_active_buyers_by_month(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return estimates.approx_active_buyers_by_month(cohorts.customer_active_months(ReportInputs.read(spark, base_dir, period).paid))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return estimates.approx_order_value_quantiles(ReportInputs.read(spark, base_dir, period).lines)


def approx_top_products_by_units(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return estimates.top_products_by_units(ReportInputs.read(spark, base_dir, period).lines)


def approx_distinct_products_per_cohort(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return estimates.approx_distinct_products_per_cohort(ReportInputs.read(spark, base_dir, period).lines)


def approx_customer_net_quantiles(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    lines = ReportInputs.read(spark, base_dir, period).lines
    return estimates.approx_customer_net_quantiles(revenue.revenue_totals(lines, "customer_id"))
