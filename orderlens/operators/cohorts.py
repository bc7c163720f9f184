"""Cohorts of customers by their first paid month inside the period.

Two cohort definitions exist on purpose:

* by revenue: the first month with a paid in-period order that has item rows (the cohort revenue
  report);
* by order: the first month with any paid in-period order (the retention report).

They differ for customers whose first paid order has no item rows. Cohorts are assigned with a
per-customer window over the customer-month table (at most one row per month, so a customer with
millions of orders still has a tiny partition), and the running totals run after aggregation,
over one row per cohort and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import as_double, month_index, ratio_half_away, year_month



def _per_customer() -> Window:
    return Window.partitionBy("customer_id")


def _cohort_running() -> Window:
    return Window.partitionBy("cohort_month").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)


def customer_cohort_by_revenue(customer_months: DataFrame) -> DataFrame:
    """Each revenue customer's first month with a paid in-period order that has items."""
    return customer_months.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))


def customer_active_months(paid: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with a paid in-period order, items or not."""
    return paid.select("customer_id", year_month(F.col("order_date")).alias("year_month")).distinct()


def customer_cohort_by_order(paid: DataFrame) -> DataFrame:
    """Each customer's first month with any paid in-period order."""
    return paid.groupBy("customer_id").agg(year_month(F.min("order_date")).alias("cohort_month"))


def cohort_sizes(revenue_cohorts: DataFrame, order_cohorts: DataFrame) -> DataFrame:
    """Customers per cohort month under both definitions ('revenue' and 'order')."""

    def sizes(cohorts: DataFrame, definition: str) -> DataFrame:
        return cohorts.groupBy("cohort_month").agg(F.count("*").alias("customers_in_cohort")).select(
            F.lit(definition).alias("definition"), "cohort_month", "customers_in_cohort"
        )

    return sizes(revenue_cohorts, "revenue").unionByName(sizes(order_cohorts, "order"))


def _with_cohort(customer_months: DataFrame) -> DataFrame:
    return customer_months.withColumn("cohort_month", F.min("year_month").over(_per_customer()))


def cohort_activity_exact(customer_months: DataFrame) -> DataFrame:
    """Active customers and exact net revenue per cohort and month (net as DECIMAL)."""
    return (
        _with_cohort(customer_months)
        .groupBy("cohort_month", "year_month")
        .agg(F.count("*").alias("active_customers_in_month"), F.sum("net").alias("net"))
    )


def cohort_monthly_activity(customer_months: DataFrame) -> DataFrame:
    """Active customers and net revenue per revenue cohort and calendar month."""
    return (
        cohort_activity_exact(customer_months)
        .orderBy("cohort_month", "year_month")
        .select(
            "cohort_month",
            "year_month",
            "active_customers_in_month",
            as_double(F.col("net")).alias("cohort_net_revenue"),
        )
    )


def cohort_monthly_revenue(customer_months: DataFrame) -> DataFrame:
    """Cohort size, active customers, net revenue and running net revenue per cohort and month.

    Every member is active in the cohort's first month, so the size is the active count of the
    cohort's first row; no join back to a size table is needed.
    """
    activity = cohort_activity_exact(customer_months)
    return (
        activity.withColumn("customers_in_cohort", F.first("active_customers_in_month").over(_cohort_running()))
        .withColumn("cum_net", F.sum("net").over(_cohort_running()))
        .orderBy("cohort_month", "year_month")
        .select(
            "cohort_month",
            "year_month",
            "customers_in_cohort",
            "active_customers_in_month",
            as_double(F.col("net")).alias("cohort_net_revenue"),
            as_double(F.col("cum_net")).alias("cohort_cum_net_revenue"),
        )
    )


def cohort_retention_proxy(active_months: DataFrame) -> DataFrame:
    """Per order cohort and month: buyers from the cohort and their share of it, to 4 places."""
    counts = (
        _with_cohort(active_months)
        .groupBy("cohort_month", "year_month")
        .agg(F.count("*").alias("customers_with_purchase_in_month"))
    )
    return (
        counts.withColumn(
            "customers_in_cohort", F.first("customers_with_purchase_in_month").over(_cohort_running())
        )
        .orderBy("cohort_month", "year_month")
        .select(
            "cohort_month",
            "year_month",
            "customers_in_cohort",
            "customers_with_purchase_in_month",
            ratio_half_away(F.col("customers_with_purchase_in_month"), F.col("customers_in_cohort")).alias(
                "active_rate"
            ),
        )
    )


def cohort_retention_matrix(retention: DataFrame, months: int = 12) -> DataFrame:
    """One row per order cohort with the active rate for each month since the cohort began."""
    offset = month_index(F.col("year_month")) - month_index(F.col("cohort_month"))
    rates = [
        F.max(F.when(offset == k, F.col("active_rate"))).alias(f"rate_m{k}") for k in range(months)
    ]
    return (
        retention.groupBy("cohort_month")
        .agg(F.max("customers_in_cohort").alias("customers_in_cohort"), *rates)
        .orderBy("cohort_month")
    )


def cohort_definition_mismatch(revenue_cohorts: DataFrame, order_cohorts: DataFrame) -> DataFrame:
    """Customers whose two cohort months differ, or who have only one of them.

    A union and one aggregation per customer replace a full outer join.
    """
    both = revenue_cohorts.select(
        "customer_id",
        F.col("cohort_month").alias("revenue_cohort"),
        F.lit(None).cast("string").alias("order_cohort"),
    ).unionByName(
        order_cohorts.select(
            "customer_id",
            F.lit(None).cast("string").alias("revenue_cohort"),
            F.col("cohort_month").alias("order_cohort"),
        )
    )
    return (
        both.groupBy("customer_id")
        .agg(F.max("revenue_cohort").alias("revenue_cohort"), F.max("order_cohort").alias("order_cohort"))
        .where(~F.col("revenue_cohort").eqNullSafe(F.col("order_cohort")))
        .orderBy("customer_id")
    )


def customer_reactivation(active_months: DataFrame, min_idle_months: int = 3, first_month: str = "") -> DataFrame:
    """Per month: buyers, and buyers who return after at least ``min_idle_months`` without a purchase.

    A customer is reactivated in a month when their previous active month lies more than
    ``min_idle_months`` months earlier. Months before ``first_month`` (``yyyy-MM``) count as history and
    are not reported. The lag runs per customer over at most one row per month, so the shared guest account costs no more than any other customer; the monthly
    counts then combine map-side before their shuffle.
    """
    previous = F.lag("year_month").over(Window.partitionBy("customer_id").orderBy("year_month"))
    idle = month_index(F.col("year_month")) - month_index(previous) - 1
    return (
        active_months.withColumn("idle_months", idle)
        .where(F.col("year_month") >= first_month)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count(F.when(F.col("idle_months") >= min_idle_months, True)).alias("reactivated_customers"),
        )
        .orderBy("year_month")
        .select(
            "year_month",
            "active_customers",
            "reactivated_customers",
            ratio_half_away(F.col("reactivated_customers"), F.col("active_customers")).alias("reactivated_share"),
        )
    )


def cohort_revenue_by_signup_month(customer_months: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort revenue report keyed by each customer's signup month instead of first paid month.

    ``customers_signed_up`` counts the stored customers of each signup month, buyers or not.
    Revenue of customers without a stored record falls in a cohort with a NULL month (and NULL
    size) rather than being dropped, so the cohort totals still add up to the revenue report. The
    month sizes are one row per signup month; the running total runs over one row per cohort and
    month.
    """
    signup = customers.select("customer_id", year_month(F.col("signup_date")).alias("cohort_month"))
    sizes = signup.groupBy("cohort_month").agg(F.count("*").alias("customers_signed_up"))
    activity = (
        customer_months.join(signup, "customer_id", "left")
        .groupBy("cohort_month", "year_month")
        .agg(F.count("*").alias("active_customers_in_month"), F.sum("net").alias("net"))
    )
    return (
        activity.join(sizes, "cohort_month", "left")
        .withColumn("cum_net", F.sum("net").over(_cohort_running()))
        .orderBy(F.col("cohort_month").asc_nulls_last(), "year_month")
        .select(
            "cohort_month",
            "year_month",
            "customers_signed_up",
            "active_customers_in_month",
            as_double(F.col("net")).alias("cohort_net_revenue"),
            as_double(F.col("cum_net")).alias("cohort_cum_net_revenue"),
        )
    )
