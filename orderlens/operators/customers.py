"""Customer-level analytics over the revenue of the period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import as_double
from orderlens.functions.ranking import quantile_cuts
from orderlens.operators.cohorts import cohort_activity_exact
from orderlens.operators.revenue import money_columns, revenue_totals


def top_customers_by_net_revenue(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest exact net revenue, ties by customer id, with rank.

    The limit runs first (a distributed top-k), so the ranking window sees at most ``k`` rows.
    """
    order = [F.col("net").desc(), F.col("customer_id")]
    top = revenue_totals(lines, "customer_id").orderBy(*order).limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .orderBy("rank")
        .select("rank", "customer_id", *money_columns(with_rate=True))
    )


def customer_month_over_month_net(customer_months: DataFrame) -> DataFrame:
    """Each customer-month's net beside the customer's previous active month."""
    prev = Window.partitionBy("customer_id").orderBy("year_month")
    return (
        customer_months.withColumn("prev_year_month", F.lag("year_month").over(prev))
        .withColumn("prev_net", F.lag("net").over(prev))
        .orderBy("customer_id", "year_month")
        .select(
            "customer_id",
            "year_month",
            as_double(F.col("net")).alias("net_revenue"),
            "prev_year_month",
            as_double(F.col("prev_net")).alias("prev_net_revenue"),
            as_double(F.col("net") - F.col("prev_net")).alias("net_change"),
        )
    )


def customer_lifetime_summary(lines: DataFrame, customer_months: DataFrame) -> DataFrame:
    """First and last month, active months, orders and net revenue of each revenue customer."""
    months = customer_months.groupBy("customer_id").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count("*").alias("active_months"),
        F.sum("net").alias("net"),
    )
    orders = lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    return (
        months.join(orders, "customer_id")
        .orderBy("customer_id")
        .select(
            "customer_id",
            "first_month",
            "last_month",
            "active_months",
            "orders",
            as_double(F.col("net")).alias("net_revenue"),
            (as_double(F.col("net")) / F.col("orders")).alias("net_per_order"),
        )
    )


def customer_rfm_measures(lines: DataFrame, reference_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Recency, frequency and exact monetary value of each revenue customer."""
    return lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.datediff(F.lit(reference_day), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        (F.sum("line_gross_amount") - F.sum("line_returned_amount")).cast("decimal(38,2)").alias("monetary_exact"),
    )


def customer_rfm_segments(measures: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) of each revenue customer.

    A score is ``1 + floor(5 * m / n)`` where ``m`` counts customers that are strictly worse on that
    measure, so equal values always score alike. That is one more than the number of quintile cuts a
    value exceeds. ``measures`` is read several times and should be a stored table.
    """
    better = measures.withColumn("recent", -F.col("recency_days"))
    cuts = quantile_cuts(better, ["recent", "frequency", "monetary_exact"], 5)

    def score(value: str) -> F.Column:
        return sum((F.when(F.col(value) > F.lit(cut), 1).otherwise(0) for cut in cuts[value]), F.lit(1)).cast("int")

    return better.orderBy("customer_id").select(
        "customer_id",
        "last_order_date",
        "recency_days",
        "frequency",
        as_double(F.col("monetary_exact")).alias("monetary"),
        score("recent").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary_exact").alias("m_score"),
    )


def revenue_reconciliation(by_customer: DataFrame, by_customer_month: DataFrame, by_cohort_month: DataFrame) -> DataFrame:
    """Row counts and total net revenue of the customer, customer-month and cohort reports.

    Each total is added up from the report as it is published, in exact cents, so a report that loses or
    repeats revenue shows.
    """

    def summary(report: DataFrame, name: str, net: str) -> DataFrame:
        total = F.sum(F.round(F.col(net), 2).cast("decimal(38,2)"))
        return report.agg(F.count("*").alias("report_rows"), total.alias("net")).select(
            F.lit(name).alias("report_name"), "report_rows", as_double(F.col("net")).alias("total_net")
        )

    return (
        summary(by_customer, "revenue_by_customer", "net_revenue")
        .unionByName(summary(by_customer_month, "revenue_monthly_by_customer", "net_revenue"))
        .unionByName(summary(by_cohort_month, "cohort_monthly_revenue", "cohort_net_revenue"))
    )
