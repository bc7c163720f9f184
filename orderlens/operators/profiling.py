"""Profiles of the stored base tables: row counts, statuses, orders per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators.base_tables import BaseTables


def table_row_counts(base: BaseTables) -> DataFrame:
    """One row with the row count of each stored base table.

    The four tables are tagged and unioned into one scan-and-count job, so no join is needed to
    put the counts side by side.
    """
    tagged = (
        base.customers.select(F.lit(0).alias("t"))
        .unionByName(base.orders.select(F.lit(1).alias("t")))
        .unionByName(base.items.select(F.lit(2).alias("t")))
        .unionByName(base.returns.select(F.lit(3).alias("t")))
    )
    counts = tagged.agg(*[F.count_if(F.col("t") == i).alias(f"c{i}") for i in range(4)])
    return counts.select(
        F.col("c0").alias("n_customers"),
        F.col("c1").alias("n_orders"),
        F.col("c2").alias("n_items"),
        F.col("c3").alias("n_returns"),
        F.col("c1").alias("total_orders"),
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("status").agg(F.count("*").alias("cnt")).orderBy("status")


def orders_in_period(orders: DataFrame, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Stored orders of any status dated inside the period."""
    return orders.where(period.contains(F.col("order_date"))).agg(F.count("*").alias("total_orders"))


def orders_per_day(orders: DataFrame, days: int = 5) -> DataFrame:
    """Orders per order date for the earliest ``days`` dates (a distributed top-k)."""
    return orders.groupBy("order_date").agg(F.count("*").alias("cnt")).orderBy("order_date").limit(days)
