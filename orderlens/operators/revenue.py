"""Revenue: gross, returned and net amounts per customer, month and product.

Order lines of one order-product pair are merged before valuation: quantities add up (NULL as 0,
exact copies included) and the highest price is kept. Returns add up per pair and are valued at the
merged price in the order's month. Only paid orders dated inside the reporting period count, and
an order needs at least one item row to produce revenue. All sums are exact decimals; conversion to
DOUBLE happens in the final projection only, so results do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod, as_double, ratio_half_away, year_month
from orderlens.schemas import KEY, MONEY

# Order lines that one task merges and values, so that its memory doesn't grow with the tables.
LINES_PER_TASK = 500_000


def paid_orders(orders: DataFrame, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Paid orders dated inside the period: the base of every revenue and cohort report."""
    return orders.where((F.col("status") == "paid") & period.contains(F.col("order_date"))).select(
        "order_id", "customer_id", "order_date"
    )


def order_items_agg(items: DataFrame) -> DataFrame:
    """One merged line per order-product pair: summed quantity (NULL as 0), highest price."""
    return items.groupBy(*KEY).agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0).cast("long"))).alias("qty"),
        F.max("unit_price").alias("unit_price"),
    )


def returns_agg(returns: DataFrame) -> DataFrame:
    """Partial returns of each order-product pair added up."""
    return returns.groupBy(*KEY).agg(F.sum("returned_qty").alias("returned_qty"))


def value_merged_lines(paid: DataFrame, items: DataFrame, returns: DataFrame, *also: Column, placed: bool = False) -> DataFrame:
    """Merge the lines and returns of paid orders per order and product and value each pair exactly.

    ``paid`` holds one row per order; all its columns are kept, as are the merged quantity, price and
    returned quantity for product reports. Returns of a pair the order never held are ignored; a NULL
    price values the line at 0. ``also`` holds further aggregates over a pair's rows, sold and returned, which
    may read any column of the three tables.

    Lines and returns go through the join with the orders together. The join already places all rows of
    an order side by side, so merging them afterwards needs no further shuffle of the lines. For large tables
    the number of tasks follows the number of lines. ``placed`` leaves the tasks to Spark, for lines that are costly to
    count or that an earlier join has placed by order.
    """
    sold = items.withColumn("qty", F.coalesce("qty", F.lit(0).cast("long")))
    recorded = sold.unionByName(returns, allowMissingColumns=True)
    tasks = 0 if placed else math.ceil(items.count() / LINES_PER_TASK)
    if tasks > items.sparkSession.sparkContext.defaultParallelism:
        recorded, paid = recorded.repartition(tasks, "order_id"), paid.repartition(tasks, "order_id")
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast(MONEY))
    return (
        recorded.join(paid, "order_id")
        .groupBy(*paid.columns, "product_id")
        .agg(
            F.sum("qty").alias("qty"),
            F.max("unit_price").alias("unit_price"),
            F.coalesce(F.sum("returned_qty"), F.lit(0).cast("long")).alias("returned_qty"),
            *also,
        )
        .where(F.col("qty").isNotNull())  # only returns have no quantity sold
        .withColumn("line_gross_amount", F.col("qty") * price)
        .withColumn("line_returned_amount", F.col("returned_qty") * price)
    )


def valued_lines(
    orders: DataFrame,
    items: DataFrame,
    returns: DataFrame,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Merged lines of paid in-period orders with their exact gross and returned amounts."""
    return value_merged_lines(paid_orders(orders, period), items, returns).select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        year_month(F.col("order_date")).alias("year_month"),
        "qty",
        "unit_price",
        "returned_qty",
        "line_gross_amount",
        "line_returned_amount",
    )


def line_amounts(lines: DataFrame) -> DataFrame:
    """The public line-amount table: one row per merged line of a paid in-period order."""
    return lines.select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "year_month",
        "line_gross_amount",
        "line_returned_amount",
    )


def revenue_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Exact gross, returned and net sums per ``keys`` (DECIMAL columns)."""
    return (
        lines.groupBy(*keys)
        .agg(
            F.sum("line_gross_amount").alias("gross"),
            F.sum("line_returned_amount").alias("returned"),
        )
        .withColumn("net", F.col("gross") - F.col("returned"))
    )


def customer_month_totals(lines: DataFrame) -> DataFrame:
    """Exact revenue per customer and order month: the shared input of monthly and cohort reports."""
    return revenue_totals(lines, "customer_id", "year_month")


def months_as_lines(customer_months: DataFrame) -> DataFrame:
    """Stored customer-month totals in the form of lines, so that the revenue reports can add them up."""
    return customer_months.withColumnsRenamed({"gross": "line_gross_amount", "returned": "line_returned_amount"}).drop("net")


def money_columns(with_rate: bool) -> list[F.Column]:
    cols = [
        as_double(F.col("gross")).alias("gross_revenue"),
        as_double(F.col("returned")).alias("returned_amount"),
        as_double(F.col("net")).alias("net_revenue"),
    ]
    if with_rate:
        cols.append(ratio_half_away(F.col("returned"), F.col("gross")).alias("returned_rate"))
    return cols


def revenue_by_customer(lines: DataFrame) -> DataFrame:
    """Gross, returned, net and return rate per customer, by exact net descending."""
    totals = revenue_totals(lines, "customer_id")
    return totals.orderBy(F.col("net").desc(), F.col("customer_id")).select(
        "customer_id", *money_columns(with_rate=True)
    )


def revenue_monthly_by_customer(lines: DataFrame) -> DataFrame:
    """Gross, returned and net per customer and order month, ordered by both."""
    return (
        customer_month_totals(lines)
        .orderBy("customer_id", "year_month")
        .select("customer_id", "year_month", *money_columns(with_rate=False))
    )


def monthly_revenue_totals(customer_months: DataFrame) -> DataFrame:
    """Per month of the period: buyers and exact revenue sums across all customers, with the rate."""
    totals = customer_months.groupBy("year_month").agg(
        F.count("*").alias("buyers"),
        F.sum("gross").alias("gross"),
        F.sum("returned").alias("returned"),
        F.sum("net").alias("net"),
    )
    return totals.orderBy("year_month").select("year_month", "buyers", *money_columns(with_rate=True))


def product_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per product and order month."""
    return (
        revenue_totals(lines, "product_id", "year_month")
        .orderBy("product_id", "year_month")
        .select("product_id", "year_month", *money_columns(with_rate=False))
    )


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Units sold and returned per product and the returned share of gross revenue."""
    totals = lines.groupBy("product_id").agg(
        F.sum("qty").alias("units_sold"),
        F.sum("returned_qty").alias("units_returned"),
        F.sum("line_gross_amount").alias("gross"),
        F.sum("line_returned_amount").alias("returned"),
    )
    return totals.orderBy("product_id").select(
        "product_id",
        "units_sold",
        "units_returned",
        as_double(F.col("gross")).alias("gross_revenue"),
        as_double(F.col("returned")).alias("returned_amount"),
        ratio_half_away(F.col("returned"), F.col("gross")).alias("returned_rate"),
    )


def revenue_by_customer_year(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Revenue per customer for every calendar year, each year computed like the 2024 report.

    A year's report only sees that year's orders, so all years come out of one pass that keeps the
    year of each paid order as an extra grouping key.
    """
    paid = orders.where(F.col("status") == "paid").select(
        "order_id", "customer_id", F.year("order_date").alias("year")
    )
    lines = value_merged_lines(paid, items, returns)
    return (
        revenue_totals(lines, "year", "customer_id")
        .orderBy("year", F.col("net").desc(), "customer_id")
        .select("year", "customer_id", *money_columns(with_rate=True))
    )
