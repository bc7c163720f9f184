"""Approximate reports with stated error bounds, built on Spark's mergeable sketches.

Every estimate here is computed from per-partition summaries that merge in the shuffle, so memory
per task is bounded by the sketch size, not by the data:

* distinct counts use HyperLogLog: ``approx_count_distinct`` with a 1% relative standard error
  (a 5% bound is five standard errors), and DataSketches HLL sketches (``hll_sketch_agg``) where
  sketches must be built per customer and then merged per cohort;
* quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) whose rank error is at most
  ``n / accuracy``; with accuracy 10,000 that is 0.01% of the rows, well inside a 1% bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
# Relative standard error of the HyperLogLog distinct counts.
DISTINCT_RSD = 0.01
# log2 of the register count of DataSketches HLL sketches: 2^14 registers, about 0.8% error.
HLL_LG_K = 14


def approx_active_buyers_by_month(active_months: DataFrame) -> DataFrame:
    """Estimated distinct buyers per month, from (customer, month) rows with repeats allowed."""
    return (
        active_months.groupBy("year_month")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("buyers_estimate"))
        .orderBy("year_month")
    )


def approx_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Median and 90th percentile of gross order value per month, with the exact order count.

    Order values are exact decimal sums per order (one shuffle on the order id); the quantiles of
    each month come from one summary per month, merged across partitions.
    """
    orders = lines.groupBy("order_id", "year_month").agg(F.sum("line_gross_amount").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        orders.groupBy("year_month")
        .agg(F.count("*").alias("n_orders"), q.alias("q"))
        .select(
            "year_month",
            "n_orders",
            F.get("q", 0).cast("double").alias("p50"),
            F.get("q", 1).cast("double").alias("p90"),
        )
        .orderBy("year_month")
    )


def top_products_by_units(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all merged units sold, with their units.

    The per-product totals are exact: partial aggregation sums each product inside every task
    before the shuffle, so even a best seller on a tenth of all lines sends one row per task. The
    grand total is a one-row aggregate of those totals, used as a scalar subquery.
    """
    units = lines.groupBy("product_id").agg(F.sum("qty").alias("units"))
    total = units.agg(F.sum("units")).scalar()
    return (
        units.where(F.col("units") >= total * F.lit(share))
        .select("product_id", F.col("units").cast("long").alias("units_estimate"))
        .orderBy(F.col("units_estimate").desc(), "product_id")
    )


def approx_distinct_products_per_cohort(lines: DataFrame) -> DataFrame:
    """Estimated distinct products bought per revenue cohort, without joining lines to cohorts.

    One aggregation per customer yields both the cohort (first month with revenue lines) and a
    sketch of the products bought; sketches are then merged per cohort. A customer with a huge
    number of lines, such as a shared guest account, is combined map-side like any other.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.min("year_month").alias("cohort_month"),
        F.hll_sketch_agg("product_id", HLL_LG_K).alias("products"),
    )
    return (
        per_customer.groupBy("cohort_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("products")).cast("long").alias("products_estimate"))
        .orderBy("cohort_month")
    )


def approx_customer_net_quantiles(customer_totals: DataFrame) -> DataFrame:
    """Deciles 1-9 of net revenue per customer, from one quantile summary over all customers."""
    deciles = [d / 10 for d in range(1, 10)]
    q = F.percentile_approx("net", deciles, QUANTILE_ACCURACY).alias("q")
    return (
        customer_totals.agg(q)
        .select(F.posexplode("q").alias("i", "v"))
        .select((F.col("i") + 1).cast("int").alias("decile"), F.col("v").cast("double").alias("net_at_decile"))
        .orderBy("decile")
    )
