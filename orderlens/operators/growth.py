"""What makes revenue grow or fall from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod, as_double, year_month


def revenue_change_drivers(lines: DataFrame, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each month's change in gross revenue, split into units sold, prices, and products that came or went.

    A product's month counts twice: as itself, and as the month before the next one. Adding up both pairs
    every month with its predecessor without a join. All months of the period but the first have a row.
    """
    month = F.trunc("order_date", "month")
    sold = lines.groupBy("product_id", month.alias("month")).agg(F.sum("qty").alias("units"), F.sum("line_gross_amount").alias("gross"))
    now = sold.select("product_id", "month", F.col("units").alias("u1"), F.col("gross").alias("g1"))
    before = sold.select("product_id", F.add_months("month", 1).alias("month"), F.col("units").alias("u0"), F.col("gross").alias("g0"))
    pairs = now.unionByName(before, allowMissingColumns=True).groupBy("product_id", "month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("u0", "u1", "g0", "g1")))

    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    u0, u1, g0, g1 = (F.col(c).cast("double") for c in ("u0", "u1", "g0", "g1"))
    effects = pairs.groupBy("month").agg(
        as_double(F.sum(F.col("g1") - F.col("g0"))).alias("gross_change"),
        F.sum(F.when(both, (u1 - u0) * g0 / u0).otherwise(0.0)).alias("volume_effect"),
        F.sum(F.when(both, g1 - u1 * g0 / u0).otherwise(0.0)).alias("price_effect"),
        as_double(F.sum(F.when(~both, F.col("g1") - F.col("g0")).otherwise(0))).alias("assortment_effect"),
    )
    first = F.add_months(F.trunc(F.lit(period.start), "month"), 1)
    months = lines.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(F.lit(period.end), 1), F.expr("interval 1 month"))).alias("month"))
    names = ["gross_change", "volume_effect", "price_effect", "assortment_effect"]
    return months.join(effects, "month", "left").select(year_month(F.col("month")).alias("year_month"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in names))
