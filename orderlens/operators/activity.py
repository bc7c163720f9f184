"""How many customers buy, day by day, and how soon they come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod, year_month


def rolling_active_buyers(orders: DataFrame, period: ReportPeriod = DEFAULT_PERIOD, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day of the period, the exact number of distinct buyers in the trailing ``windows`` of days.

    A purchase makes its customer active for as many days as the window has, or until their next purchase,
    which takes over. Cut like this, a customer's active stretches don't overlap, so the buyers of a day are
    the stretches begun less the stretches ended. Nothing is copied per day of a window.
    """
    start, end = F.lit(period.start), F.lit(period.end)
    paid = orders.where(
        (F.col("status") == "paid") & (F.col("order_date") > F.lit(period.start - dt.timedelta(days=max(windows)))) & (F.col("order_date") < end)
    )
    days = paid.select("customer_id", F.col("order_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    stretches = days.select("day", following.alias("next"))

    def changes(width: int) -> Column:
        """The day on which a stretch begins to count, at the earliest the first of the period, and the day after its last."""
        until = F.least(F.date_add("day", width), "next")  # passes over a missing next purchase

        def change(day: Column, by: int) -> Column:
            return F.struct(day.alias("day"), F.lit(width).alias("width"), F.lit(by).cast("long").alias("change"))

        return F.when(until > start, F.array(change(F.greatest("day", start), 1), change(until, -1)))

    steps = stretches.select(F.explode(F.flatten(F.array_compact(F.array(*map(changes, windows))))).alias("step")).select("step.*")
    each = [F.sum(F.when(F.col("width") == width, F.col("change")).otherwise(0)).alias(f"buyers_{width}d") for width in windows]
    calendar = orders.sparkSession.range(1).select(F.explode(F.sequence(start, F.date_sub(end, 1))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(steps.groupBy("day").agg(*each), "day", "left").select(
        "day", *(F.coalesce(F.sum(f"buyers_{width}d").over(so_far), F.lit(0)).alias(f"buyers_{width}d") for width in windows)
    )


def repeat_purchase_curve(paid: DataFrame, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per cohort, the share of customers who bought a second time within so many days (Kaplan-Meier).

    ``paid`` holds the period's paid orders. Those of one day are one purchase. A customer who hasn't come back
    is watched until the period ends and then leaves the count, so late joiners don't pass for lost ones.
    """
    days = paid.select("customer_id", F.col("order_date").alias("day")).distinct()
    in_order = Window.partitionBy("customer_id").orderBy("day")
    firsts = days.select("day", F.lead("day").over(in_order).alias("next"), F.row_number().over(in_order).alias("at")).where("at = 1")
    watched = F.coalesce("next", F.lit(period.end - dt.timedelta(days=1)))
    left = firsts.groupBy(year_month(F.col("day")).alias("cohort_month"), F.date_diff(watched, "day").alias("days_since_first")).agg(
        F.count("*").alias("left"), F.count("next").alias("returned")
    )
    cohort = Window.partitionBy("cohort_month")
    at_risk = F.sum("left").over(cohort.orderBy(F.desc("days_since_first")))
    returns = left.withColumn("at_risk", at_risk).where("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(cohort.orderBy("days_since_first"))
    return returns.select("cohort_month", "days_since_first", "at_risk", "returned", (1 - stayed_away).alias("share_returned"))
