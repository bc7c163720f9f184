"""Forecast of the units of each product that will be ordered in the coming weeks.

Most products sell a few times a year and a few sell daily, so one product's own recent weeks say little. A
regression over all products learns how far sales of the last weeks, months and year carry over to the
weeks that follow. The last year's course of sales then spreads the total over the single weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 4  # weeks forecast
SPANS = (4, 13, 52)  # weeks looked back on
FEATURES = [f"weekly_units_{weeks}w" for weeks in SPANS]
PAST_AVERAGE = FEATURES[-1]


def ordered_units(orders: DataFrame, items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``product_id``, ``order_date`` and ``units`` of each line ordered from ``start`` until before ``end``.

    Cancelled orders need no stock and don't count, nor do lines without a positive quantity.
    """
    wanted = orders.where((F.col("status") != "cancelled") & (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    lines = items.where("qty > 0").select("order_id", "product_id", F.col("qty").alias("units"))
    return lines.join(wanted.select("order_id", "order_date"), "order_id").drop("order_id")


def highest_usual_units(lines: DataFrame, highest_share: float = 0.005) -> float:
    """The quantity that all but ``highest_share`` of the lines keep within; beyond it lie typing errors."""
    return (lines.approxQuantile("units", [1 - highest_share], highest_share / 10) or [0.0])[0]


def product_averages(lines: DataFrame, start: dt.date, most: float) -> DataFrame:
    """``product_id`` and ``FEATURES``, its units in an average week, of each product sold in the year before ``start``.

    No line counts for more than ``most`` units.
    """
    units = F.least(F.col("units").cast("double"), F.lit(most))

    def average(weeks: int) -> Column:
        return F.sum(F.when(F.col("order_date") >= F.lit(start - dt.timedelta(weeks=weeks)), units).otherwise(0.0)) / weeks

    return lines.groupBy("product_id").agg(*(average(weeks).alias(name) for weeks, name in zip(SPANS, FEATURES)))


def week_shares(lines: DataFrame, start: dt.date) -> DataFrame:
    """``week`` (from 0) and ``share``: how last year's lines spread over the same ``AHEAD`` weeks.

    52 weeks earlier, so weekdays agree. Each week starts from an equal share worth 100 lines, so a young shop's few
    orders decide little.
    """
    begin = start - dt.timedelta(weeks=52)
    week = F.floor(F.date_diff("order_date", F.lit(begin)) / 7).cast("int")
    sold = lines.where(F.col("order_date") < F.lit(begin + dt.timedelta(weeks=AHEAD))).groupBy(week.alias("week")).agg(F.count("*").alias("n"))
    weeks = lines.sparkSession.range(AHEAD).select(F.col("id").cast("int").alias("week"))
    counts = weeks.join(sold, "week", "left").select("week", (F.coalesce("n", F.lit(0)) + 100).alias("n"))
    total = counts.agg(F.sum("n").alias("total"), F.collect_list(F.struct("week", "n")).alias("weeks"))
    return total.select("total", F.inline("weeks")).select("week", (F.col("n") / F.col("total")).alias("share"))


def fit(examples: DataFrame) -> PipelineModel:
    """Learns ``units``, ordered in ``AHEAD`` weeks, from ``FEATURES``; there must be at least one example.

    The more a product sells, the more its sales vary, so its error counts for less. With these weights the
    forecasts of all examples add up to the units that were ordered.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(labelCol="units", predictionCol="expected", weightCol="weight", solver="normal")
    weighted = assembler.transform(examples).withColumn("weight", 1 / F.col(PAST_AVERAGE))
    return PipelineModel([assembler, regression.fit(weighted)])


def forecast(model: PipelineModel, averages: DataFrame, shares: DataFrame, start: dt.date) -> DataFrame:
    """``product_id``, ``week_start``, ``expected_units`` and ``past_average``: ``AHEAD`` rows per product."""
    weeks = F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("week")
    expected = model.transform(averages).select("product_id", PAST_AVERAGE, F.greatest("expected", F.lit(0.0)).alias("expected"), weeks)
    return expected.join(F.broadcast(shares), "week").select(  # one row per week
        "product_id",
        F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
        (F.col("expected") * F.col("share")).alias("expected_units"),
        F.col(PAST_AVERAGE).alias("past_average"),
    )
