"""Forecast of what each customer will bring in over the coming months.

Most customers buy nothing in a given quarter and a few buy a lot. So the forecast has two parts: the chance
that a customer brings in anything, and the amount if they do, learnt on its logarithm. Their product
is the expected amount.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_index

HISTORY, AHEAD = 12, 3  # months looked back on, months forecast
FEATURES = ["log_recent", "log_year", "bought_recently", "log_active_months", "months_since_last", "returned_share"]


def months_from(day: dt.date, months: int) -> dt.date:
    """The first of the month that many months away."""
    years, month = divmod(day.month - 1 + months, 12)
    return dt.date(day.year + years, month + 1, 1)


def value_features(customer_months: DataFrame, start: dt.date) -> DataFrame:
    """One row per customer with purchases in the ``HISTORY`` months before ``start``, the first of a month.

    ``customer_months`` holds the exact totals of those months. ``past_average`` is the customer's net
    revenue in an average span of ``AHEAD`` months.
    """
    ago = F.lit(start.year * 12 + start.month - 1) - month_index(F.col("year_month"))

    def positive_log(amount: str) -> Column:
        return F.log1p(F.greatest(F.col(amount).cast("double"), F.lit(0.0)))

    totals = customer_months.groupBy("customer_id").agg(
        F.sum(F.when(ago <= AHEAD, F.col("net")).otherwise(0)).alias("recent"),
        F.sum("net").alias("year"),
        F.sum("gross").cast("double").alias("gross"),
        F.sum("returned").cast("double").alias("returned"),
        F.count("*").alias("active_months"),
        F.min(ago).cast("double").alias("months_since_last"),
    )
    return totals.select(
        "customer_id",
        (F.col("year").cast("double") * AHEAD / HISTORY).alias("past_average"),
        positive_log("recent").alias("log_recent"),
        positive_log("year").alias("log_year"),
        (F.col("recent") > 0).cast("double").alias("bought_recently"),
        F.log("active_months").alias("log_active_months"),
        "months_since_last",
        F.when(F.col("gross") > 0, F.least(F.col("returned") / F.col("gross"), F.lit(1.0))).otherwise(0.0).alias("returned_share"),
    )


@dataclass(frozen=True)
class ValueModel:
    steps: PipelineModel
    scale: float  # mean amount over the exponential of its predicted logarithm


def fit(examples: DataFrame, highest_share: float = 0.005) -> ValueModel:
    """Learns from ``FEATURES`` and ``net``; a span that ended with more returned than bought counts as 0.

    Of the amounts above 0, the ``highest_share`` counts as their lower bound, since single typing errors in
    prices are worth more than all other sales together.
    """
    bought = examples.where("net > 0")
    most = (bought.approxQuantile("net", [1 - highest_share], highest_share / 10) or [0.0])[0]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(examples).withColumn("bought", (F.col("net") > 0).cast("double"))
    amounts = rows.where("net > 0").withColumn("amount", F.least("net", F.lit(most))).withColumn("log_amount", F.log("amount"))
    chance = LogisticRegression(labelCol="bought", probabilityCol="chance", predictionCol="buys", rawPredictionCol="odds", regParam=0.001).fit(rows)
    amount = LinearRegression(labelCol="log_amount", predictionCol="predicted_log", regParam=0.001).fit(amounts)
    scale = amount.transform(amounts).agg(F.avg("amount") / F.avg(F.exp("predicted_log"))).first()[0]
    return ValueModel(PipelineModel([assembler, chance, amount]), scale)


def forecast(model: ValueModel, features: DataFrame) -> DataFrame:
    """``customer_id``, ``past_average``, ``purchase_chance`` and ``expected_net`` of the coming span."""
    chance = vector_to_array("chance")[1]
    expected = chance * F.exp("predicted_log") * model.scale
    return model.steps.transform(features).select("customer_id", "past_average", chance.alias("purchase_chance"), expected.alias("expected_net"))
