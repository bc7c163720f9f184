"""Model jobs: feature tables written to the shared work folder, a model fitted on the training
rows, and the held-out rows scored.

Writing the feature table once cuts the lineage before MLlib's iterations read it many times, and
a lost executor then only costs re-reading Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import ReportPeriod
from orderlens.operators import customer_value, demand, history, propensity
from orderlens.plans.inputs import ReportInputs
from orderlens.plans.storage import TableStore, new_version


def _stored(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore.for_dataset(spark, base_dir, f"models/{name}/{new_version()}")
    store.write("features", df)
    return store.read("features")


def return_propensity_features(
    spark: SparkSession, base_dir: str, split: propensity.TimeSplit = propensity.RETURN_SPLIT
) -> DataFrame:
    base = ReportInputs.read(spark, base_dir).base
    known = ReportInputs.read(spark, base_dir, as_of=dt.datetime.combine(split.test_start, dt.time())).base.returns
    lines = propensity.return_line_features(base.orders, base.items, base.returns, split, known)
    return _stored(spark, base_dir, "return_propensity", propensity.with_return_encodings(lines))


def return_propensity_model(
    spark: SparkSession, base_dir: str, split: propensity.TimeSplit = propensity.RETURN_SPLIT
) -> DataFrame:
    """Held-out order lines (second half of 2024) with whether they were returned and the model's
    return probability, trained on earlier sales."""
    features = return_propensity_features(spark, base_dir, split)
    model = propensity.fit_logistic(features.where(F.col("role") == "train"), propensity.RETURN_FEATURES, "returned")
    keep = ["order_id", "product_id", "customer_id", "order_date"]
    return propensity.score(model, features.where(F.col("role") == "test"), keep, "returned", "return_probability")


def next_month_purchase_features(
    spark: SparkSession, base_dir: str, split: propensity.TimeSplit = propensity.PURCHASE_SPLIT
) -> DataFrame:
    period = ReportPeriod(split.train_start, (split.test_end + dt.timedelta(days=31)).replace(day=1))
    inputs = ReportInputs.read(spark, base_dir, period)
    known = history.lines_known_by(inputs.raw, history.month_end_micros, period)
    return _stored(spark, base_dir, "next_month_purchase", propensity.customer_month_features(known, inputs.lines, split))


def next_month_purchase_model(
    spark: SparkSession, base_dir: str, split: propensity.TimeSplit = propensity.PURCHASE_SPLIT
) -> DataFrame:
    """Held-out customer-months (mid-2024 to May 2025) with whether the customer bought in the
    next month and the model's probability, trained on earlier months."""
    features = next_month_purchase_features(spark, base_dir, split)
    model = propensity.fit_logistic(
        features.where(F.col("role") == "train"), propensity.PURCHASE_FEATURES, "bought_next_month"
    )
    keep = ["customer_id", "year_month"]
    return propensity.score(
        model, features.where(F.col("role") == "test"), keep, "bought_next_month", "purchase_probability"
    )


def customer_value_features(spark: SparkSession, base_dir: str, start: dt.date) -> DataFrame:
    """What was known of each customer on ``start``, returns recorded later left out."""
    months = _customer_months(spark, base_dir, customer_value.months_from(start, -customer_value.HISTORY), start, start)
    return customer_value.value_features(months, start)


def customer_value_outcomes(spark: SparkSession, base_dir: str, start: dt.date, known: dt.date | None = None) -> DataFrame:
    """``customer_id`` and ``net``, what they brought in the forecast span from ``start``, as known on a day."""
    months = _customer_months(spark, base_dir, start, customer_value.months_from(start, customer_value.AHEAD), known)
    return months.groupBy("customer_id").agg(F.sum("net").cast("double").alias("net"))


def _customer_months(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date, known: dt.date | None) -> DataFrame:
    as_of = dt.datetime.combine(known, dt.time()) if known else None
    return ReportInputs.read(spark, base_dir, ReportPeriod(start, end), as_of).customer_months


def customer_value_forecast(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Each recent buyer's expected net revenue in the three months from ``start``, beside their past average.

    The model learns from the three months before ``start``: what was known when they began, and what came.
    """
    earlier = customer_value.months_from(start, -customer_value.AHEAD)
    outcomes = customer_value_outcomes(spark, base_dir, earlier, known=start)
    examples = customer_value_features(spark, base_dir, earlier).join(outcomes, "customer_id", "left").fillna(0.0, ["net"])
    model = customer_value.fit(_stored(spark, base_dir, "customer_value", examples))
    return customer_value.forecast(model, customer_value_features(spark, base_dir, start))


def ordered_units(spark: SparkSession, base_dir: str, start: dt.date, end: dt.date, known: dt.date | None = None) -> DataFrame:
    """The lines ordered from ``start`` until before ``end``, as known on a day."""
    as_of = dt.datetime.combine(known, dt.time()) if known else None
    base = ReportInputs.read(spark, base_dir, as_of=as_of).base
    return demand.ordered_units(base.orders, base.items, start, end)


def product_demand_forecast(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """The units of each product sold in the past year that will be ordered in each of the four weeks from ``start``.

    The model learns from the four weeks before ``start``: what was known when they began, and what was ordered.
    """
    year, ahead = dt.timedelta(weeks=demand.SPANS[-1]), dt.timedelta(weeks=demand.AHEAD)
    earlier = start - ahead
    before = ordered_units(spark, base_dir, earlier - year, earlier, known=earlier)
    lines = _stored(spark, base_dir, "ordered_units", ordered_units(spark, base_dir, start - year, start, known=start))
    most = demand.highest_usual_units(lines)
    since = lines.where(F.col("order_date") >= F.lit(earlier)).groupBy("product_id").agg(F.sum(F.least("units", F.lit(most))).alias("units"))
    examples = demand.product_averages(before, earlier, most).join(since, "product_id", "left").fillna(0.0, ["units"])
    model = demand.fit(_stored(spark, base_dir, "product_demand", examples))
    return demand.forecast(model, demand.product_averages(lines, start, most), demand.week_shares(lines, start), start)
