"""Two propensity models trained with Spark MLlib on features built from the order feed.

* Return propensity: for each merged line of a paid order, the chance that some of it is returned.
* Next-month purchase: for each customer active in a month, the chance of buying again in the
  following calendar month.

Both split by time, never at random: the model learns from earlier orders and is scored on later
ones, as it would be used. Features are built with DataFrame aggregations and windows (per order,
per customer; each window partition holds one customer's months or one order's lines, so no
partition grows with the data), and target encodings use the training period only. Training is
MLlib's distributed logistic regression over a persisted feature table.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_index, year_month
from orderlens.schemas import KEY, MONEY


@dataclass(frozen=True)
class TimeSplit:
    """Rows dated in ``[train_start, test_start)`` train the model; ``[test_start, test_end)`` test it."""

    train_start: dt.date
    test_start: dt.date
    test_end: dt.date

    def role(self, date_col: Column) -> Column:
        return (
            F.when((date_col >= F.lit(self.train_start)) & (date_col < F.lit(self.test_start)), F.lit("train"))
            .when((date_col >= F.lit(self.test_start)) & (date_col < F.lit(self.test_end)), F.lit("test"))
        )


# Sales of 2023 to mid-2024 train; the second half of 2024 is held out. Later sales are left out,
# since many of their returns have not arrived yet.
RETURN_SPLIT = TimeSplit(dt.date(2023, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1))
# Customer-months up to mid-2024 train; later months, up to the last one whose next month is
# fully known, are held out.
PURCHASE_SPLIT = TimeSplit(dt.date(2023, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 6, 1))


def _log1p_pos(col: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(0.0)))


def return_line_features(
    orders: DataFrame, items: DataFrame, returns: DataFrame, split: TimeSplit = RETURN_SPLIT, known: DataFrame | None = None
) -> DataFrame:
    """One row per merged line of a paid order dated in the split, with label ``returned``.

    A line counts as returned when its returned quantity (all return rows of the pair) is above 0. For
    training lines only ``known`` returns count, those recorded by the time of training (by default all).

    Lines and returns are placed by order once; merging them and counting an order's lines happen there.
    """
    paid = orders.where(F.col("status") == "paid").select(
        "order_id", "customer_id", "order_date", split.role(F.col("order_date")).alias("role")
    ).where(F.col("role").isNotNull())
    known = (returns if known is None else known).select(*KEY, F.col("returned_qty").alias("known_qty"))
    sold = items.select(*KEY, F.coalesce("qty", F.lit(0).cast("long")).alias("qty"), "unit_price")
    recorded = sold.unionByName(returns.select(*KEY, "returned_qty"), allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    merged = (
        recorded.join(paid, "order_id")
        .groupBy(*paid.columns, "product_id")
        .agg(
            F.sum("qty").alias("qty"),
            F.max("unit_price").alias("unit_price"),
            F.count("qty").alias("recorded_rows"),
            F.sum("returned_qty").alias("returned_qty"),
            F.sum("known_qty").alias("known_qty"),
        )
        .where(F.col("recorded_rows") > 0)  # returns of what the order never held
    )
    returned_units = F.when(F.col("role") == "train", F.col("known_qty")).otherwise(F.col("returned_qty"))
    per_order = Window.partitionBy("order_id")
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast(MONEY))
    return merged.select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "role",
        (F.coalesce(returned_units, F.lit(0)) > 0).cast("double").alias("returned"),
        _log1p_pos(F.col("qty")).alias("log_qty"),
        (F.col("qty") <= 0).cast("double").alias("qty_not_positive"),
        _log1p_pos(price).alias("log_price"),
        (price <= 0).cast("double").alias("price_not_positive"),
        _log1p_pos(F.col("qty") * price).alias("log_gross"),
        (F.col("recorded_rows") - 1).cast("double").alias("extra_rows"),
        F.log1p(F.count("*").over(per_order).cast("double")).alias("log_order_lines"),
    )


RETURN_FEATURES = [
    "log_qty",
    "qty_not_positive",
    "log_price",
    "price_not_positive",
    "log_gross",
    "extra_rows",
    "log_order_lines",
    "product_rate",
    "customer_rate",
]


def with_return_encodings(lines: DataFrame, weight: float = 20.0) -> DataFrame:
    """Add the product's and the customer's return rates, learnt from training rows only.

    Rates are shrunk toward the training base rate with ``weight`` pseudo-rows. A training row's
    own label is left out of its rates (leave-one-out), so the model cannot learn from a feature
    that already contains the answer; held-out rows use all training rows.
    """
    train = lines.where(F.col("role") == "train")
    prior = train.agg(F.avg("returned")).scalar()
    own = F.when(F.col("role") == "train", F.col("returned")).otherwise(F.lit(0.0))
    counted = F.when(F.col("role") == "train", F.lit(1.0)).otherwise(F.lit(0.0))
    out = lines
    for key, name in (("product_id", "product_rate"), ("customer_id", "customer_rate")):
        stats = train.groupBy(key).agg(F.sum("returned").alias("_s"), F.count("*").cast("double").alias("_n"))
        out = (
            out.join(stats, key, "left")
            .withColumn(
                name,
                (F.coalesce(F.col("_s"), F.lit(0.0)) - own + prior * F.lit(weight))
                / (F.coalesce(F.col("_n"), F.lit(0.0)) - counted + F.lit(weight)),
            )
            .drop("_s", "_n")
        )
    return out


def customer_month_features(known_lines: DataFrame, paid_lines: DataFrame, split: TimeSplit = PURCHASE_SPLIT) -> DataFrame:
    """One row per customer and month with a paid order that has lines, with label
    ``bought_next_month`` and features from that customer's history up to the month.

    Features read ``known_lines``, each month's lines as they stood when the month ended, so a model
    never learns from what arrives after the prediction is due. The label reads all ``paid_lines``.
    """
    next_month = paid_lines.select(
        "customer_id", (month_index(F.col("year_month")) - 1).alias("m"), F.lit(1.0).alias("bought_next_month")
    ).distinct()
    months = known_lines.groupBy("customer_id", "year_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_gross_amount").alias("gross"),
        F.sum("line_returned_amount").alias("returned"),
    )
    history = Window.partitionBy("customer_id").orderBy("m")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    recent = Window.partitionBy("customer_id").orderBy("m").rangeBetween(-2, 0)
    staged = months.withColumn("m", month_index(F.col("year_month")))
    features = staged.select(
        "customer_id",
        "year_month",
        "m",
        split.role(F.to_date(F.concat(F.col("year_month"), F.lit("-01")))).alias("role"),
        (F.col("m") - F.min("m").over(history)).cast("double").alias("months_since_first"),
        F.log1p(F.count("*").over(so_far).cast("double")).alias("log_active_months"),
        F.log1p(F.sum("orders").over(so_far).cast("double")).alias("log_orders_so_far"),
        F.coalesce((F.col("m") - F.lag("m").over(history)).cast("double"), F.lit(0.0)).alias("gap_months"),
        F.count("*").over(recent).cast("double").alias("active_last_3"),
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        _log1p_pos(F.col("gross")).alias("log_gross"),
        (F.col("returned") / F.greatest(F.col("gross"), F.lit(1).cast(MONEY))).cast("double").alias("return_share"),
    )
    return features.join(next_month, ["customer_id", "m"], "left").drop("m").fillna(0.0, ["bought_next_month"])


PURCHASE_FEATURES = [
    "months_since_first",
    "log_active_months",
    "log_orders_so_far",
    "gap_months",
    "active_last_3",
    "log_orders",
    "log_gross",
    "return_share",
]


def fit_logistic(train: DataFrame, features: list[str], label: str) -> PipelineModel:
    """Standardised features into an L2-regularised logistic regression."""
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame, keep: list[str], label: str, name: str) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(*keep, F.col(label), vector_to_array("probability")[1].alias(name))


def evaluate(scored: DataFrame, label: str, probability: str) -> dict[str, float]:
    """Held-out metrics: area under ROC, log loss, and the log loss of always predicting the base rate."""
    eps = 1e-12
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    stats = scored.agg(
        F.count("*").alias("rows"),
        F.avg(y).alias("rate"),
        F.avg(F.col(probability)).alias("mean_probability"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    ).first()
    rate = min(max(stats["rate"], eps), 1 - eps)
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=probability, labelCol=label, metricName="areaUnderROC"
    ).evaluate(scored)
    return {
        "rows": float(stats["rows"]),
        "rate": float(stats["rate"]),
        "mean_probability": float(stats["mean_probability"]),
        "log_loss": float(stats["log_loss"]),
        "base_log_loss": float(base),
        "auc": float(auc),
    }

