"""Transforms of the order feed for streaming queries.

Each function is an ordinary DataFrame function: inside a streaming query it runs on a streaming
DataFrame (aggregations keep their running state in Spark's state store), and on a static
DataFrame it gives the same answer in one pass, which is how the tests recount a whole table.
All aggregations are built-in, so they run inside the JVM with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import MICROS_PER_DAY, utc_date, utc_midnight_micros
from orderlens.operators.base_tables import valid_order_rows
from orderlens.operators.quality import row_level_item_issues
from orderlens.schemas import KEY, ORDER_STATUSES

LATE_AFTER_SECONDS = 2 * 24 * 3600


def _count_where(condition) -> F.Column:
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("long")


def hourly_arrival_counts(order_headers: DataFrame) -> DataFrame:
    """Order rows per whole UTC hour of arrival: all rows, paid rows and invalid rows."""
    status = F.col("status")
    invalid = F.col("order_date").isNull() | status.isNull() | ~status.isin(*ORDER_STATUSES)
    return (
        order_headers.groupBy(F.window("loaded_at", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("rows"),
            _count_where(status == "paid").alias("paid_rows"),
            _count_where(invalid).alias("invalid_rows"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rows",
            "paid_rows",
            "invalid_rows",
        )
    )


def late_order_arrivals(order_headers: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Each order row arriving more than ``late_after_seconds`` after 00:00 UTC of its order date,
    with the whole days it is late. Stateless: every input row is judged on its own."""
    behind = F.unix_micros("loaded_at") - utc_midnight_micros(F.col("order_date"))
    return order_headers.where(
        F.col("order_date").isNotNull() & (behind > F.lit(late_after_seconds * 1_000_000))
    ).select(
        "order_id",
        "order_date",
        "loaded_at",
        F.floor(behind / F.lit(MICROS_PER_DAY)).cast("long").alias("days_late"),
    )


def arrival_lag_by_day(order_headers: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per UTC arrival day: dated rows, the largest lag behind the order date, and late rows."""
    dated = order_headers.where(F.col("order_date").isNotNull()).select(
        utc_date(F.col("loaded_at")).alias("load_date"), "order_date"
    )
    lag = F.datediff("load_date", "order_date")
    return dated.groupBy("load_date").agg(
        F.count("*").alias("rows"),
        F.max(lag).cast("long").alias("max_lag_days"),
        _count_where(lag > late_after_days).alias("late_rows"),
    )


def item_issue_counts_by_day(order_lines: DataFrame) -> DataFrame:
    """Row-level order-item findings per UTC arrival day and issue type."""
    dated = order_lines.withColumn("load_date", utc_date(F.col("loaded_at")))
    findings = row_level_item_issues(dated, carry=("load_date",))
    return findings.groupBy("load_date", "issue_type").agg(F.count("*").alias("cnt"))


def sale_and_return_totals(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Per order-product pair: total sold quantity (NULL as 0) and total non-null returned quantity.

    Both feeds are brought to one shape and unioned before a single aggregation, so a streaming
    query keeps one state row per pair however the two feeds interleave. ``returned_qty`` stays
    NULL until a return with a quantity arrives.
    """
    none = F.lit(None).cast("long")
    sales = order_lines.select(*KEY, F.coalesce("qty", F.lit(0).cast("long")).alias("sold"), none.alias("returned"))
    returns = return_lines.select(*KEY, F.lit(0).cast("long").alias("sold"), F.col("returned_qty").alias("returned"))
    return (
        sales.unionByName(returns)
        .groupBy(*KEY)
        .agg(F.sum("sold").alias("sold_qty"), F.sum("returned").alias("returned_qty"))
    )


def first_arrivals(order_headers: DataFrame) -> DataFrame:
    """The first valid arrival of each order id: the earliest ``loaded_at``, ties going to the lowest
    customer id, then order date, then status.

    In a streaming query a micro-batch emits only the orders whose first arrival is new or has changed.
    The state keeps, with each winner, the time of the micro-batch that brought it; later copies of the
    same row lose to it and emit nothing.
    """
    winner = F.min(F.struct("loaded_at", "customer_id", "order_date", "status", "seen_at"))
    return (
        valid_order_rows(order_headers)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("order_id")
        .agg(winner.alias("w"))
        .where(F.col("w.seen_at") == F.current_timestamp())
        .select("order_id", "w.customer_id", "w.order_date", "w.status")
    )


FEEDS = ("order_headers", "order_lines", "return_lines")
_FEED_COLUMNS = {
    "order_id": "long",
    "customer_id": "long",
    "order_date": "date",
    "status": "string",
    "product_id": "long",
    "qty": "long",
    "unit_price": "decimal(18,2)",
    "returned_qty": "long",
    "loaded_at": "timestamp",
}


def revenue_feed(order_headers: DataFrame, order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """The three revenue feeds as one stream of tagged rows, so one query sees them together."""

    def tagged(df: DataFrame, feed: str) -> DataFrame:
        cols = [
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in _FEED_COLUMNS.items()
        ]
        return df.select(F.lit(feed).alias("feed"), *cols)

    return (
        tagged(order_headers, "order_headers")
        .unionByName(tagged(order_lines, "order_lines"))
        .unionByName(tagged(return_lines, "return_lines"))
    )


def split_revenue_feed(rows: DataFrame, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """The rows of each feed back in that feed's own columns."""
    return {
        feed: rows.where(F.col("feed") == feed).select(*schemas[feed].fieldNames()) for feed in FEEDS
    }
