"""Order history over arrival time: latest-wins merges, version history, month-close snapshots.

Every operator here is a pure DataFrame function; the stored tables that accumulate batches live
in :mod:`orderlens.plans.history_jobs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    DEFAULT_PERIOD,
    ReportPeriod,
    ratio_half_away,
    utc_midnight_micros,
    year_month,
)
from orderlens.operators.base_tables import first_valid_orders, order_items, stored_returns, valid_order_rows
from orderlens.operators.revenue import customer_month_totals, value_merged_lines
from orderlens.sources.raw import RawTables

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]


def latest_valid_orders(rows: DataFrame) -> DataFrame:
    """Per order id the valid row with the latest ``loaded_at``; ties go to the lowest customer id,
    then the earliest order date, then the status in byte order. ``loaded_at`` is kept as
    ``updated_at``.

    The winner is one ``min`` over a struct whose first field is the negated arrival time, so the
    merge is associative, commutative and idempotent: any batching of the rows, in any order and
    with replays, gives the same table.
    """
    key = F.struct(
        (-F.unix_micros("loaded_at")).alias("neg_loaded"),
        "customer_id",
        "order_date",
        "status",
        "loaded_at",
    )
    return (
        valid_order_rows(rows)
        .groupBy("order_id")
        .agg(F.min(key).alias("w"))
        .select("order_id", "w.customer_id", "w.order_date", "w.status", F.col("w.loaded_at").alias("updated_at"))
    )


def merge_latest_orders(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Merge arriving order rows into the current table (rows of :func:`latest_valid_orders`)."""
    rows = arriving.select(*ORDER_COLUMNS, "loaded_at")
    if current is not None:
        rows = current.select(*ORDER_COLUMNS, F.col("updated_at").alias("loaded_at")).unionByName(rows)
    return latest_valid_orders(rows)


def order_events(rows: DataFrame) -> DataFrame:
    """Valid order rows reduced to one per (order id, arrival time): the first by customer id,
    order date and status. The input of the version history; merging is idempotent."""
    return (
        valid_order_rows(rows)
        .groupBy("order_id", "loaded_at")
        .agg(F.min(F.struct("customer_id", "order_date", "status")).alias("v"))
        .select("order_id", "loaded_at", "v.customer_id", "v.order_date", "v.status")
    )


def order_versions(events: DataFrame) -> DataFrame:
    """Version history from order events: a new version whenever customer, date or status change.

    Windows run per order id over that order's events only.
    """
    by_arrival = Window.partitionBy("order_id").orderBy("loaded_at")
    values = F.struct("customer_id", "order_date", "status")
    changed = events.withColumn("_prev", F.lag(values).over(by_arrival)).where(
        F.col("_prev").isNull() | (F.col("_prev") != values)
    )
    return changed.select(
        *ORDER_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_arrival).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def month_close_micros(date_col: Column) -> Column:
    """00:00 UTC on the 6th day of the month after the date's month, in epoch microseconds."""
    close_day = F.date_add(F.add_months(F.trunc(date_col, "month"), 1), 5)
    return utc_midnight_micros(close_day)


def month_end_micros(date_col: Column) -> Column:
    """00:00 UTC on the first day of the month after the date's month, in epoch microseconds."""
    return utc_midnight_micros(F.add_months(F.trunc(date_col, "month"), 1))


def lines_known_by(raw: RawTables, cut: Callable[[Column], Column], period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Valued lines of paid orders as they stood at a time that depends on the order's month, in one pass.

    ``cut`` turns the order date into that time; the snapshot keeps the rows that arrived before it. The stored order of a snapshot
    is the overall first valid arrival if that arrived before the cut, else the order is absent;
    and every order belongs to exactly one month. So each order, its lines and its returns are cut
    at the time for the order's own month, and all months come out of a single join and
    aggregation instead of one full recomputation per month.
    """
    orders = first_valid_orders(raw.order_headers).withColumn("_close", cut(F.col("order_date")))
    paid = orders.where(
        (F.col("status") == "paid")
        & period.contains(F.col("order_date"))
        & (F.unix_micros("loaded_at") < F.col("_close"))
    ).select("order_id", "customer_id", "order_date", "_close")
    cuts = paid.select("order_id", "_close")

    def before_close(df: DataFrame) -> DataFrame:
        return df.join(cuts, "order_id").where(F.unix_micros("loaded_at") < F.col("_close")).drop("_close")

    return value_merged_lines(
        paid.drop("_close"),
        order_items(before_close(raw.order_lines)),
        stored_returns(before_close(raw.return_lines)),
        placed=True,
    ).withColumn("year_month", year_month(F.col("order_date")))


def net_at_month_close(raw: RawTables, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Net revenue per order month as it stood at that month's close."""
    lines = lines_known_by(raw, month_close_micros, period)
    return customer_month_totals(lines).groupBy("year_month").agg(F.sum("net").alias("net"))


def monthly_revenue_restatement(
    final_customer_months: DataFrame, at_close: DataFrame
) -> DataFrame:
    """Net at month close against the final net per month, the restated amount and its share."""
    final = final_customer_months.groupBy("year_month").agg(F.sum("net").alias("final"))
    zero = F.lit(0).cast("decimal(38,2)")
    both = (
        final.select("year_month", "final", zero.alias("close"))
        .unionByName(at_close.select("year_month", zero.alias("final"), F.col("net").alias("close")))
        .groupBy("year_month")
        .agg(F.sum("close").alias("close"), F.sum("final").alias("final"))
        .withColumn("restated", F.col("final") - F.col("close"))
    )
    return both.orderBy("year_month").select(
        "year_month",
        F.col("close").cast("double").alias("net_at_close"),
        F.col("final").cast("double").alias("net_final"),
        F.col("restated").cast("double").alias("restated_amount"),
        ratio_half_away(F.col("restated"), F.col("final")).alias("late_share"),
    )
