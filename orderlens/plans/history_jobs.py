"""Jobs over arrival time: current-orders merge, order version history, point-in-time and
month-close revenue, and the incrementally refreshed customer-month report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod, utc_date
from orderlens.operators import history
from orderlens.plans.incremental import CustomerMonthRevenue
from orderlens.plans.inputs import ReportInputs
from orderlens.plans.parts import ORDERS_PER_RANGE, PartedTables, order_range
from orderlens.plans.storage import TableStore, dataset_namespace, new_version, work_root
from orderlens.schemas import ORDER_HEADERS
from orderlens.sources.raw import RawTables, arrived_between, read_table

CURRENT_ORDERS = T.StructType([*ORDER_HEADERS[:4], T.StructField("updated_at", T.TimestampType())])
ORDER_VERSIONS = T.StructType(
    [
        *ORDER_HEADERS[:4],
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def _arrival_years(order_headers: DataFrame) -> list[int]:
    """Distinct arrival years (one row per year, so the list is small)."""
    years = order_headers.select(F.year(utc_date(F.col("loaded_at"))).alias("y")).distinct().orderBy("y")
    return [r.y for r in years.collect() if r.y is not None]


class CurrentOrders:
    """Stored current-orders table: the latest valid arrival per order id wins.

    A batch reads and rewrites only the ranges of order ids that it touches.
    """

    def __init__(self, store: TableStore, orders_per_range: int = ORDERS_PER_RANGE):
        self.tables = PartedTables(store, {"orders": (CURRENT_ORDERS, order_range(orders_per_range))})

    def merge(self, arriving: DataFrame) -> None:
        versions, ranges = self.tables.versions(), self.tables.parts_of("orders", arriving)
        merged = history.merge_latest_orders(self.tables.read("orders", versions, ranges), arriving)
        self.tables.rewrite("orders", versions, merged, ranges)
        self.tables.publish(versions)

    def read(self) -> DataFrame:
        return self.tables.read("orders", self.tables.versions())


def orders_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the order feed into a fresh current-orders table, one arrival year per batch."""
    headers = read_table(spark, base_dir, "order_headers")
    table = CurrentOrders(TableStore.for_dataset(spark, base_dir, f"current_orders/{new_version()}"))
    for year in _arrival_years(headers):
        table.merge(arrived_between(headers, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)))
    return table.read()


class OrderHistory:
    """Stored order events and version history, merged batch by batch.

    Events (one per order id and arrival time) are merged idempotently, and the versions of the orders they
    belong to are rebuilt from them. A batch reads and rewrites only the ranges of order ids that it touches.
    Events and versions change together.
    """

    def __init__(self, store: TableStore, orders_per_range: int = ORDERS_PER_RANGE):
        part = order_range(orders_per_range)
        self.tables = PartedTables(store, {"events": (ORDER_HEADERS, part), "history": (ORDER_VERSIONS, part)})

    def merge(self, arriving: DataFrame) -> None:
        versions, ranges = self.tables.versions(), self.tables.parts_of("events", arriving)
        stored = self.tables.read("events", versions, ranges)
        self.tables.rewrite("events", versions, history.order_events(stored.unionByName(arriving.select(*stored.columns))), ranges)
        self.tables.rewrite("history", versions, history.order_versions(self.tables.read("events", versions, ranges)), ranges)
        self.tables.publish(versions)

    def read(self) -> DataFrame:
        return self.tables.read("history", self.tables.versions())


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the order feed into a fresh version-history table, one arrival year per batch."""
    headers = read_table(spark, base_dir, "order_headers")
    table = OrderHistory(TableStore.for_dataset(spark, base_dir, f"order_history/{new_version()}"))
    for year in _arrival_years(headers):
        table.merge(arrived_between(headers, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)))
    return table.read()


def monthly_revenue_restatement(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per month: net revenue known at month close (6th of the next month) against the final net."""
    inputs = ReportInputs.read(spark, base_dir, period)
    return history.monthly_revenue_restatement(
        inputs.customer_months, history.net_at_month_close(inputs.raw, period)
    )


def refresh_batches(start: dt.datetime, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Calendar-month arrival windows covering ``[start, end)``."""
    windows, lo = [], start
    while lo < end:
        hi = (lo.replace(day=1) + dt.timedelta(days=32)).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        hi = min(hi, end)
        windows.append((lo, hi))
        lo = hi
    return windows


def apply_arrival_window(
    report: CustomerMonthRevenue, raw: RawTables, start: dt.datetime | None, end: dt.datetime
) -> bool:
    """Apply the rows that arrived in ``[start, end)`` (all rows before ``end`` when start is None)."""
    rows = raw.arrived_before(end) if start is None else raw.arrived_between(start, end)
    batch_id = f"arrived:[{start.isoformat() if start else '-inf'},{end.isoformat()})"
    return report.apply(batch_id, rows.order_headers, rows.order_lines, rows.return_lines)


def revenue_report_incremental_refresh(
    spark: SparkSession,
    base_dir: str,
    start: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Build the report as of ``start``, then merge in each month of arrivals up to ``end``.

    A batch applied twice is ignored, so the last month is deliberately replayed once.
    """
    root = f"{work_root(spark)}/orderlens/{dataset_namespace(base_dir)}/incremental/{new_version()}"
    report = CustomerMonthRevenue(spark, root)
    raw = RawTables.read(spark, base_dir)
    apply_arrival_window(report, raw, None, start)
    windows = refresh_batches(start, end)
    for lo, hi in windows:
        apply_arrival_window(report, raw, lo, hi)
    apply_arrival_window(report, raw, *windows[-1])
    return report.report()
