"""Incremental maintenance of the customer-month revenue report.

Instead of recomputing the report from all rows, each batch of arriving rows (order headers, order
lines, returns) updates it:

1. the batch's rows join the stored rows of their orders, which lie in ranges of order ids; only the
   ranges of the touched orders are read and rewritten;
2. the touched orders are valued as they were before the batch and as they are after it;
3. the difference is added to the customer-months it belongs to. Sums are exact, so adding differences never
   drifts. Only months with a difference are rewritten.

All stored parts change together, when the batch's record is published. A batch whose id was already
applied is ignored. Late rows are never dropped: a return arriving months after the sale simply touches
its order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod, year_month
from orderlens.operators.base_tables import first_valid_orders, order_items, stored_returns
from orderlens.operators.revenue import money_columns, paid_orders, value_merged_lines
from orderlens.plans.parts import ORDERS_PER_RANGE, PartedTables, order_range
from orderlens.plans.storage import TableStore
from orderlens.schemas import ORDER_HEADERS, ORDER_LINES, RETURN_LINES

ARRIVED = {"order_headers": ORDER_HEADERS, "order_lines": ORDER_LINES, "return_lines": RETURN_LINES}
REPORT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("gross", T.DecimalType(38, 2)),
        T.StructField("returned", T.DecimalType(38, 2)),
    ]
)
AMOUNTS = ["orders", "gross", "returned"]


def order_contributions(
    headers: DataFrame, lines: DataFrame, returns: DataFrame, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """What each paid in-period order adds to its customer-month, in the columns of ``REPORT``."""
    paid = paid_orders(first_valid_orders(headers).drop("loaded_at"), period)
    valued = value_merged_lines(paid, order_items(lines), stored_returns(returns), placed=True)
    return valued.groupBy("order_id", "customer_id", year_month(F.col("order_date")).alias("year_month")).agg(
        F.lit(1).cast("long").alias("orders"),
        F.sum("line_gross_amount").cast("decimal(38,2)").alias("gross"),
        F.sum("line_returned_amount").cast("decimal(38,2)").alias("returned"),
    ).drop("order_id")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(REPORT[c].dataType).alias(c) for c in AMOUNTS]
    return contributions.groupBy("customer_id", "year_month").agg(*sums)


class CustomerMonthRevenue:
    """The stored customer-month revenue report under ``root``, updated batch by batch."""

    def __init__(
        self, spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD, orders_per_range: int = ORDERS_PER_RANGE
    ):
        self.store = TableStore(spark, root)
        self.period = period
        arrived = {name: (schema, order_range(orders_per_range)) for name, schema in ARRIVED.items()}
        self.tables = PartedTables(self.store, {**arrived, "report": (REPORT, F.col("year_month"))})

    def state(self) -> dict[str, dict[str, str]]:
        """Which version holds each range of orders and each month of the report."""
        return self.tables.versions()

    def applied(self, batch_id: str) -> bool:
        return self.tables.applied(batch_id)

    def apply(self, batch_id: str, headers: DataFrame, lines: DataFrame, returns: DataFrame) -> bool:
        """Apply one batch of arriving rows; returns False when ``batch_id`` was already applied."""
        if self.applied(batch_id):
            return False
        batch = {"order_headers": headers, "order_lines": lines, "return_lines": returns}
        ids = headers.select("order_id").unionByName(lines.select("order_id")).unionByName(returns.select("order_id"))
        touched = self.store.read_version("touched", self.store.stage("touched", ids.distinct()), ids.schema)
        ranges = self.tables.parts_of("order_headers", touched)
        before = self.state()
        after = {name: dict(parts) for name, parts in before.items()}
        for name, rows in batch.items():
            self.tables.add(name, after, rows)

        def contributions(versions: dict[str, dict[str, str]]) -> DataFrame:
            rows = [self.tables.read(name, versions, ranges).join(touched, "order_id", "left_semi") for name in ARRIVED]
            return order_contributions(*rows, self.period)

        changes = contributions(after)
        if before["order_headers"]:
            taken_back = contributions(before).select("customer_id", "year_month", *((-F.col(c)).alias(c) for c in AMOUNTS))
            changes = changes.unionByName(taken_back)
        changes = sum_contributions(changes).where(" or ".join(f"{c} <> 0" for c in AMOUNTS))
        changes = self.store.read_version("changes", self.store.stage("changes", changes), REPORT)
        months = self.tables.parts_of("report", changes)
        report = sum_contributions(self.tables.read("report", before, months).unionByName(changes)).where("orders > 0")
        self.tables.rewrite("report", after, report, months)
        self.tables.publish(after, batch_id)
        return True

    def report(self) -> DataFrame:
        """The current report with the columns of the customer-month revenue report."""
        stored = self.tables.read("report", self.state())
        return (
            stored.withColumn("net", F.col("gross") - F.col("returned"))
            .orderBy("customer_id", "year_month")
            .select("customer_id", "year_month", *money_columns(with_rate=False))
        )
