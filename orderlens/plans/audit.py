"""Data-quality audit and constraint jobs over the raw feed in ``base_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import constraints, quality, revenue
from orderlens.plans.inputs import ReportInputs
from orderlens.plans.storage import TableStore
from orderlens.schemas import ISSUES


def _base(spark: SparkSession, base_dir: str):
    return ReportInputs.read(spark, base_dir).base


def dq_duplicate_item_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_duplicate_item_key(_base(spark, base_dir).items)


def dq_exact_duplicate_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_exact_duplicate_item(_base(spark, base_dir).items)


def dq_inconsistent_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_inconsistent_unit_price(_base(spark, base_dir).items)


def dq_null_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_null_qty(_base(spark, base_dir).items)


def dq_null_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_null_unit_price(_base(spark, base_dir).items)


def dq_non_positive_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_non_positive_qty(_base(spark, base_dir).items)


def dq_non_positive_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_non_positive_unit_price(_base(spark, base_dir).items)


def dq_orphan_items(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return quality.dq_orphan_items(base.items, base.orders)


def dq_orphan_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return quality.dq_orphan_returns(base.returns, base.orders)


def dq_return_exceeds_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return quality.dq_return_exceeds_sold(base.returns, base.items)


def dq_paid_order_without_items(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return quality.dq_paid_order_without_items(base.orders, base.items)


def dq_customer_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return quality.dq_customer_without_orders(base.customers, base.orders)


def issue_log(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The issue log as a lazy DataFrame (not stored)."""
    base = ReportInputs.read(spark, base_dir, as_of=as_of).base
    return quality.dq_issues(base.customers, base.orders, base.items, base.returns)


def dq_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the stored issue log (a new version replaces the old one) and read it back."""
    store = TableStore.for_dataset(spark, base_dir)
    store.write("dq_issues", issue_log(spark, base_dir))
    return store.read("dq_issues", schema=ISSUES)


def dq_issues_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_issues_summary(issue_log(spark, base_dir))


def issue_counts_by_check_and_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.issue_counts_by_check_and_month(issue_log(spark, base_dir), _base(spark, base_dir).orders)


def customer_revenue_with_issue_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each revenue customer's net revenue beside the issue rows touching their orders."""
    inputs = ReportInputs.read(spark, base_dir)
    issues = quality.dq_issues(inputs.base.customers, inputs.base.orders, inputs.base.items, inputs.base.returns)
    counts = quality.issue_counts_by_customer(issues, inputs.base.orders)
    net = revenue.revenue_totals(inputs.lines, "customer_id")
    return (
        net.join(counts, "customer_id", "left")
        .orderBy(F.col("net").desc(), "customer_id")
        .select(
            "customer_id",
            F.col("net").cast("double").alias("net_revenue"),
            F.coalesce(F.col("issue_count"), F.lit(0).cast("long")).alias("issue_count"),
            F.coalesce(F.col("high_issue_count"), F.lit(0).cast("long")).alias("high_issue_count"),
        )
    )


def dq_issues_new_and_resolved(
    spark: SparkSession,
    base_dir: str,
    before: dt.datetime | str = "2024-07-01 00:00:00",
    after: dt.datetime | str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Issue values that appeared, disappeared or changed in count between two load times."""
    return quality.issue_log_changes(
        issue_log(spark, base_dir, as_of=before), issue_log(spark, base_dir, as_of=after)
    )


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_primary_key(ReportInputs.read(spark, base_dir).raw)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_not_null(ReportInputs.read(spark, base_dir).raw)


def check_allowed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_allowed_values(ReportInputs.read(spark, base_dir).raw.order_headers)


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_foreign_key(ReportInputs.read(spark, base_dir).raw)
