"""Jobs on products and buyers over the raw feed, the catalogue and the return slips in ``base_dir``.

Jobs that read an intermediate table several times store it first, under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators import activity, affinity, catalogue, growth, returned_goods
from orderlens.plans.inputs import ReportInputs
from orderlens.plans.storage import TableStore, new_version
from orderlens.sources.raw import read_table


def _stored_baskets(spark: SparkSession, base_dir: str, period: ReportPeriod) -> tuple[TableStore, DataFrame]:
    base = ReportInputs.read(spark, base_dir).base
    store = TableStore.for_dataset(spark, base_dir, f"affinity/{new_version()}")
    store.write("baskets", affinity.baskets(base.orders, base.items, period))
    return store, store.read("baskets")


def product_affinity_pairs(
    spark: SparkSession, base_dir: str, min_support: float = 0.0001, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    _, baskets = _stored_baskets(spark, base_dir, period)
    return affinity.product_affinity_pairs(baskets, min_support)


def cross_sell_recommendations(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    store, baskets = _stored_baskets(spark, base_dir, period)
    store.write("pairs", affinity.product_affinity_pairs(baskets))
    return affinity.cross_sell_recommendations(baskets, store.read("pairs"))


def category_margin_by_month(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    lines = ReportInputs.read(spark, base_dir, period).lines
    return catalogue.category_margin_by_month(lines, read_table(spark, base_dir, "catalog_entries"))


def rolling_active_buyers(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return activity.rolling_active_buyers(ReportInputs.read(spark, base_dir).base.orders, period)


def revenue_impact_of_line_errors(
    spark: SparkSession, base_dir: str, factor: float = 10, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Stores what is dropped or repriced, with the reason, as ``line_corrections``, then reports its effect."""
    inputs = ReportInputs.read(spark, base_dir, period)
    judged = catalogue.judged_lines(inputs.base.items, read_table(spark, base_dir, "catalog_entries"), factor)
    TableStore.for_dataset(spark, base_dir).write("line_corrections", catalogue.line_corrections(judged))
    return catalogue.revenue_impact_of_line_errors(judged, inputs.paid)


def returns_by_reason_and_week(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    inputs = ReportInputs.read(spark, base_dir, period)
    return returned_goods.returns_by_reason_and_week(read_table(spark, base_dir, "return_slips"), inputs.base.items, inputs.paid)


def return_slip_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    base = ReportInputs.read(spark, base_dir).base
    return returned_goods.return_slip_reconciliation(read_table(spark, base_dir, "return_slips"), base.items, base.returns)


def return_reserve_by_month(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Counts only what had arrived when the year ended."""
    inputs = ReportInputs.read(spark, base_dir, as_of=dt.datetime(year + 1, 1, 1))
    return returned_goods.return_reserve_by_month(inputs.base.orders, inputs.base.items, inputs.raw.return_lines, year)


def repeat_purchase_curve(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return activity.repeat_purchase_curve(ReportInputs.read(spark, base_dir, period).paid, period)


def revenue_change_drivers(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return growth.revenue_change_drivers(ReportInputs.read(spark, base_dir, period).lines, period)
