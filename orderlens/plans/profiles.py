"""Profile jobs over the stored base tables built from the raw feed in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators import profiling
from orderlens.plans.inputs import ReportInputs


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.table_row_counts(ReportInputs.read(spark, base_dir).base)


def orders_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.orders_by_status(ReportInputs.read(spark, base_dir).base.orders)


def orders_in_period(spark: SparkSession, base_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return profiling.orders_in_period(ReportInputs.read(spark, base_dir).base.orders, period)


def orders_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.orders_per_day(ReportInputs.read(spark, base_dir).base.orders)
