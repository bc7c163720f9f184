"""Lazily built inputs shared by the report jobs of one run."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators import revenue
from orderlens.operators.base_tables import BaseTables
from orderlens.sources.raw import RawTables


class ReportInputs:
    """Raw feed, base tables and the shared revenue intermediates of one run.

    Nothing is computed here: each property is a lazy DataFrame, and properties used by several
    reports are built once so their plans share identical subtrees (and exchanges).
    """

    def __init__(self, raw: RawTables, period: ReportPeriod = DEFAULT_PERIOD):
        self.raw = raw
        self.period = period

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        base_dir: str,
        period: ReportPeriod = DEFAULT_PERIOD,
        as_of: dt.datetime | str | None = None,
    ) -> "ReportInputs":
        raw = RawTables.read(spark, base_dir)
        if as_of is not None:
            raw = raw.arrived_before(as_of)
        return cls(raw, period)

    @cached_property
    def base(self) -> BaseTables:
        return BaseTables.from_raw(self.raw)

    @cached_property
    def paid(self) -> DataFrame:
        return revenue.paid_orders(self.base.orders, self.period)

    @cached_property
    def lines(self) -> DataFrame:
        return revenue.valued_lines(self.base.orders, self.base.items, self.base.returns, self.period)

    @cached_property
    def customer_months(self) -> DataFrame:
        return revenue.customer_month_totals(self.lines)
