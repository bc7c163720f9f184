"""Reading the raw order feed.

The feed is four Parquet tables (``shoppers``, ``order_headers``, ``order_lines``,
``return_lines``) in one folder. They are read with explicit schemas, so a drifted file fails at
read time instead of silently changing types, and every later filter and projection is pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of the feed, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def _timestamp(value: dt.datetime | str) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def arrived_between(rows: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Rows with ``start <= loaded_at < end`` (UTC); the range reaches the Parquet scan."""
    return rows.where((F.col("loaded_at") >= _timestamp(start)) & (F.col("loaded_at") < _timestamp(end)))


@dataclass(frozen=True)
class RawTables:
    """The four raw tables the audit, revenue and cohort jobs start from."""

    shoppers: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    return_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(
            shoppers=read_table(spark, base_dir, "shoppers"),
            order_headers=read_table(spark, base_dir, "order_headers"),
            order_lines=read_table(spark, base_dir, "order_lines"),
            return_lines=read_table(spark, base_dir, "return_lines"),
        )

    def arrived_before(self, as_of: dt.datetime | str) -> "RawTables":
        """The feed as it stood at ``as_of`` (UTC): rows with ``loaded_at < as_of``.

        Customers carry no arrival time and are kept whole. The predicate reaches the Parquet
        scans as a pushed filter.
        """
        cut = _timestamp(as_of)
        return replace(
            self,
            order_headers=self.order_headers.where(F.col("loaded_at") < cut),
            order_lines=self.order_lines.where(F.col("loaded_at") < cut),
            return_lines=self.return_lines.where(F.col("loaded_at") < cut),
        )

    def arrived_between(self, start: dt.datetime | str, end: dt.datetime | str) -> "RawTables":
        """Rows with ``start <= loaded_at < end`` (UTC); customers are kept whole."""
        return replace(
            self,
            order_headers=arrived_between(self.order_headers, start, end),
            order_lines=arrived_between(self.order_lines, start, end),
            return_lines=arrived_between(self.return_lines, start, end),
        )


def utc_timestamp(value: dt.datetime | str) -> F.Column:
    """A literal UTC instant, independent of the session time zone."""
    return _timestamp(value)
