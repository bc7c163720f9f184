"""Validators for the keys and rules the base schema declares, run over the raw rows.

They report violations and never change data. Their findings stay out of the issue log.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import ORDER_STATUSES
from orderlens.sources.raw import RawTables

# Required columns of each base table, and the raw table each is loaded from.
REQUIRED_COLUMNS = {
    "customers": ("shoppers", ["customer_id", "signup_date"]),
    "orders": ("order_headers", ["order_id", "customer_id", "order_date", "status"]),
    "order_items": ("order_lines", ["order_id", "product_id"]),
    "returns": ("return_lines", ["order_id", "product_id", "returned_qty"]),
}

# Child and parent rows that one task of the reference check counts, so that its memory doesn't grow with the tables.
KEYS_PER_TASK = 500_000


def _raw(raw: RawTables, name: str) -> DataFrame:
    return getattr(raw, name)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values carried by two or more rows (exact copies included)."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("cnt"))
        .where(F.col("cnt") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("key_value"), "cnt")
    )


def check_primary_key(raw: RawTables) -> DataFrame:
    return duplicate_keys(raw.shoppers, "customer_id", "customers").unionByName(
        duplicate_keys(raw.order_headers, "order_id", "orders")
    )


def check_not_null(raw: RawTables) -> DataFrame:
    """NULL counts of every required column: one scan per raw table, unpivoted to rows."""
    parts = []
    for table_name, (raw_name, columns) in REQUIRED_COLUMNS.items():
        counts = _raw(raw, raw_name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.unpivot([], columns, "column_name", "null_rows").select(
                F.lit(table_name).alias("table_name"), "column_name", "null_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_allowed_values(order_headers: DataFrame) -> DataFrame:
    """Raw order rows with a status that is present but not exactly an allowed value."""
    return order_headers.where(F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES))


def missing_parents(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, child_table: str) -> DataFrame:
    """Child key values with no parent row, and how many child rows carry each.

    Child and parent keys are counted together in one aggregation, so that neither side is sorted. The number of
    tasks follows the number of rows; a key with many rows takes no more memory than others.
    """
    is_child = F.lit(1).cast("long").alias("is_child")
    keys = child.select(F.col(child_key).alias("key_value"), is_child).union(
        parent.select(parent_key, F.lit(0).cast("long"))
    )
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, math.ceil(keys.count() / KEYS_PER_TASK))
    counted = keys.where(F.col("key_value").isNotNull()).repartition(tasks, "key_value").groupBy("key_value").agg(
        F.sum("is_child").alias("child_rows"), F.min("is_child").alias("is_orphan")
    )
    return counted.where("is_orphan = 1").select(F.lit(child_table).alias("child_table"), "key_value", "child_rows")


def check_foreign_key(raw: RawTables) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            missing_parents(raw.order_headers, "customer_id", raw.shoppers, "customer_id", "orders"),
            missing_parents(raw.order_lines, "order_id", raw.order_headers, "order_id", "order_items"),
            missing_parents(raw.return_lines, "order_id", raw.order_headers, "order_id", "returns"),
        ],
    )
