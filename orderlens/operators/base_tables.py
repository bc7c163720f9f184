"""Stored base tables built from the raw feed under the declared keys and rules.

* customers: one row per customer id, the earliest non-null signup date winning;
* orders: one row per order id, the first valid arrival winning (a valid row has an order date and
  a status of exactly ``paid``, ``cancelled`` or ``pending``);
* order items: every order-line row, duplicates kept (lines have no key);
* returns: every return row with a quantity, duplicates kept.

Foreign keys are not enforced here: orphans are stored and reported by the audit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import ORDER_STATUSES
from orderlens.sources.raw import RawTables


def valid_order_rows(order_headers: DataFrame) -> DataFrame:
    """Order rows that satisfy the base schema: an order date and an allowed status, exactly."""
    return order_headers.where(F.col("order_date").isNotNull() & F.col("status").isin(*ORDER_STATUSES))


def stored_customers(shoppers: DataFrame) -> DataFrame:
    """One row per customer id with a signup date; the earliest date wins."""
    return (
        shoppers.where(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )


def first_valid_orders(order_headers: DataFrame) -> DataFrame:
    """Per order id the first valid arrival, keeping its ``loaded_at``.

    Ties on ``loaded_at`` go to the lowest customer id, then the earliest order date, then the
    status in byte order: exactly the ordering of a struct of those fields, so one ``min`` over a
    struct settles it in a single partial-then-final aggregation.
    """
    winner = F.min(F.struct("loaded_at", "customer_id", "order_date", "status")).alias("w")
    return (
        valid_order_rows(order_headers)
        .groupBy("order_id")
        .agg(winner)
        .select("order_id", "w.customer_id", "w.order_date", "w.status", "w.loaded_at")
    )


def stored_orders(order_headers: DataFrame) -> DataFrame:
    """The order base table: one row per order id, first valid arrival winning."""
    return first_valid_orders(order_headers).drop("loaded_at")


def order_items(order_lines: DataFrame) -> DataFrame:
    """The order-item base table: every order-line row, NULLs and duplicates kept."""
    return order_lines.select("order_id", "product_id", "qty", "unit_price")


def stored_returns(return_lines: DataFrame) -> DataFrame:
    """The returns base table: every return row that carries a quantity, duplicates kept."""
    return return_lines.where(F.col("returned_qty").isNotNull()).select(
        "order_id", "product_id", "returned_qty"
    )


@dataclass(frozen=True)
class BaseTables:
    """The four stored base tables every report reads."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    returns: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables) -> "BaseTables":
        return cls(
            customers=stored_customers(raw.shoppers),
            orders=stored_orders(raw.order_headers),
            items=order_items(raw.order_lines),
            returns=stored_returns(raw.return_lines),
        )
