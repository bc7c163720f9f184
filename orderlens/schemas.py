"""Schemas of the raw order feed, the stored base tables and the issue log."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["order_id", "product_id"]
ORDER_STATUSES = ("paid", "cancelled", "pending")
MONEY = T.DecimalType(18, 2)

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
    ]
)
ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RETURN_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("returned_qty", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
ORDER_LINE_CSV = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
CATALOG_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", MONEY),
        T.StructField("unit_cost", MONEY),
    ]
)
RETURN_SLIPS = T.StructType(
    [
        T.StructField("slip_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("returned_qty", T.LongType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("reason_code", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "shoppers": SHOPPERS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "return_lines": RETURN_LINES,
    "order_line_csv": ORDER_LINE_CSV,
    "catalog_entries": CATALOG_ENTRIES,
    "return_slips": RETURN_SLIPS,
}

ISSUE_COLUMNS = [
    "issue_type",
    "severity",
    "table_name",
    "order_id",
    "customer_id",
    "product_id",
    "issue_detail",
]
ISSUES = T.StructType(
    [
        T.StructField("issue_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("issue_detail", T.StringType()),
    ]
)
