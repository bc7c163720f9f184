"""Helpers for comparing Spark results with DuckDB reference SQL and with hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("shoppers", "order_headers", "order_lines", "return_lines", "order_line_csv", "catalog_entries", "return_slips")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12e}")
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(base_dir)
    try:
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def assert_rows_equal(actual, expected, context: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if a == e:
        return
    only_a = [r for r in a if r not in e][:5]
    only_e = [r for r in e if r not in a][:5]
    raise AssertionError(
        f"{context}: {len(a)} rows vs {len(e)} expected\nonly in actual: {only_a}\nonly in expected: {only_e}"
    )


def assert_matches_sql(df, base_dir: str, sql: str, context: str = "") -> int:
    """Spark DataFrame equals the DuckDB SQL result: same columns, same multiset of rows."""
    columns, expected = duck_rows(base_dir, sql)
    assert df.columns == columns, f"{context}: columns {df.columns} != {columns}"
    actual = spark_rows(df)
    assert_rows_equal(actual, expected, context)
    return len(actual)
