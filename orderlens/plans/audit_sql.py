"""Reference SQL for the audit and constraint jobs, in DuckDB's dialect.

Views named ``shoppers``, ``order_headers``, ``order_lines`` and ``return_lines`` hold the raw
tables. The tests compare each constant's result with the Spark job of the same name.
"""

from __future__ import annotations

from orderlens.plans.report_sql import BASE, _rate

_NULL = "CAST(NULL AS BIGINT)"

CHECKS = {
    "dq_duplicate_item_key": f"""
SELECT 'DUPLICATE_ORDER_ITEM_KEY' AS issue_type, 'HIGH' AS severity, 'order_items' AS table_name,
       order_id, {_NULL} AS customer_id, product_id,
       'Duplicate (order_id, product_id) rows in order_items. cnt=' || CAST(count(*) AS VARCHAR) AS issue_detail
FROM st_items GROUP BY order_id, product_id HAVING count(*) > 1""",
    "dq_exact_duplicate_item": f"""
SELECT 'EXACT_DUPLICATE_ORDER_ITEM_ROW', 'MEDIUM', 'order_items', order_id, {_NULL}, product_id,
       'Exact duplicate rows. cnt=' || CAST(count(*) AS VARCHAR)
FROM st_items GROUP BY order_id, product_id, qty, unit_price HAVING count(*) > 1""",
    "dq_inconsistent_unit_price": f"""
SELECT 'INCONSISTENT_UNIT_PRICE', 'HIGH', 'order_items', order_id, {_NULL}, product_id,
       'Different unit_price values for same key. distinct_prices=' || CAST(count(DISTINCT unit_price) AS VARCHAR)
FROM st_items WHERE unit_price IS NOT NULL GROUP BY order_id, product_id HAVING count(DISTINCT unit_price) > 1""",
    "dq_null_qty": f"""
SELECT 'NULL_QTY', 'HIGH', 'order_items', order_id, {_NULL}, product_id, 'qty is NULL'
FROM st_items WHERE qty IS NULL""",
    "dq_null_unit_price": f"""
SELECT 'NULL_UNIT_PRICE', 'HIGH', 'order_items', order_id, {_NULL}, product_id, 'unit_price is NULL'
FROM st_items WHERE unit_price IS NULL""",
    "dq_non_positive_qty": f"""
SELECT 'NON_POSITIVE_QTY', 'MEDIUM', 'order_items', order_id, {_NULL}, product_id,
       'qty <= 0. qty=' || CAST(qty AS VARCHAR)
FROM st_items WHERE qty IS NOT NULL AND qty <= 0""",
    "dq_non_positive_unit_price": f"""
SELECT 'NON_POSITIVE_UNIT_PRICE', 'MEDIUM', 'order_items', order_id, {_NULL}, product_id,
       'unit_price <= 0. unit_price=' || CAST(CAST(unit_price AS DOUBLE) AS VARCHAR)
FROM st_items WHERE unit_price IS NOT NULL AND unit_price <= 0""",
    "dq_orphan_items": f"""
SELECT 'ORPHAN_ORDER_ITEMS_ORDER', 'HIGH', 'order_items', i.order_id, {_NULL}, {_NULL},
       'order_items.order_id not found in orders'
FROM st_items i LEFT JOIN st_orders o ON o.order_id = i.order_id WHERE o.order_id IS NULL""",
    "dq_orphan_returns": f"""
SELECT 'ORPHAN_RETURNS_ORDER', 'HIGH', 'returns', r.order_id, {_NULL}, {_NULL},
       'returns.order_id not found in orders'
FROM st_returns r LEFT JOIN st_orders o ON o.order_id = r.order_id WHERE o.order_id IS NULL""",
    "dq_return_exceeds_sold": f"""
SELECT 'RETURN_EXCEEDS_SOLD_QTY', 'HIGH', 'returns', r.order_id, {_NULL}, r.product_id,
       'returned_qty=' || CAST(r.returned_qty AS VARCHAR) || ' > sold_qty=' || CAST(coalesce(s.qty, 0) AS VARCHAR)
FROM returns_agg r LEFT JOIN items_agg s ON s.order_id = r.order_id AND s.product_id = r.product_id
WHERE r.returned_qty > coalesce(s.qty, 0)""",
    "dq_paid_order_without_items": f"""
SELECT 'PAID_ORDER_WITHOUT_ITEMS', 'MEDIUM', 'orders', o.order_id, o.customer_id, {_NULL},
       'Paid order has no order_items rows'
FROM st_orders o WHERE o.status = 'paid' AND NOT EXISTS (SELECT 1 FROM st_items i WHERE i.order_id = o.order_id)""",
    "dq_customer_without_orders": f"""
SELECT 'CUSTOMER_WITHOUT_ORDERS', 'LOW', 'customers', {_NULL}, c.customer_id, {_NULL}, 'Customer has no orders'
FROM st_customers c WHERE NOT EXISTS (SELECT 1 FROM st_orders o WHERE o.customer_id = c.customer_id)""",
}

_COLUMNS = "issue_type, severity, table_name, order_id, customer_id, product_id, issue_detail"


def _check(name: str) -> str:
    return f"SELECT {_COLUMNS} FROM ({CHECKS[name]}) AS t({_COLUMNS})"


ISSUES_CTE = ",\nissues AS (\n" + "\nUNION ALL\n".join(_check(n) for n in CHECKS) + "\n)\n"

DQ_CHECKS = {name: BASE + "\n" + _check(name) for name in CHECKS}
DQ_ISSUES = BASE + ISSUES_CTE + f"SELECT {_COLUMNS} FROM issues"

DQ_ISSUES_SUMMARY = BASE + ISSUES_CTE + """
SELECT issue_type, severity, table_name, count(*) AS cnt FROM issues GROUP BY issue_type, severity, table_name
ORDER BY CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, cnt DESC, issue_type"""

ISSUE_COUNTS_BY_CHECK_AND_MONTH = BASE + ISSUES_CTE + """
SELECT i.issue_type, strftime(o.order_date, '%Y-%m') AS order_month, count(*) AS cnt
FROM issues i LEFT JOIN st_orders o ON o.order_id = i.order_id
GROUP BY ALL"""

CUSTOMER_REVENUE_WITH_ISSUE_COUNTS = BASE + ISSUES_CTE + """
, touched AS (
  SELECT o.customer_id, i.severity FROM issues i JOIN st_orders o ON o.order_id = i.order_id
  UNION ALL
  SELECT i.customer_id, i.severity FROM issues i WHERE i.order_id IS NULL AND i.customer_id IS NOT NULL
)
SELECT c.customer_id, CAST(c.net AS DOUBLE) AS net_revenue,
       (SELECT count(*) FROM touched t WHERE t.customer_id = c.customer_id) AS issue_count,
       (SELECT count(*) FROM touched t WHERE t.customer_id = c.customer_id AND t.severity = 'HIGH') AS high_issue_count
FROM cust c"""


def _as_of(sql: str, cut: str) -> str:
    for table in ("order_headers", "order_lines", "return_lines"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE loaded_at < TIMESTAMPTZ '{cut}+00')")
    return sql


def issues_new_and_resolved(before: str = "2024-07-01 00:00:00", after: str = "2025-01-01 00:00:00") -> str:
    log_before = _as_of(DQ_ISSUES, before)
    log_after = _as_of(DQ_ISSUES, after)
    return f"""
WITH b AS ({log_before}), a AS ({log_after}),
tagged AS (SELECT *, 0 AS side FROM b UNION ALL SELECT *, 1 AS side FROM a)
SELECT {_COLUMNS}, count(*) FILTER (WHERE side = 0) AS count_before, count(*) FILTER (WHERE side = 1) AS count_after
FROM tagged GROUP BY ALL HAVING count(*) FILTER (WHERE side = 0) <> count(*) FILTER (WHERE side = 1)"""


DQ_ISSUES_NEW_AND_RESOLVED = issues_new_and_resolved()

CHECK_PRIMARY_KEY = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS cnt FROM shoppers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'orders', order_id, count(*) FROM order_headers GROUP BY order_id HAVING count(*) > 1"""

CHECK_NOT_NULL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM shoppers
UNION ALL SELECT 'customers', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM shoppers
UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_headers
UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
UNION ALL SELECT 'orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM order_headers
UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
UNION ALL SELECT 'returns', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM return_lines
UNION ALL SELECT 'returns', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM return_lines
UNION ALL SELECT 'returns', 'returned_qty', count(*) FILTER (WHERE returned_qty IS NULL) FROM return_lines"""

CHECK_ALLOWED_VALUES = """
SELECT order_id, customer_id, order_date, status, loaded_at FROM order_headers
WHERE status IS NOT NULL AND status NOT IN ('paid', 'cancelled', 'pending')"""

CHECK_FOREIGN_KEY = """
SELECT 'orders' AS child_table, customer_id AS key_value, count(*) AS child_rows FROM order_headers h
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = h.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'order_items', order_id, count(*) FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id) GROUP BY order_id
UNION ALL
SELECT 'returns', order_id, count(*) FROM return_lines r
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = r.order_id) GROUP BY order_id"""

