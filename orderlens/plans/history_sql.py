"""Reference SQL for the arrival-time jobs, in DuckDB's dialect.

Each constant recomputes a job's final table from the raw views in one statement, with no batches
or stored state, so the tests can check that merging batch by batch gives the same rows.
"""

from __future__ import annotations

from orderlens.plans.report_sql import BASE, REVENUE_MONTHLY_BY_CUSTOMER, _rate

VALID_ORDERS = """
valid AS (
  SELECT order_id, customer_id, order_date, status, loaded_at FROM order_headers
  WHERE order_date IS NOT NULL AND status IN ('paid', 'cancelled', 'pending')
)"""

ORDERS_UPSERT_LATEST = f"""
WITH {VALID_ORDERS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, customer_id, order_date, status) AS rn
  FROM valid
)
SELECT order_id, customer_id, order_date, status, loaded_at AS updated_at FROM ranked WHERE rn = 1"""

ORDER_STATUS_HISTORY = f"""
WITH {VALID_ORDERS},
events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY customer_id, order_date, status) AS rn
    FROM valid
  ) WHERE rn = 1
),
marked AS (
  SELECT *,
         lag(customer_id) OVER w AS p_customer, lag(order_date) OVER w AS p_date, lag(status) OVER w AS p_status,
         row_number() OVER w AS k
  FROM events WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
),
versions AS (
  SELECT order_id, customer_id, order_date, status, loaded_at FROM marked
  WHERE k = 1 OR p_customer IS DISTINCT FROM customer_id OR p_date IS DISTINCT FROM order_date
     OR p_status IS DISTINCT FROM status
)
SELECT order_id, customer_id, order_date, status, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)"""


def _snapshot_net(start: str = "2024-01-01", end: str = "2025-01-01") -> str:
    """Net revenue per month M over the snapshot at M's close, each snapshot computed separately."""
    return f"""
closes AS (
  SELECT strftime(d, '%Y-%m') AS snap,
         CAST(CAST(CAST(d AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS DATE) || ' 00:00:00+00' AS TIMESTAMPTZ) AS close_at
  FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) t(d)
),
s_ranked AS (
  SELECT c.snap, h.order_id, h.customer_id, h.order_date, h.status,
         row_number() OVER (PARTITION BY c.snap, h.order_id ORDER BY h.loaded_at, h.customer_id, h.order_date, h.status) AS rn
  FROM closes c JOIN order_headers h ON h.loaded_at < c.close_at
  WHERE h.order_date IS NOT NULL AND h.status IN ('paid', 'cancelled', 'pending')
),
s_paid AS (
  SELECT snap, order_id, customer_id, order_date FROM s_ranked
  WHERE rn = 1 AND status = 'paid' AND order_date >= DATE '{start}' AND order_date < DATE '{end}'
),
s_items AS (
  SELECT c.snap, l.order_id, l.product_id, sum(coalesce(l.qty, 0)) AS qty, max(l.unit_price) AS unit_price
  FROM closes c JOIN order_lines l ON l.loaded_at < c.close_at GROUP BY c.snap, l.order_id, l.product_id
),
s_returns AS (
  SELECT c.snap, r.order_id, r.product_id, sum(r.returned_qty) AS returned_qty
  FROM closes c JOIN return_lines r ON r.loaded_at < c.close_at
  WHERE r.returned_qty IS NOT NULL GROUP BY c.snap, r.order_id, r.product_id
),
s_lines AS (
  SELECT p.snap, strftime(p.order_date, '%Y-%m') AS year_month,
         CAST(i.qty * coalesce(i.unit_price, 0) AS DECIMAL(38, 2)) AS g,
         CAST(coalesce(r.returned_qty, 0) * coalesce(i.unit_price, 0) AS DECIMAL(38, 2)) AS r
  FROM s_paid p JOIN s_items i ON i.snap = p.snap AND i.order_id = p.order_id
  LEFT JOIN s_returns r ON r.snap = i.snap AND r.order_id = i.order_id AND r.product_id = i.product_id
),
at_close AS (SELECT year_month, sum(g) - sum(r) AS net FROM s_lines WHERE year_month = snap GROUP BY year_month)"""


MONTHLY_REVENUE_RESTATEMENT = (
    BASE.rstrip()
    + ",\n"
    + _snapshot_net()
    + f""",
final AS (SELECT year_month, sum(net) AS net FROM cust_month GROUP BY year_month),
both_nets AS (
  SELECT coalesce(f.year_month, c.year_month) AS year_month,
         coalesce(c.net, 0) AS close_net, coalesce(f.net, 0) AS final_net
  FROM final f FULL OUTER JOIN at_close c ON c.year_month = f.year_month
)
SELECT year_month, CAST(close_net AS DOUBLE) AS net_at_close, CAST(final_net AS DOUBLE) AS net_final,
       CAST(final_net - close_net AS DOUBLE) AS restated_amount,
       {_rate('final_net - close_net', 'final_net')} AS late_share
FROM both_nets ORDER BY year_month"""
)


def revenue_monthly_as_of(as_of: str) -> str:
    """The customer-month revenue report over rows that arrived before ``as_of`` (UTC)."""
    cut = f"TIMESTAMPTZ '{as_of}+00'"
    body = REVENUE_MONTHLY_BY_CUSTOMER
    for table in ("order_headers", "order_lines", "return_lines"):
        body = body.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE loaded_at < {cut})")
    return body


REVENUE_REPORT_INCREMENTAL_REFRESH = revenue_monthly_as_of("2025-01-01 00:00:00")
