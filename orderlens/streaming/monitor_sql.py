"""Reference SQL, in DuckDB's dialect, for the final results of the streaming jobs.

Each statement computes over the whole raw tables what the streaming job must hold once every
row has been read, however the rows were split into micro-batches.
"""

from __future__ import annotations

from orderlens.plans.audit_sql import DQ_CHECKS
from orderlens.plans.loading_sql import ORDER_LINE_CSV_LOAD
from orderlens.plans.report_sql import REVENUE_MONTHLY_BY_CUSTOMER, STORED_ORDERS

HOURLY_ARRIVAL_COUNTS = """
SELECT date_trunc('hour', loaded_at) AS window_start,
       date_trunc('hour', loaded_at) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE status = 'paid') AS BIGINT) AS paid_rows,
       CAST(count(*) FILTER (WHERE order_date IS NULL OR status IS NULL
                               OR status NOT IN ('paid', 'cancelled', 'pending')) AS BIGINT) AS invalid_rows
FROM order_headers GROUP BY 1, 2 ORDER BY 1"""

LATE_ORDER_ARRIVALS = """
SELECT order_id, order_date, loaded_at,
       CAST((epoch_us(loaded_at) - epoch_us(CAST(order_date AS TIMESTAMP))) // 86400000000 AS BIGINT) AS days_late
FROM order_headers
WHERE order_date IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(CAST(order_date AS TIMESTAMP)) > 172800000000"""

ARRIVAL_LAG_BY_DAY = """
WITH d AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, datediff('day', order_date, CAST(loaded_at AS DATE)) AS lag_days
  FROM order_headers WHERE order_date IS NOT NULL
)
SELECT load_date, CAST(count(*) AS BIGINT) AS "rows", CAST(max(lag_days) AS BIGINT) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag_days > 2) AS BIGINT) AS late_rows
FROM d GROUP BY load_date ORDER BY load_date"""

ITEM_ISSUE_COUNTS_BY_DAY = """
WITH l AS (SELECT CAST(loaded_at AS DATE) AS load_date, qty, unit_price FROM order_lines),
f AS (
  SELECT load_date, 'NULL_QTY' AS issue_type FROM l WHERE qty IS NULL
  UNION ALL SELECT load_date, 'NULL_UNIT_PRICE' FROM l WHERE unit_price IS NULL
  UNION ALL SELECT load_date, 'NON_POSITIVE_QTY' FROM l WHERE qty <= 0
  UNION ALL SELECT load_date, 'NON_POSITIVE_UNIT_PRICE' FROM l WHERE unit_price <= 0
)
SELECT load_date, issue_type, CAST(count(*) AS BIGINT) AS cnt FROM f GROUP BY 1, 2 ORDER BY 1, 2"""

# Once all rows are read, the streaming jobs equal these batch results.
FIRST_ARRIVAL_ORDERS = STORED_ORDERS
STREAMING_REVENUE_MONTHLY = REVENUE_MONTHLY_BY_CUSTOMER
STREAMING_RETURN_EXCEEDS_SOLD = DQ_CHECKS["dq_return_exceeds_sold"]
STREAMING_CSV_INGEST = ORDER_LINE_CSV_LOAD
