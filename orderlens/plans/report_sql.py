"""Reference SQL for the report jobs, in DuckDB's dialect.

Each constant computes one report from the raw tables registered as views named ``shoppers``,
``order_headers``, ``order_lines`` and ``return_lines``. The tests run them in DuckDB and compare
with the Spark jobs; they are written independently of the DataFrame code, in plain SQL.
"""

from __future__ import annotations


def _rate(returned: str, gross: str) -> str:
    """Half-away-from-zero rounding to 4 places on whole cents, as in the Spark jobs."""
    n = f"CAST(({returned}) * 100 AS HUGEINT)"
    d = f"CAST(({gross}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({gross}) = 0 THEN 0.0 ELSE "
        f"CAST(sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // (2 * abs({d}))) AS BIGINT) / 10000.0 END"
    )


def _base(start: str = "2024-01-01", end: str = "2025-01-01") -> str:
    return f"""
WITH
st_customers AS (
  SELECT customer_id, min(signup_date) AS signup_date
  FROM shoppers WHERE signup_date IS NOT NULL GROUP BY customer_id
),
st_orders_ranked AS (
  SELECT order_id, customer_id, order_date, status, loaded_at,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, customer_id, order_date, status) AS rn
  FROM order_headers
  WHERE order_date IS NOT NULL AND status IN ('paid', 'cancelled', 'pending')
),
st_orders AS (SELECT order_id, customer_id, order_date, status FROM st_orders_ranked WHERE rn = 1),
st_items AS (SELECT order_id, product_id, qty, unit_price FROM order_lines),
st_returns AS (SELECT order_id, product_id, returned_qty FROM return_lines WHERE returned_qty IS NOT NULL),
paid AS (
  SELECT order_id, customer_id, order_date FROM st_orders
  WHERE status = 'paid' AND order_date >= DATE '{start}' AND order_date < DATE '{end}'
),
items_agg AS (
  SELECT order_id, product_id, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS qty, max(unit_price) AS unit_price
  FROM st_items GROUP BY order_id, product_id
),
returns_agg AS (
  SELECT order_id, product_id, CAST(sum(returned_qty) AS BIGINT) AS returned_qty
  FROM st_returns GROUP BY order_id, product_id
),
lines AS (
  SELECT p.order_id, i.product_id, p.customer_id, p.order_date,
         strftime(p.order_date, '%Y-%m') AS year_month,
         i.qty, i.unit_price, coalesce(r.returned_qty, 0) AS returned_qty,
         CAST(i.qty * coalesce(i.unit_price, 0) AS DECIMAL(38, 2)) AS line_gross_amount,
         CAST(coalesce(r.returned_qty, 0) * coalesce(i.unit_price, 0) AS DECIMAL(38, 2)) AS line_returned_amount
  FROM paid p
  JOIN items_agg i ON i.order_id = p.order_id
  LEFT JOIN returns_agg r ON r.order_id = i.order_id AND r.product_id = i.product_id
),
cust_month AS (
  SELECT customer_id, year_month,
         sum(line_gross_amount) AS gross, sum(line_returned_amount) AS returned,
         sum(line_gross_amount) - sum(line_returned_amount) AS net
  FROM lines GROUP BY customer_id, year_month
),
cust AS (
  SELECT customer_id, sum(line_gross_amount) AS gross, sum(line_returned_amount) AS returned,
         sum(line_gross_amount) - sum(line_returned_amount) AS net
  FROM lines GROUP BY customer_id
),
rev_cohort AS (SELECT customer_id, min(year_month) AS cohort_month FROM cust_month GROUP BY customer_id),
active_months AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS year_month FROM paid),
order_cohort AS (SELECT customer_id, min(year_month) AS cohort_month FROM active_months GROUP BY customer_id),
cohort_activity AS (
  SELECT c.cohort_month, m.year_month, count(*) AS active, sum(m.net) AS net
  FROM cust_month m JOIN rev_cohort c ON c.customer_id = m.customer_id
  GROUP BY c.cohort_month, m.year_month
),
cohort_revenue AS (
  SELECT a.cohort_month, a.year_month, s.n AS customers_in_cohort, a.active AS active_customers_in_month,
         CAST(a.net AS DOUBLE) AS cohort_net_revenue,
         CAST(sum(a.net) OVER (PARTITION BY a.cohort_month ORDER BY a.year_month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cohort_cum_net_revenue
  FROM cohort_activity a
  JOIN (SELECT cohort_month, count(*) AS n FROM rev_cohort GROUP BY cohort_month) s ON s.cohort_month = a.cohort_month
),
retention AS (
  SELECT o.cohort_month, a.year_month, s.n AS customers_in_cohort, count(*) AS customers_with_purchase_in_month,
         {_rate('count(*)', 's.n').replace('* 100 AS HUGEINT', ' AS HUGEINT')} AS active_rate
  FROM active_months a
  JOIN order_cohort o ON o.customer_id = a.customer_id
  JOIN (SELECT cohort_month, count(*) AS n FROM order_cohort GROUP BY cohort_month) s ON s.cohort_month = o.cohort_month
  GROUP BY o.cohort_month, a.year_month, s.n
)
"""


BASE = _base()


def with_report_tables(tables: str, query: str) -> str:
    """``query`` over the tables of ``BASE`` and further named ``tables``."""
    return f"{BASE.rstrip()},\n{tables}\n{query}"


STORED_CUSTOMERS = BASE + "SELECT customer_id, signup_date FROM st_customers"
STORED_ORDERS = BASE + "SELECT order_id, customer_id, order_date, status FROM st_orders"
PAID_ORDERS = BASE + "SELECT order_id, customer_id, order_date FROM paid"
ORDER_ITEMS_AGG = BASE + "SELECT order_id, product_id, qty, unit_price FROM items_agg"
RETURNS_AGG = BASE + "SELECT order_id, product_id, returned_qty FROM returns_agg"
LINE_AMOUNTS = BASE + """
SELECT order_id, product_id, customer_id, order_date, year_month, line_gross_amount, line_returned_amount FROM lines"""

REVENUE_BY_CUSTOMER = BASE + f"""
SELECT customer_id, CAST(gross AS DOUBLE) AS gross_revenue, CAST(returned AS DOUBLE) AS returned_amount,
       CAST(net AS DOUBLE) AS net_revenue, {_rate('returned', 'gross')} AS returned_rate
FROM cust ORDER BY net DESC, customer_id"""

REVENUE_MONTHLY_BY_CUSTOMER = BASE + """
SELECT customer_id, year_month, CAST(gross AS DOUBLE) AS gross_revenue, CAST(returned AS DOUBLE) AS returned_amount,
       CAST(net AS DOUBLE) AS net_revenue
FROM cust_month ORDER BY customer_id, year_month"""

CUSTOMER_COHORT_BY_REVENUE = BASE + "SELECT customer_id, cohort_month FROM rev_cohort"
# Exact merged units per product over paid in-period lines: the target of the heavy-hitter report.
PRODUCT_UNITS = BASE + "SELECT product_id, CAST(sum(qty) AS BIGINT) AS units FROM lines GROUP BY product_id"
CUSTOMER_ACTIVE_MONTHS = BASE + "SELECT customer_id, year_month FROM active_months"
CUSTOMER_COHORT_BY_ORDER = BASE + "SELECT customer_id, cohort_month FROM order_cohort"

COHORT_SIZES = BASE + """
SELECT 'revenue' AS definition, cohort_month, count(*) AS customers_in_cohort FROM rev_cohort GROUP BY cohort_month
UNION ALL
SELECT 'order' AS definition, cohort_month, count(*) AS customers_in_cohort FROM order_cohort GROUP BY cohort_month"""

COHORT_MONTHLY_ACTIVITY = BASE + """
SELECT cohort_month, year_month, active AS active_customers_in_month, CAST(net AS DOUBLE) AS cohort_net_revenue
FROM cohort_activity"""

COHORT_MONTHLY_REVENUE = BASE + "SELECT * FROM cohort_revenue ORDER BY cohort_month, year_month"
COHORT_RETENTION_PROXY = BASE + "SELECT * FROM retention ORDER BY cohort_month, year_month"
REPORT_PREVIEW = BASE + "SELECT * FROM cohort_revenue ORDER BY cohort_month, year_month LIMIT 10"

TOP_CUSTOMERS_BY_NET_REVENUE = BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY net DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(gross AS DOUBLE) AS gross_revenue, CAST(returned AS DOUBLE) AS returned_amount,
       CAST(net AS DOUBLE) AS net_revenue, {_rate('returned', 'gross')} AS returned_rate
FROM cust ORDER BY net DESC, customer_id LIMIT 100"""

MONTHLY_REVENUE_TOTALS = BASE + f"""
SELECT year_month, count(*) AS buyers, CAST(sum(gross) AS DOUBLE) AS gross_revenue,
       CAST(sum(returned) AS DOUBLE) AS returned_amount, CAST(sum(net) AS DOUBLE) AS net_revenue,
       {_rate('sum(returned)', 'sum(gross)')} AS returned_rate
FROM cust_month GROUP BY year_month"""

PRODUCT_RETURN_RATES = BASE + f"""
SELECT product_id, CAST(sum(qty) AS BIGINT) AS units_sold, CAST(sum(returned_qty) AS BIGINT) AS units_returned,
       CAST(sum(line_gross_amount) AS DOUBLE) AS gross_revenue,
       CAST(sum(line_returned_amount) AS DOUBLE) AS returned_amount,
       {_rate('sum(line_returned_amount)', 'sum(line_gross_amount)')} AS returned_rate
FROM lines GROUP BY product_id"""

PRODUCT_MONTHLY_REVENUE = BASE + """
SELECT product_id, year_month, CAST(sum(line_gross_amount) AS DOUBLE) AS gross_revenue,
       CAST(sum(line_returned_amount) AS DOUBLE) AS returned_amount,
       CAST(sum(line_gross_amount) - sum(line_returned_amount) AS DOUBLE) AS net_revenue
FROM lines GROUP BY product_id, year_month"""

COHORT_RETENTION_MATRIX = BASE + """
SELECT cohort_month, max(customers_in_cohort) AS customers_in_cohort,
""" + ",\n".join(
    f"  max(CASE WHEN (CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT))"
    f" - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) = {k}"
    f" THEN active_rate END) AS rate_m{k}"
    for k in range(12)
) + "\nFROM retention GROUP BY cohort_month"

CUSTOMER_MONTH_OVER_MONTH_NET = BASE + """
SELECT customer_id, year_month, CAST(net AS DOUBLE) AS net_revenue,
       lag(year_month) OVER w AS prev_year_month,
       CAST(lag(net) OVER w AS DOUBLE) AS prev_net_revenue,
       CAST(net - lag(net) OVER w AS DOUBLE) AS net_change
FROM cust_month WINDOW w AS (PARTITION BY customer_id ORDER BY year_month)"""

CUSTOMER_LIFETIME_SUMMARY = BASE + """
SELECT m.customer_id, m.first_month, m.last_month, m.active_months, o.orders,
       CAST(m.net AS DOUBLE) AS net_revenue, CAST(m.net AS DOUBLE) / o.orders AS net_per_order
FROM (SELECT customer_id, min(year_month) AS first_month, max(year_month) AS last_month,
             count(*) AS active_months, sum(net) AS net FROM cust_month GROUP BY customer_id) m
JOIN (SELECT customer_id, count(DISTINCT order_id) AS orders FROM lines GROUP BY customer_id) o
  ON o.customer_id = m.customer_id"""

COHORT_DEFINITION_MISMATCH = BASE + """
SELECT coalesce(r.customer_id, o.customer_id) AS customer_id, r.cohort_month AS revenue_cohort,
       o.cohort_month AS order_cohort
FROM rev_cohort r FULL OUTER JOIN order_cohort o ON o.customer_id = r.customer_id
WHERE r.cohort_month IS DISTINCT FROM o.cohort_month"""

REVENUE_RECONCILIATION = BASE + """
SELECT 'revenue_by_customer' AS report_name, count(*) AS report_rows, CAST(sum(net) AS DOUBLE) AS total_net FROM cust
UNION ALL
SELECT 'revenue_monthly_by_customer', count(*), CAST(sum(net) AS DOUBLE) FROM cust_month
UNION ALL
SELECT 'cohort_monthly_revenue', count(*), CAST(sum(net) AS DOUBLE) FROM cohort_activity"""

CUSTOMER_RFM_SEGMENTS = BASE + """
, rfm AS (
  SELECT customer_id, max(order_date) AS last_order_date,
         CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency,
         sum(line_gross_amount) - sum(line_returned_amount) AS monetary
  FROM lines GROUP BY customer_id
)
SELECT a.customer_id, a.last_order_date, a.recency_days, a.frequency, CAST(a.monetary AS DOUBLE) AS monetary,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM rfm b WHERE b.recency_days > a.recency_days) / (SELECT count(*) FROM rfm)) AS INTEGER) AS r_score,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM rfm b WHERE b.frequency < a.frequency) / (SELECT count(*) FROM rfm)) AS INTEGER) AS f_score,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM rfm b WHERE b.monetary < a.monetary) / (SELECT count(*) FROM rfm)) AS INTEGER) AS m_score
FROM rfm a"""

REVENUE_BY_CUSTOMER_YEAR = """
WITH
st_orders_ranked AS (
  SELECT order_id, customer_id, order_date, status,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, customer_id, order_date, status) AS rn
  FROM order_headers
  WHERE order_date IS NOT NULL AND status IN ('paid', 'cancelled', 'pending')
),
paid AS (SELECT order_id, customer_id, CAST(year(order_date) AS INTEGER) AS year FROM st_orders_ranked WHERE rn = 1 AND status = 'paid'),
items_agg AS (
  SELECT order_id, product_id, sum(coalesce(qty, 0)) AS qty, max(unit_price) AS unit_price
  FROM order_lines GROUP BY order_id, product_id
),
returns_agg AS (
  SELECT order_id, product_id, sum(returned_qty) AS returned_qty
  FROM return_lines WHERE returned_qty IS NOT NULL GROUP BY order_id, product_id
),
lines AS (
  SELECT p.year, p.customer_id,
         CAST(i.qty * coalesce(i.unit_price, 0) AS DECIMAL(38, 2)) AS g,
         CAST(coalesce(r.returned_qty, 0) * coalesce(i.unit_price, 0) AS DECIMAL(38, 2)) AS r
  FROM paid p JOIN items_agg i ON i.order_id = p.order_id
  LEFT JOIN returns_agg r ON r.order_id = i.order_id AND r.product_id = i.product_id
),
t AS (SELECT year, customer_id, sum(g) AS gross, sum(r) AS returned FROM lines GROUP BY year, customer_id)
SELECT year, customer_id, CAST(gross AS DOUBLE) AS gross_revenue, CAST(returned AS DOUBLE) AS returned_amount,
       CAST(gross - returned AS DOUBLE) AS net_revenue, """ + _rate("returned", "gross") + """ AS returned_rate
FROM t"""


def revenue_by_customer_as_of(as_of: str = "2025-01-15 00:00:00") -> str:
    """The per-customer revenue report over rows that arrived before ``as_of`` (UTC)."""
    return arrived_before(REVENUE_BY_CUSTOMER, as_of)


def arrived_before(body: str, as_of: str) -> str:
    """The query ``body`` over rows that arrived before ``as_of`` (UTC)."""
    cut = f"TIMESTAMPTZ '{as_of}+00'"
    for table in ("order_headers", "order_lines", "return_lines"):
        body = body.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE loaded_at < {cut})")
    return body


REVENUE_AS_OF_LOAD_TIME = revenue_by_customer_as_of()

TABLE_ROW_COUNTS = BASE + """
SELECT (SELECT count(*) FROM st_customers) AS n_customers, (SELECT count(*) FROM st_orders) AS n_orders,
       (SELECT count(*) FROM st_items) AS n_items, (SELECT count(*) FROM st_returns) AS n_returns,
       (SELECT count(*) FROM st_orders) AS total_orders"""

ORDERS_BY_STATUS = BASE + "SELECT status, count(*) AS cnt FROM st_orders GROUP BY status"
ORDERS_IN_PERIOD = BASE + """
SELECT count(*) AS total_orders FROM st_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'"""
ORDERS_PER_DAY = BASE + "SELECT order_date, count(*) AS cnt FROM st_orders GROUP BY order_date ORDER BY order_date LIMIT 5"

def customer_reactivation_sql(start: str = "2024-01-01", end: str = "2025-01-01") -> str:
    """Win-back counts over the period ``[start, end)``, with all earlier purchases as history."""
    return _base("0001-01-01", end) + f"""
, flagged AS (
  SELECT a.customer_id, a.year_month,
         EXISTS (SELECT 1 FROM active_months b
                 WHERE b.customer_id = a.customer_id AND b.year_month < a.year_month)
         AND NOT EXISTS (SELECT 1 FROM active_months b
                         WHERE b.customer_id = a.customer_id AND b.year_month < a.year_month
                           AND b.year_month >= strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 3 MONTH, '%Y-%m'))
           AS reactivated
  FROM active_months a
)
SELECT year_month, count(*) AS active_customers, count(*) FILTER (WHERE reactivated) AS reactivated_customers,
       {_rate('count(*) FILTER (WHERE reactivated)', 'count(*)').replace('* 100 AS HUGEINT', ' AS HUGEINT')}
         AS reactivated_share
FROM flagged WHERE year_month >= '{start[:7]}' GROUP BY year_month ORDER BY year_month"""


CUSTOMER_REACTIVATION = customer_reactivation_sql()

COHORT_REVENUE_BY_SIGNUP_MONTH = BASE + """
, signup AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month FROM st_customers),
signup_sizes AS (SELECT cohort_month, count(*) AS n FROM signup GROUP BY cohort_month),
signup_activity AS (
  SELECT s.cohort_month, m.year_month, count(*) AS active, sum(m.net) AS net
  FROM cust_month m LEFT JOIN signup s ON s.customer_id = m.customer_id
  GROUP BY s.cohort_month, m.year_month
)
SELECT a.cohort_month, a.year_month, z.n AS customers_signed_up, a.active AS active_customers_in_month,
       CAST(a.net AS DOUBLE) AS cohort_net_revenue,
       CAST(sum(a.net) OVER (PARTITION BY a.cohort_month ORDER BY a.year_month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cohort_cum_net_revenue
FROM signup_activity a LEFT JOIN signup_sizes z ON z.cohort_month = a.cohort_month"""
