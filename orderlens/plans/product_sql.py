"""Reference SQL for the product and buyer jobs, in DuckDB's dialect, over the raw tables as views."""

from __future__ import annotations

from orderlens.plans.report_sql import arrived_before, with_report_tables

_PAIRS = """
basket AS (SELECT DISTINCT p.order_id, p.customer_id, i.product_id FROM paid p JOIN st_items i USING (order_id)),
sold AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id),
n AS (SELECT count(DISTINCT order_id) AS n FROM basket),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 2 AND count(*) * 10000 >= (SELECT n FROM n)
)"""

PRODUCT_AFFINITY_PAIRS = with_report_tables(
    _PAIRS,
    """SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
              (orders_together * n)::DOUBLE / (a.orders * b.orders) AS lift
       FROM pair JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b, n""",
)

CROSS_SELL_RECOMMENDATIONS = with_report_tables(
    _PAIRS
    + """,
link AS (SELECT product_a AS have, product_b AS other, orders_together FROM pair UNION ALL SELECT product_b, product_a, orders_together FROM pair),
bought AS (SELECT DISTINCT customer_id, product_id FROM basket),
score AS (
  SELECT b.customer_id, l.other AS product_id, CAST(sum(orders_together) AS BIGINT) AS score
  FROM bought b JOIN link l ON l.have = b.product_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = l.other)
  GROUP BY ALL
)""",
    """SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INT) AS rank, product_id, score
       FROM score QUALIFY rank <= 5""",
)

CATEGORY_MARGIN_BY_MONTH = with_report_tables(
    """entry AS (
  SELECT l.*, e.category, e.list_price, e.unit_cost
  FROM lines l LEFT JOIN LATERAL (
    SELECT * FROM catalog_entries c WHERE c.product_id = l.product_id AND c.valid_from <= l.order_date
    ORDER BY valid_from DESC, entry_id DESC LIMIT 1
  ) e ON true
)""",
    """SELECT category, year_month, sum(line_gross_amount)::DOUBLE AS gross_revenue,
              sum(line_gross_amount - line_returned_amount)::DOUBLE AS net_revenue,
              sum(qty * coalesce(list_price, 0))::DOUBLE AS list_amount,
              sum((qty - returned_qty) * coalesce(unit_cost, 0))::DOUBLE AS cost_amount,
              (sum(line_gross_amount - line_returned_amount) - sum((qty - returned_qty) * coalesce(unit_cost, 0)))::DOUBLE AS margin,
              count(*) FILTER (unit_cost IS NULL) AS lines_without_cost
       FROM entry GROUP BY ALL""",
)

ROLLING_ACTIVE_BUYERS = with_report_tables(
    "bought AS (SELECT DISTINCT customer_id, order_date FROM st_orders WHERE status = 'paid')",
    """SELECT d::DATE AS day, count(DISTINCT customer_id) FILTER (order_date = d) AS buyers_1d,
              count(DISTINCT customer_id) FILTER (order_date > d - INTERVAL 7 DAY) AS buyers_7d,
              count(DISTINCT customer_id) AS buyers_30d
       FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
       LEFT JOIN bought ON order_date <= d AND order_date > d - INTERVAL 30 DAY GROUP BY d""",
)

REVENUE_IMPACT_OF_LINE_ERRORS = with_report_tables(
    """highest AS (SELECT product_id, max(list_price) AS p FROM catalog_entries GROUP BY product_id HAVING max(list_price) > 0),
once AS (SELECT DISTINCT order_id, product_id, qty, unit_price FROM order_lines),
fair AS (
  SELECT order_id, product_id, qty, CASE WHEN unit_price > 10 * p THEN p ELSE unit_price END AS unit_price
  FROM once LEFT JOIN highest USING (product_id)
),
version AS (
  SELECT 1 AS v, order_id, product_id, qty, unit_price FROM order_lines
  UNION ALL SELECT 2, * FROM once UNION ALL SELECT 3, * FROM fair
),
valued AS (SELECT v, order_id, product_id, sum(coalesce(qty, 0)) * coalesce(max(unit_price), 0) AS gross FROM version GROUP BY ALL)""",
    """SELECT strftime(order_date, '%Y-%m') AS year_month, sum(gross) FILTER (v = 1)::DOUBLE AS gross_reported,
              sum(gross) FILTER (v = 2)::DOUBLE AS gross_without_copies, sum(gross) FILTER (v = 3)::DOUBLE AS gross_corrected
       FROM valued JOIN paid USING (order_id) GROUP BY ALL""",
)

RETURNS_BY_REASON_AND_WEEK = with_report_tables(
    """slip AS (SELECT DISTINCT * FROM return_slips WHERE returned_qty IS NOT NULL)""",
    """SELECT coalesce(nullif(lower(trim(reason_code, ' ' || chr(9) || chr(10) || chr(13))), ''), 'unknown') AS reason,
              CAST(floor((return_date - l.order_date) / 7.0) AS INT) AS weeks_after_order, count(*) AS slips,
              CAST(sum(s.returned_qty) AS BIGINT) AS units_returned, sum(s.returned_qty * coalesce(unit_price, 0))::DOUBLE AS returned_amount
       FROM slip s JOIN lines l USING (order_id, product_id) GROUP BY ALL""",
)

RETURN_SLIP_RECONCILIATION = with_report_tables(
    """slip AS (
  SELECT order_id, product_id, CAST(sum(returned_qty) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM return_slips) WHERE returned_qty IS NOT NULL GROUP BY ALL
),
side AS (
  SELECT order_id, product_id, coalesce(r.returned_qty, 0) AS units_recorded, coalesce(s.n, 0) AS units_on_slips
  FROM returns_agg r FULL JOIN slip s USING (order_id, product_id)
)""",
    """SELECT order_id, product_id, units_recorded, units_on_slips, units_recorded - units_on_slips AS difference,
              ((units_recorded - units_on_slips) * coalesce(unit_price, 0))::DOUBLE AS amount
       FROM side LEFT JOIN items_agg USING (order_id, product_id) WHERE units_recorded <> units_on_slips""",
)

RETURN_RESERVE_BY_MONTH = arrived_before(
    with_report_tables(
        """back AS (
  SELECT month(l.order_date) AS m,
         greatest(0, date_diff('month', date_trunc('month', l.order_date), date_trunc('month', (r.loaded_at AT TIME ZONE 'UTC')::DATE))) AS age,
         coalesce(r.returned_qty, 0) * coalesce(l.unit_price, 0) AS worth
  FROM lines l JOIN (SELECT * FROM return_lines) r USING (order_id, product_id)
),
c AS (
  SELECT m, k, coalesce((SELECT sum(worth) FROM back b WHERE b.m = t.m AND b.age <= k), 0)::DOUBLE AS c
  FROM range(1, 13) t(m), range(0, 12) a(k)
),
f AS (
  SELECT a.k, CASE WHEN sum(a.c) > 0 THEN sum(b.c) / sum(a.c) ELSE 1 END AS f
  FROM c a JOIN c b ON b.m = a.m AND b.k = a.k + 1 WHERE a.m <= 11 - a.k GROUP BY a.k
),
known AS (
  SELECT m, c AS back, coalesce((SELECT product(f) FROM f WHERE f.k >= 12 - m), 1) AS growth,
         coalesce((SELECT sum(line_gross_amount) FROM lines WHERE month(order_date) = m), 0)::DOUBLE AS gross
  FROM c WHERE k = 12 - m
)""",
        """SELECT printf('2024-%02d', m) AS year_month, gross AS gross_revenue, back AS returned_to_date, back * (growth - 1) AS expected_returns,
              gross - back * growth AS expected_net FROM known""",
    ),
    "2025-01-01 00:00:00",
)

REPEAT_PURCHASE_CURVE = with_report_tables(
    """purchase AS (SELECT DISTINCT customer_id, order_date AS day FROM paid),
begun AS (SELECT customer_id, min(day) AS day FROM purchase GROUP BY ALL),
watched AS (
  SELECT strftime(b.day, '%Y-%m') AS cohort_month, min(p.day) IS NOT NULL AS came, coalesce(min(p.day), DATE '2024-12-31') - b.day AS days
  FROM begun b LEFT JOIN purchase p ON p.customer_id = b.customer_id AND p.day > b.day GROUP BY b.customer_id, b.day
),
step AS (
  SELECT r.cohort_month, CAST(r.days AS INT) AS days_since_first, r.returned,
         (SELECT count(*) FROM watched w WHERE w.cohort_month = r.cohort_month AND w.days >= r.days) AS at_risk
  FROM (SELECT cohort_month, days, count(*) AS returned FROM watched WHERE came GROUP BY ALL) r
)""",
    """SELECT cohort_month, days_since_first, at_risk, returned,
              1 - product(1 - returned / at_risk) OVER (PARTITION BY cohort_month ORDER BY days_since_first) AS share_returned FROM step""",
)

REVENUE_CHANGE_DRIVERS = with_report_tables(
    """month AS (SELECT strftime(d, '%Y-%m') AS m, strftime(d - INTERVAL 1 MONTH, '%Y-%m') AS m0
  FROM generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
pm AS (SELECT product_id, year_month, sum(qty) AS u, sum(line_gross_amount) AS g FROM lines GROUP BY ALL),
pair AS (
  SELECT m, coalesce(a.u, 0)::DOUBLE AS u0, coalesce(a.g, 0)::DOUBLE AS g0, coalesce(b.u, 0)::DOUBLE AS u1, coalesce(b.g, 0)::DOUBLE AS g1
  FROM month CROSS JOIN (SELECT DISTINCT product_id FROM pm) p
  LEFT JOIN pm a ON a.product_id = p.product_id AND a.year_month = m0
  LEFT JOIN pm b ON b.product_id = p.product_id AND b.year_month = m
)""",
    """SELECT m AS year_month, round(sum(g1 - g0), 2) AS gross_change,
              coalesce(sum((u1 - u0) * g0 / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS volume_effect,
              coalesce(sum(g1 - u1 * g0 / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS price_effect,
              round(coalesce(sum(g1 - g0) FILTER (NOT (u0 > 0 AND u1 > 0)), 0), 2) AS assortment_effect
       FROM pair GROUP BY m""",
)
