"""Reference SQL for parsing order-line CSV text, in DuckDB's dialect (view ``order_line_csv``)."""

from __future__ import annotations

from orderlens.plans.report_sql import MONTHLY_REVENUE_TOTALS, PAID_ORDERS

_CLASSIFIED = r"""
WITH t AS (
  SELECT source_file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS txt
  FROM order_line_csv
),
f AS (
  SELECT *,
    list_transform(string_split(txt, ','),
      lambda x: trim(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                     THEN substr(x, 2, length(x) - 2) ELSE x END, chr(32) || chr(9))) AS fs,
    lower(array_to_string(list_transform(
      string_split(CASE WHEN starts_with(txt, chr(65279)) THEN substr(txt, 2) ELSE txt END, ','),
      lambda x: trim(x, chr(32) || chr(9))), ',')) AS hdr
  FROM t
),
v AS (
  SELECT *,
    regexp_full_match(txt, '[ \t]*') OR hdr = 'order_id,product_id,qty,unit_price' AS skip,
    CASE WHEN regexp_full_match(fs[1], '[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS oid,
    CASE WHEN regexp_full_match(fs[2], '[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS pid,
    CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(fs[4], '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(fs[4] AS DECIMAL(18, 2)) END AS p
  FROM f
),
c AS (
  SELECT *,
    CASE WHEN len(fs) <> 4 THEN 'field_count'
         WHEN oid IS NULL THEN 'bad_order_id'
         WHEN pid IS NULL THEN 'bad_product_id'
         WHEN fs[3] <> '' AND q IS NULL THEN 'bad_qty'
         WHEN fs[4] <> '' AND p IS NULL THEN 'bad_unit_price' END AS reason
  FROM v
)
"""

ORDER_LINE_CSV_LOAD = _CLASSIFIED + """
SELECT source_file, line_no, oid AS order_id, pid AS product_id, q AS qty, p AS unit_price
FROM c WHERE NOT skip AND reason IS NULL"""

ORDER_LINE_CSV_REJECTS = _CLASSIFIED + """
SELECT source_file, line_no, reason, line FROM c WHERE NOT skip AND reason IS NOT NULL"""

_POSTED = f"(SELECT DISTINCT ON (source_file, line_no) * FROM ({ORDER_LINE_CSV_LOAD}))"
_COMBINED = f"""(SELECT order_id, product_id, qty, unit_price FROM order_lines
  UNION ALL SELECT order_id, product_id, qty, unit_price FROM {_POSTED})"""

CSV_DROP_POSTING_RUN = f"""
SELECT year_month, coalesce(n, 0) AS lines_posted, coalesce(b.gross_revenue, 0) AS gross_before, a.gross_revenue AS gross_after,
       coalesce(b.net_revenue, 0) AS net_before, a.net_revenue AS net_after
FROM ({MONTHLY_REVENUE_TOTALS.replace("FROM order_lines", f"FROM {_COMBINED}")}) a
LEFT JOIN ({MONTHLY_REVENUE_TOTALS}) b USING (year_month)
LEFT JOIN (
  SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n FROM {_POSTED} JOIN ({PAID_ORDERS}) USING (order_id) GROUP BY ALL
) USING (year_month)"""
