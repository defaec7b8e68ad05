"""Expected-result SQL (DuckDB dialect) for the analyses of invoices and customers."""

from __future__ import annotations

from retail_star.plans.stages_sql import _CODES, _WS, PIPELINE_CTES

RETURN_SALE_MATCHING_SQL = "WITH " + PIPELINE_CTES + f""",
returned AS (
  SELECT line_no, invoice_id, trim(customer_id, {_WS}) AS customer_id, upper(trim(stock_code, {_WS})) AS stock_code,
    try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS returned_at, -quantity AS units, -quantity * unit_price AS refund
  FROM dedup
  WHERE starts_with(invoice_id, 'C') AND quantity < 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL
    AND regexp_full_match(invoice_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    AND try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
matched AS (
  SELECT r.*, s.line_no AS sale_line_no, s.invoice_id AS sale_invoice_id, s.invoice_date AS sold_at,
    row_number() OVER (PARTITION BY r.line_no ORDER BY s.invoice_date DESC, s.line_no DESC) AS nth
  FROM returned r LEFT JOIN normal s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.returned_at
  WHERE r.stock_code NOT IN ({_CODES}))
SELECT line_no, invoice_id, customer_id, stock_code, returned_at, units, refund, sale_line_no, sale_invoice_id,
  date_diff('day', sold_at::DATE, returned_at::DATE)::INT AS days_since_sale
FROM matched WHERE nth = 1"""

DIM_CLIENTE_HISTORY_SQL = "WITH " + PIPELINE_CTES + """,
changes AS (
  SELECT *, CASE WHEN lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date, line_no) = country
                 THEN 0 ELSE 1 END AS change
  FROM normal WHERE country IS NOT NULL),
numbered AS (
  SELECT *, sum(change) OVER (PARTITION BY customer_id ORDER BY invoice_date, line_no)::BIGINT AS period_no FROM changes),
periods AS (
  SELECT customer_id, period_no, min(country) AS country, min(invoice_date) AS valid_from, count(*) AS lines
  FROM numbered GROUP BY customer_id, period_no)
SELECT customer_id, period_no, country, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to, lines
FROM periods"""

PRODUCT_ASSOCIATION_RULES_SQL = """
WITH baskets AS (SELECT DISTINCT invoice_id, producto_key FROM dw_fact_ventas WHERE invoice_id IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM baskets),
support AS (SELECT producto_key, count(*) AS s FROM baskets GROUP BY producto_key),
pairs AS (
  SELECT a.producto_key, b.producto_key AS other_key, count(*) AS both_n
  FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.producto_key <> b.producto_key
  GROUP BY a.producto_key, b.producto_key)
SELECT p.producto_key, p.other_key, d.stock_code, o.stock_code AS other_stock_code, both_n AS invoices_both,
  both_n / x.s AS confidence, both_n / x.s / (y.s / n) AS lift
FROM pairs p, n JOIN support x ON x.producto_key = p.producto_key JOIN support y ON y.producto_key = p.other_key
LEFT JOIN dw_dim_producto d ON d.producto_key = p.producto_key
LEFT JOIN dw_dim_producto o ON o.producto_key = p.other_key
WHERE both_n * 1000 >= n"""


NET_SALES_AFTER_RETURNS_SQL = "WITH " + PIPELINE_CTES + f""",
dated AS (
  SELECT line_no, trim(customer_id, {_WS}) AS customer_id, upper(trim(stock_code, {_WS})) AS stock_code, quantity,
    try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS moved_at, coalesce(starts_with(invoice_id, 'C'), false) AS is_return,
    coalesce(quantity > 0 AND unit_price > 0, false) AS is_sale
  FROM dedup
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
    AND regexp_full_match(invoice_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
moves AS (
  SELECT *, sum(quantity) OVER w AS level FROM dated
  WHERE moved_at IS NOT NULL AND stock_code NOT IN ({_CODES}) AND (CASE WHEN is_return THEN quantity < 0 ELSE is_sale END)
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY moved_at, is_return, line_no)),
stacked AS (
  SELECT *, level - least(0, min(level) OVER w) AS held FROM moves
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY moved_at, is_return, line_no)),
taken AS (
  SELECT line_no, is_return, least(quantity, held - min(held) OVER w)::BIGINT AS units FROM stacked
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY moved_at, is_return, line_no
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT n.line_no, n.invoice_id, n.customer_id, n.stock_code, n.quantity, coalesce(t.units, 0) AS returned_units,
  n.quantity - coalesce(t.units, 0) AS net_quantity, (n.quantity - coalesce(t.units, 0)) * n.unit_price AS net_revenue
FROM normal n LEFT JOIN taken t ON t.line_no = n.line_no AND NOT t.is_return"""
