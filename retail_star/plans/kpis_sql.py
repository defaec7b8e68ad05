"""Expected-result SQL (DuckDB dialect) for the dashboard queries over the
published star. Tests compare each Spark query with its statement here."""

from __future__ import annotations

_FRM = """
WITH f AS (
  SELECT v.*, r.country, d.year, d.month, d.quarter, d.date, d.day_of_week
  FROM dw_fact_ventas v
  LEFT JOIN dw_dim_region r ON v.region_key = r.region_key
  LEFT JOIN dw_dim_fecha d ON v.fecha_key = d.fecha_key)
"""

_KPI = """count(*) AS lines, count(DISTINCT invoice_id) AS invoices, sum(quantity) AS units,
  sum(revenue) AS revenue, sum(cogs) AS cogs, sum(gross_profit) AS gross_profit,
  CASE WHEN sum(revenue) <> 0 THEN sum(gross_profit) / sum(revenue) END AS margin,
  CASE WHEN count(DISTINCT invoice_id) <> 0 THEN sum(revenue) / count(DISTINCT invoice_id) END
    AS avg_ticket"""

KPI_COUNTRY_MONTH_SQL = _FRM + f"SELECT country, year, month, {_KPI} FROM f GROUP BY country, year, month"

KPI_SLICED_SQL = _FRM + """
SELECT count(*) AS lines, count(DISTINCT invoice_id) AS invoices, coalesce(sum(quantity), 0) AS units,
  coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs,
  coalesce(sum(gross_profit), 0) AS gross_profit,
  CASE WHEN sum(revenue) <> 0 THEN sum(gross_profit) / sum(revenue) END AS margin,
  CASE WHEN count(DISTINCT invoice_id) <> 0 THEN sum(revenue) / count(DISTINCT invoice_id) END
    AS avg_ticket
FROM f WHERE country IN ('United Kingdom', 'Netherlands', 'Eire') AND year = 2022
  AND month IN (10, 11, 12)"""

KPI_PROFITABILITY_BY_YEAR_SQL = _FRM + """
SELECT year, sum(revenue) AS revenue, sum(cogs) AS cogs, sum(gross_profit) AS gross_profit,
  CASE WHEN sum(revenue) <> 0 THEN sum(gross_profit) / sum(revenue) END AS margin,
  sum(gross_profit) / (SELECT sum(gross_profit) FROM f) AS profit_share
FROM f GROUP BY year"""

KPI_AVG_TICKET_BY_COUNTRY_SQL = _FRM + """
SELECT country, count(DISTINCT invoice_id) AS invoices, sum(revenue) AS revenue,
  CASE WHEN count(DISTINCT invoice_id) <> 0
       THEN sum(revenue) FILTER (WHERE invoice_id IS NOT NULL) / count(DISTINCT invoice_id) END
    AS avg_ticket,
  avg(ticket_value) AS avg_ticket_per_line
FROM f GROUP BY country"""

KPI_TIME_ROLLUP_SQL = _FRM + """
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
         WHEN 3 THEN 'year' ELSE 'total' END AS level,
  year, quarter, month, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
  sum(revenue) AS revenue, sum(gross_profit) AS gross_profit
FROM f GROUP BY ROLLUP (year, quarter, month)"""

KPI_ISO_WEEK_SQL = _FRM + """
SELECT isoyear(date)::INT AS week_year, weekofyear(date)::INT AS week,
  (date - (isodow(date) - 1)::INT)::DATE AS week_start,
  count(*) AS lines, count(DISTINCT invoice_id) AS invoices, sum(quantity) AS units,
  sum(revenue) AS revenue, sum(gross_profit) AS gross_profit
FROM f GROUP BY 1, 2, 3"""

KPI_WEEKDAY_SQL = _FRM + """
SELECT day_of_week,
  (CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
    WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END)::INT
    AS day_index,
  count(*) AS lines, count(DISTINCT invoice_id) AS invoices, sum(revenue) AS revenue,
  sum(gross_profit) AS gross_profit, count(DISTINCT date) AS days
FROM f GROUP BY day_of_week"""

KPI_BY_REGION_SQL = _FRM + f"""
SELECT region_key, any_value(country) AS country, {_KPI},
  count(DISTINCT cliente_key) AS customers,
  sum(revenue) / (SELECT sum(revenue) FROM f) AS revenue_share
FROM f GROUP BY region_key"""

KPI_BY_PRODUCT_SQL = """
SELECT v.producto_key, any_value(p.stock_code) AS stock_code, any_value(p.description) AS description,
  count(*) AS lines, count(DISTINCT invoice_id) AS invoices, sum(quantity) AS units,
  sum(revenue) AS revenue, sum(gross_profit) AS gross_profit,
  CASE WHEN sum(quantity) <> 0 THEN sum(revenue) / sum(quantity) END AS avg_unit_price
FROM dw_fact_ventas v LEFT JOIN dw_dim_producto p ON v.producto_key = p.producto_key
GROUP BY v.producto_key"""

KPI_BY_CUSTOMER_SQL = """
SELECT v.cliente_key, any_value(c.customer_id) AS customer_id, any_value(c.country) AS country,
  count(*) AS lines, count(DISTINCT invoice_id) AS invoices, sum(revenue) AS revenue,
  sum(gross_profit) AS gross_profit,
  CASE WHEN count(DISTINCT invoice_id) <> 0 THEN sum(revenue) / count(DISTINCT invoice_id) END
    AS avg_ticket,
  min(d.date) AS first_date, max(d.date) AS last_date
FROM dw_fact_ventas v LEFT JOIN dw_dim_cliente c ON v.cliente_key = c.cliente_key
LEFT JOIN dw_dim_fecha d ON v.fecha_key = d.fecha_key
GROUP BY v.cliente_key"""

TOP_PRODUCTS_PER_COUNTRY_SQL = _FRM + """,
g AS (SELECT country, producto_key, sum(revenue) AS revenue, sum(quantity) AS units
      FROM f GROUP BY country, producto_key),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, producto_key)
      AS rank FROM g)
SELECT r.country, r.rank::INT AS rank, r.producto_key, p.stock_code, p.description, r.revenue, r.units
FROM r LEFT JOIN dw_dim_producto p ON r.producto_key = p.producto_key WHERE r.rank <= 10"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH g AS (SELECT cliente_key, count(DISTINCT invoice_id) AS invoices, sum(revenue) AS revenue
           FROM dw_fact_ventas GROUP BY cliente_key),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, cliente_key) AS rank FROM g)
SELECT r.rank::INT AS rank, r.cliente_key, c.customer_id, c.country, r.invoices, r.revenue,
  r.revenue / (SELECT sum(revenue) FROM dw_fact_ventas) AS revenue_share
FROM r LEFT JOIN dw_dim_cliente c ON r.cliente_key = c.cliente_key WHERE r.rank <= 20"""

MONTHLY_REVENUE_GROWTH_SQL = _FRM + """,
g AS (SELECT country, year, month, sum(revenue) AS revenue FROM f GROUP BY country, year, month)
SELECT a.country, a.year, a.month, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM g a LEFT JOIN g b ON a.country IS NOT DISTINCT FROM b.country
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""

KPI_YEAR_OVER_YEAR_BY_COUNTRY_SQL = _FRM + """,
g AS (SELECT country, year, sum(revenue) AS revenue, sum(gross_profit) AS gross_profit
      FROM f GROUP BY country, year)
SELECT a.country, a.year, a.revenue, a.gross_profit, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS change
FROM g a LEFT JOIN g b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1"""

CUMULATIVE_REVENUE_BY_DAY_SQL = _FRM + """,
g AS (SELECT date, year, count(*) AS lines, sum(revenue) AS revenue FROM f GROUP BY date, year)
SELECT date, year, lines, revenue,
  sum(revenue) OVER (PARTITION BY year ORDER BY date ROWS UNBOUNDED PRECEDING) AS ytd_revenue
FROM g"""

CUSTOMER_COUNTRY_MISMATCH_SQL = """
SELECT c.country AS customer_country, r.country AS line_country, count(*) AS lines,
  count(DISTINCT v.cliente_key) AS customers, sum(v.revenue) AS revenue
FROM dw_fact_ventas v LEFT JOIN dw_dim_cliente c ON v.cliente_key = c.cliente_key
LEFT JOIN dw_dim_region r ON v.region_key = r.region_key
WHERE c.country IS DISTINCT FROM r.country
GROUP BY c.country, r.country"""

PRODUCT_ABC_CLASSES_SQL = """
WITH g AS (SELECT producto_key, sum(revenue) AS revenue FROM dw_fact_ventas GROUP BY producto_key),
t AS (SELECT sum(revenue) AS total FROM g),
c AS (SELECT g.*, sum(revenue) OVER (ORDER BY revenue DESC, producto_key ROWS UNBOUNDED PRECEDING)
        / (SELECT total FROM t) AS cum_share FROM g)
SELECT c.producto_key, p.stock_code, c.revenue, c.cum_share,
  CASE WHEN c.cum_share - c.revenue / (SELECT total FROM t) < 0.8 THEN 'A'
       WHEN c.cum_share - c.revenue / (SELECT total FROM t) < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM c LEFT JOIN dw_dim_producto p ON c.producto_key = p.producto_key"""

NEW_CUSTOMERS_BY_MONTH_SQL = _FRM + """,
firsts AS (SELECT cliente_key, min(year * 12 + month) AS first_m FROM f GROUP BY cliente_key)
SELECT year, month, count(DISTINCT f.cliente_key) AS customers,
  count(DISTINCT f.cliente_key) FILTER (WHERE year * 12 + month = first_m) AS new_customers,
  coalesce(sum(revenue) FILTER (WHERE year * 12 + month = first_m), 0) AS new_revenue,
  coalesce(sum(revenue) FILTER (WHERE year * 12 + month <> first_m), 0) AS returning_revenue
FROM f JOIN firsts USING (cliente_key) GROUP BY year, month"""

BASKET_SIZE_BY_COUNTRY_SQL = _FRM + """,
b AS (SELECT country, invoice_id, count(*) AS lines, sum(quantity) AS units,
        count(DISTINCT producto_key) AS products
      FROM f WHERE invoice_id IS NOT NULL GROUP BY country, invoice_id)
SELECT country, count(*) AS invoices, sum(lines) / count(*) AS avg_lines,
  sum(units) / count(*) AS avg_units, avg(products) AS avg_products, max(lines) AS max_lines
FROM b GROUP BY country"""

PRODUCT_PRICE_RANGE_SQL = """
SELECT v.producto_key, any_value(p.stock_code) AS stock_code, min(unit_price) AS min_price,
  max(unit_price) AS max_price, count(DISTINCT unit_price) AS prices, count(*) AS lines,
  CASE WHEN sum(quantity) <> 0 THEN sum(revenue) / sum(quantity) END AS weighted_price
FROM dw_fact_ventas v LEFT JOIN dw_dim_producto p ON v.producto_key = p.producto_key
GROUP BY v.producto_key"""
