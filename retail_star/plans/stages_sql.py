"""Expected-result SQL (DuckDB dialect) stating what the stage and star queries
return, over the raw ``invoice_lines`` table. Tests compare each Spark query
with its statement here; the statements are plain, one-machine SQL and are
not used by the Spark job itself."""

from __future__ import annotations

from retail_star.config import INTERNAL_STOCK_CODES, MISSING_TOKENS
from retail_star.functions.text import WHITESPACE


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)
_CODES = ", ".join(_quote(c) for c in INTERNAL_STOCK_CODES)
_WS = _quote(WHITESPACE)


def _missing(col: str, name: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {name}"


def _title(expr: str) -> str:
    return ("array_to_string(list_transform(regexp_extract_all(" + expr +
            r", '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')")


# Cleaning, normalising and feature stages as common table expressions.
PIPELINE_CTES = f"""
raw AS (
  SELECT line_no, source_file, received_at,
    {_missing('invoice', 'invoice_id')},
    {_missing('stockcode', 'stock_code')},
    {_missing('description', 'description')},
    quantity,
    {_missing('invoicedate', 'invoice_date')},
    CASE WHEN isnan(price) THEN NULL ELSE price END AS unit_price,
    {_missing('customer_id', 'customer_id')},
    {_missing('country', 'country')}
  FROM invoice_lines),
dedup AS (
  SELECT min(line_no) AS line_no, invoice_id, stock_code, description, quantity,
         invoice_date, unit_price, customer_id, country
  FROM raw
  GROUP BY invoice_id, stock_code, description, quantity, invoice_date, unit_price,
           customer_id, country),
pre_fence AS (
  SELECT * FROM dedup
  WHERE NOT coalesce(starts_with(invoice_id, 'C'), false)
    AND customer_id IS NOT NULL
    AND coalesce(quantity > 0 AND unit_price > 0, false)),
quantity_fence AS (
  SELECT quantile_cont(quantity::DOUBLE, 0.25) AS q1, quantile_cont(quantity::DOUBLE, 0.75) AS q3,
         q3 + 3 * (q3 - q1) AS fence, count(*) AS rows_in
  FROM pre_fence),
after_quantity AS (
  SELECT * FROM pre_fence WHERE quantity <= (SELECT fence FROM quantity_fence)),
price_fence AS (
  SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3,
         q3 + 3 * (q3 - q1) AS fence, count(*) AS rows_in
  FROM after_quantity),
clean AS (
  SELECT line_no, invoice_id, stock_code, description, quantity,
         strptime(invoice_date, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS invoice_date,
         unit_price, customer_id, country
  FROM after_quantity WHERE unit_price <= (SELECT fence FROM price_fence)),
normal_text AS (
  SELECT line_no, invoice_id,
    upper(trim(stock_code, {_WS})) AS stock_code,
    upper(trim(coalesce(description, 'UNKNOWN'), {_WS})) AS description,
    quantity, invoice_date, unit_price,
    trim(customer_id, {_WS}) AS customer_id,
    {_title(f"trim(country, {_WS})")} AS country
  FROM clean),
normal AS (
  SELECT * FROM normal_text WHERE stock_code IS NULL OR stock_code NOT IN ({_CODES})),
money AS (
  SELECT *, quantity * unit_price AS revenue FROM normal),
feat AS (
  SELECT line_no, invoice_id, stock_code, description, quantity, invoice_date, unit_price,
    customer_id, country, revenue, revenue * 0.6::DOUBLE AS cogs,
    revenue - revenue * 0.6::DOUBLE AS gross_profit, 0.4::DOUBLE AS gross_margin_pct,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    weekofyear(invoice_date)::INT AS week, quarter(invoice_date)::INT AS quarter,
    strftime(invoice_date, '%A') AS day_of_week, invoice_date::DATE AS date,
    CASE WHEN invoice_id IS NOT NULL
         THEN sum(revenue) OVER (PARTITION BY invoice_id) END AS ticket_value
  FROM money),
d_producto AS (
  SELECT row_number() OVER (ORDER BY first_line)::BIGINT AS producto_key, stock_code, description
  FROM (SELECT stock_code, min(line_no) AS first_line, arg_min_null(description, line_no) AS description
        FROM feat GROUP BY stock_code)),
d_cliente AS (
  SELECT row_number() OVER (ORDER BY first_line)::BIGINT AS cliente_key, customer_id, country
  FROM (SELECT customer_id, min(line_no) AS first_line, arg_min_null(country, line_no) AS country
        FROM feat GROUP BY customer_id)),
d_fecha AS (
  SELECT row_number() OVER (ORDER BY date)::BIGINT AS fecha_key, date,
    year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
    weekofyear(date)::INT AS week, strftime(date, '%A') AS day_of_week,
    strftime(date, '%B') AS month_name
  FROM (SELECT DISTINCT date FROM feat)),
d_region AS (
  SELECT row_number() OVER (ORDER BY first_line)::BIGINT AS region_key, country
  FROM (SELECT country, min(line_no) AS first_line FROM feat GROUP BY country)),
f_ventas AS (
  SELECT f.invoice_id, p.producto_key, c.cliente_key, d.fecha_key, r.region_key, f.quantity,
    f.unit_price, f.revenue, f.cogs, f.gross_profit, f.gross_margin_pct, f.ticket_value
  FROM feat f
  LEFT JOIN d_producto p ON f.stock_code IS NOT DISTINCT FROM p.stock_code
  LEFT JOIN d_cliente c ON f.customer_id = c.customer_id
  LEFT JOIN d_fecha d ON f.date = d.date
  LEFT JOIN d_region r ON f.country IS NOT DISTINCT FROM r.country)
"""


def with_pipeline(select: str) -> str:
    return "WITH " + PIPELINE_CTES + select


INVOICE_LINES_CLEAN_SQL = with_pipeline("SELECT * FROM clean")
INVOICE_LINES_NORMALIZE_SQL = with_pipeline("SELECT * FROM normal")
INVOICE_LINE_FEATURES_SQL = with_pipeline("SELECT * FROM feat")
DIM_PRODUCTO_BUILD_SQL = with_pipeline("SELECT * FROM d_producto")
DIM_CLIENTE_BUILD_SQL = with_pipeline("SELECT * FROM d_cliente")
DIM_FECHA_BUILD_SQL = with_pipeline("SELECT * FROM d_fecha")
DIM_REGION_BUILD_SQL = with_pipeline("SELECT * FROM d_region")
FACT_VENTAS_BUILD_SQL = with_pipeline("SELECT * FROM f_ventas")
STAR_ROW_COUNTS_SQL = with_pipeline("""
SELECT 'dim_producto' AS table_name, count(*) AS row_count FROM d_producto
UNION ALL SELECT 'dim_cliente', count(*) FROM d_cliente
UNION ALL SELECT 'dim_fecha', count(*) FROM d_fecha
UNION ALL SELECT 'dim_region', count(*) FROM d_region
UNION ALL SELECT 'fact_ventas', count(*) FROM f_ventas""")
SALES_BY_COUNTRY_MONTH_FROM_LINES_SQL = with_pipeline("""
SELECT country, year, month, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
  sum(revenue) AS revenue, sum(gross_profit) AS gross_profit,
  CASE WHEN count(DISTINCT invoice_id) > 0 THEN sum(revenue) / count(DISTINCT invoice_id) END AS avg_ticket
FROM feat GROUP BY country, year, month""")
STAR_QUALITY_REPORT_SQL = with_pipeline("""
SELECT count(*) AS line_count, coalesce(sum(revenue), 0) AS revenue,
  coalesce(sum(gross_profit), 0) AS gross_profit, avg(gross_margin_pct) AS avg_margin,
  avg(ticket_value) AS avg_ticket_per_line,
  (count(*) FILTER (WHERE invoice_id IS NULL) + count(*) FILTER (WHERE producto_key IS NULL)
   + count(*) FILTER (WHERE cliente_key IS NULL) + count(*) FILTER (WHERE fecha_key IS NULL)
   + count(*) FILTER (WHERE region_key IS NULL) + count(*) FILTER (WHERE quantity IS NULL)
   + count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price))
   + count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue))
   + count(*) FILTER (WHERE cogs IS NULL OR isnan(cogs))
   + count(*) FILTER (WHERE gross_profit IS NULL OR isnan(gross_profit))
   + count(*) FILTER (WHERE gross_margin_pct IS NULL OR isnan(gross_margin_pct))
   + count(*) FILTER (WHERE ticket_value IS NULL OR isnan(ticket_value)))::BIGINT AS null_cells
FROM f_ventas""")
