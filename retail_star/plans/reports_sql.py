"""Expected-result SQL (DuckDB dialect) for the data-quality queries. Tests compare
each Spark query with its statement here."""

from __future__ import annotations

from retail_star.plans.stages_sql import PIPELINE_CTES, _CODES, _WS, _title

_LABELLED = PIPELINE_CTES + f""",
firsts AS (
  SELECT r.*, min(line_no) OVER (PARTITION BY invoice_id, stock_code, description, quantity,
      invoice_date, unit_price, customer_id, country) AS first_copy
  FROM raw r),
labelled AS (
  SELECT *, CASE
    WHEN line_no <> first_copy THEN 'duplicate'
    WHEN coalesce(starts_with(invoice_id, 'C'), false) THEN 'return'
    WHEN customer_id IS NULL THEN 'no_customer'
    WHEN NOT coalesce(quantity > 0 AND unit_price > 0, false) THEN 'not_positive'
    WHEN NOT coalesce(quantity <= (SELECT fence FROM quantity_fence), false) THEN 'quantity_outlier'
    WHEN NOT coalesce(unit_price <= (SELECT fence FROM price_fence), false) THEN 'price_outlier'
    WHEN coalesce(upper(trim(stock_code, {_WS})) IN ({_CODES}), false) THEN 'internal_code'
    ELSE 'kept' END AS reason
  FROM firsts)
"""

_REASONS = ("duplicate", "return", "no_customer", "not_positive", "quantity_outlier",
            "price_outlier", "internal_code", "kept")

LINE_REJECTION_REASONS_SQL = "WITH " + _LABELLED + "SELECT line_no, reason FROM labelled"

CLEANING_AUDIT_SQL = "WITH " + _LABELLED + """,
rules(step, rule) AS (VALUES (1, 'loaded'), (2, 'duplicate'), (3, 'return'), (4, 'no_customer'),
  (5, 'not_positive'), (6, 'quantity_outlier'), (7, 'price_outlier'), (8, 'internal_code'),
  (9, 'kept'))
SELECT step::INT AS step, rule,
  (CASE WHEN rule = 'loaded' THEN (SELECT count(*) FROM labelled)
        ELSE (SELECT count(*) FROM labelled l WHERE l.reason = rules.rule) END)::BIGINT AS lines
FROM rules"""

REJECTIONS_BY_SOURCE_FILE_SQL = "WITH " + _LABELLED + "SELECT source_file, count(*) AS lines, " + \
    ", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS \"{r}\"" for r in _REASONS) + \
    " FROM labelled GROUP BY source_file"

IQR_FENCES_SQL = "WITH " + PIPELINE_CTES + """
SELECT 'quantity' AS column_name, q1, q3, fence, rows_in,
  (SELECT count(*) FROM after_quantity) AS rows_out FROM quantity_fence
UNION ALL
SELECT 'unit_price', q1, q3, fence, rows_in, (SELECT count(*) FROM clean) FROM price_fence"""

EXACT_DUPLICATE_LINES_SQL = "WITH " + PIPELINE_CTES + """
SELECT min(line_no) AS kept_line_no, count(*) AS copies, max(line_no) AS last_line_no,
  count(DISTINCT source_file) AS files
FROM raw
GROUP BY invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) >= 2"""

NORMALIZED_DUPLICATE_LINES_SQL = "WITH " + PIPELINE_CTES + """
SELECT min(line_no) AS first_line_no, count(*) AS copies, any_value(quantity * unit_price) AS revenue
FROM normal
GROUP BY invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) >= 2"""

RAW_LINE_DEFECTS_SQL = "WITH " + PIPELINE_CTES + f""",
d AS (
  SELECT line_no, unnest([
    CASE WHEN invoice_id IS NULL THEN 'missing_invoice' END,
    CASE WHEN stock_code IS NULL THEN 'missing_stock_code' END,
    CASE WHEN description IS NULL THEN 'missing_description' END,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'missing_price' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN country IS NULL THEN 'missing_country' END,
    CASE WHEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NULL
          OR NOT regexp_full_match(coalesce(invoice_date, ''), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN 'bad_date' END,
    CASE WHEN coalesce(trim(invoice_id, {_WS}) <> invoice_id, false)
           OR coalesce(trim(stock_code, {_WS}) <> stock_code, false)
           OR coalesce(trim(description, {_WS}) <> description, false)
           OR coalesce(trim(customer_id, {_WS}) <> customer_id, false)
           OR coalesce(trim(country, {_WS}) <> country, false) THEN 'padded_text' END,
    CASE WHEN coalesce(quantity <= 0, false) OR coalesce(unit_price <= 0, false)
         THEN 'zero_or_negative' END]) AS defect
  FROM raw)
SELECT line_no, defect FROM d WHERE defect IS NOT NULL"""

QUALITY_REPORT_SQL = """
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
FROM dw_fact_ventas"""

INVOICE_TOTALS_SQL = """
SELECT invoice_id, count(*) AS line_count, sum(quantity) AS units, sum(revenue) AS revenue,
  sum(gross_profit) AS gross_profit, count(DISTINCT producto_key) AS products
FROM dw_fact_ventas WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""

_DUP = "(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {c}) WHERE n > 1)"
_ORPHAN = ("(SELECT count(*) FROM dw_fact_ventas f WHERE f.{k} IS NULL OR NOT EXISTS "
           "(SELECT 1 FROM {t} d WHERE d.{k} = f.{k}))")

STAR_INTEGRITY_CHECK_SQL = "\nUNION ALL ".join(
    [f"SELECT 'dup_{k}' AS check_name, {_DUP.format(t=t, c=k)}::BIGINT AS violations"
     for t, k in (("dw_dim_producto", "producto_key"), ("dw_dim_cliente", "cliente_key"),
                  ("dw_dim_fecha", "fecha_key"), ("dw_dim_region", "region_key"))]
    + [f"SELECT 'dup_{n}', {_DUP.format(t=t, c=c)}::BIGINT"
       for t, c, n in (("dw_dim_producto", "stock_code", "stock_code"),
                       ("dw_dim_cliente", "customer_id", "customer_id"),
                       ("dw_dim_fecha", "date", "date"), ("dw_dim_region", "country", "country"))]
    + [f"SELECT 'orphan_{s}', {_ORPHAN.format(t=t, k=k)}::BIGINT"
       for s, t, k in (("producto", "dw_dim_producto", "producto_key"),
                       ("cliente", "dw_dim_cliente", "cliente_key"),
                       ("fecha", "dw_dim_fecha", "fecha_key"),
                       ("region", "dw_dim_region", "region_key"))])

_DIFF = ("(({a}) IS NULL OR ({b}) IS NULL OR isnan({a}) OR isnan({b}) OR "
         "abs(({a}) - ({b})) > greatest(abs({a}), abs({b})) * 1e-9 + 1e-9)")

FACT_MEASURE_CONSISTENCY_SQL = f"""
WITH t AS (SELECT invoice_id, sum(revenue) AS inv_rev FROM dw_fact_ventas
           WHERE invoice_id IS NOT NULL GROUP BY invoice_id),
f AS (SELECT f.*, t.inv_rev FROM dw_fact_ventas f LEFT JOIN t ON f.invoice_id = t.invoice_id)
SELECT 'revenue' AS check_name,
  count(*) FILTER (WHERE {_DIFF.format(a='revenue', b='quantity * unit_price')}) AS violations FROM f
UNION ALL SELECT 'cogs', count(*) FILTER (WHERE {_DIFF.format(a='cogs', b='revenue * 0.6::DOUBLE')}) FROM f
UNION ALL SELECT 'gross_profit',
  count(*) FILTER (WHERE {_DIFF.format(a='gross_profit', b='revenue - cogs')}) FROM f
UNION ALL SELECT 'margin',
  count(*) FILTER (WHERE gross_margin_pct IS NULL OR gross_margin_pct <> 0.4::DOUBLE) FROM f
UNION ALL SELECT 'ticket', count(*) FILTER (WHERE CASE WHEN invoice_id IS NULL
  THEN ticket_value IS NOT NULL ELSE {_DIFF.format(a='ticket_value', b='inv_rev')} END) FROM f"""

RETURNS_SUMMARY_SQL = "WITH " + PIPELINE_CTES + """,
r AS (SELECT *, try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS ts FROM dedup
      WHERE coalesce(starts_with(invoice_id, 'C'), false))
SELECT year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS lines,
  count(DISTINCT invoice_id) AS invoices, sum(quantity) AS units,
  sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END) AS value
FROM r GROUP BY year(ts), month(ts)"""

DESCRIPTIONS_PER_STOCK_CODE_SQL = "WITH " + PIPELINE_CTES + """,
t AS (SELECT stock_code, description, count(*) AS n, min(line_no) AS first
      FROM normal GROUP BY stock_code, description)
SELECT stock_code, count(*) AS descriptions, sum(n)::BIGINT AS lines,
  arg_min_null(description, first) AS first_description,
  (list(description ORDER BY n DESC, first ASC))[1] AS top_description
FROM t GROUP BY stock_code HAVING count(*) >= 2"""

CUSTOMERS_WITH_SEVERAL_COUNTRIES_SQL = "WITH " + PIPELINE_CTES + """,
t AS (SELECT customer_id, country, count(*) AS n, min(line_no) AS first
      FROM normal GROUP BY customer_id, country)
SELECT customer_id, count(*) AS countries, arg_min_null(country, first) AS first_country,
  sum(n)::BIGINT AS lines, (sum(n) - arg_min_null(n, first))::BIGINT AS other_lines
FROM t GROUP BY customer_id HAVING count(*) >= 2"""

NORMALIZATION_VARIANTS_SQL = "WITH " + PIPELINE_CTES + f""",
p AS (
  SELECT 'stock_code' AS column_name, upper(trim(stock_code, {_WS})) AS normalized,
         stock_code AS raw FROM clean
  UNION ALL
  SELECT 'country', {_title(f"trim(country, {_WS})")}, country FROM clean),
g AS (SELECT column_name, normalized, raw, count(*) AS lines FROM p
      GROUP BY column_name, normalized, raw)
SELECT column_name, normalized, raw, lines FROM g
WHERE normalized IS NOT NULL AND (column_name, normalized) IN (
  SELECT column_name, normalized FROM g GROUP BY column_name, normalized HAVING count(*) >= 2)"""
