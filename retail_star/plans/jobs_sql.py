"""Expected-result SQL (DuckDB dialect) for the batch jobs whose result can be
stated in SQL: the built fact, published and exported row counts, copies,
dimension extensions and the incremental merge's new fact rows."""

from __future__ import annotations

from retail_star.plans.stages_sql import PIPELINE_CTES

RETAIL_STAR_ETL_SQL = "WITH " + PIPELINE_CTES + "SELECT * FROM f_ventas"

_COUNTS = """
SELECT 'dim_producto' AS table_name, count(*) AS row_count FROM dw_dim_producto
UNION ALL SELECT 'dim_cliente', count(*) FROM dw_dim_cliente
UNION ALL SELECT 'dim_fecha', count(*) FROM dw_dim_fecha
UNION ALL SELECT 'dim_region', count(*) FROM dw_dim_region
UNION ALL SELECT 'fact_ventas', count(*) FROM dw_fact_ventas"""

WAREHOUSE_PUBLISH_SQL = _COUNTS
WAREHOUSE_CSV_EXPORT_SQL = _COUNTS
WAREHOUSE_COPY_SQL = ("SELECT table_name, row_count AS source_rows, row_count AS target_rows, "
                      "true AS same FROM (" + _COUNTS + ")")

# Dimension extensions: new natural keys of the feature lines, numbered
# after the largest existing key.
_EXTENSIONS = PIPELINE_CTES + """,
new_producto AS (
  SELECT (SELECT coalesce(max(producto_key), 0) FROM dw_dim_producto)
         + row_number() OVER (ORDER BY first_line) AS producto_key, stock_code, description
  FROM (SELECT stock_code, min(line_no) AS first_line, arg_min_null(description, line_no) AS description
        FROM feat GROUP BY stock_code) n
  WHERE NOT EXISTS (SELECT 1 FROM dw_dim_producto d WHERE d.stock_code IS NOT DISTINCT FROM n.stock_code)),
x_producto AS (SELECT producto_key, stock_code, description FROM dw_dim_producto
               UNION ALL SELECT producto_key::BIGINT, stock_code, description FROM new_producto),
new_cliente AS (
  SELECT (SELECT coalesce(max(cliente_key), 0) FROM dw_dim_cliente)
         + row_number() OVER (ORDER BY first_line) AS cliente_key, customer_id, country
  FROM (SELECT customer_id, min(line_no) AS first_line, arg_min_null(country, line_no) AS country
        FROM feat GROUP BY customer_id) n
  WHERE NOT EXISTS (SELECT 1 FROM dw_dim_cliente d WHERE d.customer_id = n.customer_id)),
x_cliente AS (SELECT cliente_key, customer_id, country FROM dw_dim_cliente
              UNION ALL SELECT cliente_key::BIGINT, customer_id, country FROM new_cliente),
new_fecha AS (
  SELECT (SELECT coalesce(max(fecha_key), 0) FROM dw_dim_fecha)
         + row_number() OVER (ORDER BY date) AS fecha_key, date
  FROM (SELECT DISTINCT date FROM feat) n
  WHERE NOT EXISTS (SELECT 1 FROM dw_dim_fecha d WHERE d.date = n.date)),
x_fecha AS (SELECT fecha_key, date, year, month, quarter, week, day_of_week, month_name
            FROM dw_dim_fecha
            UNION ALL
            SELECT fecha_key::BIGINT, date, year(date)::INT, month(date)::INT, quarter(date)::INT,
              weekofyear(date)::INT, strftime(date, '%A'), strftime(date, '%B') FROM new_fecha),
new_region AS (
  SELECT (SELECT coalesce(max(region_key), 0) FROM dw_dim_region)
         + row_number() OVER (ORDER BY first_line) AS region_key, country
  FROM (SELECT country, min(line_no) AS first_line FROM feat GROUP BY country) n
  WHERE NOT EXISTS (SELECT 1 FROM dw_dim_region d WHERE d.country IS NOT DISTINCT FROM n.country)),
x_region AS (SELECT region_key, country FROM dw_dim_region
             UNION ALL SELECT region_key::BIGINT, country FROM new_region)
"""

DIM_PRODUCTO_UPSERT_SQL = "WITH " + _EXTENSIONS + "SELECT * FROM x_producto"
DIM_CLIENTE_UPSERT_SQL = "WITH " + _EXTENSIONS + "SELECT * FROM x_cliente"
DIM_FECHA_EXTEND_SQL = "WITH " + _EXTENSIONS + "SELECT * FROM x_fecha"
DIM_REGION_UPSERT_SQL = "WITH " + _EXTENSIONS + "SELECT * FROM x_region"

_BATCH_FACT = """
SELECT f.invoice_id, p.producto_key, c.cliente_key, d.fecha_key, r.region_key, f.quantity,
  f.unit_price, f.revenue, f.cogs, f.gross_profit, f.gross_margin_pct, f.ticket_value
FROM feat f
LEFT JOIN x_producto p ON f.stock_code IS NOT DISTINCT FROM p.stock_code
LEFT JOIN x_cliente c ON f.customer_id = c.customer_id
LEFT JOIN x_fecha d ON f.date = d.date
LEFT JOIN x_region r ON f.country IS NOT DISTINCT FROM r.country"""

WAREHOUSE_INCREMENTAL_MERGE_SQL = "WITH " + _EXTENSIONS + _BATCH_FACT

WAREHOUSE_MERGE_RERUN_SQL = "WITH " + _EXTENSIONS + ", batch_fact AS (" + _BATCH_FACT + """)
SELECT * FROM batch_fact
UNION ALL
SELECT invoice_id, producto_key, cliente_key, fecha_key, region_key, quantity, unit_price, revenue,
  cogs, gross_profit, gross_margin_pct, ticket_value
FROM dw_fact_ventas o
WHERE NOT EXISTS (SELECT 1 FROM feat f WHERE f.invoice_id = o.invoice_id)"""
