"""Expected-result SQL (DuckDB dialect) for reports on merges into the published star."""

from __future__ import annotations

from retail_star.plans.jobs_sql import _BATCH_FACT, _EXTENSIONS

_MERGED = "WITH " + _EXTENSIONS + ", batch_fact AS (" + _BATCH_FACT + """),
old AS (SELECT o.*, EXISTS (SELECT 1 FROM feat f WHERE f.invoice_id = o.invoice_id) AS replaced FROM dw_fact_ventas o),
"""

WAREHOUSE_RESTATEMENT_REPORT_SQL = _MERGED + """
facts AS (
  SELECT fecha_key, revenue, 1 AS b, replaced::INT AS r, 0 AS a FROM old
  UNION ALL SELECT fecha_key, revenue, 0, 0, 1 FROM batch_fact)
SELECT year, month, sum(b)::BIGINT AS lines_before, sum(r)::BIGINT AS lines_removed, sum(a)::BIGINT AS lines_added,
  sum(b - r + a)::BIGINT AS lines_after, sum(revenue * b) AS revenue_before, sum(revenue * (b - r + a)) AS revenue_after,
  sum(b) > 0 AND sum(r + a) > 0 AS restated
FROM facts JOIN x_fecha USING (fecha_key) GROUP BY year, month"""

WAREHOUSE_MERGE_CUSTOMER_TWINS_SQL = _MERGED + """
sales AS (
  SELECT cliente_key, count(*) AS lines, sum(revenue) AS revenue
  FROM (SELECT cliente_key, revenue FROM old WHERE NOT replaced UNION ALL SELECT cliente_key, revenue FROM batch_fact)
  GROUP BY cliente_key)
SELECT c.cliente_key, customer_id,
  min(c.cliente_key) OVER (PARTITION BY regexp_replace(customer_id, '^([0-9]+)\\.0$', '\\1')) AS kept_key,
  coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue
FROM x_cliente c LEFT JOIN sales s ON s.cliente_key = c.cliente_key"""
