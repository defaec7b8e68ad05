"""Expected-result SQL (DuckDB dialect) for the customer analyses."""

from __future__ import annotations

CUSTOMER_RFM_SCORES_SQL = """
WITH f AS (SELECT v.*, d.date FROM dw_fact_ventas v LEFT JOIN dw_dim_fecha d USING (fecha_key)),
c AS (SELECT cliente_key, max(date) AS last_date, count(DISTINCT invoice_id) AS invoices,
        sum(revenue) AS revenue FROM f GROUP BY cliente_key),
r AS (SELECT *, date_diff('day', last_date, (SELECT max(last_date) FROM c)) AS recency_days FROM c),
q AS (SELECT quantile_cont(recency_days::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS rq,
        quantile_cont(invoices::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fq,
        quantile_cont(revenue, [0.2, 0.4, 0.6, 0.8]) AS mq FROM r)
SELECT cliente_key, recency_days::INT AS recency_days, invoices, revenue,
  (5 - len(list_filter((SELECT rq FROM q), lambda x: recency_days > x)))::INT AS r_score,
  (1 + len(list_filter((SELECT fq FROM q), lambda x: invoices > x)))::INT AS f_score,
  (1 + len(list_filter((SELECT mq FROM q), lambda x: revenue > x)))::INT AS m_score
FROM r"""

COHORT_RETENTION_SQL = """
WITH f AS (SELECT v.*, d.year, d.month FROM dw_fact_ventas v LEFT JOIN dw_dim_fecha d USING (fecha_key)),
cm AS (SELECT cliente_key, year * 12 + month - 1 AS m, sum(revenue) AS revenue
       FROM f GROUP BY cliente_key, year * 12 + month - 1),
c AS (SELECT *, min(m) OVER (PARTITION BY cliente_key) AS cohort FROM cm),
cells AS (SELECT cohort, m - cohort AS months_since, count(*) AS customers, sum(revenue) AS revenue
          FROM c GROUP BY cohort, m - cohort)
SELECT (cohort // 12)::INT AS cohort_year, (cohort % 12 + 1)::INT AS cohort_month,
  months_since::INT AS months_since, customers, revenue,
  customers / max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort) AS retention
FROM cells"""
