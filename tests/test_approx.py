"""Approximate queries against brute-force answers and their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from retail_star.plans import approx, reports
from retail_star.plans.kpis_sql import KPI_COUNTRY_MONTH_SQL
from tests.conftest import duck_views


def test_distinct_customers_within_bound(spark, sf_small):
    got = approx.approx_distinct_customers_by_country_month(spark, sf_small).toPandas()
    exact = duck_views(sf_small).sql(KPI_COUNTRY_MONTH_SQL.replace(
        "SELECT country, year, month,",
        "SELECT country, year, month, count(DISTINCT cliente_key) AS customers,")).df()
    merged = got.merge(exact, on=["country", "year", "month"], how="outer",
                       suffixes=("", "_exact"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["lines"] == merged["lines_exact"]).all()
    small = merged["customers_exact"] < 100
    assert (merged.loc[small, "customers"] == merged.loc[small, "customers_exact"]).all()
    big = ~small
    assert (abs(merged.loc[big, "customers"] - merged.loc[big, "customers_exact"])
            <= 0.05 * merged.loc[big, "customers_exact"]).all()


def test_median_ticket_rank_within_bound(spark, sf_small):
    got = approx.approx_median_ticket_by_country(spark, sf_small).toPandas()
    values = duck_views(sf_small).sql("""
        SELECT r.country, v.invoice_id, sum(v.revenue) AS value
        FROM dw_fact_ventas v LEFT JOIN dw_dim_region r USING (region_key)
        WHERE v.invoice_id IS NOT NULL GROUP BY r.country, v.invoice_id""").df()
    for _, row in got.iterrows():
        group = values[values["country"].isna()] if pd.isna(row["country"]) else \
            values[values["country"] == row["country"]]
        n = len(group)
        assert row["invoices"] == n
        ordered = np.sort(group["value"].to_numpy())
        ranks = np.nonzero(np.isclose(ordered, row["median_ticket"], rtol=1e-12))[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - n / 2)) <= 0.01 * n + 1


def test_top_products_by_lines_are_exact(spark, sf_small):
    got = approx.approx_top_products_by_lines(spark, sf_small).toPandas()
    exact = duck_views(sf_small).sql("""
        SELECT producto_key, count(*) AS lines FROM dw_fact_ventas GROUP BY producto_key
        ORDER BY lines DESC, producto_key LIMIT 20""").df()
    assert list(got["producto_key"]) == list(exact["producto_key"])
    assert list(got["lines"]) == list(exact["lines"])
    assert list(got["rank"]) == list(range(1, len(exact) + 1))


def test_approx_fences_rank_within_bound(spark, sf_small):
    approx_rows = {r["column_name"]: r for r in reports.approx_quartile_fences(spark, sf_small).collect()}
    entering = reports.fence_inputs(spark, sf_small).toPandas()
    for column, values in (("quantity", entering["quantity"].to_numpy(dtype=float)),
                           ("unit_price", None)):
        row = approx_rows[column]
        if values is None:
            q_fence = approx_rows["quantity"]["fence"]
            values = entering[entering["quantity"] <= q_fence]["unit_price"].to_numpy(dtype=float)
        ordered = np.sort(values)
        n = len(ordered)
        assert row["rows_in"] == n
        assert row["rows_out"] == int((ordered <= row["fence"]).sum())
        for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
            ranks = np.nonzero(ordered == q)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - p * n)) <= 0.001 * n + 1


def test_clean_with_approx_fences_is_close_to_exact(spark, sf_small):
    exact = reports.cleaned(spark, sf_small).count()
    approximate = approx.invoice_lines_clean_approx_fences(spark, sf_small).count()
    assert abs(exact - approximate) <= 0.01 * exact
