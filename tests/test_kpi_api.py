"""The general KPI function agrees with the dedicated dashboard queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_star.plans import kpis
from retail_star.sources.tables import read_warehouse
from tests.frames import assert_same_rows


def test_kpis_by_country_month_equals_dashboard_query(spark, sf_small):
    star = read_warehouse(spark, sf_small)
    general = kpis.kpis(star, by=["country", "year", "month"])
    dedicated = kpis.kpi_country_month(spark, sf_small)
    assert_same_rows(general, dedicated.toPandas())


def test_kpis_under_slicers_equals_kpi_sliced(spark, sf_small):
    star = read_warehouse(spark, sf_small)
    general = kpis.kpis(star, countries=["United Kingdom", "Netherlands", "Eire"],
                        years=[2022], months=[10, 11, 12])
    assert_same_rows(general, kpis.kpi_sliced(spark, sf_small).toPandas())


def test_kpis_by_product_sums_to_total(spark, sf_small):
    star = read_warehouse(spark, sf_small)
    by_product = kpis.kpis(star, by=["stock_code"])
    total = star["fact_ventas"].agg(F.sum("revenue")).first()[0]
    assert abs(by_product.agg(F.sum("revenue")).first()[0] - total) < 1e-6 * abs(total)
