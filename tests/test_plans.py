"""Plan checks: built-in functions only, pruned scans, no one-task windows
over the fact, broadcasts only of checked small sides."""

from __future__ import annotations

import re

from retail_star.operators.cleaning import canonical_lines, mark_duplicates, parse_invoice_date
from retail_star.operators.features import line_features
from retail_star.operators.normalize import normalize_lines
from retail_star.plans import kpis, stages
from retail_star.sources.tables import read_invoice_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_the_pipeline(spark, sf_small):
    plan = _plan(stages.sales_by_country_month_from_lines(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_kpi_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(kpis.kpi_by_product(spark, sf_small))
    scans = [set(re.findall(r"(\w+):", found)) for found in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]
    assert {"invoice_id", "producto_key", "quantity", "revenue", "gross_profit"} in scans
    assert not any("cogs" in columns or "ticket_value" in columns for columns in scans)


def test_small_dimensions_are_broadcast(spark, sf_small):
    plan = _plan(kpis.kpi_country_month(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _dated_lines(spark, folder):
    return parse_invoice_date(canonical_lines(read_invoice_lines(spark, folder)))


def test_invoice_total_does_not_window_the_lines(spark, sf_small):
    plan = _plan(line_features(normalize_lines(_dated_lines(spark, sf_small))))
    assert "HashAggregate" in plan and "Window" not in plan


def test_duplicates_are_joined_by_line_number_alone(spark, sf_small):
    plan = _plan(mark_duplicates(canonical_lines(read_invoice_lines(spark, sf_small))))
    joins = re.findall(r"\w+Join \[([^\]]*)\]", plan)
    assert joins and all(re.fullmatch(r"line_no#\d+L?", keys) for keys in joins)
