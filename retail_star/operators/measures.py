"""Aggregate measures shared by KPI queries.

The KPI set: lines (rows), invoices (distinct non-null invoice text), units,
revenue, cogs and gross profit sums, margin as a ratio of sums and average
ticket per invoice. Ratios are null when their denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def invoices() -> Column:
    return F.count_distinct("invoice_id").alias("invoices")


def kpi_aggregates() -> list[Column]:
    return [
        lines(),
        invoices(),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum("gross_profit").alias("gross_profit"),
    ]


def with_kpi_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "margin": ratio("gross_profit", "revenue"),
        "avg_ticket": ratio("revenue", "invoices"),
    })


KPI_COLUMNS = ("lines", "invoices", "units", "revenue", "cogs", "gross_profit",
               "margin", "avg_ticket")
