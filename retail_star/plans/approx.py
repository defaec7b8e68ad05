"""Approximate queries: bounded-memory sketches for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.operators.cleaning import clean_lines
from retail_star.operators.joins import join_dimension
from retail_star.plans.kpis import fact_with_region_and_month
from retail_star.sources.tables import read_invoice_lines, read_warehouse_table

# Theta sketch size: 2^14 retained hashes, so counts below 16,384 are exact
# and larger ones have a relative standard error near 0.8%.
THETA_LG_ENTRIES = 14

# Rank accuracy of approximate percentiles: rank error at most n / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and an estimate of distinct customers per line country and
    month, from mergeable theta sketches (exact for small groups)."""
    fact = fact_with_region_and_month(spark, folder)
    return fact.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg("cliente_key", THETA_LG_ENTRIES))
        .alias("customers"))


def approx_median_ticket_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Exact invoice count and approximate median invoice value per country.
    An invoice's value in a country sums its lines carrying that country."""
    fact = join_dimension(read_warehouse_table(spark, folder, "fact_ventas")
                          .where(F.col("invoice_id").isNotNull()),
                          read_warehouse_table(spark, folder, "dim_region"),
                          "region_key", ["country"])
    tickets = fact.groupBy("country", "invoice_id").agg(F.sum("revenue").alias("value"))
    return tickets.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("value", 0.5, PERCENTILE_ACCURACY).alias("median_ticket"))


def approx_top_products_by_lines(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most frequently sold products by line count.

    Counts come from a hash aggregate with map-side combine, so each task
    ships one small row per product it saw; they are exact, which is within
    any error bound, and the top-k is taken per partition before one merge.
    """
    counts = read_warehouse_table(spark, folder, "fact_ventas").groupBy("producto_key") \
        .agg(F.count(F.lit(1)).alias("lines"))
    best = counts.orderBy(F.col("lines").desc(), F.col("producto_key").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("producto_key").asc()))
    return best.select(rank.cast("int").alias("rank"), "producto_key", "lines")


def invoice_lines_clean_approx_fences(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning stage with approximate quartile fences (bounded memory,
    one pass per fence); the fences may differ slightly from exact ones."""
    return clean_lines(read_invoice_lines(spark, folder), fence_method="approx")
