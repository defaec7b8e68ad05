"""Customer analyses over the published star: RFM scores and monthly
cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.operators.fences import exact_quantiles
from retail_star.operators.joins import join_dimension
from retail_star.operators.measures import invoices
from retail_star.session import materialize
from retail_star.sources.tables import read_warehouse_table

# Cut points of the five score bands: the 20th to 80th percentiles.
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def band(value: Column, cuts: list[float | None]) -> Column:
    """1 plus the number of cut points strictly below ``value`` (1 to 5)."""
    out = F.lit(1)
    for c in cuts:
        if c is not None:
            out = out + F.when(value > F.lit(c), 1).otherwise(0)
    return out


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5
    against exact quintile cut points over all customers (5 = most recent,
    most invoices, most revenue). Recency counts days from the customer's
    last sale to the last sale date in the fact. The cut points come from
    distributed running counts; only the twelve cut values reach the driver.
    The per-customer table is materialised once, since each of the three
    cut-point searches reads it."""
    fact = join_dimension(read_warehouse_table(spark, folder, "fact_ventas"),
                          read_warehouse_table(spark, folder, "dim_fecha"), "fecha_key", ["date"])
    per_customer = fact.groupBy("cliente_key").agg(
        F.max("date").alias("last_date"), invoices(), F.sum("revenue").alias("revenue"))
    as_of = per_customer.agg(F.max("last_date")).scalar()
    rfm = materialize(per_customer.withColumn("recency_days",
                                              F.datediff(as_of, F.col("last_date"))))
    r_cuts = exact_quantiles(rfm, "recency_days", QUINTILES)
    f_cuts = exact_quantiles(rfm, "invoices", QUINTILES)
    m_cuts = exact_quantiles(rfm, "revenue", QUINTILES)
    r_score = F.lit(6) - band(F.col("recency_days"), r_cuts)
    return rfm.select(
        "cliente_key", F.col("recency_days").cast("int").alias("recency_days"), "invoices",
        "revenue", r_score.cast("int").alias("r_score"),
        band(F.col("invoices"), f_cuts).cast("int").alias("f_score"),
        band(F.col("revenue"), m_cuts).cast("int").alias("m_score"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active and revenue per first-purchase month (cohort) and
    months since it, with the share of the cohort still active. The fact is
    reduced to one row per customer and month before any window."""
    fact = join_dimension(read_warehouse_table(spark, folder, "fact_ventas"),
                          read_warehouse_table(spark, folder, "dim_fecha"), "fecha_key",
                          ["year", "month"])
    month_index = F.col("year") * 12 + F.col("month") - 1
    per_cm = fact.groupBy("cliente_key", month_index.alias("m")).agg(
        F.sum("revenue").alias("revenue"))
    per_cm = per_cm.withColumn("cohort", F.min("m").over(Window.partitionBy("cliente_key")))
    cells = per_cm.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort"))
    return cells.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "customers", "revenue",
        (F.col("customers") / size).alias("retention"))
