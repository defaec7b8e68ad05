"""The batch job's stages and star tables as queries over raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.config import GROSS_MARGIN
from retail_star.operators import dimensions
from retail_star.operators.cleaning import clean_lines
from retail_star.operators.fact import fact_of_sales, fact_ventas
from retail_star.operators.features import line_features
from retail_star.operators.fences import FenceMethod
from retail_star.operators.measures import ratio
from retail_star.operators.normalize import normalize_lines
from retail_star.session import materialize, side_by_side
from retail_star.sources.tables import read_invoice_lines


def cleaned(spark: SparkSession, folder: str, fence_method: FenceMethod = "exact") -> DataFrame:
    return clean_lines(read_invoice_lines(spark, folder), fence_method=fence_method)


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_lines(cleaned(spark, folder))


def features(spark: SparkSession, folder: str, margin: float = GROSS_MARGIN) -> DataFrame:
    """Feature lines, materialised: the four dimensions and the fact all read
    them, so the scan, dedup and fences run once."""
    return materialize(line_features(normalized(spark, folder), margin))


def dated_sales(normal: DataFrame) -> DataFrame:
    """What the star needs of normalised lines, materialised: the dimensions and the fact read it."""
    return materialize(normal.select("line_no", "invoice_id", "stock_code", "description", "customer_id", "country",
                                     F.col("invoice_date").cast("date").alias("date"), "quantity", "unit_price"))


def star_from_sales(sales: DataFrame) -> dict[str, DataFrame]:
    """The five star tables built from :func:`dated_sales`."""
    dims = _dimensions(sales)
    return {**dims, "fact_ventas": fact_of_sales(sales, dims)}


def star_from_features(lines: DataFrame) -> dict[str, DataFrame]:
    """The five star tables built from feature lines."""
    dims = _dimensions(lines)
    return {**dims, "fact_ventas": fact_ventas(lines, dims)}


def _dimensions(lines: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions. Each is written once; the fact joins, and publishing
    copies, what was written."""
    return side_by_side({
        "dim_producto": lambda: materialize(dimensions.dim_producto(lines)),
        "dim_cliente": lambda: materialize(dimensions.dim_cliente(lines)),
        "dim_fecha": lambda: materialize(dimensions.dim_fecha(lines)),
        "dim_region": lambda: materialize(dimensions.dim_region(lines)),
    })


def invoice_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines: dedup, returns, customers, positive values, fences, dates."""
    return cleaned(spark, folder)


def invoice_lines_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines with normalised text and internal codes removed."""
    return normalized(spark, folder)


def invoice_line_features(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised lines with money measures, calendar and invoice totals."""
    return features(spark, folder)


def dim_producto_build(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_producto(features(spark, folder))


def dim_cliente_build(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_cliente(features(spark, folder))


def dim_fecha_build(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_fecha(features(spark, folder))


def dim_region_build(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_region(features(spark, folder))


def fact_ventas_build(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_features(features(spark, folder))["fact_ventas"]


def star_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each star table built from the raw lines."""
    star = star_from_features(features(spark, folder))
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in star.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def sales_by_country_month(lines: DataFrame) -> DataFrame:
    """Revenue, gross profit and average ticket per invoice by normalised
    country and calendar month of feature lines."""
    out = lines.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    return out.withColumn("avg_ticket", ratio("revenue", "invoices"))


def sales_by_country_month_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: raw lines through cleaning, normalising and features, then
    revenue, gross profit and average ticket by country and month."""
    lines = line_features(normalized(spark, folder))
    return sales_by_country_month(lines)
