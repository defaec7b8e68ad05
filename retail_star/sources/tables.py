"""Parquet tables of a warehouse folder, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw invoice lines as they land: one row per line received.
INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoicedate", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

DIM_PRODUCTO_SCHEMA = T.StructType([
    T.StructField("producto_key", T.LongType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

DIM_CLIENTE_SCHEMA = T.StructType([
    T.StructField("cliente_key", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

DIM_FECHA_SCHEMA = T.StructType([
    T.StructField("fecha_key", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("month_name", T.StringType()),
])

DIM_REGION_SCHEMA = T.StructType([
    T.StructField("region_key", T.LongType()),
    T.StructField("country", T.StringType()),
])

FACT_VENTAS_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("producto_key", T.LongType()),
    T.StructField("cliente_key", T.LongType()),
    T.StructField("fecha_key", T.LongType()),
    T.StructField("region_key", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("gross_profit", T.DoubleType()),
    T.StructField("gross_margin_pct", T.DoubleType()),
    T.StructField("ticket_value", T.DoubleType()),
])

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_producto": DIM_PRODUCTO_SCHEMA,
    "dim_cliente": DIM_CLIENTE_SCHEMA,
    "dim_fecha": DIM_FECHA_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "fact_ventas": FACT_VENTAS_SCHEMA,
}

# Published warehouse tables carry a 'dw_' prefix in the warehouse folder.
WAREHOUSE_PREFIX = "dw_"


def read_table(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a parquet table from one folder or several, check it has the declared columns and project
    them in declared order and type. Extra columns are pruned at the scan."""
    df = spark.read.load(path, format="parquet")
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines of a warehouse folder."""
    return read_table(spark, table_path(folder, "invoice_lines"), INVOICE_LINES_SCHEMA)


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five published star tables (``dw_*``) of a warehouse folder,
    keyed by their star names."""
    return {
        name: read_table(spark, table_path(folder, WAREHOUSE_PREFIX + name), schema)
        for name, schema in STAR_SCHEMAS.items()
    }


def read_warehouse_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One published star table, e.g. ``fact_ventas`` or ``dim_fecha``."""
    return read_table(spark, table_path(folder, WAREHOUSE_PREFIX + name), STAR_SCHEMAS[name])
