"""Continuous load of the star from streamed lines.

Each micro-batch takes the clean lines that are new (see clean_stream), extends the
dimensions by values that neither the published star nor an earlier micro-batch has,
and adds fact rows and its part of the invoice totals. Nothing written
earlier changes: a total that later lines correct is the sum of its parts. So the
star is the same whatever the micro-batches were.

A new value's key is the largest published key plus the number of the value's first
line. A line has one value of each dimension, so keys are unique, and no
counter has to be kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retail_star.operators.dimensions import first_by_key, with_calendar
from retail_star.operators.fact import FACT_COLUMNS, fact_ventas
from retail_star.operators.features import calendar_features, profit_measures
from retail_star.sources.tables import FACT_VENTAS_SCHEMA, STAR_SCHEMAS
from retail_star.streaming.clean_stream import new_clean_lines, start_batches
from retail_star.streaming.outputs import add_batch, read_batches

#: Dimension, its key, its natural key and the attribute that its first line gives.
DIMENSIONS = (
    ("dim_producto", "producto_key", "stock_code", "description"), ("dim_cliente", "cliente_key", "customer_id", "country"),
    ("dim_fecha", "fecha_key", "date", None), ("dim_region", "region_key", "country", None),
)
#: Every micro-batch looks up all dimensions. To broadcast them each time would send them through the driver again and again.
LOOKUP = "shuffle_hash"
TOTALS_SCHEMA = T.StructType([T.StructField("invoice_id", T.StringType()), T.StructField("ticket_value", T.DoubleType())])
LINE_NO = T.StructField("line_no", T.LongType())


def _added(spark: SparkSession, out_root: str, name: str, key: str, before: int | None = None) -> DataFrame:
    """Rows that micro-batches have added to a dimension."""
    return read_batches(spark, out_root, name, STAR_SCHEMAS[name], [key], before).drop("batch")


def load_batch(new_lines: DataFrame, base: Mapping[str, DataFrame], largest: Mapping[str, int], out_root: str, batch_id: int) -> None:
    """Add a micro-batch of new clean lines to the star."""
    spark = new_lines.sparkSession
    lines = calendar_features(profit_measures(add_batch(new_lines, out_root, "clean", batch_id)))
    keys = {}
    for name, key, natural, attribute in DIMENSIONS:
        known = base[name].select(natural, key).unionByName(
            _added(spark, out_root, name, key, batch_id).select(natural, key))
        known = known.groupBy(F.col(natural).alias("_known")).agg(F.min(key).alias("_key")).hint(LOOKUP)
        values = first_by_key(lines, natural, attribute).join(known, F.col(natural).eqNullSafe(F.col("_known")), "left")
        values = values.withColumn(key, F.coalesce("_key", F.col("_first") + largest[name]))
        fresh = values.where("_key is null")
        fresh = with_calendar(fresh) if natural == "date" else fresh
        fresh = add_batch(fresh.select(*STAR_SCHEMAS[name].fieldNames()), out_root, name, batch_id)
        keys[name] = values.where("_key is not null").select(natural, key).unionByName(fresh.select(natural, key))
    facts = fact_ventas(lines.withColumn("ticket_value", F.lit(None).cast("double")), keys, keep=["line_no"], hint=LOOKUP)
    add_batch(facts, out_root, "fact_ventas", batch_id)
    add_batch(lines.where("invoice_id is not null").groupBy("invoice_id").agg(F.sum("revenue").alias("ticket_value")),
              out_root, "invoice_totals", batch_id)


def start_star_load(raw_stream: DataFrame, base: Mapping[str, DataFrame], out_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Load streamed raw lines on top of the star ``base``, writing under ``out_root``.
    A restarted load needs the same ``base``."""
    largest = {name: base[name].agg(F.coalesce(F.max(key), F.lit(0))).first()[0] for name, key, _, _ in DIMENSIONS}
    return start_batches(new_clean_lines(raw_stream), lambda lines, batch_id: load_batch(lines, base, largest, out_root, batch_id),
                         checkpoint, available_now)


def loaded_star(spark: SparkSession, base: Mapping[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """The star as loaded so far, ready to be published. Streamed invoices replace those
    of ``base`` with the same invoice_id."""
    star = {name: base[name].unionByName(_added(spark, out_root, name, key)) for name, key, _, _ in DIMENSIONS}
    totals = read_batches(spark, out_root, "invoice_totals", TOTALS_SCHEMA, ["invoice_id"]).groupBy("invoice_id").agg(
        F.sum("ticket_value").alias("ticket_value"))
    facts = read_batches(spark, out_root, "fact_ventas", T.StructType([*FACT_VENTAS_SCHEMA.fields, LINE_NO]), ["line_no"])
    facts = facts.drop("ticket_value").join(totals, "invoice_id", "left").select(*FACT_COLUMNS)
    kept = base["fact_ventas"].join(totals, "invoice_id", "left_anti").select(*FACT_COLUMNS)
    return {**star, "fact_ventas": kept.unionByName(facts)}
