"""Streaming cleaning: raw lines to clean lines with whole-stream dedup, plus
continuously updated daily revenue and first-seen customers.

The stream applies the row-level cleaning and normalising rules (no quantile
fences, which need the whole table) and parses the invoice date, failing the
query on a bad date of a surviving line. Spark's state store remembers the
content of every surviving line, so a copy is dropped however late it arrives; of
copies in one micro-batch the smallest line_no stays. The state lies on the executors' disks,
so it may outgrow their memory. The rules look only at a
line's content, so dropping copies after them gives the same lines as before them.

Each micro-batch adds its new lines and their contributions to daily revenue and
customers, so its writes follow its own size. Current results aggregate the
contributions. Lines arrive in landing order, so an earlier copy of a line is
always seen no later than its re-deliveries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retail_star.config import SOURCE_COLUMNS
from retail_star.operators.cleaning import (
    CLEAN_COLUMNS, canonical_lines, exclude_returns, parse_invoice_date, positive_values, require_customer)
from retail_star.operators.normalize import exclude_internal_codes, normalize_text
from retail_star.session import default_settings
from retail_star.streaming.outputs import add_batch, read_batches

CLEAN_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("invoice_id", T.StringType()),
    T.StructField("stock_code", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()), T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
])

DAILY_STATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("invoice_id", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])

CUSTOMER_STATE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_line_no", T.LongType()),
    T.StructField("first_received_at", T.TimestampNTZType()),
    T.StructField("first_invoice_date", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("lines", T.LongType()),
])


#: Micro-batches store only what changed in the state; memory is limited for all of an executor's state together.
#: To count the state's rows would take one more lookup for every line.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def sale_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass the cleaning rules that need no whole-table statistic."""
    return positive_values(require_customer(exclude_returns(lines)))


def normal_lines(lines: DataFrame) -> DataFrame:
    """Those lines after the normalising rules, with their date parsed."""
    return parse_invoice_date(exclude_internal_codes(normalize_text(lines)))


def daily_partials(clean: DataFrame) -> DataFrame:
    """A batch's contribution to daily revenue, per (date, country, invoice)."""
    return clean.groupBy(F.col("invoice_date").cast("date").alias("date"), "country",
                         "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def customer_partials(clean: DataFrame) -> DataFrame:
    """A batch's contribution to the customer state: first line (number,
    arrival, invoice date, country) and number of surviving lines."""
    first = F.struct(F.col("line_no").alias("first_line_no"),
                     F.col("received_at").alias("first_received_at"),
                     F.col("invoice_date").alias("first_invoice_date"), "country")
    return clean.groupBy("customer_id").agg(
        F.min_by(first, "line_no").alias("f"), F.count(F.lit(1)).alias("lines")).select(
        "customer_id", "f.first_line_no", "f.first_received_at", "f.first_invoice_date",
        "f.country", "lines")


def merge_customers(partials: DataFrame) -> DataFrame:
    """Customer state from any number of partials: the earliest first line
    and the total of lines per customer."""
    merged = partials.groupBy("customer_id").agg(
        F.min_by(F.struct("first_line_no", "first_received_at", "first_invoice_date", "country"),
                 "first_line_no").alias("f"),
        F.sum("lines").alias("lines"))
    return merged.select("customer_id", "f.first_line_no", "f.first_received_at",
                         "f.first_invoice_date", "f.country", "lines")


def new_clean_lines(raw_stream: DataFrame) -> DataFrame:
    """Clean lines whose content the stream hasn't had before, for update mode.

    The state holds each content's first line_no with its arrival, and when it was first
    and last seen. A micro-batch updates contents that arrive again too; they were first
    seen earlier, so only those first seen now are new. Grouping by the content itself
    leaves only values of fixed width to aggregate, which Spark does by hash, without sorting.
    """
    lines = sale_lines(canonical_lines(raw_stream)).withColumn("_seen", F.current_timestamp())  # one value per micro-batch
    first = lines.groupBy(*SOURCE_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.min_by("received_at", "line_no").alias("received_at"),
        F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    return normal_lines(first.where("_first = _last")).select(*CLEAN_SCHEMA.fieldNames())


def add_clean_lines(lines: DataFrame, out_root: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's new lines and contributions; returns the lines."""
    clean = add_batch(lines, out_root, "clean", batch_id)
    add_batch(daily_partials(clean), out_root, "daily_partials", batch_id)
    add_batch(customer_partials(clean), out_root, "customer_partials", batch_id)
    return clean


def start_batches(lines: DataFrame, run: Callable[[DataFrame, int], object], checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    """Start a stream of updates that hands each micro-batch to ``run``."""
    def once(batch: DataFrame, batch_id: int) -> None:
        run(batch, batch_id)

    writer = lines.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(once)
    with default_settings(lines.sparkSession, STATE_ON_DISK):  # the query keeps those that hold when it starts
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_clean_stream(raw_stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming cleaning job writing under ``out_root``."""
    return start_batches(new_clean_lines(raw_stream), lambda lines, batch_id: add_clean_lines(lines, out_root, batch_id),
                         checkpoint, available_now)


def clean_lines_of(spark: SparkSession, out_root: str) -> DataFrame:
    """All clean lines of the stream so far, in the cleaning stage's columns."""
    return read_batches(spark, out_root, "clean", CLEAN_SCHEMA, ["line_no"]).select(*CLEAN_COLUMNS)


def daily_revenue_of(spark: SparkSession, out_root: str) -> DataFrame:
    """Current daily revenue per (date, country) over all micro-batches; an invoice
    whose lines arrived in several of them counts once."""
    key = ["date", "country", "invoice_id"]
    per_invoice = read_batches(spark, out_root, "daily_partials", DAILY_STATE_SCHEMA, key).groupBy(*key).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return per_invoice.groupBy("date", "country").agg(
        F.sum("lines").alias("lines"), F.count("invoice_id").alias("invoices"),
        F.sum("revenue").alias("revenue"))


def _customer_partials_of(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, out_root, "customer_partials", CUSTOMER_STATE_SCHEMA, ["customer_id"])


def customers_of(spark: SparkSession, out_root: str) -> DataFrame:
    """Current first-seen customers over all micro-batches."""
    return merge_customers(_customer_partials_of(spark, out_root))


def new_customers_of(spark: SparkSession, out_root: str) -> DataFrame:
    """Each customer as the micro-batch saw it that had it first, with ``batch``."""
    found = _customer_partials_of(spark, out_root)
    first = F.min_by(F.struct(*[c for c in found.columns if c != "customer_id"]), "batch").alias("_first")
    return found.groupBy("customer_id").agg(first).select("customer_id", "_first.*")
