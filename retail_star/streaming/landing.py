"""Streaming jobs over landing files of raw invoice lines.

Landing files arrive in the order lines reach the landing area; the file
source reads them oldest first, up to ``max_bytes`` or ``max_files`` per micro-batch,
and records in its checkpoint which files it has read, so a restarted query reads
every remaining file once and no file twice. Every micro-batch has a fixed cost, so
where many small files land, a limit in bytes keeps micro-batches few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_star.functions.dates import try_parse_invoice_time
from retail_star.sources.tables import INVOICE_LINES_SCHEMA

DAY_MICROS = 86_400 * 1_000_000


def read_landing_stream(spark: SparkSession, landing_dir: str,
                        max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Raw lines of the parquet landing files under ``landing_dir`` as a
    stream (``source_file=<name>`` folders supply the source_file column, or the files
    themselves). Give at most one of the limits."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(landing_dir)


def late_lines(raw: DataFrame, max_delay_micros: int = DAY_MICROS) -> DataFrame:
    """Raw lines received more than ``max_delay_micros`` after their invoice
    time; lines without a parsable invoice time are left out. Stateless, so
    it runs unchanged on a stream or a table."""
    invoice_time = try_parse_invoice_time(F.col("invoicedate"))
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_time"), F.col("received_at"))
    return (raw.withColumn("invoice_time", invoice_time)
            .where(F.col("invoice_time").isNotNull() & (delay > F.lit(max_delay_micros)))
            .select("line_no", "source_file", "invoice", "invoice_time", "received_at",
                    F.timestamp_diff("SECOND", F.col("invoice_time"), F.col("received_at"))
                    .alias("delay_seconds")))


def start_late_lines(raw_stream: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append late lines to a parquet table; the file sink's log makes each
    micro-batch's output visible exactly once."""
    writer = (late_lines(raw_stream).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_landing_load(raw_stream: DataFrame, store_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Load landing files into the landing store, each file exactly once.

    The file source logs the files of each micro-batch before running it and
    the file sink commits the batch's rows before the batch counts as done,
    so a load stopped midway and started again skips files already stored
    and never stores a file twice.
    """
    writer = (raw_stream.writeStream.format("parquet").partitionBy("source_file")
              .option("path", store_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landing_manifest(stored: DataFrame) -> DataFrame:
    """One row per stored source file: lines, line range and arrival range."""
    return stored.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
