"""Results of micro-batches, as plain Parquet folders.

A micro-batch adds a folder per result and leaves earlier ones alone. When Spark
runs a micro-batch again after a stop, it has the same rows and adds a second
folder beside a finished or partly finished first one. Readers find the few
micro-batches that were run again and take their rows once, by a key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_batch(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's result ``name`` and return what was written."""
    path = f"{root.rstrip('/')}/{name}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType, key: Sequence[str],
                 before: int | None = None) -> DataFrame:
    """Result ``name`` of all micro-batches (or those ``before`` one), with ``batch``.
    ``key`` tells the rows of one micro-batch apart."""
    whole = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    try:
        rows = spark.read.schema(whole).parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException:  # no micro-batch yet
        return spark.createDataFrame([], whole).drop("attempt")
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    attempts = rows.groupBy("batch").agg(F.count_distinct("attempt").alias("n")).where("n > 1")
    again = [r["batch"] for r in attempts.collect()]  # one for each stop of the stream at most
    if not again:
        return rows.drop("attempt")
    repeated = F.col("batch").isin(again)
    return rows.where(~repeated).unionByName(rows.where(repeated).dropDuplicates(["batch", *key])).drop("attempt")
