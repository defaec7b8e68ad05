"""Differences between two versions of a table whose rows may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differing_parts(old: DataFrame, new: DataFrame, part: Column) -> list:
    """The values of ``part`` whose rows aren't the same in both versions. Only one small
    row of counts and hash sums for each part is shuffled; there must be few parts."""
    def fingerprints(df: DataFrame) -> DataFrame:
        return df.groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("sum"),
            F.bit_xor(F.xxhash64(F.lit(1), *df.columns)).alias("xor"))
    both = fingerprints(old).unionByName(fingerprints(new.select(*old.columns)))
    return [row[0] for row in both.groupBy("part", "n", "sum", "xor").count().where("count = 1").select("part").distinct().collect()]


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that occur more often in one version than in the other, once each: ``change``
    ('insert' or 'delete'), ``copies`` (the difference) and the row. Nulls are equal."""
    both = new.select(*old.columns, F.lit(1).alias("_n")).unionByName(old.withColumn("_n", F.lit(-1)))
    counted = both.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counted.select(F.when(F.col("_n") > 0, "insert").otherwise("delete").alias("change"), F.abs("_n").alias("copies"), *old.columns)


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` after the changes that :func:`row_changes` found. Inserts are added; only rows
    that may equal a deleted one, by a hash, are counted."""
    def repeated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n"))).select(*old.columns)

    deleted, inserted = changes.where("change = 'delete'"), changes.where("change = 'insert'")
    hashed = old.withColumn("_hash", F.xxhash64(*old.columns))
    hashes = deleted.select(F.xxhash64(*old.columns).alias("_hash")).distinct()
    staying = hashed.join(hashes, "_hash", "left_anti").select(*old.columns)
    found = hashed.join(hashes, "_hash", "left_semi").select(*old.columns, F.lit(1).cast("bigint").alias("_n"))
    counted = found.unionByName(deleted.select(*old.columns, (-F.col("copies")).alias("_n"))).groupBy(*old.columns).agg(
        F.sum("_n").alias("_n")).where("_n > 0")
    return staying.unionByName(repeated(counted)).unionByName(repeated(inserted.withColumn("_n", F.col("copies").cast("bigint"))))
