"""CSV export of star tables for BI import: header, UTF-8 with byte-order
mark, RFC 4180 quoting, no index column.

Spark has no 'utf-8-sig' charset; the byte-order mark is written by
prefixing the first header name with U+FEFF, so every part file starts with
EF BB BF followed by the header. Null and '' both become an empty field and
surrounding spaces are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV dataset at ``path`` (created if absent). Part
    files are written in parallel; ``single_file`` coalesces to one file for
    tools that need it, and is meant for small tables only."""
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def export_tables(tables: Mapping[str, DataFrame], folder: str,
                  single_file: bool = False) -> dict[str, str]:
    """One CSV dataset per table, named after the table, under ``folder``."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(df, path, single_file)
        paths[name] = path
    return paths


def read_exported(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported dataset back with the table's schema; empty fields
    are null. Quoted line breaks are allowed."""
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("encoding", "UTF-8").csv(path))


def exported_row_counts(spark: SparkSession, paths: Mapping[str, str],
                        schemas: Mapping[str, object]) -> DataFrame:
    parts = [read_exported(spark, p, schemas[n]).groupBy()
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
