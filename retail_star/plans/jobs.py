"""Batch jobs: the end-to-end warehouse build, publishing, exports, copies,
SQL dumps, dimension upserts and incremental merges.

Jobs that write take their output folders as arguments. The
``(spark, folder)`` query forms write under fresh folders below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.config import STAR_TABLES
from retail_star.operators import audit, dimensions, quality
from retail_star.operators.cleaning import CLEAN_COLUMNS, canonical_lines, clean_lines
from retail_star.operators.fact import fact_of_sales
from retail_star.operators.normalize import normalize_lines
from retail_star.plans.stages import dated_sales, features, star_from_sales
from retail_star.session import materialize, new_work_dir, shared_dir, side_by_side
from retail_star.sinks import csv_export, sql_dump
from retail_star.sinks.copy import copy_database
from retail_star.sinks.publish import (
    PART, ensure_database, has_merged, part_in, publish_tables, published_paths, published_row_counts, quote_ident,
    record_run, register_parquet_table)
from retail_star.sources.tables import (
    STAR_SCHEMAS, WAREHOUSE_PREFIX, read_invoice_lines, read_table, read_warehouse,
    table_path)

DEFAULT_DATABASE = "retail_dw"
#: Sale dates in one part of the fact, about a month.
DATES_PER_PART = 30


def fact_part() -> Column:
    """The part of the published fact that a row lies in, by its sale date."""
    return F.coalesce(F.floor(F.col("fecha_key") / DATES_PER_PART), F.lit(-1))


def folders_of_parts(folders: list[str], parts: set[int]) -> list[str]:
    """Those of a fact's folders that may hold rows of ``parts``."""
    return [folder for folder in folders if parts and part_in(folder) in parts | {None}]


@dataclass
class EtlRun:
    """What one warehouse build produced."""
    tables: dict[str, DataFrame]
    table_paths: dict[str, str]
    csv_paths: dict[str, str]
    audit: DataFrame
    quality: DataFrame


def published(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The published star tables, columns in their declared order."""
    return {n: spark.table(f"{quote_ident(database)}.{quote_ident(n)}")
            .select(*STAR_SCHEMAS[n].fieldNames()) for n in STAR_TABLES}


def build_warehouse(spark: SparkSession, raw: DataFrame, root: str,
                    database: str = DEFAULT_DATABASE,
                    partition_fact_by: str | None = None) -> EtlRun:
    """Raw lines to a published, exported star with audit and quality report.

    Raw lines are labelled once with the first rule that removes them; the
    clean lines and the cleaning audit both come from those labels. The
    normalised lines are materialised next, so a missing or bad invoice date on
    a surviving line fails the job before anything is published. The five
    tables are then written to a new run folder and published together; CSV
    copies, the audit and the quality report follow.

    ``partition_fact_by`` (e.g. ``"fecha_key"``) writes the fact in one
    folder per key value, so date slicers prune whole folders at scale.
    """
    labelled = audit.label_rejections(canonical_lines(raw), keep=CLEAN_COLUMNS)
    star = star_from_sales(dated_sales(normalize_lines(audit.clean_from_labelled(labelled))))
    layout = {"fact_ventas": [partition_fact_by]} if partition_fact_by else None
    paths = publish_tables(spark, star, f"{root}/warehouse", database, partition_by=layout)
    tables = published(spark, database)
    run_id = uuid.uuid4().hex
    csv_paths = csv_export.export_tables(tables, f"{root}/csv/run={run_id}")
    audit_df = audit.cleaning_audit(labelled)
    quality_df = quality.quality_report(tables["fact_ventas"])
    reports = f"{root}/reports/run={run_id}"
    audit_df.write.mode("errorifexists").parquet(f"{reports}/cleaning_audit")
    quality_df.write.mode("errorifexists").parquet(f"{reports}/quality_report")
    return EtlRun(tables, paths, csv_paths, spark.read.parquet(f"{reports}/cleaning_audit"),
                  spark.read.parquet(f"{reports}/quality_report"))


def retail_star_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over a folder's raw lines; returns the fact."""
    run = build_warehouse(spark, read_invoice_lines(spark, folder), new_work_dir(spark, "etl"))
    return run.tables["fact_ventas"]


def _warehouse_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/retail_star/warehouse"


def warehouse_publish(spark: SparkSession, folder: str,
                      database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish the five warehouse tables of ``folder`` to the catalog,
    replacing earlier versions, and read back their row counts."""
    publish_tables(spark, read_warehouse(spark, folder), _warehouse_root(spark), database)
    return published_row_counts(spark, database, list(STAR_TABLES))


def warehouse_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five warehouse tables as CSV datasets with byte-order mark
    and read back their record counts."""
    paths = csv_export.export_tables(read_warehouse(spark, folder), new_work_dir(spark, "csv"))
    return csv_export.exported_row_counts(spark, paths, STAR_SCHEMAS)


def register_warehouse_folder(spark: SparkSession, folder: str, database: str) -> list[str]:
    """Register a folder's published star tables as external tables of
    ``database`` (no data is copied); return the table names."""
    ensure_database(spark, database, f"{new_work_dir(spark, 'catalog')}/{database}")
    names = []
    for name in STAR_TABLES:
        register_parquet_table(spark, database, name,
                               table_path(folder, WAREHOUSE_PREFIX + name))
        names.append(name)
    return names


def warehouse_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every table of the warehouse into another catalog database and
    verify each copy row for row."""
    suffix = uuid.uuid4().hex[:12]
    source_db, target_db = f"retail_src_{suffix}", f"retail_copy_{suffix}"
    register_warehouse_folder(spark, folder, source_db)
    return copy_database(spark, source_db, target_db, f"{new_work_dir(spark, 'copy')}/target")


def warehouse_sql_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse as a MySQL script and return its INSERT statements."""
    tables = read_warehouse(spark, folder)
    sql_dump.write_script(spark, tables, new_work_dir(spark, "sql_dump"))
    return sql_dump.dump_statements(tables)


def dim_producto_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The published product dimension extended with a batch's new codes."""
    current = read_warehouse(spark, folder)["dim_producto"]
    return dimensions.upsert_dim_producto(current, features(spark, folder))


def dim_cliente_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The published customer dimension extended with a batch's new customers."""
    current = read_warehouse(spark, folder)["dim_cliente"]
    return dimensions.upsert_dim_cliente(current, features(spark, folder))


def dim_fecha_extend(spark: SparkSession, folder: str) -> DataFrame:
    """The published date dimension extended with a batch's new dates."""
    current = read_warehouse(spark, folder)["dim_fecha"]
    return dimensions.extend_dim_fecha(current, features(spark, folder))


def dim_region_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The published region dimension extended with a batch's new countries."""
    current = read_warehouse(spark, folder)["dim_region"]
    return dimensions.upsert_dim_region(current, features(spark, folder))


def batch_fingerprint(raw: DataFrame) -> str:
    """A content fingerprint of a batch of raw lines: row count and the sum
    of a 64-bit hash of every row (order independent, one aggregate)."""
    return fingerprints_by(raw.withColumn("_batch", F.lit(0)), "_batch").get(0) or _fingerprint(0, None)


def fingerprints_by(raw: DataFrame, batch: str) -> dict:
    """The fingerprint of every batch, in one pass over the lines of all. Column ``batch``
    tells them apart and isn't part of the content; lines without one are no batch's."""
    row = F.when(F.col(batch).isNotNull(), F.xxhash64(*[c for c in raw.columns if c != batch]).cast("decimal(38,0)"))
    found = raw.groupBy(batch).agg(F.count(batch).alias("n"), F.sum(row).alias("h")).collect()
    return {r[batch]: _fingerprint(r["n"], r["h"]) for r in found}


def _fingerprint(rows: int, hashes: Decimal | None) -> str:
    return f"{rows}-{hashes}".replace("-", "m").replace(".", "")


def current_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star last published under ``root``. Later versions don't change what it reads."""
    return {name: read_table(spark, path, STAR_SCHEMAS[name])
            for name, path in published_paths(spark, f"{root}/warehouse").items()}


def merge_once(spark: SparkSession, raw_batch: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> None:
    """Merge a batch unless the star published under ``root`` has had it."""
    batch = batch_fingerprint(raw_batch)
    if not has_merged(spark, f"{root}/warehouse", batch):
        merge_batch(spark, raw_batch, root, database, batch)


def merge_batch(spark: SparkSession, raw_batch: DataFrame, root: str,
                database: str = DEFAULT_DATABASE, batch: str | None = None) -> DataFrame:
    """Merge a batch of raw lines into the star last published under ``root``
    and publish the result there. Returns the batch's fact rows. ``batch`` is the
    lines' fingerprint, if the caller has it already.

    The fact is kept in parts by sale date. Only parts that gain or lose rows are
    written; the others stay where they are, so a merge costs what its batch touches. A
    fact that was published whole is split by its first merge.

    Dimensions are extended (existing keys and attributes kept); the batch's
    fact rows replace the current fact rows of the same invoices, and all
    other rows stay. Rows without an invoice id replace nothing: they are
    added when the batch is first merged. The manifest write that publishes
    the merged star also records the batch, so merging the same lines again
    (at once, after a stop at any point or after other batches) adds none twice.
    """
    warehouse = f"{root}/warehouse"
    current = current_star(spark, root)
    lines = dated_sales(normalize_lines(clean_lines(raw_batch)))
    dims = side_by_side({
        "dim_producto": lambda: materialize(dimensions.upsert_dim_producto(current["dim_producto"], lines)),
        "dim_cliente": lambda: materialize(dimensions.upsert_dim_cliente(current["dim_cliente"], lines)),
        "dim_fecha": lambda: materialize(dimensions.extend_dim_fecha(current["dim_fecha"], lines)),
        "dim_region": lambda: materialize(dimensions.upsert_dim_region(current["dim_region"], lines)),
    })
    batch_fact = materialize(fact_of_sales(lines, dims))
    batch = batch or batch_fingerprint(raw_batch)
    named = batch_fact.where(F.col("invoice_id").isNotNull())
    added = named if has_merged(spark, warehouse, batch) else batch_fact
    replaced = named.select("invoice_id").distinct()
    part = fact_part().alias(PART)
    # Mostly few of the batch's invoices are already there; only those are looked for when rows are copied.
    losing = materialize(current["fact_ventas"].select("invoice_id", part).distinct().join(replaced, "invoice_id", "left_semi"))
    touched = {row[0] for row in batch_fact.select(part).union(losing.select(PART)).distinct().collect()}
    folders = published_paths(spark, warehouse)["fact_ventas"]
    rewritten = folders_of_parts(folders, touched)
    tables = dict(dims)
    if touched:
        fact = added
        if rewritten:
            staying = read_table(spark, rewritten, STAR_SCHEMAS["fact_ventas"]).join(
                losing.select("invoice_id").distinct(), "invoice_id", "left_anti")
            fact = staying.select(*batch_fact.columns).unionByName(added)
        tables["fact_ventas"] = fact.select("*", part)
    publish_tables(spark, tables, warehouse, database, batch=batch,
                   kept={"fact_ventas": [folder for folder in folders if folder not in rewritten]})
    return batch_fact


def publish_checked(spark: SparkSession, candidate: str, tables: dict[str, DataFrame], root: str,
                    database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish a candidate version of the star only if its integrity checks find
    nothing. Otherwise the star published before stays, for all readers.

    Returns the checks with their violations and whether the candidate was published;
    they are also added to the table of all candidates' checks under ``root``.
    """
    found = []

    def sound(written: dict[str, DataFrame]) -> bool:
        found.append(materialize(quality.star_integrity(written)))
        return found[0].where("violations > 0").isEmpty()

    published = bool(publish_tables(spark, tables, f"{root}/warehouse", database, accept=sound))
    report = found[0].select(F.lit(candidate).alias("candidate"), "check_name", "violations", F.lit(published).alias("published"))
    report.coalesce(1).write.mode("append").parquet(f"{root}/reports/candidate_checks")
    return report


def adopt_warehouse(spark: SparkSession, folder: str, purpose: str) -> str:
    """A new root whose current star is the folder's tables, where they lie."""
    root = new_work_dir(spark, purpose)
    record_run(spark, f"{root}/warehouse", uuid.uuid4().hex,
               {name: [table_path(folder, WAREHOUSE_PREFIX + name)] for name in STAR_TABLES})
    return root


def warehouse_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's raw lines, as a new batch, into its published star."""
    return merge_batch(spark, read_invoice_lines(spark, folder),
                       adopt_warehouse(spark, folder, "merge"),
                       database=f"retail_merge_{uuid.uuid4().hex[:12]}")


def warehouse_merge_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The published fact after merging the folder's raw lines twice, the
    second time into what the first merge published: equal to merging once."""
    root = adopt_warehouse(spark, folder, "merge-rerun")
    database = f"retail_rerun_{uuid.uuid4().hex[:12]}"
    for _ in range(2):
        merge_batch(spark, read_invoice_lines(spark, folder), root, database)
    return published(spark, database)["fact_ventas"]
