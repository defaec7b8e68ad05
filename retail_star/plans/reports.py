"""Data-quality queries over raw lines and the published star: audit,
quarantine, fences, duplicates, defects, integrity and measure checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.config import FENCE_FACTOR, RETURN_PREFIX
from retail_star.functions.dates import try_parse_invoice_time
from retail_star.operators import audit, quality
from retail_star.operators.cleaning import (
    CLEAN_COLUMNS, canonical_lines, drop_exact_duplicates, is_return, pre_fence_lines)
from retail_star.operators.fences import FenceMethod, quartile_fence
from retail_star.operators.normalize import normal_country, normal_stock_code
from retail_star.plans.stages import cleaned, normalized, star_from_features, features
from retail_star.session import materialize, new_work_dir
from retail_star.sources.tables import read_invoice_lines, read_warehouse, read_warehouse_table


def labelled_lines(spark: SparkSession, folder: str, keep: Sequence[str] | None = None) -> DataFrame:
    return audit.label_rejections(canonical_lines(read_invoice_lines(spark, folder)), keep=keep)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded, removed by each cleaning and normalising rule, and kept."""
    return audit.cleaning_audit(labelled_lines(spark, folder, keep=[]))


def write_quarantine(labelled: DataFrame, path: str) -> None:
    """Write every rejected raw line, with its reason, as a parquet table at
    a new ``path`` (an existing folder is never replaced)."""
    labelled.where(F.col("reason") != "kept").write.mode("errorifexists").parquet(path)


def line_rejection_reasons(spark: SparkSession, folder: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Every raw line with the first rule that removes it, or 'kept'. The
    rejected lines are written to a quarantine table (a fresh folder under
    the shared folder unless a path is given)."""
    labelled = labelled_lines(spark, folder)
    write_quarantine(labelled, quarantine_path or new_work_dir(spark, "quarantine"))
    return labelled.select("line_no", "reason")


def rejections_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, lines removed by each rule and lines kept."""
    return audit.reason_counts(labelled_lines(spark, folder, keep=["source_file"]), ["source_file"])


def iqr_fence_report(entering: DataFrame, factor: float = FENCE_FACTOR,
                     method: FenceMethod = "exact") -> DataFrame:
    """Two rows, quantity then unit_price: quartiles, fence, rows entering
    and rows kept by each sequential fence."""
    q = quartile_fence(entering, "quantity", factor, method)
    q_fence = q.select("fence").scalar()
    after_q = entering.where(F.col("quantity") <= q_fence)
    p = quartile_fence(after_q, "unit_price", factor, method)
    p_fence = p.select("fence").scalar()
    n_in = entering.agg(F.count(F.lit(1))).scalar()
    n_q = after_q.agg(F.count(F.lit(1))).scalar()
    n_p = after_q.where(F.col("unit_price") <= p_fence).agg(F.count(F.lit(1))).scalar()
    return q.select(F.lit("quantity").alias("column_name"), "q1", "q3", "fence",
                    n_in.alias("rows_in"), n_q.alias("rows_out")).unionByName(
        p.select(F.lit("unit_price").alias("column_name"), "q1", "q3", "fence",
                 n_q.alias("rows_in"), n_p.alias("rows_out")))


def fence_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines entering the fences (cleaning rules 1 to 4), materialised."""
    raw = canonical_lines(read_invoice_lines(spark, folder))
    return materialize(pre_fence_lines(raw).select(*CLEAN_COLUMNS))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """The exact sequential upper fences of cleaning."""
    return iqr_fence_report(fence_inputs(spark, folder))


def approx_quartile_fences(spark: SparkSession, folder: str) -> DataFrame:
    """The fences from approximate quartiles (bounded memory)."""
    return iqr_fence_report(fence_inputs(spark, folder), method="approx")


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical raw lines with kept line, copies and files."""
    return audit.exact_duplicate_groups(canonical_lines(read_invoice_lines(spark, folder)))


def normalized_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that differ raw but match after normalising (all kept)."""
    return audit.normalized_duplicate_groups(normalized(spark, folder))


def raw_line_defects(spark: SparkSession, folder: str,
                     validation_path: str | None = None) -> DataFrame:
    """One row per raw line and defect; also written as a validation table."""
    defects = materialize(audit.line_defects(canonical_lines(read_invoice_lines(spark, folder))))
    defects.write.mode("errorifexists").parquet(validation_path or new_work_dir(spark, "defects"))
    return defects


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate and orphan keys over the published star."""
    return quality.star_integrity(read_warehouse(spark, folder))


def fact_measure_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows breaking each measure definition."""
    return quality.measure_consistency(read_warehouse_table(spark, folder, "fact_ventas"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six-metric quality report over the published fact."""
    return quality.quality_report(read_warehouse_table(spark, folder, "fact_ventas"))


def star_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six-metric quality report over a fact freshly built from raw lines."""
    return quality.quality_report(star_from_features(features(spark, folder))["fact_ventas"])


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, revenue, profit and distinct products per invoice."""
    fact = read_warehouse_table(spark, folder, "fact_ventas")
    return (fact.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
                 F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                 F.count_distinct("producto_key").alias("products")))


def returns_summary(spark: SparkSession, folder: str, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Return lines that cleaning excludes, per invoice month, by raw values."""
    deduped = drop_exact_duplicates(canonical_lines(read_invoice_lines(spark, folder)))
    ts = try_parse_invoice_time("invoice_date")
    value = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(),
                   F.col("quantity") * F.col("unit_price"))
    return (deduped.where(is_return("invoice_id", prefix))
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_id").alias("invoices"),
                 F.sum("quantity").alias("units"), F.sum(value).alias("value")))


def descriptions_per_stock_code(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes with several normalised descriptions: first and most used."""
    per_text = (normalized(spark, folder).groupBy("stock_code", "description")
                .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")))
    return (per_text.groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("descriptions"), F.sum("n").alias("lines"),
                 F.min_by("description", "first").alias("first_description"),
                 F.max_by("description", F.struct(F.col("n"), -F.col("first")))
                 .alias("top_description"))
            .where(F.col("descriptions") >= 2))


def customers_with_several_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose lines carry several countries (null counted)."""
    per_country = (normalized(spark, folder).groupBy("customer_id", "country")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")))
    return (per_country.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.min_by("country", "first").alias("first_country"),
                 F.sum("n").alias("lines"),
                 F.min_by("n", "first").alias("_first_lines"))
            .where(F.col("countries") >= 2)
            .select("customer_id", "countries", "first_country", "lines",
                    (F.col("lines") - F.col("_first_lines")).alias("other_lines")))


def normalization_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings merging into each normalised stock code and country."""
    clean = cleaned(spark, folder)
    pairs = clean.select(F.lit("stock_code").alias("column_name"),
                         normal_stock_code("stock_code").alias("normalized"),
                         F.col("stock_code").alias("raw")).unionByName(
        clean.select(F.lit("country").alias("column_name"),
                     normal_country("country").alias("normalized"),
                     F.col("country").alias("raw")))
    per_raw = pairs.groupBy("column_name", "normalized", "raw").agg(
        F.count(F.lit(1)).alias("lines"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normalized"))
    return (per_raw.withColumn("_spellings", spellings)
            .where((F.col("_spellings") >= 2) & F.col("normalized").isNotNull())
            .drop("_spellings"))


