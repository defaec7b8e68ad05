"""Cleaning audit: the first rule that removes each raw line.

Every raw line is labelled in one plan: an aggregate over the eight source
columns, joined back by line number, finds earlier identical copies, narrow predicates test
the other rules, and the two fences come from the same lines the cleaning stage feeds
them (so the labels agree with ``clean_lines`` exactly). The counts per
label are the audit; the labelled rejects are the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.config import FENCE_FACTOR, INVOICE_DATE_FORMAT, RETURN_PREFIX, SOURCE_COLUMNS
from retail_star.functions.dates import try_parse_invoice_time
from retail_star.functions.text import has_padding
from retail_star.operators.cleaning import (
    dated_lines, has_positive_values, is_return, mark_few_duplicates)
from retail_star.operators.fences import FenceMethod, quartile_fence
from retail_star.operators.normalize import is_internal_code, normal_stock_code
from retail_star.session import materialize

# Rejection reasons in rule order, then the label of surviving lines.
REASONS: tuple[str, ...] = (
    "duplicate", "return", "no_customer", "not_positive",
    "quantity_outlier", "price_outlier", "internal_code", "kept",
)


def label_rejections(canonical: DataFrame, *, prefix: str = RETURN_PREFIX,
                     factor: float = FENCE_FACTOR,
                     fence_method: FenceMethod = "exact",
                     keep: Sequence[str] | None = None) -> DataFrame:
    """Canonical raw lines with a ``reason`` column: the first cleaning or
    normalising rule that removes the line, or 'kept'. Materialised, since
    the fences and every caller read it. ``keep`` names the columns that the caller
    needs, if not all; the others are neither shuffled nor written."""
    first_rules = F.when(is_return("invoice_id", prefix), F.lit("return")) \
        .when(F.col("customer_id").isNull(), F.lit("no_customer")) \
        .when(~has_positive_values(), F.lit("not_positive"))
    kept = canonical.columns if keep is None else list(dict.fromkeys([*keep, "quantity", "unit_price", "stock_code"]))
    early = F.when(F.col("_duplicate"), F.lit("duplicate")).otherwise(F.col("_rule")).alias("_early")
    staged = materialize(mark_few_duplicates(canonical.withColumn("_rule", first_rules)).select(*kept, early))
    entering = staged.where(F.col("_early").isNull())
    q_fence = quartile_fence(entering, "quantity", factor, fence_method).select("fence").scalar()
    after_q = entering.where(F.col("quantity") <= q_fence)
    p_fence = quartile_fence(after_q, "unit_price", factor, fence_method).select("fence").scalar()
    reason = F.coalesce(
        F.col("_early"),
        F.when(~F.coalesce(F.col("quantity") <= q_fence, F.lit(False)), F.lit("quantity_outlier"))
         .when(~F.coalesce(F.col("unit_price") <= p_fence, F.lit(False)), F.lit("price_outlier"))
         .when(is_internal_code(normal_stock_code("stock_code")), F.lit("internal_code"))
         .otherwise(F.lit("kept")),
    )
    return staged.withColumn("reason", reason).drop("_early")


def clean_from_labelled(labelled: DataFrame, date_format: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """The cleaning stage's output taken from labelled lines: the lines that
    pass every cleaning rule (kept or later removed as internal codes), with
    the invoice date parsed and checked. Equal to ``clean_lines`` on the same
    input."""
    return dated_lines(labelled.where(F.col("reason").isin("kept", "internal_code")), date_format)


def reason_counts(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group (or overall), the number of lines of each reason as one
    column per reason, plus ``lines``; one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("lines")] + [
        F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return labelled.groupBy(*(by or [])).agg(*aggs)


def cleaning_audit(labelled: DataFrame) -> DataFrame:
    """Rows: step, rule and lines, for 'loaded', each reason and 'kept'."""
    counts = reason_counts(labelled)
    rules = ("loaded",) + REASONS
    cols = ("lines",) + REASONS
    stacked = F.stack(F.lit(len(rules)), *[
        x for i, (rule, col) in enumerate(zip(rules, cols))
        for x in (F.lit(i + 1), F.lit(rule), F.col(col))])
    return counts.select(stacked.alias("step", "rule", "lines"))


def exact_duplicate_groups(canonical: DataFrame) -> DataFrame:
    """Groups of two or more identical raw lines: kept (smallest) line,
    copies, last line and number of distinct source files."""
    return (canonical.groupBy(*SOURCE_COLUMNS)
            .agg(F.min("line_no").alias("kept_line_no"),
                 F.count(F.lit(1)).alias("copies"),
                 F.max("line_no").alias("last_line_no"),
                 F.count_distinct("source_file").alias("files"))
            .where(F.col("copies") >= 2)
            .select("kept_line_no", "copies", "last_line_no", "files"))


def normalized_duplicate_groups(normalized: DataFrame) -> DataFrame:
    """Groups of two or more normalised lines equal in all eight columns."""
    return (normalized.groupBy(*SOURCE_COLUMNS)
            .agg(F.min("line_no").alias("first_line_no"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_line_no", "copies",
                    (F.col("quantity") * F.col("unit_price")).alias("revenue")))


def _defect(cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def line_defects(canonical: DataFrame) -> DataFrame:
    """One row per (line_no, defect) found on a raw line; a narrow pass."""
    padded = F.lit(False)
    for c in ("invoice_id", "stock_code", "description", "customer_id", "country"):
        padded = padded | F.coalesce(has_padding(c), F.lit(False))
    defects = F.array(
        _defect(F.col("invoice_id").isNull(), "missing_invoice"),
        _defect(F.col("stock_code").isNull(), "missing_stock_code"),
        _defect(F.col("description").isNull(), "missing_description"),
        _defect(F.col("quantity").isNull(), "missing_quantity"),
        _defect(F.col("unit_price").isNull(), "missing_price"),
        _defect(F.col("customer_id").isNull(), "missing_customer"),
        _defect(F.col("country").isNull(), "missing_country"),
        _defect(try_parse_invoice_time("invoice_date").isNull(), "bad_date"),
        _defect(padded, "padded_text"),
        _defect((F.col("quantity") <= 0) | (F.col("unit_price") <= 0), "zero_or_negative"),
    )
    return (canonical.select("line_no", F.explode(F.filter(defects, lambda d: d.isNotNull()))
                             .alias("defect")))
