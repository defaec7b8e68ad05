"""Cleaning stage: raw invoice lines to deduplicated, filtered, parsed lines.

Rules, in this order (the order changes the answer):

1. exact duplicates over the eight source columns keep the smallest line_no
   (missing equals missing; case and spaces count);
2. invoices starting with upper-case ``C`` are returns and are dropped
   (untrimmed; a missing invoice is kept);
3. lines without a customer are dropped;
4. lines with quantity or price not positive (or missing) are dropped;
5. upper IQR fences: quantity first, then price over the survivors;
6. the invoice date text is parsed; a bad date on a surviving line fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.config import (
    FENCE_FACTOR,
    INVOICE_DATE_FORMAT,
    MISSING_TOKENS,
    RETURN_PREFIX,
    SOURCE_COLUMNS,
)
from retail_star.functions.dates import try_parse_invoice_time
from retail_star.functions.text import null_if_missing, null_if_nan
from retail_star.operators.fences import FenceMethod, apply_fence, quartile_fence
from retail_star.session import materialize

# Canonical names of raw headers, after standardising them.
CANONICAL_NAMES: dict[str, str] = {
    "invoice": "invoice_id",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_date",
    "price": "unit_price",
    "customer_id": "customer_id",
    "country": "country",
}

TEXT_SOURCE_COLUMNS = ("invoice_id", "stock_code", "description", "invoice_date",
                       "customer_id", "country")

CLEAN_COLUMNS = ("line_no",) + SOURCE_COLUMNS


def standard_header(name: str) -> str:
    """Header standardisation: strip, lower-case, each space to '_'."""
    return name.strip().lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Standardise every header, then rename raw names to canonical ones.
    Names absent from the frame are ignored."""
    df = df.toDF(*[standard_header(c) for c in df.columns])
    return df.withColumnsRenamed({k: v for k, v in CANONICAL_NAMES.items()
                                  if k in df.columns and k != v})


def null_missing_values(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens in the text columns, and NaN prices, into null."""
    changes = {c: null_if_missing(c, tokens) for c in TEXT_SOURCE_COLUMNS if c in df.columns}
    if "unit_price" in df.columns:
        changes["unit_price"] = null_if_nan("unit_price")
    return df.withColumns(changes)


def canonical_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with standard headers, canonical names and nulls for
    missing values. Landing columns (line_no, source_file, received_at)
    pass through."""
    return null_missing_values(standardize_columns(raw))


def drop_exact_duplicates(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS,
                          order_col: str = "line_no",
                          keep: Sequence[str] = ()) -> DataFrame:
    """Keep one line per group of lines equal in ``columns`` (nulls equal):
    the one with the smallest ``order_col``. ``keep`` names other columns to
    carry from that line. A hash aggregate with map-side combine, no sort."""
    aggs = [F.min(order_col).alias(order_col)]
    if keep:
        first = F.min_by(F.struct(*keep), order_col).alias("_first")
        aggs.append(first)
    out = df.groupBy(*columns).agg(*aggs)
    if keep:
        out = out.select(*columns, order_col, *[F.col(f"_first.{k}").alias(k) for k in keep])
    return out


def _comparable(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """``columns`` with -0.0 as 0.0, which it equals."""
    kinds = dict(df.dtypes)
    return [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if kinds[c] == "double" else F.col(c)
            for c in columns]


def content_digest(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """128 bits that stand for a line's content; nulls differ from text, and -0.0 equals 0.0."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*_comparable(df, columns))), 256)), 1, 16)


#: Words of 64 bits that tell which contents may occur more than once: the most rows that
#: are sent to every task for it, however many lines there are.
REPEAT_WORDS = 1 << 19


def split_repeated(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Lines that have no copy for certain, and the others.

    Only a 64-bit hash of each line is shuffled for it. A hash that is found more than once
    sets one bit. Different contents can share a bit, so the others are still to be compared.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*_comparable(df, columns)))
    word = F.shiftright("_hash", 6).bitwiseAND(F.lit(REPEAT_WORDS - 1)).alias("_word")
    repeated = hashed.groupBy("_hash").count().where("count > 1")
    bits = materialize(repeated.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(_hash & 63 as int))")).alias("_bits")))
    known = hashed.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    may_repeat = F.coalesce(F.getbit("_bits", F.col("_hash").bitwiseAND(F.lit(63))) == 1, F.lit(False))
    return known.where(~may_repeat).select(*df.columns), known.where(may_repeat).select(*df.columns)


def mark_duplicates(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS,
                    order_col: str = "line_no", out: str = "_duplicate") -> DataFrame:
    """Add ``out``: whether an equal line (in ``columns``, nulls equal) has a
    smaller ``order_col``, which must be unique.

    Lines are compared by a digest, so their texts aren't shuffled for it, and copies are
    combined map-side. Only the numbers of first copies are joined back: a narrow key
    without skew. They are as many as the lines, so they are hashed where the lines are,
    never sent through the driver, and lines aren't sorted for it.
    """
    firsts = df.groupBy(content_digest(df, columns).alias("_content")).agg(F.min(order_col).alias(order_col)) \
        .select(order_col, F.lit(True).alias("_first")).hint("shuffle_hash")
    return (df.join(firsts, order_col, "left")
            .withColumn(out, F.col("_first").isNull()).drop("_first"))


def mark_few_duplicates(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS,
                        order_col: str = "line_no", out: str = "_duplicate") -> DataFrame:
    """As :func:`mark_duplicates`, but lines without a copy stay where they are. It shuffles
    less, the fewer lines have copies. Those that may have some are written first, since they are
    read twice, and ``df`` would be computed anew each time to find them."""
    alone, others = split_repeated(df, columns)
    return alone.withColumn(out, F.lit(False)).unionByName(mark_duplicates(materialize(others), columns, order_col, out))


def is_return(invoice: Column | str = "invoice_id", prefix: str = RETURN_PREFIX) -> Column:
    """True for return invoices: text starting with ``prefix``, untrimmed.
    A missing invoice is not a return."""
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(c.startswith(prefix), F.lit(False))


def exclude_returns(df: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    return df.filter(~is_return("invoice_id", prefix))


def require_customer(df: DataFrame) -> DataFrame:
    """Drop lines without a customer id (blank text is kept)."""
    return df.filter(F.col("customer_id").isNotNull())


def has_positive_values() -> Column:
    """Quantity and price both present and greater than zero."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))


def positive_values(df: DataFrame) -> DataFrame:
    return df.filter(has_positive_values())


def parse_invoice_date(df: DataFrame, fmt: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Parse ``invoice_date`` text; the query fails on a missing or bad date.
    The text is parsed once per line; the check reads the parsed column."""
    parsed = df.withColumn("_parsed", try_parse_invoice_time("invoice_date", fmt))
    message = F.concat(F.lit("invalid or missing invoice date: "),
                       F.coalesce(F.col("invoice_date"), F.lit("NULL")))
    checked = F.when(F.col("_parsed").isNull(), F.raise_error(message).cast("timestamp_ntz")) \
        .otherwise(F.col("_parsed"))
    return parsed.withColumn("invoice_date", checked).drop("_parsed")


def dated_lines(lines: DataFrame, fmt: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Written lines with their invoice date parsed. Every line's date is checked
    here, whichever lines and columns later steps read: a pass over the date and the
    columns that ``lines`` are filtered by fails on a missing or bad one."""
    parse_invoice_date(lines, fmt).agg(F.max("invoice_date")).collect()
    return lines.withColumn("invoice_date", try_parse_invoice_time("invoice_date", fmt)).select(*CLEAN_COLUMNS)


def pre_fence_lines(canonical: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Rules 1 to 4. Rules 2 to 4 look only at a line's content, so copies pass them
    together, and those left are dropped after them. Only lines that may have copies
    are shuffled for it."""
    passing = positive_values(require_customer(exclude_returns(canonical, prefix))).select(*CLEAN_COLUMNS)
    alone, others = split_repeated(passing)
    return alone.unionByName(drop_exact_duplicates(others))


def fence_lines(lines: DataFrame, factor: float = FENCE_FACTOR,
                method: FenceMethod = "exact") -> DataFrame:
    """Rule 5: the quantity fence, then the price fence over its survivors.

    Both fences are one-row aggregates used as scalar subqueries, so the
    plan stays lazy and the fence values are computed once per query.
    """
    q_fence = quartile_fence(lines, "quantity", factor, method)
    after_quantity = apply_fence(lines, "quantity", q_fence)
    p_fence = quartile_fence(after_quantity, "unit_price", factor, method)
    return apply_fence(after_quantity, "unit_price", p_fence)


def clean_lines(raw: DataFrame, *, prefix: str = RETURN_PREFIX,
                factor: float = FENCE_FACTOR, date_format: str = INVOICE_DATE_FORMAT,
                fence_method: FenceMethod = "exact") -> DataFrame:
    """The cleaning stage over raw lines; one row per surviving line with
    columns line_no and the eight canonical source columns, invoice_date
    parsed to ``timestamp_ntz``.

    The lines entering the fences are materialised once: both fences and the
    final filter read them, and the dedup shuffle is not repeated.
    """
    entering = materialize(pre_fence_lines(canonical_lines(raw), prefix).select(*CLEAN_COLUMNS))
    return dated_lines(fence_lines(entering, factor, fence_method), date_format)
