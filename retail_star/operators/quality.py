"""Quality metrics and consistency checks over star tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_star.config import GROSS_MARGIN


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_cells(df: DataFrame) -> Column:
    """Number of null (or NaN) cells over every column, as an aggregate."""
    counts = [F.count_if(is_missing(df, c)) for c in df.columns]
    return reduce(lambda a, b: a + b, counts).cast("long")


def quality_report(fact: DataFrame) -> DataFrame:
    """One row: line_count, revenue, gross_profit, avg_margin,
    avg_ticket_per_line (a mean over lines, so long invoices weigh more)
    and null_cells. Sums of no rows are 0. One pass over the fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0.0)).alias("gross_profit"),
        F.avg("gross_margin_pct").alias("avg_margin"),
        F.avg("ticket_value").alias("avg_ticket_per_line"),
        null_cells(fact).alias("null_cells"),
    )


def checks_frame(spark, named_counts: list[tuple[str, Column]], source: DataFrame) -> DataFrame:
    """Evaluate ``(check_name, count aggregate)`` pairs in one aggregate over
    ``source`` and return one row per check."""
    agg = source.agg(*[c.cast("long").alias(f"c{i}") for i, (_, c) in enumerate(named_counts)])
    stacked = F.stack(F.lit(len(named_counts)), *[
        x for i, (name, _) in enumerate(named_counts) for x in (F.lit(name), F.col(f"c{i}"))
    ])
    return agg.select(stacked.alias("check_name", "violations"))


def rows_with_repeated(df: DataFrame, column: str) -> DataFrame:
    """One row with the number of rows whose ``column`` value (null counted
    as a value) occurs more than once."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                   .cast("long").alias("violations")))


DIMENSION_KEYS = (
    ("producto", "dim_producto", "producto_key", "stock_code"),
    ("cliente", "dim_cliente", "cliente_key", "customer_id"),
    ("fecha", "dim_fecha", "fecha_key", "date"),
    ("region", "dim_region", "region_key", "country"),
)


def star_integrity(star: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, duplicate natural keys and orphan fact keys.

    Orphans are found in one pass over the fact: each dimension contributes
    its distinct keys with a marker, joined left, so repeated dimension keys
    never multiply fact rows.
    """
    parts = []
    for short, table, key, natural in DIMENSION_KEYS:
        dim = star[table]
        parts.append(rows_with_repeated(dim, key).select(
            F.lit(f"dup_{key}").alias("check_name"), "violations"))
    for short, table, key, natural in DIMENSION_KEYS:
        name = {"stock_code": "dup_stock_code", "customer_id": "dup_customer_id",
                "date": "dup_date", "country": "dup_country"}[natural]
        parts.append(rows_with_repeated(star[table], natural).select(
            F.lit(name).alias("check_name"), "violations"))
    fact = star["fact_ventas"].select(*[k for _, _, k, _ in DIMENSION_KEYS])
    for short, table, key, natural in DIMENSION_KEYS:
        keys = (star[table].select(F.col(key).alias(f"_{key}")).where(F.col(f"_{key}").isNotNull())
                .distinct().withColumn(f"_has_{short}", F.lit(True)))
        fact = fact.join(keys, F.col(key) == F.col(f"_{key}"), "left")
    orphan_counts = [(f"orphan_{short}", F.count_if(F.col(f"_has_{short}").isNull()))
                     for short, _, _, _ in DIMENSION_KEYS]
    parts.append(checks_frame(fact.sparkSession, orphan_counts, fact))
    return reduce(DataFrame.unionByName, parts)


def differs(a: Column, b: Column) -> Column:
    """True when a and b are not equal within 1e-9 relative plus 1e-9
    absolute, or either is null or NaN."""
    gap = F.abs(a - b)
    bound = F.greatest(F.abs(a), F.abs(b)) * F.lit(1e-9) + F.lit(1e-9)
    bad = a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b)
    return bad | F.coalesce(gap > bound, F.lit(True))


def measure_consistency(fact: DataFrame, margin: float = GROSS_MARGIN) -> DataFrame:
    """Fact rows breaking each measure definition: revenue, cogs,
    gross_profit, margin and the invoice total (ticket)."""
    tickets = (fact.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
                   .agg(F.sum("revenue").alias("_invoice_revenue")))
    spread = F.when(F.col("invoice_id").isNull(), F.monotonically_increasing_id()).otherwise(F.lit(0))
    joined = (fact.withColumn("_spread", spread)
                  .join(tickets.withColumn("_spread", F.lit(0).cast("long")),
                        ["invoice_id", "_spread"], "left"))
    rev = F.col("revenue")
    ticket_bad = F.when(F.col("invoice_id").isNull(), F.col("ticket_value").isNotNull()) \
                  .otherwise(differs(F.col("ticket_value"), F.col("_invoice_revenue")))
    checks = [
        ("revenue", F.count_if(differs(rev, F.col("quantity") * F.col("unit_price")))),
        ("cogs", F.count_if(differs(F.col("cogs"), rev * F.lit(1 - margin)))),
        ("gross_profit", F.count_if(differs(F.col("gross_profit"), rev - F.col("cogs")))),
        ("margin", F.count_if(F.coalesce(F.col("gross_margin_pct") != F.lit(margin), F.lit(True))
                              | F.isnan(F.col("gross_margin_pct")))),
        ("ticket", F.count_if(ticket_bad)),
    ]
    return checks_frame(fact.sparkSession, checks, joined)
