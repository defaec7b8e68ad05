"""Dimension builds and incremental extensions.

"First" means the line with the smallest line_no: a product keeps the
description of its first line, a customer the country of its first line,
and product, customer and region keys number values by their first line.
Dates are numbered in date order. Null stock codes and countries count as
one value each and get their own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.functions.dates import calendar_columns
from retail_star.operators.keys import assign_few_keys, assign_keys, max_key

DIM_FECHA_COLUMNS = ("fecha_key", "date", "year", "month", "quarter", "week",
                     "day_of_week", "month_name")


def first_by_key(lines: DataFrame, natural: str, attribute: str | None = None,
                 order_col: str = "line_no") -> DataFrame:
    """One row per ``natural`` value: its first ``order_col`` and, if given,
    ``attribute`` from that first line. A hash aggregate with partial
    aggregation, so a hot value costs one row per partition to shuffle."""
    aggs = [F.min(order_col).alias("_first")]
    if attribute:
        aggs.append(F.min_by(F.col(attribute), F.col(order_col)).alias(attribute))
    return lines.groupBy(natural).agg(*aggs)


def dim_producto(lines: DataFrame) -> DataFrame:
    firsts = first_by_key(lines, "stock_code", "description")
    return assign_keys(firsts, "producto_key", ["_first"]).select(
        "producto_key", "stock_code", "description")


def dim_cliente(lines: DataFrame) -> DataFrame:
    firsts = first_by_key(lines, "customer_id", "country")
    return assign_keys(firsts, "cliente_key", ["_first"]).select(
        "cliente_key", "customer_id", "country")


def with_calendar(dates: DataFrame) -> DataFrame:
    """Calendar attributes, computed on the distinct dates (the small side)."""
    return dates.withColumns(calendar_columns(F.col("date")))


def dim_fecha(lines: DataFrame) -> DataFrame:
    dates = lines.select("date").distinct()
    return with_calendar(assign_few_keys(dates, "fecha_key", ["date"])) \
        .select(*DIM_FECHA_COLUMNS)


def dim_region(lines: DataFrame) -> DataFrame:
    firsts = first_by_key(lines, "country")
    return assign_few_keys(firsts, "region_key", ["_first"]).select(
        "region_key", "country")


def _new_values(firsts: DataFrame, existing: DataFrame, natural: str) -> DataFrame:
    """Rows of ``firsts`` whose natural key (null-safe) is not in ``existing``."""
    known = existing.select(F.col(natural).alias("_nk"))
    return firsts.join(known, F.col(natural).eqNullSafe(F.col("_nk")), "left_anti")


def extend_dimension(existing: DataFrame, lines: DataFrame, natural: str, key: str,
                     attribute: str | None = None) -> DataFrame:
    """Existing rows unchanged, plus one row per natural key first seen in
    ``lines``, keyed M + 1, M + 2, ... by first line (M = largest key)."""
    fresh = _new_values(first_by_key(lines, natural, attribute), existing, natural)
    cols = [key, natural] + ([attribute] if attribute else [])
    added = assign_keys(fresh, key, ["_first"], start=max_key(existing, key)).select(*cols)
    return existing.select(*cols).unionByName(added)


def upsert_dim_producto(existing: DataFrame, lines: DataFrame) -> DataFrame:
    return extend_dimension(existing, lines, "stock_code", "producto_key", "description")


def upsert_dim_cliente(existing: DataFrame, lines: DataFrame) -> DataFrame:
    return extend_dimension(existing, lines, "customer_id", "cliente_key", "country")


def upsert_dim_region(existing: DataFrame, lines: DataFrame) -> DataFrame:
    return extend_dimension(existing, lines, "country", "region_key")


def extend_dim_fecha(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Existing dates unchanged; new dates keyed M + 1, ... in date order."""
    dates = lines.select("date").distinct()
    fresh = dates.join(existing.select(F.col("date").alias("_d")),
                       F.col("date") == F.col("_d"), "left_anti")
    added = with_calendar(assign_few_keys(fresh, "fecha_key", ["date"],
                                          start=max_key(existing, "fecha_key")))
    return existing.select(*DIM_FECHA_COLUMNS).unionByName(added.select(*DIM_FECHA_COLUMNS))
