"""Dimension lookups for the fact table.

No join is forced to broadcast: Spark broadcasts a side only when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution switches a shuffle join to a broadcast at run time only when the
measured size of the side is under its threshold. Larger dimensions are
joined by shuffle, where adaptive execution splits skewed keys (one
wholesale customer can carry a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(lines: DataFrame, dim: DataFrame, natural: str, key: str, *,
               null_safe: bool = False, hint: str | None = None) -> DataFrame:
    """Left-join ``dim``'s surrogate ``key`` onto ``lines`` by ``natural`` key.

    ``null_safe`` makes a null natural key match the dimension's null row. Of
    several dimension rows with the same natural key, the smallest key counts, so
    every line stays one line. ``hint`` names a way to join, if not Spark's choice.
    """
    right = dim.groupBy(F.col(natural).alias("_nk")).agg(F.min(key).alias(key))
    right = right.hint(hint) if hint else right
    left_key = F.col(natural)
    cond = left_key.eqNullSafe(F.col("_nk")) if null_safe else left_key == F.col("_nk")
    return lines.join(right, cond, "left").drop("_nk")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join dimension ``columns`` onto ``fact`` by surrogate ``key``.

    Every fact row is kept (a missing dimension row gives nulls).
    """
    right = dim.select(F.col(key).alias("_dk"), *columns)
    return fact.join(right, fact[key] == F.col("_dk"), "left").drop("_dk")
