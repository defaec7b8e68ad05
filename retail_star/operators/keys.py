"""Gap-free surrogate keys 1..N in a given order, without a one-task window.

A global ``row_number()`` over an unpartitioned window pulls every row into
one task. Instead the rows are range-partitioned and sorted by the order
columns (a distributed sort), tagged with ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower bits) and
materialised, because range bounds are sampled and could differ if the sort
were recomputed. Per-partition row counts (one row per partition, so their
size is bounded by the partition count) give each partition's offset, and
key = offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def assign_keys(df: DataFrame, key: str, order: Sequence[Column | str],
                start: Column | int = 0) -> DataFrame:
    """Add ``key`` numbering the rows ``start + 1``, ``start + 2``, ... in
    ascending ``order`` (which must be a total order over the rows).

    ``start`` may be a scalar Column (e.g. a scalar subquery holding the
    largest existing key) to continue an existing numbering.
    """
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK))
    keyed = keyed.withColumn(key, (start_col + F.col("_offset") + position + 1).cast("long"))
    return keyed.drop("_mid", "_part", "_offset")


def assign_few_keys(df: DataFrame, key: str, order: Sequence[Column | str],
                    start: Column | int = 0) -> DataFrame:
    """As :func:`assign_keys`, in one window: for values that stay few however
    many lines there are, such as dates and countries."""
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return df.withColumn(key, (start_col + F.row_number().over(Window.orderBy(*order))).cast("long"))


def max_key(df: DataFrame, key: str) -> Column:
    """Scalar subquery: the largest ``key`` of ``df``, 0 when it is empty."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("m")).scalar()
