"""Running values over an order without a one-task window.

Rows are range-partitioned and sorted by the order (a distributed sort),
tagged and materialised; each partition's total gives the offset of the
partitions after it, and the running total inside a partition is a window
over that partition only. Within groups it works alike: a group that fills many
partitions is handled by as many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

_POSITION_BITS = 33


def running_total(df: DataFrame, value: str, out: str, order: Sequence[Column | str]) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this
    one in ascending ``order`` (a total order)."""
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy("_mid")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.withColumn("_inside", inside)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_mid", "_part", "_offset", "_inside"))


def sort_once(df: DataFrame, order: Sequence[Column | str], keep: Sequence[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) of ``df``, sorted over all partitions and
    written once. ``_row`` tells each row's place and ``_part`` its partition."""
    rows = df.orderBy(*order).select(*(keep or df.columns), F.monotonically_increasing_id().alias("_row"))
    return materialize(rows).withColumn("_part", F.shiftright("_row", _POSITION_BITS))


def running_in_groups(rows: DataFrame, keys: Sequence[str], exclusive: bool = False, backward: bool = False,
                      **values: tuple[Callable, Column, Callable]) -> DataFrame:
    """Add running values over the rows of each group, in the order of
    :func:`sort_once`, up to this row or (``exclusive``) the one before. ``backward``
    runs from the last row of a group to the first.

    A value is (aggregate, column, how an earlier result and a later one are put
    together). Each partition runs by itself; what a group had in earlier
    partitions is joined in, which concerns the few groups that lie in several.
    ``keys`` must not be null, and lead the order.
    """
    order = F.desc if backward else F.asc
    inside = (Window.partitionBy("_part", *keys).orderBy(order("_row"))
              .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow))
    earlier = Window.partitionBy(*keys).orderBy(order("_part"))
    totals = rows.groupBy("_part", *keys).agg(*[f(x).alias(name) for name, (f, x, _) in values.items()])
    carried = totals.select(
        "_part", *keys, F.lag(F.lit(True)).over(earlier).alias("_carried"),
        *[f(name).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{name}")
          for name, (f, _, _) in values.items()]).where("_carried")
    out = rows.withColumns({name: f(x).over(inside) for name, (f, x, _) in values.items()}) \
        .join(carried, ["_part", *keys], "left")
    return out.withColumns({
        name: F.when(F.col("_carried"), together(F.col(f"_{name}"), F.col(name))).otherwise(F.col(name))
        for name, (_, _, together) in values.items()}).drop("_carried", *[f"_{name}" for name in values])


def latest(value: Column) -> tuple[Callable, Column, Callable]:
    """The last ``value`` that isn't null, in field ``value``, for
    :func:`running_in_groups`."""
    return (F.max, F.when(value.isNotNull(), F.struct("_row", value.alias("value"))),
            lambda earlier, later: F.coalesce(later, earlier))


def total(value: Column) -> tuple[Callable, Column, Callable]:
    """The sum of ``value``, for :func:`running_in_groups`."""
    return F.sum, value, lambda earlier, later: F.coalesce(earlier, F.lit(0)) + F.coalesce(later, F.lit(0))


def smallest(value: Column) -> tuple[Callable, Column, Callable]:
    """The smallest ``value``, for :func:`running_in_groups`."""
    return F.min, value, F.least
