"""Column helpers for whole texts: words, word windows and value binding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A column used inside a higher-order function is evaluated again for each
    element; bound as a lambda variable it isn't.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text (runs without white space); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), "")


def chosen_by_hash(share: Column | float, *key: str) -> Column:
    """Whether a hash of ``key`` puts a row into a sample of this share.

    Unlike sorting and cutting off, this takes no rows through one task.
    """
    return F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < share * float(1 << 30)


def window_hashes(items: Column, size: int) -> Column:
    """64-bit hashes of all windows of ``size`` consecutive items, in order.

    ``items`` must be cheap to evaluate (a lambda variable or a stored
    column). Fewer items than ``size`` have no window.
    """
    starts = F.when(F.size(items) >= size, F.sequence(F.lit(0), F.size(items) - size))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(items, i + k) for k in range(size)]))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))
