"""Upper IQR outlier fences: keep x <= Q3 + factor * (Q3 - Q1).

Exact quartiles interpolate linearly between order statistics (rank
p * (n - 1) from 0). They are computed from value counts: a distributed
``groupBy(value).count()`` with map-side combine, then a running count over
the distinct values in value order (range partitions with offsets), from which the
two order statistics around each rank are picked; only those few values
reach the driver. No task ever holds more than a bounded share of the
distinct values. Approximate quartiles
(``percentile_approx``, bounded memory, one pass) are opt-in because they
change which rows survive.
"""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.operators.running import running_total

FenceMethod = Literal["exact", "approx"]

# Rank accuracy of approximate quartiles: error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, col: str, probs: tuple[float, ...]) -> list[float | None]:
    """Exact linearly interpolated quantiles of ``col`` (as double) for
    ``probs``; nulls ignored, None when there are no values.

    Only the total count and the (at most two per quantile) distinct values
    around each rank reach the driver.
    """
    values = F.col(col).cast("double")
    counts = df.where(values.isNotNull()).groupBy(values.alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0]
    if not total:
        return [None for _ in probs]
    ranks = sorted({r for p in probs for r in (math.floor(p * (total - 1)),
                                                 math.ceil(p * (total - 1)))})
    cum = running_total(counts, "_n", "_cum", [F.col("_v")])
    hit = None
    for r in ranks:
        term = (F.col("_cum") - F.col("_n") <= r) & (F.lit(r) < F.col("_cum"))
        hit = term if hit is None else hit | term
    around = [(row["_v"], row["_cum"] - row["_n"], row["_cum"])
              for row in cum.where(hit).select("_v", "_n", "_cum").collect()]

    def at(rank: int) -> float:
        return next(v for v, first, end in around if first <= rank < end)

    out = []
    for p in probs:
        position = p * (total - 1)
        lower, higher = math.floor(position), math.ceil(position)
        lo, hi = at(lower), at(higher)
        if lower == higher or lo == hi:
            out.append(lo)
        else:
            out.append((higher - position) * lo + (position - lower) * hi)
    return out


def quartiles(df: DataFrame, col: str, method: FenceMethod = "exact",
              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row with ``q1`` and ``q3`` (doubles) of ``col`` over ``df``.
    Nulls are ignored; no rows give nulls. They are found once, here, so that
    everything that uses them uses the same values, approximate ones too."""
    if method == "exact":
        q1, q3 = exact_quantiles(df, col, (0.25, 0.75))
    elif method == "approx":
        found = F.percentile_approx(F.col(col).cast("double"), [0.25, 0.75], accuracy)
        q1, q3 = df.agg(found).first()[0] or (None, None)
    else:
        raise ValueError(f"unknown fence method {method!r}")
    return df.sparkSession.range(1).select(F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"))


def quartile_fence(df: DataFrame, col: str, factor: float, method: FenceMethod = "exact") -> DataFrame:
    """One row with ``q1``, ``q3`` and the upper ``fence``."""
    q = quartiles(df, col, method)
    return q.withColumn("fence", F.col("q3") + F.lit(float(factor)) * (F.col("q3") - F.col("q1")))


def apply_fence(df: DataFrame, col: str, fence: DataFrame) -> DataFrame:
    """Keep rows with ``col <= fence`` (inclusive; missing values fail)."""
    return df.filter(F.col(col) <= fence.select("fence").scalar())
