"""Monthly demand per product, forecast by a small regression.

A product's units in a month are explained by three numbers known before: the same
month a year earlier, and its share of the last year's and the last quarter's sales
times what all products together can expect in a month of that season. Their weights
come from the three latest known months, forecast as if they were still to come. The
regression needs only sums over all products, so Spark adds those up and three
equations are left to solve.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.session import materialize

HORIZON = 3
FEATURES = ("by_year", "by_quarter", "year_ago")
#: Added to the diagonal of the equations, relative to it, so that they can always be solved.
RIDGE = 1e-3
ROUNDS = 8


def month_number(year: Column, month: Column) -> Column:
    """Months counted through, so that neighbouring ones differ by one."""
    return year.cast("int") * 12 + month.cast("int") - 1


def demand_features(monthly: DataFrame, first: int) -> DataFrame:
    """One row per product and month from ``first`` on, for HORIZON months, with
    FEATURES from the months before ``first`` only. ``monthly`` holds producto_key,
    month (see month_number) and units; products without earlier months have no row."""
    known = monthly.where(F.col("month") < first)
    units = lambda condition: F.sum(F.when(condition, F.col("units")).otherwise(0)).cast("double")
    last_year = F.col("month") >= first - 12
    sums = [units(last_year).alias("year"), units(F.col("month") >= first - 3).alias("quarter"),
            *[units(F.col("month") == first + k - 12).alias(f"ago{k}") for k in range(HORIZON)]]
    season = known.agg(*sums).first()
    share = lambda name, k: F.col(name) * float((season[f"ago{k}"] or 0) / (season[name] or 1))
    months = F.explode(F.array(*[F.struct(
        F.lit(first + k).alias("month"), share("year", k).alias("by_year"), share("quarter", k).alias("by_quarter"),
        F.col(f"ago{k}").alias("year_ago")) for k in range(HORIZON)])).alias("m")
    return known.groupBy("producto_key").agg(*sums).select("producto_key", months).select("producto_key", "m.*")


def weighted_sum(weights: Sequence[float]) -> Column:
    """A forecast from FEATURES and their weights."""
    return sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(0.0))


def fit_weights(monthly: DataFrame, first: int) -> Sequence[float]:
    """Weights of FEATURES by which the HORIZON months before ``first`` are forecast with
    the least absolute error. Squared errors are summed, each divided by how large it was
    with the weights before; after some ROUNDS that comes to absolute ones."""
    rows = materialize(demand_features(monthly, first - HORIZON).join(
        monthly.where(F.col("month") < first), ["producto_key", "month"], "left").fillna(0, ["units"]))
    names = [*FEATURES, "units"]
    error = F.col("by_year")
    for _ in range(ROUNDS):
        products = [F.sum(F.col(a) * F.col(b) / (1 + error)) for i, a in enumerate(FEATURES) for b in names[i:]]
        found = iter(rows.agg(*products).first())
        left, right = np.zeros((len(FEATURES),) * 2), np.zeros(len(FEATURES))
        for i in range(len(FEATURES)):
            for j in range(i, len(FEATURES)):
                left[i, j] = left[j, i] = next(found) or 0.0
            right[i] = next(found) or 0.0
        weights = np.linalg.solve(left + np.diag(RIDGE * np.diag(left) + 1e-9), right).tolist()
        error = F.abs(F.col("units") - weighted_sum(weights))
    return weights


def forecast_demand(monthly: DataFrame, first: int) -> DataFrame:
    """producto_key, month and forecast (never negative) for HORIZON months from ``first``
    on, learnt from earlier months alone."""
    value = weighted_sum(fit_weights(monthly, first))
    return demand_features(monthly, first).select("producto_key", "month", F.greatest(value, F.lit(0.0)).alias("forecast"))
