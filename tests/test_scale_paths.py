"""Numbering, running totals and quantiles over range partitions with
offsets give the same answers as a brute-force computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_star.operators.cleaning import mark_duplicates, mark_few_duplicates, split_repeated
from retail_star.operators.fences import exact_quantiles
from retail_star.operators.keys import assign_keys
from retail_star.operators.running import running_total


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    data = [float(x) for x in rng.integers(0, 50, size=2000)] + [1e9, -3.5, 0.0]
    return data, spark.createDataFrame([(v,) for v in data] + [(None,)], "x double") \
        .repartition(6)


def test_exact_quantiles_match_numpy(values):
    data, df = values
    got = exact_quantiles(df, "x", (0.25, 0.5, 0.75))
    want = np.percentile(np.array(data), [25, 50, 75], method="linear")
    assert got == pytest.approx(list(want), rel=1e-12)


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", (0.25, 0.75)) == [None, None]


def test_assign_keys_is_gap_free_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 100003).alias("first"))
    keyed = assign_keys(df, "k", ["first"]).collect()
    pairs = sorted((r["first"], r["k"]) for r in keyed)
    assert [k for _, k in pairs] == list(range(1, 5001))


def test_assign_keys_continues_after_start(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "first long")
    keyed = assign_keys(df, "k", ["first"], start=100).orderBy("first").collect()
    assert [r["k"] for r in keyed] == [101, 102, 103]


def test_running_total_matches_cumsum(spark):
    df = spark.range(0, 3000, 1, 5).select(F.col("id").alias("o"), (F.col("id") % 13).alias("v"))
    out = running_total(df, "v", "c", [F.col("o").desc()]).collect()
    got = {r["o"]: r["c"] for r in out}
    order = sorted(got, reverse=True)
    expect = np.cumsum([o % 13 for o in order])
    assert [got[o] for o in order] == list(expect)


def test_copies_are_marked_without_a_broadcast(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None), (5, None)], "line_no long, text string")
    marked = mark_duplicates(lines, ["text"])
    assert {r["line_no"] for r in marked.collect() if r["_duplicate"]} == {3, 5}
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_lines_without_copies_are_told_apart_by_hashes(spark):
    lines = spark.range(1, 2001).select(F.col("id").alias("line_no"), F.when(F.col("id") % 100 > 0, F.col("id")).alias("text"),
                                        F.when(F.col("id") == 100, -0.0).otherwise(0.0).alias("price"))
    alone, others = split_repeated(lines, ["text", "price"])
    found = {r["line_no"] for r in others.collect()}
    assert found >= set(range(100, 2001, 100)) and len(found) < 100
    assert found.isdisjoint(r["line_no"] for r in alone.collect()) and alone.count() + len(found) == 2000
    marked = mark_few_duplicates(lines, ["text", "price"]).where("_duplicate")
    assert {r["line_no"] for r in marked.collect()} == set(range(200, 2001, 100))


def test_lines_are_computed_once_more_to_mark_few_copies(spark):
    lines = spark.range(1, 101).select(F.col("id").alias("line_no"), (F.col("id") % 90).alias("text"))
    marked = mark_few_duplicates(lines, ["text"])
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert {r["line_no"] for r in marked.where("_duplicate").collect()} == set(range(91, 101))
