"""The warehouse job and incremental merges on small made-up lines."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException

from retail_star.operators.joins import lookup_key
from retail_star.plans.jobs import build_warehouse, merge_batch, published
from retail_star.session import shared_dir
from tests.rows import GOLDEN, raw_lines


def _root(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_bad_date_fails_before_publishing(spark):
    db = f"bad_{uuid.uuid4().hex[:8]}"
    rows = GOLDEN + [("2000", "X1", "THING", 1, "2010-13-45 10:00:00", 1.0, "100.0", "France")]
    with pytest.raises(PySparkException):
        build_warehouse(spark, raw_lines(spark, rows), _root(spark, "bad"), database=db)
    assert not spark.catalog.databaseExists(db) or not spark.catalog.tableExists("fact_ventas", db)


def test_bad_date_of_an_internal_code_publishes_nothing(spark):
    db = f"bad_{uuid.uuid4().hex[:8]}"
    # Made up: postage with a corrupted date, which a later rule would remove.
    rows = GOLDEN + [("2000", "POST", "POSTAGE", 1, "not a date", 1.0, "100.0", "France")]
    with pytest.raises(PySparkException):
        build_warehouse(spark, raw_lines(spark, rows), _root(spark, "bad"), database=db)
    assert not spark.catalog.databaseExists(db)


def test_build_then_rerun_publishes_same_tables(spark):
    db = f"good_{uuid.uuid4().hex[:8]}"
    root = _root(spark, "good")
    first = build_warehouse(spark, raw_lines(spark, GOLDEN), root, database=db)
    counts = {n: df.count() for n, df in first.tables.items()}
    assert counts == {"dim_producto": 5, "dim_cliente": 3, "dim_fecha": 4, "dim_region": 4,
                      "fact_ventas": 7}
    build_warehouse(spark, raw_lines(spark, GOLDEN), root, database=db)
    assert {n: df.count() for n, df in published(spark, db).items()} == counts
    audit = {r["rule"]: r["lines"] for r in first.audit.collect()}
    assert audit["loaded"] == 15 and audit["kept"] == 7
    assert first.quality.first()["line_count"] == 7


def _fact(spark, db):
    return sorted(published(spark, db)["fact_ventas"].collect(), key=str)


# Made up: a line without an invoice id, which replaces no earlier line.
LOOSE = (None, "Z9", "LOOSE", 2, "2010-05-01 09:00:00", 1.5, "500.0", "Spain")


def test_an_earlier_batch_merged_again_replaces_a_later_one(spark):
    db, root = f"merge_{uuid.uuid4().hex[:8]}", _root(spark, "merge")
    build_warehouse(spark, raw_lines(spark, GOLDEN[:5]), root, database=db)
    line = ("3000", "Z8", "THING", 1, "2010-05-01 09:00:00", 1.5, "500.0", "Spain")
    first = raw_lines(spark, [line, LOOSE])
    merge_batch(spark, first, root, db)
    once = _fact(spark, db)
    merge_batch(spark, raw_lines(spark, [(*line[:3], 7, *line[4:])]), root, db)
    assert [r["quantity"] for r in _fact(spark, db) if r["invoice_id"] == "3000"] == [7]
    merge_batch(spark, first, root, db)
    assert _fact(spark, db) == once


def test_lookups_keep_one_row_per_line(spark):
    dim = spark.createDataFrame([(5, None), (3, None), (9, "A"), (8, "A"), (1, "B")], "producto_key bigint, stock_code string")
    lines = spark.createDataFrame([(1, None), (2, "A"), (3, "B"), (4, "C")], "line_no bigint, stock_code string")
    found = {r.line_no: r.producto_key for r in lookup_key(lines, dim, "stock_code", "producto_key", null_safe=True).collect()}
    assert found == {1: 3, 2: 8, 3: 1, 4: None}
