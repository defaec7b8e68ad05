"""Backlogs, joined customers and forecasts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from retail_star.operators.forecast import forecast_demand
from retail_star.plans import jobs, maintenance
from retail_star.session import shared_dir
from retail_star.sources.tables import INVOICE_LINES_SCHEMA
from tests.rows import GOLDEN, raw_lines


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _star(spark, rows):
    db, root = f"care_{uuid.uuid4().hex[:8]}", f"{shared_dir(spark)}/tests/care-{uuid.uuid4().hex}"
    jobs.build_warehouse(spark, raw_lines(spark, rows), root, database=db)
    return db, root


def _line(n, month, invoice, code, quantity, customer="100.0"):
    day = f"2010-{month:02d}-03 10:00:00"
    return (n, f"m{month}.csv", dt.datetime(2010, month, 5), invoice, code, "THING", quantity, day, 2.0, customer, "France")


# A copy that arrives a month late, an invoice with lines in two months, and a line without invoice.
BACKLOG = [_line(1, 7, "7001", "N1", 1), _line(2, 7, "7002", "N2", 2), _line(3, 7, None, "N1", 3),
           (4, "m8.csv", dt.datetime(2010, 8, 5), *_line(1, 7, "7001", "N1", 1)[3:]), _line(5, 8, "7002", "N3", 5), _line(6, 8, None, "N1", 4)]


def test_backfill_continues_after_a_stop(spark, monkeypatch):
    backlog = spark.createDataFrame(BACKLOG, INVOICE_LINES_SCHEMA)
    db, root = _star(spark, GOLDEN[:2])
    merged, merge = [], jobs.merge_batch

    def stop_second(*args, **kwargs):
        merged.append(1)
        if len(merged) == 2:
            raise KeyboardInterrupt
        return merge(*args, **kwargs)

    monkeypatch.setattr(jobs, "merge_batch", stop_second)
    with pytest.raises(KeyboardInterrupt):
        maintenance.backfill(spark, backlog, root, db)
    maintenance.backfill(spark, backlog, root, db)
    assert len(merged) == 3  # July, August stopped, August
    fact = jobs.current_star(spark, root)["fact_ventas"]
    assert sorted((r.invoice_id or "", r.quantity) for r in fact.collect() if r.invoice_id != "1001") == [
        ("", 3), ("", 4), ("7001", 1), ("7002", 5)]
    maintenance.backfill(spark, backlog, root, db)
    assert len(merged) == 3


def test_customer_twins_are_joined_once(spark):
    ids = ["100.0", "100", "7", "7.0.0", "x.0", "100.0 ", "", "7.0"]
    rows = [(f"I{i}", "A", "THING", i + 1, "2010-05-01 09:00:00", 1.0, c or " ", "Spain") for i, c in enumerate(ids)]
    db, root = _star(spark, rows)
    before = jobs.current_star(spark, root)
    found = {r.customer_id: r for r in maintenance.join_customer_twins(spark, root, db).collect()}
    key = {c: r.cliente_key for c, r in found.items()}
    assert {c: r.kept_key for c, r in found.items()} == {**key, "100": key["100.0"], "7.0": key["7"]}
    assert (found["100.0"].lines, found["100.0"].revenue, found["7.0"].lines) == (2, 7.0, 1)
    after = jobs.current_star(spark, root)
    assert _rows(after["fact_ventas"].drop("cliente_key")) == _rows(before["fact_ventas"].drop("cliente_key"))
    assert {r.cliente_key for r in after["fact_ventas"].collect()} == {r.cliente_key for r in after["dim_cliente"].collect()} == {
        r.kept_key for r in found.values()}
    again = maintenance.join_customer_twins(spark, root, db)
    assert again.where("cliente_key <> kept_key").isEmpty()
    assert {n: _rows(df) for n, df in jobs.current_star(spark, root).items()} == {n: _rows(df) for n, df in after.items()}


def test_forecast_uses_the_past_only_and_beats_last_year(spark):
    pick = random.Random(2)
    rows = [(p, m, max(0, round(p * (1.5 if m % 12 > 8 else 1) * pick.lognormvariate(0, 0.4)))) for p in range(1, 120) for m in range(100, 124)]
    monthly = spark.createDataFrame([*rows, (500, 122, 9)], "producto_key bigint, month int, units bigint")
    found = {(r.producto_key, r.month): r.forecast for r in forecast_demand(monthly, 121).collect()}
    assert found.keys() == {(p, m) for p in range(1, 120) for m in (121, 122, 123)} and min(found.values()) >= 0
    units = {(p, m): u for p, m, u in rows}
    error = lambda guess: sum(abs(guess(*k) - units[k]) for k in found)
    assert error(lambda *k: found[k]) < 0.9 * error(lambda p, m: units[p, m - 12])
    changed = monthly.withColumn("units", F.when(F.col("month") >= 121, 10**6).otherwise(F.col("units")))
    assert {(r.producto_key, r.month): r.forecast for r in forecast_demand(changed, 121).collect()} == pytest.approx(found)
    assert forecast_demand(monthly.limit(0), 121).collect() == []


def test_fingerprints_of_deliveries_need_no_copy_of_their_lines(spark):
    backlog = spark.createDataFrame(BACKLOG, INVOICE_LINES_SCHEMA)
    found = {name: jobs.batch_fingerprint(lines) for name, lines in maintenance.deliveries_of(spark, backlog).items()}
    assert len(found) == 2 and maintenance.delivery_fingerprints(backlog) == found
    assert jobs.batch_fingerprint(backlog.limit(0)) == "0mNone"
