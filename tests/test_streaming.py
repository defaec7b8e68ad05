"""Streaming jobs on small made-up landing files, one micro-batch per file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
import uuid

import pytest
from pyspark.errors import PySparkException

from retail_star.session import shared_dir
from retail_star.sources.tables import INVOICE_LINES_SCHEMA, STAR_SCHEMAS
from retail_star.streaming import clean_stream, landing, star_stream
from retail_star.streaming.outputs import add_batch, read_batches

T0 = dt.datetime(2023, 3, 1, 9, 0, 0)


def _line(n, invoice, code, qty, date, price, cust, country, received, file):
    return (n, file, received, invoice, code, "THING", qty, date, price, cust, country)


def _landing(spark, files):
    """Write each list of rows as one landing file, in arrival order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (name, rows) in enumerate(files):
        part = os.path.join(folder, f"source_file={name}")
        df = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).drop("source_file")
        df.coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            os.utime(os.path.join(part, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def stream_out(spark):
    d1, d2 = "2023-03-01 08:00:00", "2023-02-20 10:00:00"
    files = [
        ("f1.csv", [_line(1, "10", "a1", 2, d1, 1.5, "7.0", "eire", T0, "f1.csv"),
                    _line(2, "10", "B2", 1, d1, 4.0, "7.0", "EIRE ", T0, "f1.csv"),
                    _line(3, "C11", "B2", -1, d1, 4.0, "7.0", "eire", T0, "f1.csv")]),
        # The first line again, re-delivered in a later file, and a late line.
        ("f2.csv", [_line(4, "10", "a1", 2, d1, 1.5, "7.0", "eire",
                          T0 + dt.timedelta(days=2), "f2.csv"),
                    _line(5, "12", "POST", 1, d1, 9.0, "8.0", "france",
                          T0 + dt.timedelta(days=2), "f2.csv"),
                    _line(6, "13", "C3", 3, d2, 2.0, "8.0", "france",
                          T0 + dt.timedelta(days=2), "f2.csv")]),
    ]
    folder = _landing(spark, files)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = landing.read_landing_stream(spark, folder, 1)
    clean_stream.start_clean_stream(stream, f"{out}/out", f"{out}/ck").awaitTermination()
    late = landing.start_late_lines(landing.read_landing_stream(spark, folder, 1),
                                    f"{out}/late", f"{out}/ck_late")
    late.awaitTermination()
    return out


def test_stream_drops_late_copy_returns_and_internal_codes(spark, stream_out):
    rows = clean_stream.clean_lines_of(spark, f"{stream_out}/out").orderBy("line_no").collect()
    assert [(r["line_no"], r["stock_code"], r["country"]) for r in rows] == [
        (1, "A1", "Eire"), (2, "B2", "Eire"), (6, "C3", "France")]


def test_stream_daily_revenue_counts_late_line_on_its_date(spark, stream_out):
    rows = clean_stream.daily_revenue_of(spark, f"{stream_out}/out").orderBy("date").collect()
    assert [(str(r["date"]), r["country"], r["lines"], r["invoices"], r["revenue"]) for r in rows] \
        == [("2023-02-20", "France", 1, 1, 6.0), ("2023-03-01", "Eire", 2, 1, 7.0)]


def test_stream_customers_first_seen(spark, stream_out):
    rows = clean_stream.customers_of(spark, f"{stream_out}/out").orderBy("customer_id").collect()
    assert [(r["customer_id"], r["first_line_no"], r["country"], r["lines"]) for r in rows] == [
        ("7.0", 1, "Eire", 2), ("8.0", 6, "France", 1)]


def test_stream_new_customers_detected_once(spark, stream_out):
    rows = clean_stream.new_customers_of(spark, f"{stream_out}/out").orderBy("customer_id").collect()
    assert [r["customer_id"] for r in rows] == ["7.0", "8.0"]


def test_late_lines_flagged(spark, stream_out):
    rows = spark.read.parquet(f"{stream_out}/late").orderBy("line_no").collect()
    assert [(r["line_no"], r["delay_seconds"]) for r in rows] == [
        (4, 2 * 86400 + 3600), (5, 2 * 86400 + 3600), (6, 10 * 86400 + 23 * 3600)]


def test_bad_date_on_surviving_stream_line_fails(spark):
    files = [("f1.csv", [_line(1, "10", "A", 1, "not a date", 1.0, "7.0", "eire", T0, "f1.csv")])]
    folder = _landing(spark, files)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = clean_stream.start_clean_stream(landing.read_landing_stream(spark, folder, 1),
                                            f"{out}/out", f"{out}/ck")
    with pytest.raises(PySparkException):
        query.awaitTermination()


def test_many_small_files_are_few_micro_batches_with_state_on_disk(spark):
    files = [(f"f{n}.csv", [_line(n, "10", f"a{n}", 1, "2023-03-01 08:00:00", 1.5, "7.0", "eire", T0, f"f{n}.csv")]) for n in range(6)]
    folder, out = _landing(spark, files), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = clean_stream.start_clean_stream(landing.read_landing_stream(spark, folder, max_bytes=1 << 20), f"{out}/out", f"{out}/ck")
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert [p.numInputRows for p in batches] == [6]
    assert any("rocksdb" in name for name in batches[0].stateOperators[0].customMetrics)
    assert clean_stream.clean_lines_of(spark, f"{out}/out").count() == 6
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", None) is None


def test_the_stream_looks_up_no_line_only_to_count_its_state(spark):
    line = _line(1, "10", "A1", 1, "2023-03-01 08:00:00", 1.5, "7.0", "eire", T0, "f.csv")
    folder, out = _landing(spark, [("f.csv", [line])]), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = clean_stream.start_clean_stream(landing.read_landing_stream(spark, folder), f"{out}/out", f"{out}/ck")
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 0)  # 0: not counted


def test_a_micro_batch_run_again_counts_once(spark):
    root = f"{shared_dir(spark)}/tests/again-{uuid.uuid4().hex}"
    schema = spark.range(1).schema
    assert read_batches(spark, root, "n", schema, ["id"]).collect() == []
    add_batch(spark.range(3), root, "n", 0)
    add_batch(spark.range(3, 5), root, "n", 1)  # stopped after a part of its rows
    add_batch(spark.range(3, 8), root, "n", 1)
    add_batch(spark.range(7, 9), root, "n", 2)
    read = lambda **how: sorted(r["id"] for r in read_batches(spark, root, "n", schema, ["id"], **how).collect())
    assert read() == [0, 1, 2, 3, 4, 5, 6, 7, 7, 8]
    assert read(before=1) == [0, 1, 2]


BASE_FACT = [("10", 1, 1, 1, 1, 1, 1.0, 1.0, 0.6, 0.4, 0.4, 1.0), ("9", 1, 1, 1, 1, 1, 1.0, 1.0, 0.6, 0.4, 0.4, 1.0),
             (None, 1, 1, 1, 1, 1, 1.0, 1.0, 0.6, 0.4, 0.4, None)]


@pytest.mark.parametrize("files_at_once", [1, 5])
def test_star_does_not_depend_on_the_micro_batches(spark, files_at_once, monkeypatch):
    day, other = "2023-03-01 08:00:00", "2023-03-02 08:00:00"
    rows = [(1, "10", "a1", 2, day, 1.5, "7.0", "eire"), (2, "10", None, 1, day, 4.0, "7.0", None), (3, None, "a1", 1, day, 2.0, "8.0", "eire"),
            (4, "10", "b1", 3, other, 1.0, "9.0", "france"), (5, "10", "a1", 2, day, 1.5, "7.0", "eire"), (6, "11", "b1", 1, other, 1.0, "7.0", "eire")]
    files = [(f"f{n}.csv", [_line(n, *rest, T0 + dt.timedelta(days=n), f"f{n}.csv")]) for n, *rest in rows]
    base = {name: spark.createDataFrame(data, STAR_SCHEMAS[name]) for name, data in {
        "dim_producto": [(1, "A1", "OLD"), (4, None, "UNKNOWN")], "dim_cliente": [(1, "7.0", "Eire")],
        "dim_fecha": [(1, dt.date(2023, 3, 1), 2023, 3, 1, 9, "Wednesday", "March")], "dim_region": [(1, "Eire")],
        "fact_ventas": BASE_FACT}.items()}
    stream = landing.read_landing_stream(spark, _landing(spark, files), files_at_once)
    out = f"{shared_dir(spark)}/tests/star-{uuid.uuid4().hex}"
    stopped = star_stream.add_batch

    def stop_once(df, root, name, batch_id):  # after a first part of the first micro-batch is stored
        if name == "invoice_totals" and not stops:
            stops.append(name)
            raise RuntimeError("stopped by the test")
        return stopped(df, root, name, batch_id)

    stops = []
    monkeypatch.setattr(star_stream, "add_batch", stop_once)
    start = lambda: star_stream.start_star_load(stream, base, f"{out}/out", f"{out}/ck").awaitTermination()
    with pytest.raises(PySparkException):
        start()
    start()
    star = star_stream.loaded_star(spark, base, f"{out}/out")
    dims = {name: sorted(tuple(r)[:2] for r in star[name].collect()) for name, *_ in star_stream.DIMENSIONS}
    assert dims == {"dim_producto": [(1, "A1"), (4, None), (8, "B1")], "dim_cliente": [(1, "7.0"), (4, "8.0"), (5, "9.0")],
                    "dim_fecha": [(1, dt.date(2023, 3, 1)), (5, dt.date(2023, 3, 2))], "dim_region": [(1, "Eire"), (3, None), (5, "France")]}
    facts = sorted((tuple(r)[:6] + (r.ticket_value,) for r in star["fact_ventas"].collect()), key=str)
    assert facts == sorted([("10", 1, 1, 1, 1, 2, 10.0), ("10", 4, 1, 1, 3, 1, 10.0), ("10", 8, 5, 5, 5, 3, 10.0), (None, 1, 4, 1, 1, 1, None),
                            ("11", 8, 1, 5, 1, 1, 1.0), ("9", 1, 1, 1, 1, 1, 1.0), (None, 1, 1, 1, 1, 1, None)], key=str)


def test_a_star_load_broadcasts_no_dimension(spark, monkeypatch):
    line = (1, "10", "A1", "THING", 2, dt.datetime(2023, 3, 1, 8), 1.5, "7.0", "Eire", T0)
    base = {name: spark.createDataFrame([], STAR_SCHEMAS[name]) for name, *_ in star_stream.DIMENSIONS}
    plans, store = {}, star_stream.add_batch

    def keep_plan(df, root, name, batch_id):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, root, name, batch_id)

    monkeypatch.setattr(star_stream, "add_batch", keep_plan)
    star_stream.load_batch(spark.createDataFrame([line], clean_stream.CLEAN_SCHEMA), base, dict.fromkeys(base, 0),
                           f"{shared_dir(spark)}/tests/plans-{uuid.uuid4().hex}", 0)
    assert "ShuffledHashJoin" in plans["fact_ventas"]
    assert [name for name, plan in plans.items() if "Broadcast" in plan] == []


def test_a_stopped_landing_load_stores_each_file_once(spark):
    files = [(f"f{i}.csv", [_line(10 * i + k, "10", "A1", 1, "2023-03-01 08:00:00", 1.5, "7.0", "eire", T0, f"f{i}.csv")
                            for k in range(3)]) for i in range(4)]
    folder, out = _landing(spark, files), tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def load(**options):
        return landing.start_landing_load(landing.read_landing_stream(spark, folder, 1), f"{out}/store", f"{out}/ck", **options)

    first = load(available_now=False)
    while not os.path.exists(f"{out}/ck/commits/0"):
        assert first.exception() is None
        time.sleep(0.1)
    first.stop()
    # A stop after the rows were stored, but before the micro-batch counts as done.
    last = max(int(name) for name in os.listdir(f"{out}/ck/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{out}/ck/commits/{name}")
    load().awaitTermination()
    load().awaitTermination()
    stored = landing.landing_manifest(spark.read.parquet(f"{out}/store")).collect()
    assert sorted((r.source_file, r.lines, r.first_line_no, r.last_line_no) for r in stored) == [
        (f"f{i}.csv", 3, 10 * i, 10 * i + 2) for i in range(4)]
