"""The golden input through the whole job, with every table spelled out."""

from __future__ import annotations

import datetime as dt

import pytest

from retail_star.operators import audit, quality
from retail_star.operators.cleaning import canonical_lines, clean_lines
from retail_star.operators.features import line_features
from retail_star.operators.normalize import normalize_lines
from retail_star.plans.stages import star_from_features
from tests.rows import GOLDEN, raw_lines


@pytest.fixture(scope="module")
def star(spark):
    lines = line_features(normalize_lines(clean_lines(raw_lines(spark, GOLDEN))))
    return {name: [tuple(r) for r in df.collect()] for name, df in star_from_features(lines).items()}


def test_dim_producto(star):
    assert sorted(star["dim_producto"]) == [
        (1, "85123A", "WHITE MUG"), (2, "22041", 'FRAME 7" SINGLE, RED'),
        (3, "21232", "UNKNOWN"), (4, "22423", "CAFÉ STAND"), (5, "C2", "CARRIAGE")]


def test_dim_cliente(star):
    assert sorted(star["dim_cliente"]) == [
        (1, "100.0", "United Kingdom"), (2, "200.0", "Eire"), (3, "300.0", "Usa")]


def test_dim_fecha(star):
    assert sorted(star["dim_fecha"]) == [
        (1, dt.date(2009, 12, 1), 2009, 12, 4, 49, "Tuesday", "December"),
        (2, dt.date(2009, 12, 31), 2009, 12, 4, 53, "Thursday", "December"),
        (3, dt.date(2010, 1, 3), 2010, 1, 1, 53, "Sunday", "January"),
        (4, dt.date(2010, 4, 5), 2010, 4, 2, 14, "Monday", "April")]


def test_dim_region(star):
    assert sorted(star["dim_region"]) == [
        (1, "United Kingdom"), (2, "Eire"), (3, "Guinea-Bissau"), (4, "Usa")]


def test_fact_ventas(star):
    got = sorted((r[0], r[1], r[2], r[3], r[4], r[5], r[6], round(r[7], 6), round(r[8], 6),
                  round(r[9], 6), r[10], round(r[11], 6)) for r in star["fact_ventas"])
    assert got == sorted([
        ("1001", 1, 1, 1, 1, 2, 2.5, 5.0, 3.0, 2.0, 0.4, 15.0),
        ("1001", 2, 1, 1, 1, 4, 1.25, 5.0, 3.0, 2.0, 0.4, 15.0),
        ("1001", 1, 1, 1, 1, 2, 2.5, 5.0, 3.0, 2.0, 0.4, 15.0),
        ("1005", 3, 2, 3, 2, 6, 3.0, 18.0, 10.8, 7.2, 0.4, 18.0),
        ("1006", 3, 1, 4, 3, 3, 3.0, 9.0, 5.4, 3.6, 0.4, 9.0),
        ("c1007", 4, 3, 2, 4, 5, 2.0, 10.0, 6.0, 4.0, 0.4, 10.0),
        ("1008", 5, 2, 4, 2, 17, 1.0, 17.0, 10.2, 6.8, 0.4, 17.0)])


def test_quality_report(spark):
    lines = line_features(normalize_lines(clean_lines(raw_lines(spark, GOLDEN))))
    fact = star_from_features(lines)["fact_ventas"]
    row = quality.quality_report(fact).first()
    assert row["line_count"] == 7
    assert row["revenue"] == pytest.approx(69.0)
    assert row["gross_profit"] == pytest.approx(27.6)
    assert row["avg_margin"] == pytest.approx(0.4)
    assert row["avg_ticket_per_line"] == pytest.approx(99 / 7)
    assert row["null_cells"] == 0


def test_cleaning_audit(spark):
    labelled = audit.label_rejections(canonical_lines(raw_lines(spark, GOLDEN)))
    reasons = dict((r["line_no"], r["reason"]) for r in labelled.collect())
    assert reasons == {1: "kept", 2: "kept", 3: "duplicate", 4: "kept", 5: "internal_code",
                       6: "return", 7: "no_customer", 8: "not_positive", 9: "not_positive",
                       10: "kept", 11: "quantity_outlier", 12: "price_outlier", 13: "kept",
                       14: "kept", 15: "kept"}
    counts = {r["rule"]: r["lines"] for r in audit.cleaning_audit(labelled).collect()}
    assert counts["loaded"] == 15 and counts["kept"] == 7
    assert sum(v for k, v in counts.items() if k != "loaded") == 15


def test_labels_carry_only_the_columns_asked_for(spark):
    canonical = canonical_lines(raw_lines(spark, GOLDEN))
    narrow = audit.label_rejections(canonical, keep=["line_no"])
    assert set(narrow.columns) == {"line_no", "quantity", "unit_price", "stock_code", "reason"}
    reasons = lambda df: sorted(tuple(r) for r in df.select("line_no", "reason").collect())
    assert reasons(narrow) == reasons(audit.label_rejections(canonical))
