"""Edge cases of single operators, on small made-up lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retail_star.operators import audit
from retail_star.operators.cleaning import (
    canonical_lines, clean_lines, drop_exact_duplicates, exclude_returns, standardize_columns)
from retail_star.operators.features import line_features
from retail_star.operators.fences import quartile_fence
from retail_star.operators.normalize import normalize_lines, normalize_text
from retail_star.plans.stages import dated_sales, star_from_features, star_from_sales
from tests.rows import GOLDEN, raw_lines

D = "2010-01-03 10:00:00"


def line(invoice="1", code="A1", desc="X", qty=1, date=D, price=1.0, cust="1.0", country="UK"):
    return (invoice, code, desc, qty, date, price, cust, country)


def test_header_standardisation(spark):
    df = spark.createDataFrame([(1,)], "` Customer ID ` int")
    assert standardize_columns(df).columns == ["customer_id"]


def test_null_invoice_is_kept_with_null_ticket(spark):
    lines = line_features(normalize_lines(clean_lines(raw_lines(
        spark, [line(invoice=None), line(invoice="2")]))))
    rows = {r["invoice_id"]: r["ticket_value"] for r in lines.collect()}
    assert rows == {None: None, "2": 1.0}


def test_return_prefix_is_not_trimmed(spark):
    df = canonical_lines(raw_lines(spark, [line(invoice=" C1"), line(invoice="C2"),
                                           line(invoice="c3")]))
    assert sorted(r[0] for r in exclude_returns(df).select("invoice_id").collect()) == [" C1", "c3"]


def test_customer_tokens_and_blank(spark):
    out = clean_lines(raw_lines(spark, [line(cust="NA"), line(cust=" ", qty=1),
                                        line(cust="100"), line(cust="100.0")]))
    assert sorted(r[0] for r in normalize_lines(out).select("customer_id").collect()) == \
        ["", "100", "100.0"]


def test_null_or_nan_price_dropped(spark):
    out = clean_lines(raw_lines(spark, [line(price=None), line(price=float("nan")),
                                        line(price=2.0, code="B")]))
    assert out.count() == 1


def test_zero_iqr_fence(spark):
    df = spark.createDataFrame([(q,) for q in (1, 1, 1, 1, 2)], "quantity long")
    fence = quartile_fence(df, "quantity", 3.0).first()
    assert (fence["q1"], fence["q3"], fence["fence"]) == (1.0, 1.0, 1.0)


def test_blank_description_and_padded_internal_code(spark):
    df = canonical_lines(raw_lines(spark, [line(desc="  "), line(code="\tbank charges ", desc="Y")]))
    out = normalize_lines(df.withColumn("invoice_date", F.to_timestamp_ntz("invoice_date")))
    assert [r["description"] for r in out.collect()] == [""]


def test_null_code_and_country_get_dimension_rows(spark):
    lines = line_features(normalize_lines(clean_lines(raw_lines(
        spark, [line(code=None, country=None), line(code="B", country="eire")]))))
    star = star_from_features(lines)
    fact = star["fact_ventas"].collect()
    assert all(r["producto_key"] is not None and r["region_key"] is not None for r in fact)
    assert None in [r["stock_code"] for r in star["dim_producto"].collect()]
    assert None in [r["country"] for r in star["dim_region"].collect()]


def test_title_case_of_country(spark):
    df = canonical_lines(raw_lines(spark, [line(country="cote d'ivoire")]))
    assert normalize_text(df).first()["country"] == "Cote D'Ivoire"


def test_bad_date_on_surviving_line_fails(spark):
    with pytest.raises(PySparkException):
        clean_lines(raw_lines(spark, [line(date="not a date")])).collect()
    with pytest.raises(PySparkException):
        clean_lines(raw_lines(spark, [line(date=None)])).collect()


def test_bad_date_fails_whatever_is_read_later(spark):
    # Corrupted on purpose: no date on an internal code's line, and a line break after one.
    with pytest.raises(PySparkException):
        clean_lines(raw_lines(spark, [line(date="not a date"), line()])).count()
    with pytest.raises(PySparkException):
        clean_lines(raw_lines(spark, [line(date="2010-12-01 08:26:00\n")])).count()


def test_bad_date_on_removed_line_is_ignored(spark):
    out = clean_lines(raw_lines(spark, [line(invoice="C9", date="bad"), line()]))
    assert out.count() == 1


def test_dedup_keeps_smallest_line_no_and_nan_equals_nan(spark):
    df = canonical_lines(raw_lines(spark, [line(price=float("nan")), line(price=float("nan")),
                                           line(desc="x"), line(desc="X")]))
    out = drop_exact_duplicates(df).orderBy("line_no").select("line_no").collect()
    assert [r[0] for r in out] == [1, 3, 4]


def test_audit_laws_hold_on_odd_lines(spark):
    rows = [line(), line(), line(invoice="C1"), line(cust=None), line(qty=0), line(code="POST"),
            line(price=None), line(invoice=None, code=None, country=None)]
    labelled = audit.label_rejections(canonical_lines(raw_lines(spark, rows)))
    counts = {r["rule"]: r["lines"] for r in audit.cleaning_audit(labelled).collect()}
    assert counts["loaded"] == len(rows)
    assert sum(v for k, v in counts.items() if k != "loaded") == len(rows)
    assert counts["duplicate"] == 1 and counts["internal_code"] == 1


def test_fact_of_sales_equals_the_fact_of_feature_lines(spark):
    normal = normalize_lines(clean_lines(raw_lines(spark, GOLDEN + [(None, "Z9", "LOOSE", 2, "2010-05-01 09:00:00", 1.5, "500.0", None)])))
    sales = dated_sales(normal)
    assert not {"revenue", "ticket_value"} & set(sales.columns)
    rows = lambda star: {name: sorted(map(str, df.collect())) for name, df in star.items()}
    assert rows(star_from_sales(sales)) == rows(star_from_features(line_features(normal)))
