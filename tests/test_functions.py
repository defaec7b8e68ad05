"""Column expressions against Python's string semantics, on made-up text."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_star.functions.dates import iso_week, iso_week_year, try_parse_invoice_time
from retail_star.functions.text import WHITESPACE, null_if_missing, strip_ws, title_case


def test_whitespace_set_matches_python():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)


def test_title_case_examples(spark):
    words = ["guinea-bissau", "cote d'ivoire", "USA", "EIRE", " rsa", "united kingdom", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case("w")).collect()]
    assert got == [None if w is None else w.title() for w in words]


latin1 = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0xFF,
                                         exclude_characters="ßÿµ"), max_size=20)


@settings(max_examples=30, deadline=None)
@given(st.lists(latin1, min_size=1, max_size=30))
def test_strip_upper_title_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strip_ws("t").alias("s"), F.upper("t").alias("u"),
                     title_case("t").alias("ti")).collect()
    for t, r in zip(texts, rows):
        assert r["s"] == t.strip()
        assert r["u"] == t.upper()
        assert r["ti"] == t.title()


def test_strip_removes_tabs_and_no_break_space(spark):
    df = spark.createDataFrame([("\tbank charges  ",)], "t string")
    assert df.select(strip_ws("t")).first()[0] == "bank charges"


def test_missing_tokens(spark):
    texts = ["NA", "nan", "", " ", "NULL", "None", "#N/A", "N/A", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(null_if_missing("t")).collect()]
    assert got == [None, None, None, " ", None, None, None, None, "x", None]


@pytest.mark.parametrize("text, expected", [
    ("2010-01-03 10:00:00", dt.datetime(2010, 1, 3, 10, 0, 0)),
    ("2023-02-30 10:00:00", None),
    ("2023-01-01 24:00:00", None),
    ("2023-01-01", None),
    ("bad", None),
    (None, None),
])
def test_try_parse_invoice_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(try_parse_invoice_time("t")).first()[0] == expected


def test_iso_week_keeps_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 3),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(F.year("d"), iso_week(F.col("d")), iso_week_year(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(2010, 53, 2009), (2021, 53, 2020)]
