"""Return matching, customer periods and product pairs against plain Python, on
made-up rows with ties, nulls and one customer who fills many partitions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from retail_star.operators.cleaning import canonical_lines
from retail_star.operators.history import customer_periods
from retail_star.operators.returns import match_returns, return_lines, take_back
from retail_star.plans.baskets import frequent_pairs
from tests.rows import raw_lines

DAY = dt.datetime(2023, 5, 1)
LINES = ("line_no bigint, invoice_id string, stock_code string, description string, quantity bigint, "
         "invoice_date timestamp_ntz, unit_price double, customer_id string, country string")


@pytest.fixture
def spread(spark):
    """Every sort keeps all its partitions, however small they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _lines(pick, n, first):
    return [(first + i, pick.choice([None, f"I{i}"]), pick.choice("AB") if pick.random() < 0.95 else None, "X", pick.randint(1, 9),
             DAY + dt.timedelta(hours=8 * pick.randint(0, 60)), 2.0, pick.choice(["1", "1", "1", "2", "3"]),
             pick.choice(["Eire", "Eire", "Eire", "France", None])) for i in range(n)]


def test_returns_find_the_latest_earlier_sale(spark, spread):
    pick = random.Random(3)
    sales = _lines(pick, 400, 0)
    returns = [(*r[:4], -r[4], r[5], pick.choice([None, 2.0]), *r[7:]) for r in _lines(pick, 300, 1000) if r[2]]
    expected = []
    for r in returns:
        earlier = [s for s in sales if s[7] == r[7] and s[2] == r[2] and s[5] <= r[5]]
        sale = max(earlier, key=lambda s: (s[5], s[0]), default=None)
        expected.append((r[0], r[1], r[7], r[2], r[5], -r[4], None if r[6] is None else -r[4] * r[6],
                         *((sale[0], sale[1], (r[5].date() - sale[5].date()).days) if sale else (None,) * 3)))
    found = match_returns(spark.createDataFrame(returns, LINES), spark.createDataFrame(sales, LINES)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {r.sale_line_no is None for r in found} == {True, False}


def test_returns_take_units_from_the_latest_sales_that_have_some(spark, spread):
    pick = random.Random(6)
    sales, returns = _lines(pick, 400, 0), [r for r in _lines(pick, 350, 1000) if r[2]]
    left, expected = {s[0]: s[4] for s in sales}, {}
    for r in sorted(returns, key=lambda r: (r[5], r[0])):
        units = r[4]
        for s in sorted((s for s in sales if s[7] == r[7] and s[2] == r[2] and s[5] <= r[5]), key=lambda s: (s[5], s[0]), reverse=True):
            taken = min(units, left[s[0]])
            left[s[0]], units = left[s[0]] - taken, units - taken
        expected[r[0]] = units
    expected |= {s[0]: s[4] - left[s[0]] for s in sales if s[2]}
    back = [(*r[:4], -r[4], *r[5:]) for r in returns]
    found = {r.line_no: r.units for r in take_back(spark.createDataFrame(back, LINES), spark.createDataFrame(sales, LINES)).collect()}
    assert found == expected
    assert any(expected[r[0]] for r in returns) and any(0 < left[s[0]] < s[4] for s in sales)


def test_only_complete_returns_count_once(spark):
    row = ("C1", " a1 ", "THING", -2, "2023-05-01 10:00:00", 1.5, " 7.0", "eire")
    change = lambda **new: tuple(new.get(f"c{i}", v) for i, v in enumerate(row))
    rows = [row, row, change(c0="c1"), change(c0=" C1"), change(c1=None), change(c1="post"), change(c3=2),
            change(c4="2023-02-30 10:00:00"), change(c5=None), change(c6="NULL")]
    found = return_lines(canonical_lines(raw_lines(spark, rows))).orderBy("line_no").collect()
    assert [(r.line_no, r.stock_code, r.customer_id, r.unit_price) for r in found] == [(1, "A1", "7.0", 1.5), (9, "A1", "7.0", None)]


def test_periods_follow_each_change_of_country(spark, spread):
    lines = _lines(random.Random(4), 500, 0)
    expected = []
    for customer in "123":
        own = sorted((r[5], r[0], r[8]) for r in lines if r[7] == customer and r[8])
        periods = []
        for at, _, country in own:
            if periods and periods[-1][0] == country:
                periods[-1][2] += 1
            else:
                periods.append([country, at, 1])
        ends = [p[1] for p in periods[1:]] + [None]
        expected += [(customer, i + 1, p[0], p[1], end, p[2]) for i, (p, end) in enumerate(zip(periods, ends))]
    found = customer_periods(spark.createDataFrame(lines, LINES)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str) and len(found) > 50
    assert customer_periods(spark.createDataFrame([], LINES)).collect() == []


def test_frequent_pairs_match_all_pairs(spark):
    pick = random.Random(5)
    rows = [(pick.choice([None, *map(str, range(80))]), int(pick.expovariate(0.15))) for _ in range(900)]
    rows += [("80", p) for p in range(500)]  # one invoice holds every product
    baskets = {}
    for invoice, product in rows:
        if invoice:
            baskets.setdefault(invoice, set()).add(product)
    n, expected = len(baskets), {}
    support = lambda *products: sum(set(products) <= own for own in baskets.values())
    for a, b in combinations(range(80), 2):
        both = support(a, b)
        if both and both * 1000 >= 50 * n:
            for x, y in ((a, b), (b, a)):
                expected[x, y] = (both, both / support(x), both / support(x) / (support(y) / n))
    fact = spark.createDataFrame(rows, "invoice_id string, producto_key bigint")
    found = {(r.producto_key, r.other_key): (r.invoices_both, r.confidence, r.lift) for r in frequent_pairs(fact, 50).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
    assert all(found[a, b][2] == found[b, a][2] for a, b in found)
    assert frequent_pairs(fact.limit(0)).collect() == []
