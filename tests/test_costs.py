"""Purchase costs on made-up sales, against a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from retail_star.operators.costs import cost_sales

DAY = dt.date(2022, 1, 1)


def test_each_sale_takes_the_cost_of_its_day(spark):
    pick = random.Random(9)
    fact = [(pick.choice([None, 1, 1, 1, 2, 3]), pick.choice([*range(30), 99]), q, q * 2.0, 0.0, 0.0, 0.4)
            for q in (pick.randint(0, 9) for _ in range(300))]
    costs = [(pick.choice([None, 1, 2]), DAY + dt.timedelta(days=pick.randint(0, 29)), pick.choice([None, 0.5, 0.75, 1.5])) for _ in range(30)]
    dates = [(k, DAY + dt.timedelta(days=k)) for k in range(30)]
    expected = []
    for product, key, quantity, revenue, *_ in fact:
        known = [(day, cost) for p, day, cost in costs if p and p == product and cost and key < 30 and day <= DAY + dt.timedelta(days=key)]
        cogs = quantity * max(known)[1] if known else revenue * 0.6
        expected.append((product or 0, key, quantity, not known, cogs, revenue - cogs, (revenue - cogs) / revenue if revenue else -1.0))
    found = cost_sales(
        spark.createDataFrame(fact, "producto_key long, fecha_key long, quantity long, revenue double, cogs double, gross_profit double, gross_margin_pct double"),
        spark.createDataFrame(dates, "fecha_key long, date date"),
        spark.createDataFrame(costs, "producto_key long, valid_from date, unit_cost double")).collect()
    rows = [(r.producto_key or 0, r.fecha_key, r.quantity, r.assumed, r.cogs, r.gross_profit, -1.0 if r.gross_margin_pct is None else r.gross_margin_pct)
            for r in found]
    assert len(rows) == len(expected) and {r[3] for r in rows} == {True, False}
    for row, wanted in zip(sorted(rows), sorted(expected)):
        assert row == pytest.approx(wanted)
