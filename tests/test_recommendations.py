"""Recommendations: what may be offered, and that the held-out month isn't looked at."""

from __future__ import annotations

from collections import defaultdict

from retail_star.plans.recommendations import product_recommendations, recommend
from retail_star.session import new_work_dir

SALES = "invoice_id string, cliente_key bigint, producto_key bigint"


def test_everyone_gets_new_products_until_none_is_left(spark):
    # Customer 1 has all products but one, customer 2 only one; 3 buys the same twice.
    rows = [(f"a{p}", 1, p) for p in range(1, 14)] + [("b", 2, 14), ("c", 3, 1), ("d", 3, 1), (None, 3, 2), ("e", None, 5)]
    found = defaultdict(list)
    for r in sorted(recommend(spark.createDataFrame(rows, SALES)).collect()):
        found[r.cliente_key].append((r.rank, r.producto_key))
    assert found == {1: [(1, 14)], 2: [(i, i) for i in range(1, 11)], 3: [(i, i + 2) for i in range(1, 11)]}
    assert recommend(spark.createDataFrame([], SALES)).collect() == []


def test_products_sold_together_come_first(spark):
    rows = [(f"i{i}", i, p) for i in range(200) for p in ((1, 2) if i % 2 else (3, 4))] + [("x", 900, 1), ("y", 901, 4)]
    best = {r.cliente_key: r.producto_key for r in recommend(spark.createDataFrame(rows, SALES)).where("rank = 1").collect()}
    assert (best[900], best[901]) == (2, 3)


def test_recommendations_match_later_purchases_as_well_as_best_sellers(spark, sf_mid):
    fact, dates = (spark.read.parquet(f"{sf_mid}/dw_{name}.parquet") for name in ("fact_ventas", "dim_fecha"))
    month = {r.fecha_key: (r.year, r.month) for r in dates.collect()}
    rows = [(month[r.fecha_key], r.cliente_key, r.producto_key) for r in fact.collect() if r.fecha_key in month]
    last = max(m for m, _, _ in rows)
    bought, later, buyers = defaultdict(set), defaultdict(set), defaultdict(set)
    for m, c, p in rows:
        (later if m == last else bought)[c].add(p)
        if m < last:
            buyers[p].add(c)
    best_sellers = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    plain = sum(len(set([p for p in best_sellers if p not in own][:10]) & later[c]) for c, own in bought.items())

    found = product_recommendations(spark, sf_mid).collect()
    offers = defaultdict(set)
    for r in found:
        offers[r.cliente_key].add(r.producto_key)
        assert r.producto_key in buyers and r.producto_key not in bought[r.cliente_key]
        assert r.bought == (r.producto_key in later[r.cliente_key])
    assert {c: len(own) for c, own in offers.items()} == {c: min(10, len(buyers) - len(own)) for c, own in bought.items() if len(own) < len(buyers)}
    hits = sum(r.bought for r in found)
    print("hits", hits, "best sellers", plain)
    assert hits + 10 >= 0.9 * plain

    # With other products sold in the last month, the offers stay.
    changed = new_work_dir(spark, "changed")
    held = [k for k, m in month.items() if m == last]
    fact.withColumn("producto_key", (fact["producto_key"] + fact["fecha_key"].isin(*held).cast("int")).cast("bigint")).write.parquet(f"{changed}/dw_fact_ventas.parquet")
    dates.write.parquet(f"{changed}/dw_dim_fecha.parquet")
    again = product_recommendations(spark, changed).collect()
    assert {r[:3] for r in again} == {r[:3] for r in found}
