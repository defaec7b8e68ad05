"""The trie of conversations against a plain one; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from retail_star.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, a string"


def plain_trie(rows, ids=()):
    turns = {c: [] for c in ids}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        ends = ",".join(map(str, sorted(c for c in own if len(paths[c]) == len(node))))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(n) == len(node) + 1 for n in below), sum(map(leaf, below)),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_trie_matches_a_plain_one(spark, seed):
    pick = random.Random(seed)
    rows = []
    for conv in range(90):  # many share openings, of up to three blocks
        length = pick.choice([1, 2, 7, 8, 9, 16, 17, 20])
        changed = pick.choice([None, None, 0, 3, 8, 15])
        rows += [(conv * 37 - 5, t, ["user", "assistant"][t % 2], f"é{t}" + ("x" * pick.randint(1, 3) if t == changed else ""), "x", "y")
                 for t in range(length)]
    rows += [(5000, None, None, None, "x", "y"), (5000, None, None, None, "x", "y"), (5000, 3, "user", None, "x", "y"),
             (5001, None, "", "", "x", "y"), (None, 0, "user", "nobody's", "x", "y"), (5002, 0, "user", "long " * 50000, "x", "y"),
             (5003, 1, "b", "tie", "x", "y"), (5003, 1, "a", "tie", "x", "y")]
    ids = [*{r[0] for r in rows if r[0] is not None}, 7000, 7001]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(conversation_trie(turns)) == plain_trie(rows)
    assert found(conversation_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))) == plain_trie(rows, ids)


def test_one_long_conversation_lies_in_many_partitions(spark):
    rows = [(c, t, "user", f"t{t}", "x", "y") for c, length in ((1, 300), (2, 290), (3, 4)) for t in range(length)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(conversation_trie(turns)) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    only = spark.createDataFrame([(3,), (2,)], "conv_id bigint")
    assert found(conversation_trie(none, only)) == plain_trie([], [2, 3])
