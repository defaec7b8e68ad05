"""Chat, vector and toxicity operators on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from retail_star.llm.chat import format_chats
from retail_star.llm.neighbours import Block, nearest_neighbours
from retail_star.llm.toxicity import fit_toxicity, mine_terms, score_toxicity, voter_votes


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 2 and 5 are snapshots of 1, 3 is a copy of 1, 4 differs in a role.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None), (2, 0, "user", "hi"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", None), (3, 2, "user", None),
             (4, 0, None, "hi"), (5, 7, "user", "hi"), (5, 9, "assistant", "hello")]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.copies, r.text) for r in format_chats(chats).collect()}
    assert found == {1: (3, 2, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n"), 4: (1, 1, "<|unknown|>\nhi\n")}
    assert format_chats(chats.limit(0)).count() == 0


def test_turns_without_conversation_id_are_one_conversation(spark):
    # Made-up chat turns.
    turns = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "hi"), (2, 0, "user", "bye")]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.copies, r.text) for r in format_chats(chats).collect()}
    assert found == {None: (2, 1, "<|user|>\nhi\n<|assistant|>\nhello\n"), 2: (1, 1, "<|user|>\nbye\n")}
    copied = chats.unionByName(chats.where("conv_id is null").fillna({"conv_id": 7}))
    assert {(r.conv_id, r.copies) for r in format_chats(copied).collect()} == {(7, 2), (2, 1)}


def test_turns_can_be_read_back_from_the_text(spark):
    # Made-up turns that try to look like other turns.
    pick = random.Random(4)
    parts = ["<|", "|>", "\n", "user", "\\", "<", "|", ">", "assistant", "é", "$1"]
    some = lambda: "".join(pick.choices(parts, k=pick.randint(0, 6)))
    turns = [(c, t, some(), some() + str(c)) for c in range(200) for t in range(3)]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    for row in format_chats(chats).collect():
        read = []
        for part in row.text.split("<|")[1:]:
            role, text = part.split("|>\n", 1)
            read.append((re.sub(r"([<|>\\])\\", r"\1", role), re.sub(r"<\\(\\*)\|", r"<\1|", text[:-1])))
        assert read == [t[2:] for t in turns if t[0] == row.conv_id]


def test_neighbours_against_all_pairs(spark):
    vectors = np.random.default_rng(5).standard_normal((600, 16))
    vectors[300:330] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0, 2.0]), (1005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        best = np.lexsort((np.arange(600), -cosine.round(12)))[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert np.allclose(own["score"], cosine[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 60
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [300, 301, 302, 303, 304]
    few = nearest_neighbours(table.where("vec_id < 3"), table.where("vec_id = 0"))
    assert few.count() == 2
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_every_supported_term_votes(spark):
    # 600 invented insults, each in enough toxic texts.
    pick = random.Random(7)
    word = lambda letters: "".join(pick.choices(letters, k=9))
    insults = sorted({word("bcdfghkmpqvwxz") for _ in range(600)})
    rows = [(" ".join([*[word("aeioustrnl") for _ in range(5)], *([insults[i % len(insults)]] if i < 30 * len(insults) else [])]),
             int(i < 30 * len(insults))) for i in range(60 * len(insults))]
    terms = mine_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(any(x.startswith(t.rstrip("$")) for t in terms) for x in insults) and len(terms) > 400
    texts = spark.createDataFrame([(i, x.upper() + " a") for i, x in enumerate(insults)], "doc_id bigint, text string")
    for row in texts.select("text", voter_votes(F.col("text"), terms).alias("votes")).collect():
        assert any(row.text.lower().startswith(terms[v].rstrip("$")) for v in row.votes if v < len(terms))


def test_toxicity_learns_its_lexicon(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("aeioustrnl", k=7)) for _ in range(2000)]
    # Invented stems stand for insults; half of the toxic texts hold one with a new ending.
    rows = []
    for i in range(900):
        text, toxic = pick.choices(words, k=60), int(i % 3 == 0)
        if toxic:
            text[pick.randrange(60)] = pick.choice(["blorg", "zwick"]) + "".join(pick.choices("aeiou", k=2))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 600"))
    scores = {r.doc_id: r.predicted for r in score_toxicity(docs.where("doc_id >= 600"), model).collect()}
    assert sum(scores[i] == t for i, _, t in rows[600:]) >= 0.97 * 300
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "zwickau " * 20000)], "doc_id bigint, text string")
    assert [r.predicted for r in score_toxicity(odd, model).orderBy("doc_id").collect()] == [0, 0, 1]
    empty = fit_toxicity(docs, docs.limit(0))
    assert {r.predicted for r in score_toxicity(docs, empty).collect()} == {0}


def test_only_colliding_vectors_are_verified(spark, sf_mid):
    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet").where("embedding is not null").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    asked = ids % 10 == 0
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    block, hits = Block(ids, vectors), 0
    for query, own, _ in block.nearest(ids[asked], vectors[asked], 5):
        cosine = np.where(ids == query, -2, unit @ unit[ids == query][0])
        hits += len(set(ids[np.argsort(-cosine)[:5]]) & set(own))
    assert hits >= 0.9 * 5 * asked.sum()
    assert block.verified <= len(ids) * asked.sum() / 3
