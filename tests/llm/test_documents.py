"""Document operators against plain Python, on odd rows and on the tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_star.llm import mixing, near_duplicates, packing, personal_data, quality, sharding, token_files
from retail_star.llm.near_duplicates import spanning_links
from retail_star.llm.packing import OpenSequences
from retail_star.llm.tokens import PieceEncoder, tokenizer_path
from retail_star.llm.wavelet import WaveletMatrix
from retail_star.session import new_work_dir

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark, sf_small, odd_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").unionByName(
        odd_docs, allowMissingColumns=True).select("doc_id", "text", "lang", "source")
    texts = {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, []).append(plain_counts(row.text or ""))
    found = {}
    for r in quality.quality_verdicts(docs).collect():
        found.setdefault(r.doc_id, []).append((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in texts.items()}


def test_quality_rejects_junk_and_keeps_prose(spark):
    pick = random.Random(4)
    words = ["".join(pick.choice("aeioustrnl") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    prose = [(i, " ".join(pick.choice(words) for _ in range(pick.randint(30, 400))), "en", "s") for i in range(400)]
    junk = [(1000 + i, " ".join(pick.choice(words) + "%%#" for _ in range(100)), "en", "s") for i in range(40)]
    docs = spark.createDataFrame(prose + junk, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == set(range(400))


@pytest.mark.parametrize("stage", [quality.keep_good, near_duplicates.keep_one_of_each, personal_data.redact])
def test_stages_keep_the_columns_of_odd_and_empty_tables(odd_docs, no_docs, stage):
    assert stage(odd_docs).columns == odd_docs.columns
    stage(odd_docs).collect()
    assert stage(no_docs).collect() == []


def test_near_duplicate_classes_match_all_pairs(spark, sf_small, odd_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    words = {r.doc_id: re.findall(r"[^\W_]+", r.text.lower()) for r in docs.collect()}
    sets = {d: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for d, w in words.items()}
    up = {d: d for d in sets}
    for _ in range(len(sets)):
        before = dict(up)
        for a in sets:
            for b in sets:
                if a < b and up[a] != up[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    up[a] = up[b] = min(up[a], up[b])
        if up == before:
            break
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == up
    odd = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(odd_docs).collect()}
    assert odd == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


def test_a_repeated_line_hides_no_near_duplicate(spark):
    rows = []
    for i in range(0, 80, 2):  # made-up texts, the second with a line repeated at its end
        text, line = ([f"{kind}{i}x{k}" for k in range(n)] for kind, n in (("w", 200), ("l", 40)))
        rows += [(i, " ".join(text)), (i + 1, " ".join(text + 30 * line))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(80)}


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """With tiny chunks, classes are the same as with one chunk."""
    pick = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):  # near copies of one text, with more and more changes
        text = list(base)
        for at in pick.sample(range(120), i // 10):
            text[at] = f"x{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = {tuple(r) for r in near_duplicates.duplicate_classes(docs).collect()}
    monkeypatch.setattr(near_duplicates, "CHUNK", 7)
    assert {tuple(r) for r in near_duplicates.duplicate_classes(docs).collect()} == whole


def test_spanning_links_connect_chains():
    sets = [np.arange(i, i + 20, dtype="<u4") for i in range(0, 10, 2)] + [np.arange(100, 120, dtype="<u4")]
    links = spanning_links(np.arange(6), sets)  # neighbours share 18 of 22
    assert len(links) == 4 and {5} & {x for pair in links for x in pair} == set()


def test_personal_data_is_learnt_from_every_different_proposal(spark, monkeypatch):
    features = F.array(*[F.lit(0.0)] * 9, (F.col("id") % 2).cast("double"), *[F.lit(0.0)] * 4)
    proposal = F.struct(F.lit("number").alias("kind"), F.col("id").cast("int").alias("start"), features.alias("features"),
                        (F.col("id") % 2 == 1).alias("label"))
    found = spark.range(60_000).select(F.array(proposal, proposal).alias("proposals"))
    learnt, fit = [], personal_data.fit_trees
    monkeypatch.setattr(personal_data, "fit_trees", lambda x, label, *weight: learnt.append(
        sum(weight[0]) if weight else len(x)) or fit(x, label, *weight))
    assert personal_data.fit_model(found).thresholds.keys() == {"number"}
    assert 39_000 < learnt[0] < 41_000  # two thirds; the rest set the thresholds


def test_personal_data_matches_plain_search(spark, odd_docs):
    pick = random.Random(5)
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["a@b.c", "%d@e.f-g", "1.2.3.4", ".5.6.7", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", " ",
             "-", "+1 (555) 123-4567", "+", "(", "é", "😀", "12", "3", "@", ".", "\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 14))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s: str) -> bool:
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits(s))))) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    for row in personal_data.personal_data(docs).collect():
        for kind, (pattern, valid) in rules.items():
            expected = [m.span() for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0])]
            assert [(s.start, s.end) for s in row.base[kind]] == expected
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert not any(re.search(r"[a-z0-9]@[a-z]\.", t) for t in clean.values())
    assert {r.doc_id for r in personal_data.personal_data(odd_docs).collect()} == set(range(1, 9))


def test_common_formats_that_no_base_pattern_knows_are_redacted(spark):
    # Made-up people, numbers and addresses after fillers of many lengths.
    pick = random.Random(6)
    personal = ["Ann is at (555) 201-{0} all day", "Ask Ben, 171 23 45 {0}, about it", "The line +1 (555) 301-{0} is open",
                "Or +49 171 23 45 {0} at night", "Eve knows: eve{0} at host dot org", "So does bob{0}@example.com of course"]
    other = ["From 1990-1995 it rained", "On 2024-01-17 order 1234567{0} came", "Look at polka dot dresses {0}"]
    texts = ["la " * pick.randint(0, 200) + text.format(1000 + i) for i in range(150) for text in personal + other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    for i, text in enumerate(texts):
        if i % 9 < len(personal):
            assert not re.search("[0-9]|host|example", clean[i]), clean[i]
        else:
            assert clean[i] == text


@pytest.mark.parametrize("length", [30, 260, 5000])
def test_secrets_are_redacted_whole(spark, length):
    # Made-up tokens after words that give them away, in two forms.
    pick = random.Random(length)
    secrets = ["".join(pick.choices("abcdefXYZ_-", k=length - 9)) + "".join(pick.choices("0123456789", k=9)) for _ in range(120)]
    rows = [(i, f"{'la ' * (i % 50)}my {'token = ' if i % 2 else 'password: '}{s} and more") for i, s in enumerate(secrets)]
    rows += [(1000 + i, f"{'la ' * (i % 50)}a long-winded-word-with-many-parts-{i} here") for i in range(120)]
    clean = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(clean[i].endswith("[secret] and more") for i in range(120))
    assert all(clean[i] == text for i, text in rows[120:])


def test_shards_are_balanced_whole_and_gapless(spark, sf_small, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    rows = sharding.shard_documents(docs).toPandas()
    assert len(rows) == docs.count() and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.05 * sizes.mean()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.shard_documents(odd_docs).count() == 8
    assert sharding.shard_documents(no_docs).count() == 0


def test_differencing_beats_dealing_in_turn():
    sizes = np.random.default_rng(1).integers(1, 10_000, 500)
    parts = sharding.difference(np.column_stack([sizes, *[np.zeros(500, int)] * 3]))[:, 0]
    totals = np.bincount(parts, sizes)
    assert totals.max() - totals.min() <= 2


def test_wavelet_matrix_against_a_list():
    ids = np.random.default_rng(3).integers(0, 40, 3000)
    matrix, plain = WaveletMatrix.build(ids, 6), ids.tolist()
    assert matrix.ids().tolist() == plain
    for at in (0, 511, 512, 513, 2999):
        assert matrix.access(at) == plain[at]
        assert matrix.count(7, at) == plain[:at].count(7)
    places = [i for i, x in enumerate(plain) if x == 7]
    assert [matrix.find(7, k) for k in range(len(places))] == places
    assert matrix.count(63) == 0 and matrix.count(1000) == 0


def test_best_fit_closes_the_fullest():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    pick = random.Random(3)
    parts = ["a", "B", " ", "  ", "\n", "é", "́", "'s", "12", "?!", "中文", "😀", "<|endoftext|>", "\r\n", "\0", "\x85"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(2000)]
    with open(path, encoding="utf-8") as file:
        found = PieceEncoder(file.read()).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


@needs_tokenizers
def test_packing_and_token_files_round_trip(spark, odd_docs, no_docs):
    expected = {}
    for name, end in (("word_bpe_49k.json", 0), ("byte_bpe_50k.json", 2)):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        expected[end] = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end]
                         for r in odd_docs.collect()}
    pieces = packing.pack_documents(odd_docs).toPandas().sort_values(["doc_id", "piece"])
    joined = pieces.groupby("doc_id")["ids"].sum()
    assert {d: np.frombuffer(x, "<u4").tolist() for d, x in joined.items()} == expected[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 2048
    path = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(odd_docs, path)
    read = token_files.read_token_files(spark, path).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read} == expected[2]
    assert packing.pack_documents(no_docs).count() == 0
    empty = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(no_docs, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_mixture_meets_targets_without_dropping(spark, odd_docs, no_docs):
    # Made-up words of two languages.
    rows = [(i, " ".join(random.Random(i).choices(["uno", "dos", "tres"] if i % 4 else ["one", "two", "six"], k=40)))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labelled = docs.where("doc_id < 200").selectExpr("doc_id", "text", "if(doc_id % 4 = 0, 'b', 'a') as domain")
    rates = mixing.document_rates(docs, labelled, {"a": 0.5, "b": 0.5}).toPandas()
    tokens = {d: sum(r.rate * r.tokens * r.chances[d] for r in rates.itertuples()) for d in "ab"}
    assert abs(tokens["a"] / tokens["b"] - 1) < 0.01 and rates["copies"].min() == 1
    assert mixing.mix(docs, labelled, {"a": 0.5, "b": 0.5}).groupBy("doc_id").count().count() == 400
    assert mixing.mix(odd_docs, labelled, {"a": 1.0}).columns == odd_docs.columns
    assert mixing.mix(no_docs, labelled, {"a": 1.0}).count() == 0
    assert mixing.mix(docs, labelled.limit(0), {"a": 1.0}).count() == 400


def test_copies_equal_the_rate_on_average(spark):
    copies = [F.avg(mixing.copies_of(F.lit(rate), "id")) for rate in (0.5, 1.04, 2.97, 12.0)]
    assert np.allclose(spark.range(50_000).agg(*copies).first(), (0.5, 1.04, 2.97, 12.0), atol=0.01)


def test_mixture_meets_targets_with_very_scarce_domains(spark):
    # Made-up words of four languages; "d" has one text in two hundred.
    words = {d: [f"{d}{k}" for k in "uvwxyz"] for d in "abcd"}
    domain = ["d"] * 10 + ["c"] * 20 + ["b"] * 30 + ["a"] * 1940
    rows = [(i, " ".join(random.Random(i).choices(words[d], k=40)), d) for i, d in enumerate(domain)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string")
    targets = {"a": 0.5, "b": 0.2, "c": 0.2, "d": 0.1}
    rates = mixing.document_rates(docs, docs, targets).toPandas()
    tokens = {d: sum(r.rate * r.tokens * r.chances[d] for r in rates.itertuples()) for d in targets}
    assert {d: round(n / sum(tokens.values()), 2) for d, n in tokens.items()} == targets
    taken = Counter(domain[r.doc_id] for r in mixing.mix(docs.drop("domain"), docs, targets).select("doc_id").collect())
    assert all(abs(taken[d] / sum(taken.values()) - share) < 0.02 for d, share in targets.items())
