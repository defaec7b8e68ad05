"""Phrase mining against plain counting, on odd rows and on the tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retail_star.llm import phrases
from retail_star.llm.phrases import mine_phrases


def plain_phrases(rows, least=10, share=50, top=2000):
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found, longer = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for pair in (phrase[:2], phrase[1:]):
                    longer[pair] = max(longer[pair], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= share * a):
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 24, 3000])
def test_phrases_match_plain_counting(spark, odd_docs, block):
    pick = random.Random(9)
    words = ["The", "the", "é", "😀", "red", "Fox", "ran\x85", "a\xa0b", "x" * 40, "İ"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ? ", "\r\n", "\v", "\0"]
    rows = [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randint(0, 90))))
            for _ in range(250)]
    docs = spark.createDataFrame(rows, "lang string, text string").unionByName(odd_docs.select("lang", "text"))
    rows += [tuple(r) for r in odd_docs.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in mine_phrases(docs, block=block).collect()) == plain_phrases(rows)
    assert sorted(tuple(r) for r in mine_phrases(docs, top=7).collect()) == plain_phrases(rows, top=7)


def test_phrases_of_the_documents_match_plain_counting(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert sorted(tuple(r) for r in mine_phrases(docs).collect()) == plain_phrases(
        [(r.lang, r.text) for r in docs.collect()])


def test_copies_share_the_chunks_of_the_dictionary(spark):
    pick = random.Random(1)
    text = " ".join(f"w{pick.randrange(10**6)}" for _ in range(5000))
    rows = [(i, "en", f"{i} other words {text} end {i}") for i in range(50)]
    parse = phrases.parse_texts(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    assert parse.count() < 5000 / phrases.CUT_EVERY * 2 + 100


def test_a_full_filter_changes_no_count(spark):
    pick = random.Random(2)
    rows = [("en", " ".join(pick.choices("abcdefgh", k=60))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in mine_phrases(docs, filter_bits=64).collect()) == plain_phrases(rows)


def test_no_documents_have_no_phrases(no_docs):
    assert mine_phrases(no_docs).collect() == []
