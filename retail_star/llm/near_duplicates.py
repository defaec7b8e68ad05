"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text's shingles (five words, letters and digits in lower case) are weighted
by how often they occur. Each shingle is a Poisson process whose arrivals fall
on random registers; a register keeps the shingle that arrives first. Two
texts agree in a register with the chance of their probability Jaccard
similarity. Texts that agree in a band of registers share a bucket, and in
each bucket all links of a true Jaccard similarity of 0.8 or more are found
that are needed to connect its members. Classes are the connected components.

A passage that only one of two texts repeats lowers their weighted similarity, but
not the true one. So every text also has bands in which all its shingles weigh
the same; for a text that repeats nothing they are the weighted ones.

Texts with the same shingles are one member. A bucket larger than CHUNK is
searched in chunks; members that this leaves outside the bucket's largest
class then meet all other chunks. So no link is lost to a bucket's size.

Defined results: texts without any word are equal if they are the same text.
A null text or doc_id is never a duplicate. Rows that repeat a doc_id with the same text
get the same class; columns beyond doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.components import components
from retail_star.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Texts of true similarity 0.8 share a bucket with chance 0.999, whatever they repeat.
BANDS, ROWS = 24, 6
#: Members of a bucket that are compared in one task.
CHUNK = 1000
#: Shingles that are hashed side by side.
BATCH_SHINGLES = 200_000

_WORD = re.compile(r"[^\W_]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED_WORDS = 500_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, computed once."""

    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    """One hash for each run of SHINGLE_WORDS words; a shorter text is one."""
    words = _WORD.findall(text.lower())
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(own))
    if not size:
        return own
    found = np.zeros(len(own) - size + 1, np.uint64)
    for k in range(size):
        found = found * _MULTIPLIER + own[k:len(own) - size + 1 + k]
    return _mix(found)


def signatures(shingles: list[np.ndarray], weights: list[np.ndarray], registers: int) -> np.ndarray:
    """ProbMinHash signatures (texts by registers) of weighted shingle sets.

    All shingles of the texts take their next arrival together. One drops out
    as soon as its time has passed the latest first arrival of its text's
    registers, since it can't come first anywhere any more.
    """
    element, rate = np.concatenate(shingles), np.concatenate(weights)
    text = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    first = np.full(len(shingles) * registers, np.inf)
    winner = np.zeros(len(first), np.uint64)
    state, time = element, np.zeros(len(element))
    while len(element):
        state = _mix(state + _MULTIPLIER)
        chance = ((state >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53
        time = time - np.log(chance) / rate
        slot = text * registers + (_mix(state ^ _MULTIPLIER) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = element[won]
        alive = time < first.reshape(-1, registers).max(axis=1)[text]
        element, rate, text, state, time = (x[alive] for x in (element, rate, text, state, time))
    return winner.reshape(-1, registers)


def _bands(shingles: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Bucket keys of each text: by equal weights, and by counts if any shingle repeats."""
    repeating = [i for i, own in enumerate(counts) if own.max() > 1]
    weights = [np.ones(len(own)) for own in counts] + [1 + np.log(counts[i]) for i in repeating]
    found = signatures(shingles + [shingles[i] for i in repeating], weights, BANDS * ROWS).reshape(-1, BANDS, ROWS)
    hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
    for row in range(ROWS):
        hashes = _mix(hashes * _MULTIPLIER + found[:, :, row])
    keys = list(hashes.view(np.int64))
    for i, weighted in zip(repeating, keys[len(shingles):]):
        keys[i] = np.concatenate([keys[i], weighted])
    return keys[:len(shingles)]


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit mark that equal shingle sets share, and bucket keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            ids, marks, sets, repeats, size = [], [], [], [], 0
            for n, (doc, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
                all_shingles = shingle_hashes(text, hashes)
                if len(all_shingles):
                    own, counts = np.unique(all_shingles, return_counts=True)
                    mark = (int(_mix(own).sum()), int(np.bitwise_xor.reduce(_mix(own ^ _MULTIPLIER))))
                else:  # not a word: the text itself is its only shingle
                    own, counts = np.array([xxhash.xxh3_64_intdigest(text)], np.uint64), np.ones(1)
                    mark = (int(own[0]), -1)
                ids.append(doc)
                marks.append(f"{mark[0]:x}.{mark[1]:x}")
                sets.append(own)
                repeats.append(counts)
                size += len(own)
                if size > BATCH_SHINGLES or n == len(batch):
                    yield pd.DataFrame({"doc_id": ids, "mark": marks, "buckets": _bands(sets, repeats)})
                    ids, marks, sets, repeats, size = [], [], [], [], 0

    return (docs.select("doc_id", "text").where("doc_id is not null and text is not null")
            .mapInPandas(run, "doc_id bigint, mark string, buckets array<bigint>"))


class Members:
    """Shingle sets side by side, to compare one set with many at once."""

    def __init__(self, sets: list[np.ndarray]):
        flat = np.concatenate(sets)
        self.sizes = np.array([len(s) for s in sets])
        _, self._codes = np.unique(flat, return_inverse=True)
        self._ends = np.cumsum(self.sizes)
        self._mark = np.zeros(len(flat), bool)
        self.watch(np.arange(len(sets)))

    def codes(self, at: int) -> np.ndarray:
        return self._codes[self._ends[at] - self.sizes[at]:self._ends[at]]

    def watch(self, members: np.ndarray) -> None:
        """Compare with these members from now on."""
        self.watched = members
        self._flat = np.concatenate([self.codes(i) for i in members]) if len(members) else np.zeros(0, int)
        self._starts = np.concatenate([[0], np.cumsum(self.sizes[members])[:-1]]).astype(int)

    def similar(self, at: int) -> np.ndarray:
        """Which watched members are similar to member ``at``."""
        self._mark[self.codes(at)] = True
        common = np.add.reduceat(self._mark[self._flat], self._starts, dtype=np.int64)
        self._mark[self.codes(at)] = False
        return common >= MIN_SIMILARITY * (self.sizes[at] + self.sizes[self.watched] - common)


def spanning_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all members that any chain of similar pairs connects."""
    members, links = Members(sets), []
    while len(members.watched):
        reached = [members.watched[0]]
        members.watch(members.watched[1:])
        while reached and len(members.watched):
            at = reached.pop()
            hit = members.similar(at)
            if hit.any():
                found = members.watched[hit]
                links += [(ids[at], ids[other]) for other in found]
                reached += found.tolist()
                members.watch(members.watched[~hit])
    return links


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets (32-bit hashes) of some documents: id, shingles."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [np.unique((shingle_hashes(t, hashes) >> np.uint64(32)).astype("<u4")) for t in batch["text"]]
            sets = [s if len(s) else np.zeros(1, "<u4") for s in sets]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [s.tobytes() for s in sets]})

    # The ids grow with the corpus, so they are never broadcast.
    chosen = docs.select("doc_id", "text").where("text is not null").join(
        ids.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    return chosen.mapInPandas(run, "id bigint, shingles binary")


def _sets(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(s, "<u4") for s in rows["shingles"]]


def _links_in_chunks(members: DataFrame) -> DataFrame:
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id")
        return pd.DataFrame(spanning_links(rows["id"].to_numpy(), _sets(rows)), columns=["a", "b"], dtype="int64")

    return members.groupBy("bucket", "chunk").applyInPandas(link, "a bigint, b bigint")


def _links_across_chunks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the chunks of large buckets, for members outside the
    largest class of their bucket."""
    placed = (members.where("chunks > 1").join(classes, "id", "left")
              .withColumn("class_id", F.coalesce("class_id", "id")))
    largest = (placed.groupBy("bucket", "class_id").count().groupBy("bucket")
               .agg(F.max_by("class_id", F.struct("count", "class_id")).alias("largest")))
    outside = materialize(placed.join(largest, "bucket").where("class_id != largest").drop("largest"))
    chunks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1))
    asked = outside.select("bucket", F.col("chunk").alias("from_chunk"), chunks.alias("chunk"), "id", "class_id", "shingles")
    visited = outside.select("bucket", F.col("chunk").alias("from_chunk")).distinct()
    held = placed.join(visited, "bucket").select("bucket", "from_chunk", "chunk", "id", "class_id", "shingles")

    def link(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(some) and len(others):
            both = pd.concat([some, others], ignore_index=True)
            members, ids, own = Members(_sets(both)), both["id"].to_numpy(), both["class_id"].to_numpy()
            members.watch(np.arange(len(some), len(both)))
            for at in range(len(some)):
                found = members.watched[members.similar(at)]
                _, one = np.unique(own[found], return_index=True)  # one link to a class will do
                links += [(ids[at], ids[i]) for i in found[one] if own[i] != own[at]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    key = ["bucket", "from_chunk", "chunk"]
    return asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(link, "a bigint, b bigint")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among its near-duplicates, for
    every document."""
    sketches = materialize(sketch(docs))
    one = sketches.groupBy("mark").agg(F.min("doc_id").alias("id"))
    texts = materialize(one)
    buckets = (sketches.join(texts, (sketches["doc_id"] == texts["id"]) & (sketches["mark"] == texts["mark"]))
               .select("id", F.explode("buckets").alias("bucket")).distinct())
    # Bands often gather the same members; one bucket of each such set is enough.
    shared = (buckets.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
        .where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    chunks = F.ceil(F.col("n") / CHUNK).cast("bigint")
    rows = materialize(buckets.join(shared, "bucket").select(
        "bucket", "id", chunks.alias("chunks"), F.pmod(F.xxhash64("id"), chunks).alias("chunk")))
    members = rows.join(materialize(_shingles_of(docs, rows.select("id").distinct())), "id")
    links = materialize(_links_in_chunks(members))
    more = _links_across_chunks(members, components(links))
    classes = components(links.unionByName(more))
    by_text = texts.join(classes, "id", "left").select("mark", F.coalesce("class_id", "id").alias("class_id"))
    known = sketches.select("doc_id", "mark").join(by_text, "mark").select("doc_id", "class_id")
    rest = docs.where("doc_id is null or text is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return known.unionByName(rest)


def _keep_one_row_of_each(docs: DataFrame) -> DataFrame:
    """As keep_one_of_each, by row numbers: for documents whose doc_id repeats."""
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    texts = rows.where("doc.doc_id is not null").select(F.col("row").alias("doc_id"), "doc.text", F.col("doc.doc_id").alias("own"))
    placed = materialize(duplicate_classes(texts).join(texts.select("doc_id", "own"), "doc_id"))
    first = placed.groupBy("class_id").agg(F.min(F.struct("own", "doc_id")).alias("first"))
    dropped = placed.join(first, "class_id").where("doc_id != first.doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(materialize(dropped).hint("merge"), "row", "left_anti").select("doc.*")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document of smaller doc_id.

    Of rows that repeat a doc_id with the same text one stays; different texts under
    one doc_id are different documents.
    """
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _keep_one_row_of_each(docs)
    dropped = duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(materialize(dropped).hint("merge"), "doc_id", "left_anti").select(*docs.columns)
