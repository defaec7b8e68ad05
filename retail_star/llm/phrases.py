"""Phrase mining over a prefix-free parse of the corpus.

A text is a row of words. Wherever the hash of two neighbouring words is divisible
by a constant, one chunk ends after the second word and the next one starts with
the first. Where chunks are cut thus depends on the words alone, so repeated
passages give the same chunks, and the corpus becomes a dictionary of different
chunks with their numbers. Phrases are counted inside each different chunk only
once, weighted by its number. Chunks overlap in two words; phrases that start with
one of those belong to the later chunk, so every occurrence counts once.

Counting goes from short to long: a phrase can't be more frequent than its
parts, so phrases of three words are counted only where a filter of fixed size
lets both pairs pass. The filter passes every frequent pair and, in very
large corpora, some others too, which costs time but changes no count.

Texts are cut into words and phrases on whole Arrow columns; counts are summed
by Spark under the phrases themselves, not under hashes of them.

Defined results: a null text counts as empty, a null language as ``und``. Repeated
rows count each time. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

#: Words that neighbouring chunks share: one less than the longest phrase has.
OVERLAP = 2
#: One pair of words in so many ends a chunk.
CUT_EVERY = 24
#: Bytes of text that are looked at together.
BLOCK = 8 << 20
#: Bits of the filter of frequent pairs (8 MB), however large the corpus is.
FILTER_BITS = 1 << 26

WORD, BLANK, BREAK = 0, 1, 2
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b"\t ")] = BLANK
_CLASS[list(b".,;:!?\n\v\f\r")] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of a block of texts: their codes in a dictionary, where they
    start in the flat text, and the breaks between them."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        # A form feed between texts keeps their words and phrases apart.
        joined = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"\f", pa.large_binary()),
                                             pa.scalar(b"", pa.large_binary()))
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
        raw = np.frombuffer(joined.buffers()[2], np.uint8, ends[-1] - ends[0], ends[0]) if len(joined) else np.zeros(0, np.uint8)
        ends = ends - ends[0]
        self.raw = _LOWER[raw] if lower else raw
        kind = _CLASS[raw]
        inside = np.concatenate(([False], kind == WORD, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        lengths = self.end - self.start
        letters = self.raw[inside[1:-1]]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
        self.code, self.dictionary = words.indices.to_numpy().astype(np.int64), words.dictionary
        self.text = np.searchsorted(ends, self.start, "right") - 1
        breaks = np.concatenate(([0], np.cumsum(kind == BREAK)))
        #: Whether word i + 1 continues the piece of word i.
        self.goes_on = breaks[self.start[1:]] == breaks[self.end[:-1]] if len(lengths) else np.zeros(0, bool)


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) for w in words.to_pylist()), np.uint64, len(words))


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring words from theirs."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def _blocks(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``most`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = lengths[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(lengths, before + most - size, "right")))
            held.append(batch.slice(at, stop - at))
            size += int(lengths[stop - 1] - before)
            at = stop
            if size >= most or at < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _parse(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The chunks of all texts; ``last`` marks the last one of a text."""
    for block in _blocks(batches, "text", most):
        words = Words(block["text"].combine_chunks(), lower=True)
        n = len(words.code)
        if not n:
            continue
        hashed = _hashes(words.dictionary)[words.code]
        same_text = words.text[1:] == words.text[:-1]
        cut = np.flatnonzero((_mix(hashed[:-1], hashed[1:]) % np.uint64(CUT_EVERY) == 0) & same_text)
        first = np.flatnonzero(np.concatenate(([True], ~same_text)))
        starts = np.union1d(first, cut)
        following = np.append(starts[1:], n)
        last = np.isin(following, first) | (following == n)
        # The two words of the next cut belong to this chunk too.
        until = np.where(last, following - 1, np.minimum(following + OVERLAP - 1, n - 1))
        # Blanks become one space, breaks one line feed.
        gap = np.where(np.append(words.goes_on, False), 32, 10).astype(np.uint8)
        lengths = words.end - words.start
        at = np.concatenate(([0], np.cumsum(lengths + 1)))
        flat = np.empty(at[-1], np.uint8)
        flat[at[1:] - 1] = gap
        inside = np.ones(at[-1], bool)
        inside[at[1:] - 1] = False
        flat[inside] = words.raw[_CLASS[words.raw] == WORD]
        flat = flat.tobytes()
        chunks = [flat[a:b] for a, b in zip(at[starts].tolist(), (at[until + 1] - 1).tolist())]
        langs = block["lang"].combine_chunks().take(pa.array(words.text[starts]))
        out = pa.record_batch([langs, pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(last)], ["lang", "chunk", "last"])
        yield from (out.slice(i, 50_000) for i in range(0, len(chunks), 50_000))


def parse_texts(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """The dictionary of different chunks with their numbers, written once."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = texts.mapInArrow(lambda batches: _parse(batches, block), "lang string, chunk string, last boolean")
    return materialize(chunks.groupBy("lang", "chunk", "last").agg(F.count("*").alias("n")))


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of one example of each different key, the sum of its ``n``, and
    the number of each row's key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, bool)
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], np.add.reduceat(n[order], np.flatnonzero(new)) if len(keys) else n, number


def _count(batches: Iterator[pa.RecordBatch], most: int, sizes: tuple[int, ...],
           passes: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of ``sizes`` words inside the chunks, with weighted counts."""
    for block in _blocks(batches, "chunk", most):
        words = Words(block["chunk"].combine_chunks())
        n = len(words.code)
        langs = block["lang"].combine_chunks().dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)[words.text]
        weight = block["n"].to_numpy()[words.text]
        last = block["last"].to_numpy()[words.text]
        left = np.searchsorted(words.text, words.text, "right") - np.arange(n)  # words until the chunk ends
        starts = last | (left > OVERLAP)
        pair = np.append(words.goes_on, False)
        if passes is not None:
            hashed = _hashes(words.dictionary)[words.code]
            bit = _mix(hashed, np.append(hashed[1:], np.uint64(0))[:n]) % np.uint64(8 * len(passes))
            pair &= (passes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
        at, key = np.arange(n), (lang << 32) | words.code
        for size in range(1, max(sizes) + 1):
            if size > 1:
                going = pair[at + size - 2]
                at, key = at[going], (number[going] << 32) | words.code[at[going] + size - 1]
            if size in sizes:
                own = starts[at]
                example, total, _ = _sums(key[own], weight[at[own]])
                place = at[own][example]
                parts = [words.dictionary.take(pa.array(words.code[place + k])) for k in range(size)]
                phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
                out = pa.record_batch([langs.dictionary.take(pa.array(lang[place])), phrase.cast(pa.binary()).cast(pa.string()),
                                       pa.array(np.full(len(place), size, np.int32)), pa.array(total)], ["lang", "phrase", "words", "f"])
                yield from (out.slice(i, 50_000) for i in range(0, len(place), 50_000))
            if size < max(sizes):
                _, _, number = _sums(key, weight[at])


def count_phrases(parse: DataFrame, *sizes: int, pair_filter: np.ndarray | None = None, block: int = BLOCK) -> DataFrame:
    """f, the number of occurrences, of each phrase of ``sizes`` words per
    language. Under a ``pair_filter``, phrases with a pair that doesn't pass are left out."""
    shared = None if pair_filter is None else parse.sparkSession.sparkContext.broadcast(pair_filter)
    counted = parse.mapInArrow(lambda batches: _count(batches, block, sizes, shared and shared.value),
                               "lang string, phrase string, words int, f bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))


def filter_of_pairs(pairs: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """``size`` bits for all phrases of two words in ``pairs``: at most ``size`` / 64
    rows reach the driver."""
    word = lambda k: F.crc32(F.split("phrase", " ")[k].cast("binary"))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _mix(*(batch[name].to_numpy().astype(np.uint64) for name in ("a", "b"))) % np.uint64(size)
            yield pa.record_batch([pa.array((bit >> np.uint64(6)).astype(np.int64)),
                                   pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))], ["at", "bits"])

    found = (pairs.select(word(0).alias("a"), word(1).alias("b")).mapInArrow(bits, "at bigint, bits bigint")
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(size // 64, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def frequent_phrases(docs: DataFrame, least: int, block: int = BLOCK, filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to three words that occur at least ``least`` times in a
    language, with f; and each language's number of words, n."""
    parse = parse_texts(docs, block)
    short = materialize(count_phrases(parse, 1, 2, block=block).where((F.col("words") == 1) | (F.col("f") >= least)))
    words = short.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    short = short.where(F.col("f") >= least)
    passes = filter_of_pairs(short.where("words = 2"), filter_bits)
    long = materialize(count_phrases(parse, 3, pair_filter=passes, block=block).where(F.col("f") >= least))
    return short.unionByName(long), words


def mine_phrases(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000, **sizes: int) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by how strongly
    their words belong together.

    With a = f(phrase), a cut into two parts that occur l and r times scores
    floor(1,000,000 a a / (l r)), and a phrase's weakest cut counts. Phrases that
    occur less than ``least`` times are left out, and so are those that a longer
    one holds in at least ``share`` percent of their occurrences. ``sizes`` are those
    of frequent_phrases and change no result.
    """
    counts, n = frequent_phrases(docs, least, **sizes)
    word = F.split("phrase", " ")
    join = lambda *k: F.concat_ws(" ", *[word[i] for i in k])
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    phrases = counts.where("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(
        F.when(F.col("words") == 2, F.array(cut(1, join(0), join(1))))
        .otherwise(F.array(cut(1, join(0), join(1, 2)), cut(2, join(0, 1), join(2))))).alias("cut"))
    part = lambda name, side: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    cuts = (cuts.select("lang", "phrase", "words", "a", "cut.*")
            .join(part("l", "left"), ["lang", "left"]).join(part("r", "right"), ["lang", "right"]))
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumn("_over", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")) \
        .withColumn("_under", wide("l") * wide("r")).withColumn("score", F.expr("_over div _under"))
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "words", "a", "cut.*")
    held = (phrases.where("words = 3").select("lang", F.explode(F.array(join(0, 1), join(1, 2))).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = (weakest.join(held, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("_longer") * 100 < F.col("a") * share, F.lit(True))))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each share of a language first, so that no task ranks a whole language.
    some = kept.withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = some.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order))).where(F.col("_rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
