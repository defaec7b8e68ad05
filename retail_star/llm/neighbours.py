"""Nearest neighbours by collision counting on single projections.

Vectors are scaled to length one and dealt into blocks. A block keeps one
sorted array for each random projection. A query opens a window around its
own value in every array and widens all of them together (the same arrays serve
every width). Vectors that lie in the windows of enough projections are verified
by their exact cosine; the others are never compared with the query.

The windows widen until about a fifth of the block is verified. The nearer a vector,
the narrower the windows in which it collides often enough, so the nearest come
first. A sample of the block tells at which width a fifth collides, which saves
counting at every narrower width.

Defined results: vectors that are null, zero, or hold null or non-finite
components take no part; vectors of other lengths than the query's are no
candidates. Rows that repeat a vec_id count once, with their best score, and
never match themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: At most 255, so that a count of collisions fits in a byte.
PROJECTIONS = 240
#: Share of the projections in whose windows a vector must lie to be verified.
COLLISION_SHARE = 0.6
#: Share of a block at which its windows stop widening.
VERIFIED_SHARE = 0.2
SAMPLE = 256
WIDENING = 1.25
#: More than single precision can err in a cosine.
ROUNDING = 1e-5
BLOCK_ROWS = 8192
#: Queries that visit a block together.
BLOCK_QUERIES = 8192

FOUND = "query_id bigint, vec_id bigint, score double"


class Block:
    """The sorted projection arrays of one block of vectors.

    Beside each sorted array stands every vector's rank in it, so a window
    (a run of ranks) is matched with all vectors by one comparison.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.verified = 0  # vectors compared with queries so far
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        units = vectors / self.norms[:, None]
        self._units = units.astype(np.float32)
        self._axes = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        values = (units @ self._axes).T
        order = np.argsort(values, axis=1, kind="stable")
        self._sorted = np.take_along_axis(values, order, axis=1)
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids), dtype=self._ranks.dtype)[None, :], axis=1)
        self._sample = values[:, ::-(-len(ids) // SAMPLE)].T.astype(np.float32)

    def _first_width(self, at: np.ndarray) -> float:
        """Half the width of the windows in which enough of the sample collides."""
        needed = math.ceil(COLLISION_SHARE * PROJECTIONS) - 1
        collides_from = np.partition(np.abs(self._sample - at.astype(np.float32)), needed, axis=1)[:, needed]
        last = int(VERIFIED_SHARE * (len(collides_from) - 1))
        return float(np.partition(collides_from, last)[last])

    def _windows(self, at: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First rank and length of each query's window in each projection."""
        low = [np.searchsorted(s, x - half) for s, x in zip(self._sorted, at.T)]
        high = [np.searchsorted(s, x + half, "right") for s, x in zip(self._sorted, at.T)]
        low, high = np.array(low, self._ranks.dtype).T, np.array(high, self._ranks.dtype).T
        return low[:, :, None], (high - low)[:, :, None]

    def _colliding(self, low: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The vectors that lie in enough of a query's windows."""
        inside = self._ranks - low < length  # ranks below the window wrap around
        hits = inside.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return np.flatnonzero(hits >= COLLISION_SHARE * PROJECTIONS)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and ids and cosines of the k nearest found,
        nearest first and ties to smaller ids."""
        norms = np.sqrt((queries * queries).sum(axis=1))
        units = queries / norms[:, None]
        at, units = units @ self._axes, units.astype(np.float32)
        half = np.array([self._first_width(x) for x in at]) + ROUNDING
        waiting, enough = np.arange(len(queries)), min(k + 1, len(self.ids))
        while len(waiting):
            later = []
            for q, low, length in zip(waiting, *self._windows(at[waiting], half[waiting])):
                found = self._colliding(low, length)
                if len(found) < enough:
                    later.append(q)
                    continue
                self.verified += len(found)
                scores = self._units.take(found, axis=0) @ units[q]
                scores[self.ids[found] == query_ids[q]] = -np.inf
                last = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                best = found[(scores >= last - ROUNDING) & (scores > -np.inf)]
                # Summed row by row, so that equal vectors get exactly equal scores.
                exact = (self.vectors[best] * queries[q]).sum(axis=1) / (self.norms[best] * norms[q])
                first = np.lexsort((self.ids[best], -exact))[:k]
                yield query_ids[q], self.ids[best[first]], exact[first]
            waiting = np.array(later, int)
            half[waiting] *= WIDENING


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in double precision, scaled by its largest component."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    return (vectors.select("vec_id", values.alias("v")).where(finite & (largest > 0))
            .withColumn("v", F.when(largest.between(1e-100, 1e100), F.col("v"))
                        .otherwise(F.transform("v", lambda x: x / largest))))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for every query, nearest first and
    ties to the smaller vec_id: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding. Every query visits every block, in
    groups, and brings back at most k vectors from each.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    key = ["width", "block", "part"]
    left = vectors.select(F.size("v").alias("width"), block.alias("block"), every(groups).alias("part"), "vec_id", "v")
    right = queries.select(F.size("v").alias("width"), every(blocks).alias("block"), group.alias("part"), "vec_id", "v")

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id")
            held = Block(rows["vec_id"].to_numpy("int64"), np.stack(rows["v"].to_numpy()))
            found = list(held.nearest(asked["vec_id"].to_numpy("int64"), np.stack(asked["v"].to_numpy()), k))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids, scores = zip(*found)
        return pd.DataFrame({"query_id": np.repeat(query_ids, [len(i) for i in ids]),
                             "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
