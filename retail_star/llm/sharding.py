"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form an indivisible group. The groups are dealt
into cells of bounded size; each cell repeatedly combines its two partial
partitions with the largest spread, largest part to smallest part, until one
is left. What is left of the cells is combined in the same way, in as many
rounds as it takes, so no task ever holds more than a cell.

Defined results: a null text counts as empty (size 1). An empty table gives
no rows. Repeated rows are one group, and each gets a place of its own.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

SHARDS = 8
#: Partial partitions that one task combines, on average.
CELL_UNITS = 10_000
#: Ranges of documents that are numbered side by side in a shard.
NUMBERING_CELLS = 4096


def difference(partial: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows, each with k sums) into one.

    Returns, for every row and position, the part of the combined partition
    that takes that position's members; part 0 is the largest.
    """
    n, k = partial.shape
    order = np.argsort(-partial, axis=1, kind="stable")
    ranked = np.take_along_axis(partial, order, axis=1).tolist()
    heap = [(s[-1] - s[0], i, s) for i, s in enumerate(ranked)]
    heapq.heapify(heap)
    merges: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = [x + y for x, y in zip(left, reversed(right))]
        rank = sorted(range(k), key=lambda i: -sums[i])
        sums = [sums[i] for i in rank]
        heapq.heappush(heap, (sums[-1] - sums[0], n + len(merges), sums))
        merges.append((a, b, rank))
    parts = np.empty((n + len(merges), k), np.int32)
    parts[-1] = np.arange(k)
    for node in range(n + len(merges) - 1, n - 1, -1):
        a, b, rank = merges[node - n]
        parts[a][rank] = parts[node]
        parts[b][[k - 1 - i for i in rank]] = parts[node]
    found = np.empty((n, k), np.int32)
    np.put_along_axis(found, order, parts[:n], axis=1)
    return found


def _combine(units: DataFrame) -> DataFrame:
    """One round: (unit, sums) to (unit, cell, parts), and each cell's sums on
    one of its rows."""
    cells = max(1, math.ceil(units.count() / CELL_UNITS))

    def combine(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("unit", ignore_index=True)
        sums = np.stack(cell["sums"].to_numpy())
        parts = difference(sums)
        total = np.zeros(sums.shape[1], "int64")
        np.add.at(total, parts, sums)
        return pd.DataFrame({"unit": cell["unit"], "cell": cell["cell"], "parts": list(parts),
                             "sums": [total, *[None] * (len(cell) - 1)]})

    return materialize(
        units.withColumn("cell", F.pmod(F.xxhash64("unit"), F.lit(cells))).groupBy("cell")
        .applyInPandas(combine, "unit bigint, cell bigint, parts array<int>, sums array<bigint>"))


def assign_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every group: (group, bytes) to (group, shard)."""
    empty = [F.lit(0).cast("bigint")] * (shards - 1)
    rounds = [_combine(groups.select(F.col("group").alias("unit"), F.array("bytes", *empty).alias("sums")))]
    while (left := rounds[-1].where("sums is not null").select(F.col("cell").alias("unit"), "sums")).count() > 1:
        rounds.append(_combine(left))
    found = rounds.pop().select("unit", "parts")
    while rounds:
        inner = rounds.pop().select("unit", "parts", F.col("cell").alias("_cell"))
        outer = found.select(F.col("unit").alias("_cell"), F.col("parts").alias("_parts"))
        found = inner.join(outer, "_cell").select(
            "unit", F.transform("parts", lambda p: F.col("_parts")[p]).alias("parts"))
    return found.select(F.col("unit").alias("group"), F.col("parts")[0].alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, and its slot,
    gapless from 0 in each shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    placed = (rows.join(assign_groups(groups, shards), "group")
              .withColumn("_cell", F.pmod(F.xxhash64("doc_id", "group"), F.lit(NUMBERING_CELLS))))
    placed = materialize(placed.drop("group"))
    first = (placed.groupBy("shard", "_cell").count().select(
        "shard", "_cell",
        (F.sum("count").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("count")).alias("_first")))
    at = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id", "text_crc32")) - 1
    return (placed.withColumn("_at", at).join(first, ["shard", "_cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_at")).alias("slot")))
