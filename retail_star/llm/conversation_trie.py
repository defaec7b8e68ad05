"""Prefix trie of conversations, for training on shared openings once.

A node is a distinct row of first turns; the conversations that start with it are
its members. Conversations are first grouped by blocks of BLOCK_TURNS turns: a
block's digest and that of all blocks before it decide which conversations are still
together. Only where different blocks follow the same opening are their turns
compared one by one; everywhere else one example gives the nodes inside a block.

Sums over subtrees need no walk through the trie. Each node belongs to its smallest
member. A conversation's own nodes form the end of its path, so a subtree holds all
own nodes of its members, except those of its smallest member that lie above it.

Long conversations and popular openings are spread over tasks: running values
inside a conversation are carried over the partitions of a sort, and everything
else is summed before it is shuffled.

Defined results: turns are ordered by turn (null first), then role and text; null
roles and texts are empty, and repeated rows are turns of their own. Turns
without a conv_id are left out. Extra columns are ignored. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

BLOCK_TURNS = 8
#: Ends are written down for so many neighbouring conv_ids together (a power of 2).
IDS_AT_ONCE_BITS = 12

NODE = ["depth", "a", "b"]


def in_order(df: DataFrame, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of ``df``, sorted over all partitions and written once, with
    each row's place in ``_row`` and its partition in ``_part``."""
    rows = materialize(df.orderBy(*order).select(*keep, F.monotonically_increasing_id().alias("_row")))
    return rows.withColumn("_part", F.shiftright("_row", 33))


def running(rows: DataFrame, key: str, **values: tuple[Callable, Column, Callable]) -> DataFrame:
    """Adds running values over the rows of each ``key``, in the order of ``_row``.

    A value is (aggregate, column, how two results are put together). Each
    partition runs by itself, and what a key had before is carried in: few rows, as
    few keys lie in more than one partition of a sort.
    """
    own = Window.partitionBy("_part", key).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part", key).agg(*[f(x).alias(name) for name, (f, x, _) in values.items()])
    carried = totals.select("_part", key, F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy("_part")).alias("_more"), *[
        f(name).over(before).alias(f"_{name}") for name, (f, _, _) in values.items()]).where("_more")
    out = rows.withColumns({name: f(x).over(own) for name, (f, x, _) in values.items()}).join(carried, ["_part", key], "left")
    return out.withColumns({name: F.when(F.col("_more"), plus(F.col(f"_{name}"), F.col(name))).otherwise(F.col(name))
                            for name, (_, _, plus) in values.items()}).drop("_more", *[f"_{name}" for name in values])


def placed_turns(conversations: DataFrame, *keep: Column | str) -> DataFrame:
    """``keep`` of every turn, with ``place``, its number in its conversation from 1."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = in_order(turns, ["conv_id", "turn", "role", "text"], ["conv_id", *keep])
    return running(rows, "conv_id", place=(F.sum, F.lit(1), lambda x, y: x + y))


def conversation_blocks(conversations: DataFrame) -> DataFrame:
    """Every conversation's blocks: the digest (a, b) of all turns before each, its
    own one, and its turns. Two independent 64-bit halves make chance matches implausible."""
    turns = placed_turns(conversations, *[F.xxhash64(F.lit(salt), "role", "text").alias(name) for salt, name in ((1, "a"), (2, "b"))],
                         F.octet_length("text").cast("bigint").alias("bytes"))
    turns = turns.withColumns({name: F.xxhash64("place", name) for name in "ab"})
    blocks = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.min("_row").alias("_row"), F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"),
        F.array_sort(F.collect_list(F.struct("place", "a", "b", "bytes"))).alias("turns"))
    both = lambda x, y: x.bitwiseXOR(y)
    blocks = running(blocks.withColumn("_part", F.shiftright("_row", 33)), "conv_id",
                     a=(F.bit_xor, F.col("own_a"), both), b=(F.bit_xor, F.col("own_b"), both))
    return materialize(blocks.select("conv_id", "block", both(F.col("a"), F.col("own_a")).alias("a"),
                                     both(F.col("b"), F.col("own_b")).alias("b"), "own_a", "own_b", "turns"))


def trie_nodes(blocks: DataFrame, **sums: Column) -> DataFrame:
    """One row per node below the root: depth and digest, the parent's digest, bytes
    of the last text, the smallest member, and ``sums`` over the members."""
    opening = ["block", "a", "b"]
    different = blocks.groupBy(*opening, "own_a", "own_b", F.size("turns").alias("size")).agg(
        F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"), *[F.sum(x).alias(name) for name, x in sums.items()])
    following = different.groupBy(*opening).agg(F.count("*").alias("_following"))
    until = lambda end, half: F.aggregate(F.slice("turns", F.lit(1), end), F.col(half), lambda s, t: s.bitwiseXOR(t[half])).alias(half)
    digest = lambda end: F.struct(until(end, "a"), until(end, "b"))
    nodes = F.transform("turns", lambda t, i: F.struct(
        t["place"].alias("depth"), digest(i + 1).alias("own"), digest(i).alias("parent"), t["bytes"].alias("bytes")))
    nodes = different.join(following, opening).select(
        F.explode(nodes).alias("node"), "conv_id", "_following", *sums).select("node.depth", "node.own.*", "node.parent", "node.bytes",
                                                                               "conv_id", "_following", *sums)
    alone = nodes.where("_following = 1").drop("_following")
    merged = nodes.where("_following > 1").groupBy(*NODE).agg(
        F.first("parent").alias("parent"), F.first("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in sums])
    return alone.unionByName(merged)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conv_ids of each node, whose rows follow each other."""
    node, state = None, None
    finished: list[tuple] = []

    def out() -> pa.RecordBatch:
        columns = list(zip(*finished)) or [(), (), (), ()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                               [*NODE, "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                state.update(b",")
            else:
                if state:
                    finished.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield out()
        finished.clear()
    if state:
        finished.append((*node, state.hexdigest()))
        yield out()


def ends_of_nodes(ends: DataFrame) -> DataFrame:
    """Per node, a digest of the ascending conv_ids of the conversations that end
    there. Ids are written down in parallel; only the digest runs through them in turn."""
    group = F.shiftright("conv_id", IDS_AT_ONCE_BITS).alias("_group")
    texts = ends.groupBy(*NODE, group).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "_group").select(*NODE, "ids")
            .mapInArrow(_end_digests, "depth bigint, a bigint, b bigint, ends_sha256 string"))


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``conversations`` (conv_id, turn, role, text).

    conv_id is the smallest member and parent_conv_id the parent's. n_convs counts
    members, n_children and n_leaves nodes. saved_tokens sums, over the subtree, the
    bytes of a node's last text for each member but one. ends_sha256 is a digest of the
    conv_ids that end at the node. ``conv_ids`` names all conversations if some have no turn.
    """
    blocks = conversation_blocks(conversations)
    last = blocks.groupBy("conv_id").agg(F.max(F.struct(
        F.element_at("turns", -1)["place"].alias("depth"), F.col("a").bitwiseXOR(F.col("own_a")).alias("a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))).alias("end")).select("conv_id", "end.*")
    if conv_ids is not None:
        known = conv_ids.where("conv_id is not null").select("conv_id").distinct()
        last = known.join(last, "conv_id", "left").fillna(0, NODE)
    last = materialize(last)
    root = last.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *[F.lit(0).cast("bigint").alias(name) for name in NODE],
        F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("bigint").alias("bytes"), "conv_id", "n_convs")
    nodes = materialize(root.unionByName(trie_nodes(blocks, n_convs=F.lit(1))))
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), "parent.*").groupBy(*NODE).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).withColumn("_saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = running(in_order(nodes, ["conv_id", "depth"], nodes.columns), "conv_id", _until=(F.sum, F.col("_saved"), lambda x, y: x + y))
    own = materialize(nodes.groupBy("conv_id").agg(F.sum("_saved").alias("_own_saved"),
                                                   F.count_if(F.col("n_children") == 0).alias("_own_leaves")))
    sums = {"_all_saved": F.col("_own_saved"), "_all_leaves": F.col("_own_leaves")}
    below = trie_nodes(blocks.join(own, "conv_id", "left").fillna(0, ["_own_saved", "_own_leaves"]), **sums).select(*NODE, *sums)
    whole = own.agg(*[F.sum(x).alias(name) for name, x in sums.items()]).select(
        *[F.lit(0).cast("bigint").alias(name) for name in NODE], *sums)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.struct("a", "b").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(below.unionByName(whole), NODE).join(parents, ["depth", "parent"], "left")
             .join(ends_of_nodes(last), NODE, "left"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("_all_leaves").alias("n_leaves"),
        (F.col("_all_saved") - F.col("_until") + F.col("_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
