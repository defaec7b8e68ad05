"""Chat formatting: logged snapshots collapse to the whole conversation.

Logs often hold a conversation again after every turn. Each turn gets a
running hash of the turns up to it, so a conversation that another one
continues has its last hash among the other's earlier ones. An anti-join
keeps the conversations that nothing continues, and only those are rendered.

Defined results: a null role or text is a value of its own when compared, and
renders as "unknown" or an empty text. A role mark <| written in a
text gets a backslash inside, and so does each of <|>\\ in a role behind it, so no text can
pass for a turn, and the turns can be read back. Exactly repeated rows count once. Turns with the same
number follow each other by role and text. Of conversations with the same
turns, the one with the smallest conv_id stays. Turns with a null conv_id are one
conversation, whose conv_id stays null. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Every distinct turn with its place and the hash of the turns up to it.

    The hash combines hashes of (place, role, text), so it depends on the
    order; two independent 64-bit halves make chance matches implausible.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.lit(0), F.col("place"), F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return placed.select("*", *[
        F.bit_xor(F.xxhash64(F.lit(salt), *parts)).over(until).alias(name)
        for salt, name in ((1, "hash_a"), (2, "hash_b"))])


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """conv_id and turn count of the conversations that no other continues,
    with the number of snapshots of the same turns that each stands for."""
    key = ["place", "hash_a", "hash_b"]
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last")).select("conv_id", "last.*")
    distinct = whole.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    length = whole.select(F.col("conv_id").alias("_conv_id"), F.col("place").alias("turns"))
    continued = (prefixes.join(length, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
                 .where("place < turns").select(*key).distinct())
    return distinct.join(continued, key, "left_anti").select(
        "conv_id", F.col("place").alias("n_turns"), "copies")


def format_chats(conversations: DataFrame) -> DataFrame:
    """One rendered text per maximal conversation."""
    prefixes = materialize(turn_prefixes(conversations))
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "_conv_id")
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"([<|>\\])", r"$1\\")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*)\|", r"<\\$1|")
    shown = F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))
    texts = (prefixes.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).groupBy("conv_id", "n_turns", "copies")
             .agg(F.array_sort(F.collect_list(F.struct("place", shown.alias("shown")))).alias("turns")))
    return texts.select("conv_id", "n_turns", "copies", F.array_join("turns.shown", "").alias("text"))
