"""Connected components of links between ids, by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.session import materialize


def _follow(steps: DataFrame) -> DataFrame:
    """Replace each step (id, up) by two of them."""
    on = steps.select(F.col("id").alias("_id"), F.col("up").alias("_up"))
    return steps.join(on, F.col("up") == F.col("_id")).select("id", F.col("_up").alias("up"))


def components(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id of its component: (id, class_id).

    ``links`` has columns a and b. In each round an id moves to its smallest
    neighbour, and links are redrawn between where their ends have moved, until
    none joins two different ids. Hot ids are pre-aggregated or split by Spark.
    """
    links, rounds = materialize(links.where("a != b").distinct()), []
    while not links.isEmpty():
        both = links.select(F.col("a").alias("id"), "b").unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("b")))
        steps = both.groupBy("id").agg(F.min("b").alias("up")).withColumn("up", F.least("id", "up"))
        steps = materialize(_follow(_follow(materialize(steps))))
        rounds.append(steps)
        a, b = (steps.select(F.col("id").alias(c), F.col("up").alias(f"up_{c}")) for c in "ab")
        moved = links.join(a, "a").join(b, "b").where("up_a != up_b")
        links = materialize(moved.select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b")).distinct())
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
    found = rounds[0]
    for steps in rounds[1:]:
        on = steps.select(F.col("id").alias("_id"), F.col("up").alias("_up"))
        found = found.join(on, F.col("up") == F.col("_id"), "left").select("id", F.coalesce("_up", "up").alias("up"))
    return found.withColumnRenamed("up", "class_id")
