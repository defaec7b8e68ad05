"""Purchase costs with a date from which they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.config import GROSS_MARGIN
from retail_star.operators.joins import join_dimension
from retail_star.operators.running import latest, running_in_groups, sort_once


def cost_sales(fact: DataFrame, dates: DataFrame, costs: DataFrame, margin: float = GROSS_MARGIN) -> DataFrame:
    """The fact with cost, profit and margin from the purchase cost that held on each
    line's date, and ``assumed``: whether the product had none yet, so that the cost follows from
    ``margin`` as before.

    ``costs`` has producto_key, valid_from and unit_cost. Sales and costs are sorted
    together by product and date and the last cost is carried forward, so no sale meets
    all costs of its product. Of several costs from the same day, the highest counts. Null
    costs, products and dates match nothing.
    """
    sold = join_dimension(fact, dates.groupBy("fecha_key").agg(F.min("date").alias("_date")), "fecha_key", ["_date"])
    entries = costs.dropna(subset=["producto_key", "valid_from", "unit_cost"]).select(
        "producto_key", F.col("valid_from").cast("date").alias("_date"), F.col("unit_cost").alias("_cost"), F.lit(False).alias("_sale"))
    both = sold.withColumn("_sale", F.lit(True)).unionByName(entries, allowMissingColumns=True)
    rows = sort_once(both, ["producto_key", "_date", "_sale", "_cost"])
    lines = running_in_groups(rows, ["producto_key"], entry=latest(F.col("_cost"))).where("_sale")
    cost, revenue = F.col("entry.value"), F.col("revenue")
    cogs = F.coalesce(F.col("quantity") * cost, revenue * (1 - margin))
    changed = {"cogs": cogs, "gross_profit": revenue - cogs,
               "gross_margin_pct": F.when(revenue != 0, (revenue - cogs) / revenue)}
    return lines.select(*[changed.get(c, F.col(c)).alias(c) for c in fact.columns], cost.isNull().alias("assumed"))
