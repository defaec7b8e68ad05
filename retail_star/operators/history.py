"""Customer dimension with history: one row per period with the same country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.operators.running import latest, running_in_groups, sort_once, total


def customer_periods(lines: DataFrame) -> DataFrame:
    """The periods in which each customer bought from one country.

    Lines without a country are left out. A customer's lines are taken in the order of
    their invoice time (then line_no), however late they arrived. Each change of
    country starts a period, which lasts until the next one; the last one is open.
    """
    customer, order = ["customer_id"], ["customer_id", "invoice_date", "line_no"]
    rows = sort_once(lines.where(F.col("country").isNotNull()), order, [*order, "country"])
    rows = running_in_groups(rows, customer, exclusive=True, before=latest(F.col("country")))
    changes = F.when(F.col("before.value") == F.col("country"), 0).otherwise(1)
    numbered = running_in_groups(rows.withColumn("_change", changes), customer, period_no=total(F.col("_change")))
    periods = numbered.groupBy("customer_id", "period_no").agg(
        F.first("country").alias("country"), F.min("invoice_date").alias("valid_from"), F.count("*").alias("lines"))
    following = periods.select("customer_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["customer_id", "period_no"], "left").select(
        "customer_id", "period_no", "country", "valid_from", "valid_to", "lines")
