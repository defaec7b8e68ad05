"""Products to offer to each customer: what many customers buy, and more so what is
often sold together with something that the customer has bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.operators.forecast import month_number
from retail_star.operators.joins import join_dimension
from retail_star.operators.keys import assign_keys
from retail_star.plans.baskets import frequent_pairs
from retail_star.session import materialize
from retail_star.sources.tables import read_warehouse_table

OFFERS = 10
#: Products that count as going with another one, those sold together most beyond chance.
COMPANIONS = 20
#: Joint invoices added to what was seen and to what chance gives, so few invoices prove little.
PRIOR_INVOICES = 20


def companions(sales: DataFrame) -> DataFrame:
    """producto_key, other_key and boost: how many times as often as by chance the other
    product is sold along, for at most COMPANIONS others of each product."""
    boost = (F.col("invoices_both") + PRIOR_INVOICES) / (F.col("invoices_both") / F.col("lift") + PRIOR_INVOICES)
    best = Window.partitionBy("producto_key").orderBy(F.desc("boost"), "other_key")
    return (frequent_pairs(sales).select("producto_key", "other_key", boost.alias("boost")).where("boost > 1")
            .withColumn("_at", F.row_number().over(best)).where(F.col("_at") <= COMPANIONS).drop("_at"))


def recommend(sales: DataFrame, offers: int = OFFERS) -> DataFrame:
    """cliente_key, rank and producto_key: the best ``offers`` products that each customer of
    ``sales`` hasn't bought, or all of them if there are fewer.

    A product's score is its number of customers times its largest boost by something
    the customer has bought. A customer of n products surely lacks ``offers`` of the
    n + ``offers`` most popular ones, so candidates grow with the sales, not with
    customers times products.
    """
    bought = materialize(sales.where("cliente_key is not null and producto_key is not null").select("cliente_key", "producto_key").distinct())
    popular = materialize(bought.groupBy("producto_key").agg(F.count("*").alias("customers")))
    ranked = assign_keys(popular, "place", [F.desc("customers"), "producto_key"])
    sizes = bought.groupBy("cliente_key").agg(F.count("*").alias("n"))
    common = (sizes.select("cliente_key", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n") + offers)).alias("place"))
              .join(ranked, "place").select("cliente_key", "producto_key", F.lit(1.0).alias("boost")))
    related = bought.join(materialize(companions(sales)), "producto_key").select("cliente_key", F.col("other_key").alias("producto_key"), "boost")
    candidates = common.unionByName(related).groupBy("cliente_key", "producto_key").agg(F.max("boost").alias("boost"))
    new = candidates.join(bought, ["cliente_key", "producto_key"], "left_anti").join(popular, "producto_key")
    best = Window.partitionBy("cliente_key").orderBy(F.desc(F.col("customers") * F.col("boost")), "producto_key")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers).select("cliente_key", "rank", "producto_key")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer, learnt from all months but the last, and whether the
    customer bought them in the last."""
    dates = read_warehouse_table(spark, folder, "dim_fecha")
    sold = join_dimension(read_warehouse_table(spark, folder, "fact_ventas"), dates, "fecha_key", ["year", "month"]).select(
        "invoice_id", "cliente_key", "producto_key", month_number(F.col("year"), F.col("month")).alias("month"))
    last = sold.agg(F.max("month")).first()[0] or 0
    kept = sold.where(F.col("month") == last).select("cliente_key", "producto_key", F.lit(True).alias("bought")).distinct()
    return recommend(sold.where(F.col("month") < last)).join(kept, ["cliente_key", "producto_key"], "left").select(
        "cliente_key", "rank", "producto_key", F.coalesce("bought", F.lit(False)).alias("bought"))
