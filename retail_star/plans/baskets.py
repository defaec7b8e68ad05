"""Analyses of single customers' and invoices' contents: products bought together,
returned purchases and the countries that customers bought from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.dates import try_parse_invoice_time
from retail_star.operators.cleaning import CLEAN_COLUMNS, canonical_lines, dated_lines, fence_lines, pre_fence_lines
from retail_star.operators.history import customer_periods
from retail_star.operators.normalize import normalize_lines
from retail_star.operators.returns import match_returns, return_lines, take_back
from retail_star.plans.stages import normalized
from retail_star.session import materialize, new_work_dir
from retail_star.sources.tables import read_invoice_lines, read_warehouse_table


def return_sale_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the product."""
    return match_returns(return_lines(canonical_lines(read_invoice_lines(spark, folder))), normalized(spark, folder))


def write_net_sales(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write clean sale lines less the units that came back to ``root/net_sales``, and
    returned units that no sale explains to ``root/returns_without_sale``.

    Unusually large sales take part in the matching, so a cancelled giant order absorbs
    its own return, although cleaning leaves such lines out of the result. A customer keeps all
    units of a product without returns, so only sales of the other products are matched.
    """
    canonical = canonical_lines(raw)
    entering = materialize(pre_fence_lines(canonical).select(*CLEAN_COLUMNS))
    timed = entering.withColumn("invoice_date", try_parse_invoice_time("invoice_date")).where("invoice_date is not null")
    returns = materialize(return_lines(canonical))
    returned = returns.select("customer_id", "stock_code").distinct()
    units = materialize(take_back(returns, normalize_lines(timed).join(returned, ["customer_id", "stock_code"], "left_semi")))
    taken = units.where("not is_return and units > 0").select("line_no", F.col("units").alias("returned_units"))
    lines = normalize_lines(dated_lines(fence_lines(entering))).join(taken, "line_no", "left").fillna(0, ["returned_units"])
    net = F.col("quantity") - F.col("returned_units")
    lines.select("line_no", "invoice_id", "customer_id", "stock_code", "quantity", "returned_units", net.alias("net_quantity"),
                 (net * F.col("unit_price")).alias("net_revenue")).write.mode("errorifexists").parquet(f"{root}/net_sales")
    unexplained = returns.join(units.where("is_return and units > 0").select("line_no", "units"), "line_no")
    unexplained.select("line_no", "invoice_id", "customer_id", "stock_code", F.col("invoice_date").alias("returned_at"), "units") \
        .write.mode("errorifexists").parquet(f"{root}/returns_without_sale")
    return spark.read.parquet(f"{root}/net_sales")


def net_sales_after_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with the units that customers kept."""
    return write_net_sales(spark, read_invoice_lines(spark, folder), new_work_dir(spark, "net_sales"))


def dim_cliente_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each customer bought from one country."""
    return customer_periods(normalized(spark, folder))


def frequent_pairs(fact: DataFrame, per_thousand: int = 1) -> DataFrame:
    """Products sold together on at least ``per_thousand`` of a thousand invoices, in
    both directions, with confidence and lift.

    An invoice counts a product once. No pair is more frequent than its rarer
    product, so rare products are dropped before pairs are formed. The products that
    stay are at most a thousand times as many as an average invoice has, which also
    bounds the pairs of the largest invoice; they are counted where they are formed.
    """
    baskets = materialize(fact.where(F.col("invoice_id").isNotNull()).select("invoice_id", "producto_key").distinct())
    n = baskets.agg(F.count_distinct("invoice_id")).first()[0]
    support = materialize(baskets.groupBy("producto_key").agg(F.count("*").alias("_n")).where(F.col("_n") * 1000 >= per_thousand * n))
    products = (baskets.join(support, "producto_key", "left_semi").groupBy("invoice_id")
                .agg(F.array_sort(F.collect_list("producto_key")).alias("products")))
    first = products.select("products", F.posexplode("products").alias("_at", "a"))
    pairs = (first.select("a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("invoices_both"))
             .where(F.col("invoices_both") * 1000 >= per_thousand * n))
    both = pairs.select("invoices_both", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    own = support.select(F.col("producto_key").alias("a"), F.col("_n").alias("_a"))
    other = support.select(F.col("producto_key").alias("b"), F.col("_n").alias("_b"))
    return both.select("p.*", "invoices_both").join(own, "a").join(other, "b").select(
        F.col("a").alias("producto_key"), F.col("b").alias("other_key"), "invoices_both",
        (F.col("invoices_both") / F.col("_a")).alias("confidence"),
        (F.col("invoices_both") * float(n) / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Support, confidence and lift of every frequent pair of products."""
    codes = read_warehouse_table(spark, folder, "dim_producto").groupBy("producto_key").agg(F.min("stock_code").alias("stock_code"))
    others = codes.withColumnsRenamed({"producto_key": "other_key", "stock_code": "other_stock_code"})
    pairs = frequent_pairs(read_warehouse_table(spark, folder, "fact_ventas"))
    return pairs.join(codes, "producto_key", "left").join(others, "other_key", "left").select(
        "producto_key", "other_key", "stock_code", "other_stock_code", "invoices_both", "confidence", "lift")
