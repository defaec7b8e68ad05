"""Care of a published star: what a merge restates, loading a backlog month by month,
joining customers held twice, and a demand forecast from what was sold."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.operators.changes import apply_changes, differing_parts, row_changes
from retail_star.operators.cleaning import canonical_lines, mark_few_duplicates
from retail_star.operators.costs import cost_sales
from retail_star.operators.forecast import HORIZON, forecast_demand, month_number
from retail_star.operators.joins import join_dimension
from retail_star.plans.jobs import (
    DEFAULT_DATABASE, adopt_warehouse, current_star, fact_part, fingerprints_by, folders_of_parts, merge_batch, merge_once)
from retail_star.session import materialize, new_work_dir
from retail_star.sinks.publish import PART, publish_tables, published_paths
from retail_star.sources.tables import STAR_SCHEMAS, read_invoice_lines, read_table, read_warehouse, read_warehouse_table


#: Periods of arrival, as date patterns that sort in order of time.
MONTHS, QUARTERS = "yyyy-MM", "yyyy-Q"


def _new_database(purpose: str) -> str:
    return f"retail_{purpose}_{uuid.uuid4().hex[:12]}"


def restated_months(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], batch_fact: DataFrame) -> DataFrame:
    """Lines and revenue per month in two versions of the star, between which
    ``batch_fact`` was merged. A month is restated if it had lines before and
    lost or gained some. Each fact is summed per day before days become months."""
    count, none = F.count("*"), F.lit(0).cast("bigint")
    merged = batch_fact.where("invoice_id is not null").select("invoice_id", F.lit(True).alias("_replaced")).distinct()
    measures = ("lines_before", "lines_removed", "lines_added", "lines_after", "revenue_before", "revenue_after")

    def per_day(fact: DataFrame, **found: Column) -> DataFrame:
        days = fact.groupBy("fecha_key").agg(*[c.alias(name) for name, c in found.items()])
        return days.select("fecha_key", *[F.col(m) if m in found else none.alias(m) for m in measures])

    days = per_day(before["fact_ventas"].join(merged, "invoice_id", "left"), lines_before=count,
                   lines_removed=F.count("_replaced"), revenue_before=F.sum("revenue"))
    days = days.unionByName(per_day(after["fact_ventas"], lines_after=count, revenue_after=F.sum("revenue")))
    days = days.unionByName(per_day(batch_fact, lines_added=count))
    months = join_dimension(days, after["dim_fecha"], "fecha_key", ["year", "month"]).groupBy("year", "month").agg(
        *[F.sum(m).alias(m) for m in measures])
    changed = (F.col("lines_before") > 0) & (F.col("lines_removed") + F.col("lines_added") > 0)
    return months.withColumn("restated", changed)


def warehouse_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the folder's raw lines changes in months published before."""
    root = adopt_warehouse(spark, folder, "restatement")
    before = current_star(spark, root)
    batch_fact = merge_batch(spark, read_invoice_lines(spark, folder), root, _new_database("restatement"))
    return restated_months(before, current_star(spark, root), batch_fact)


def _delivered_lines(backlog: DataFrame, period: str) -> DataFrame:
    """Raw lines without copies over the whole backlog, with the period in which they arrived."""
    first = mark_few_duplicates(canonical_lines(backlog)).where(~F.col("_duplicate")).drop("_duplicate")
    return first.withColumn("_delivery", F.date_format("received_at", period))


def delivery_fingerprints(backlog: DataFrame, period: str = MONTHS) -> dict[str, str]:
    """Fingerprints of the batches that :func:`deliveries_of` gives, without writing their lines."""
    return fingerprints_by(_delivered_lines(backlog, period), "_delivery")


def deliveries_of(spark: SparkSession, backlog: DataFrame, period: str = MONTHS) -> dict[str, DataFrame]:
    """Raw lines without copies, by the period in which they arrived, in order of time.
    Copies are dropped over the whole backlog."""
    delivered = _delivered_lines(backlog, period)
    path = new_work_dir(spark, "backlog")
    delivered.write.partitionBy("_delivery").parquet(path)
    lines = spark.read.schema(delivered.schema).parquet(path)
    names = [row[0] for row in lines.select("_delivery").distinct().orderBy("_delivery").collect()]
    return {name: lines.where(F.col("_delivery") == name).drop("_delivery") for name in names}


def backfill(spark: SparkSession, backlog: DataFrame, root: str, database: str = DEFAULT_DATABASE, period: str = MONTHS) -> None:
    """Merge a backlog of raw lines into the star under ``root``, one month of arrival (or
    other ``period``) after the other, as the regular merges would have done.

    Copies are dropped over the whole backlog first. Each merge is published with a
    note of its lines, so a backfill that was stopped, or has finished, leaves
    out what it has merged when it runs again.
    """
    for lines in deliveries_of(spark, backlog, period).values():
        merge_once(spark, lines, root, database)


def warehouse_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The published fact after the folder's raw lines were merged month by month."""
    root = adopt_warehouse(spark, folder, "backfill")
    backfill(spark, read_invoice_lines(spark, folder), root, _new_database("backfill"))
    return current_star(spark, root)["fact_ventas"]


def customer_redirects(customers: DataFrame) -> DataFrame:
    """cliente_key, customer_id and kept_key of every customer: ids that differ only in
    the suffix .0 of a number are one account, whose smallest key is kept."""
    account = F.regexp_replace("customer_id", r"^([0-9]+)\.0\z", "$1")
    customers = customers.select("cliente_key", "customer_id", account.alias("_account"))
    kept = customers.groupBy("_account").agg(F.min("cliente_key").alias("kept_key"))
    return customers.join(kept, "_account").select("cliente_key", "customer_id", "kept_key")


def join_customer_twins(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish the star under ``root`` with one customer per account, and its sales under
    that customer's key. Dimension and fact are published together, so a stopped run
    changes nothing, and a second run finds nothing to join.

    Returns each former customer with kept_key and the lines and revenue it had.
    """
    star = current_star(spark, root)
    redirects = materialize(customer_redirects(star["dim_cliente"]))
    moved = redirects.where("cliente_key <> kept_key").select("cliente_key", "kept_key")
    fact = star["fact_ventas"]
    joined = fact.join(moved, "cliente_key", "left").withColumn("cliente_key", F.coalesce("kept_key", "cliente_key"))
    customers = star["dim_cliente"].join(moved, "cliente_key", "left_anti")
    sales = materialize(fact.groupBy("cliente_key").agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue")))
    publish_tables(spark, {**star, "dim_cliente": customers.select(*star["dim_cliente"].columns), "fact_ventas": joined.select(*fact.columns)},
                   f"{root}/warehouse", database, batch="customer twins")
    return redirects.join(sales, "cliente_key", "left").fillna(0, ["lines", "revenue"])


def warehouse_merge_customer_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Joins the customers held twice after the folder's raw lines were merged."""
    root, database = adopt_warehouse(spark, folder, "twins"), _new_database("twins")
    merge_batch(spark, read_invoice_lines(spark, folder), root, database)
    return join_customer_twins(spark, root, database)


def sync_copy(spark: SparkSession, star: Mapping[str, DataFrame], root: str, database: str = DEFAULT_DATABASE) -> dict[str, DataFrame]:
    """Bring the copy of a star published under ``root`` up to date with ``star`` by the
    rows that changed. Returns each table's changes.

    Months of the fact that are the same in both are told by their hash sums and neither
    compared row by row nor written. The changed copy is compared with ``star`` before its
    readers see it, all tables together; a sync that stops before leaves the old copy.
    """
    held, folders = current_star(spark, root), published_paths(spark, f"{root}/warehouse")
    changes, written, kept = {}, {}, {}
    for name, old in held.items():
        part = fact_part() if name == "fact_ventas" else F.lit(0)
        parts = set(differing_parts(old, star[name], part))
        among = part.isin(*parts)
        changes[name] = materialize(row_changes(old.where(among), star[name].where(among)))
        if not parts:
            kept[name] = folders[name]
        elif name != "fact_ventas" or star[name].isEmpty():
            written[name] = apply_changes(old, changes[name])
        else:
            stale = folders_of_parts(folders[name], parts)
            rows = read_table(spark, stale, STAR_SCHEMAS[name]) if stale else old.limit(0)
            written[name] = apply_changes(rows, changes[name]).withColumn(PART, part)
            kept[name] = [folder for folder in folders[name] if folder not in stale]

    def same(copy: dict[str, DataFrame]) -> bool:
        return not any(differing_parts(copy[name].select(*star[name].columns), star[name], F.lit(0)) for name in written)

    if written and not publish_tables(spark, written, f"{root}/warehouse", database, accept=same, kept=kept):
        raise RuntimeError("the changed copy differs from the star, so the old copy stays")
    return changes


def warehouse_copy_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's changes that bring a copy of the published star up to date, after the folder's
    raw lines were merged and customers held twice were joined."""
    root, copy = adopt_warehouse(spark, folder, "synced"), new_work_dir(spark, "copy")
    publish_tables(spark, read_warehouse(spark, folder), f"{copy}/warehouse", _new_database("copy"))
    database = _new_database("synced")
    merge_batch(spark, read_invoice_lines(spark, folder), root, database)
    join_customer_twins(spark, root, database)
    return sync_copy(spark, current_star(spark, root), copy, _new_database("copy"))["fact_ventas"]


def publish_actual_costs(spark: SparkSession, costs: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish the star under ``root`` with the purchase costs that held on each sale's
    date instead of the assumed margin. Returns the new fact, which also tells where the
    cost is still assumed. Running it again changes nothing."""
    star = current_star(spark, root)
    fact = materialize(cost_sales(star["fact_ventas"], star["dim_fecha"], costs))
    publish_tables(spark, {**star, "fact_ventas": fact}, f"{root}/warehouse", database, batch="purchase costs")
    return fact


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units per product for the last three months of sales, beside what was
    sold then and a year before."""
    dates = read_warehouse_table(spark, folder, "dim_fecha")
    sold = join_dimension(read_warehouse_table(spark, folder, "fact_ventas"), dates, "fecha_key", ["year", "month"])
    monthly = materialize(sold.groupBy("producto_key", month_number(F.col("year"), F.col("month")).alias("month"))
                          .agg(F.sum("quantity").alias("units")))
    first = (monthly.agg(F.max("month")).first()[0] or 0) - HORIZON + 1
    units = lambda name, shift: monthly.select("producto_key", (F.col("month") + shift).alias("month"), F.col("units").alias(name))
    found = forecast_demand(monthly, first).join(units("actual", 0), ["producto_key", "month"], "left").join(
        units("last_year", 12), ["producto_key", "month"], "left").fillna(0, ["actual", "last_year"])
    return found.select(F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
                        "producto_key", "actual", "last_year", "forecast")
