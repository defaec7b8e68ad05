"""Take faulty deliveries back out of a published star.

A merge replaces sales of the same invoices, and copies of a line count only in the
delivery that brought them first. So a delivery can't be undone by deleting its rows.
Instead the fact goes back to the version before the first merge that would have been
different, and later deliveries are merged again without the withdrawn lines. Months that
no such merge touches keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.operators.joins import join_dimension
from retail_star.plans.jobs import (
    DEFAULT_DATABASE, adopt_warehouse, batch_fingerprint, current_star, fact_part, merge_batch)
from retail_star.plans.maintenance import MONTHS, QUARTERS, backfill, deliveries_of, delivery_fingerprints
from retail_star.session import new_work_dir, side_by_side
from retail_star.sinks.publish import PART, publications, publish_tables, published_paths, quote_ident, record_run
from retail_star.sources.tables import STAR_SCHEMAS, read_invoice_lines, read_table

#: Note of a publication that took deliveries back; the deliveries that stay follow it.
WITHDRAWAL = "withdrawal"


def _fingerprints(deliveries: dict[str, DataFrame]) -> dict[str, str]:
    return side_by_side({name: partial(batch_fingerprint, lines) for name, lines in deliveries.items()})


def withdraw_deliveries(spark: SparkSession, backlog: DataFrame, withdrawn: Collection[str], root: str,
                        database: str = DEFAULT_DATABASE, period: str = MONTHS) -> None:
    """Publish the star under ``root`` as if the ``withdrawn`` deliveries had never been merged.

    ``backlog`` holds the raw lines of all deliveries merged so far, the withdrawn ones too,
    and ``period`` tells deliveries apart, both as in ``backfill``. ``withdrawn`` names all
    deliveries that are to be out, earlier withdrawals included. Dimension rows stay, with
    their keys. The corrected star is published at once, so a stopped run changes nothing,
    and a second run finds nothing to do. A backfill of the same backlog doesn't bring
    withdrawn deliveries back.

    Fails if the star was also published with other changes than these deliveries,
    since going back would lose them.
    """
    warehouse = f"{root}/warehouse"
    history = publications(spark, warehouse)
    before = delivery_fingerprints(backlog, period)
    noted = set().union(*[batches for batches, _ in history])
    left = backlog.where(~F.date_format("received_at", period).isin(*withdrawn))
    deliveries = {name: lines for name, lines in deliveries_of(spark, left, period).items() if before[name] in noted}
    after = _fingerprints(deliveries)
    if history[-1][0] == {WITHDRAWAL, *after.values()} or not noted & {before[name] for name in withdrawn if name in before}:
        return
    others = set().union(*[batches for batches, _ in history if WITHDRAWAL not in batches]) - {*before.values(), *after.values()}
    if others:
        raise ValueError(f"the star also holds changes from elsewhere: {sorted(others)}")

    same = 0
    for (batches, _), name in zip(history[1:], deliveries):
        if batches != {after[name]}:
            break
        same += 1
    again = new_work_dir(spark, "withdrawal")
    record_run(spark, f"{again}/warehouse", uuid.uuid4().hex,
               {**published_paths(spark, warehouse), "fact_ventas": history[same][1]["fact_ventas"]})
    scratch = f"retail_withdrawal_{uuid.uuid4().hex[:12]}"
    for name in list(deliveries)[same:]:
        merge_batch(spark, deliveries[name], again, scratch)
    spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(scratch)} CASCADE")

    tables, folders = current_star(spark, again), published_paths(spark, f"{again}/warehouse")["fact_ventas"]
    written = [folder for folder in folders if folder.startswith(again)]
    fact = tables.pop("fact_ventas")
    if written:
        tables["fact_ventas"] = read_table(spark, written, STAR_SCHEMAS["fact_ventas"]).select(*fact.columns, fact_part().alias(PART))
    publish_tables(spark, tables, warehouse, database, batch=",".join([WITHDRAWAL, *after.values()]),
                   kept={"fact_ventas": [folder for folder in folders if folder not in written]})


def sales_with_names(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the product, customer, date and country that their keys stand for."""
    rows = star["fact_ventas"]
    for name, key, natural in (("dim_producto", "producto_key", "stock_code"), ("dim_cliente", "cliente_key", "customer_id"),
                               ("dim_fecha", "fecha_key", "date"), ("dim_region", "region_key", "country")):
        rows = join_dimension(rows, star[name], key, [natural])
    return rows.select("invoice_id", "stock_code", "customer_id", "date", "country", "quantity", "unit_price", "revenue", "ticket_value")


def warehouse_withdraw_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """All sales after the folder's raw lines were merged quarter by quarter and the second
    quarter's delivery (the first, if it is the only one) was withdrawn."""
    root, database, lines = adopt_warehouse(spark, folder, "withdrawn"), f"retail_withdrawn_{uuid.uuid4().hex[:12]}", read_invoice_lines(spark, folder)
    backfill(spark, lines, root, database, QUARTERS)
    quarters = lines.select(F.date_format("received_at", QUARTERS).alias("quarter")).distinct().orderBy("quarter").limit(2).collect()
    if quarters:
        withdraw_deliveries(spark, lines, [quarters[-1][0]], root, database, QUARTERS)
    return sales_with_names(current_star(spark, root))
