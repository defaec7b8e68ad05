"""Returned lines and the purchases that they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.config import RETURN_PREFIX
from retail_star.functions.dates import try_parse_invoice_time
from retail_star.operators.cleaning import CLEAN_COLUMNS, drop_exact_duplicates, is_return
from retail_star.operators.normalize import normalize_lines
from retail_star.operators.running import latest, running_in_groups, smallest, sort_once, total
from retail_star.session import materialize


def return_lines(canonical: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Return lines that name a customer, a product and a valid time, normalised
    like sales. Copies are dropped, as in cleaning; they are returns too, so only
    returns are compared."""
    returned = drop_exact_duplicates(canonical.where(is_return("invoice_id", prefix) & (F.col("quantity") < 0)))
    timed = returned.withColumn("invoice_date", try_parse_invoice_time("invoice_date"))
    return normalize_lines(timed.dropna(subset=["customer_id", "stock_code", "invoice_date"]).select(*CLEAN_COLUMNS))


def _in_order(returns: DataFrame, sales: DataFrame, columns: list[str]) -> DataFrame:
    """Sales and returns (``_return``) of each customer and product in the order of time,
    sales before returns of the same time, then line_no."""
    order = ["customer_id", "stock_code", "invoice_date", "_return", "line_no"]
    sold = sales.dropna(subset=["customer_id", "stock_code"]).withColumn("_return", F.lit(False))
    both = returns.withColumn("_return", F.lit(True)).select(*order, *columns).unionByName(sold.select(*order, *columns))
    return sort_once(both, order)


def match_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Every return line with the customer's latest purchase of the product
    that isn't later, or without one.

    Both kinds of line are sorted together by customer, product and time, and the
    last sale is carried forward to the returns after it: no pair of a return and
    a sale is formed. Of sales at the same time, the largest line_no counts.
    """
    rows = _in_order(returns, sales, ["invoice_id", "quantity", "unit_price"])
    sale = F.when(~F.col("_return"), F.struct("line_no", "invoice_id", "invoice_date"))
    matched = running_in_groups(rows, ["customer_id", "stock_code"], sale=latest(sale)).where("_return")
    units = -F.col("quantity")
    return matched.select(
        "line_no", "invoice_id", "customer_id", "stock_code", F.col("invoice_date").alias("returned_at"),
        units.alias("units"), (units * F.col("unit_price")).alias("refund"),
        F.col("sale.value.line_no").alias("sale_line_no"), F.col("sale.value.invoice_id").alias("sale_invoice_id"),
        F.date_diff("invoice_date", "sale.value.invoice_date").alias("days_since_sale"))


def take_back(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """How many units returns take from each sale, and how many find no sale.

    Each return takes its units from the customer's latest earlier sales of the product
    that still have some. So the units a customer holds are a stack: sales add on top,
    returns remove from the top, and never below the ground. A sale loses what lies
    above the lowest level that the stack has from then on. Three running values give
    this for any number of lines of one customer, without going through them one by one.

    Returns line_no, ``is_return`` and ``units``: taken from a sale, or of a return without a sale.
    """
    group = ["customer_id", "stock_code"]
    rows = _in_order(returns, sales, ["quantity"])
    rows = materialize(running_in_groups(rows, group, level=total(F.col("quantity"))))
    # Units returned without a sale dig below the ground; the lowest level so far is the ground.
    rows = running_in_groups(rows, group, exclusive=True, ground=smallest(F.col("level")))
    before = F.least(F.lit(0), "ground")
    rows = rows.withColumns({"missing": F.greatest(F.lit(0), before - F.col("level")),
                             "held": F.col("level") - F.least(before, "level")})
    rows = running_in_groups(materialize(rows), group, backward=True, lowest=smallest(F.col("held")))
    taken = F.least("quantity", F.col("held") - F.col("lowest"))
    return rows.select("line_no", F.col("_return").alias("is_return"), F.when(F.col("_return"), F.col("missing")).otherwise(taken).alias("units"))
