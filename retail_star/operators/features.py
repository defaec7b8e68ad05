"""Feature stage: money measures, calendar columns and the invoice total.

Money is kept in doubles: revenue = quantity * unit_price, cogs = revenue *
(1 - margin), gross_profit = revenue - cogs. ``ticket_value`` is the sum of
revenue over the lines of the same invoice (exact text), repeated on each
line, and null for a line without invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.config import GROSS_MARGIN
from retail_star.functions.dates import day_name, iso_week

FEATURE_COLUMNS = (
    "line_no", "invoice_id", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "revenue", "cogs", "gross_profit",
    "gross_margin_pct", "year", "month", "week", "quarter", "day_of_week", "date",
    "ticket_value",
)


def profit_measures(df: DataFrame, margin: float = GROSS_MARGIN) -> DataFrame:
    revenue = F.col("quantity") * F.col("unit_price")
    cogs = F.col("revenue") * F.lit(1 - margin)
    return (df.withColumn("revenue", revenue)
              .withColumn("cogs", cogs)
              .withColumns({"gross_profit": F.col("revenue") - F.col("cogs"),
                            "gross_margin_pct": F.lit(float(margin))}))


def calendar_features(df: DataFrame, ts_col: str = "invoice_date") -> DataFrame:
    ts = F.col(ts_col)
    return df.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "week": iso_week(ts),
        "quarter": F.quarter(ts),
        "day_of_week": day_name(ts),
        "date": ts.cast("date"),
    })


def invoice_ticket(df: DataFrame, invoice_col: str = "invoice_id",
                   order_col: str = "line_no", lines: DataFrame | None = None) -> DataFrame:
    """Attach ``ticket_value``: revenue summed per invoice, on every line.
    ``lines`` are the lines to sum, if ``df`` has looked up more for them or lacks their revenue.

    Aggregate-then-join rather than a window: the aggregate combines map-side,
    so an invoice with a huge number of lines never lands in one task, and
    adaptive execution can split a skewed join partition. Lines without an
    invoice join on a second key, their own line number, so they spread over
    all partitions instead of hashing to one.
    """
    tickets = ((df if lines is None else lines).filter(F.col(invoice_col).isNotNull())
                 .groupBy(invoice_col)
                 .agg(F.sum("revenue").alias("ticket_value"))
                 .withColumn("_spread", F.lit(0).cast("long")))
    spread = F.when(F.col(invoice_col).isNull(), F.col(order_col)).otherwise(F.lit(0)).cast("long")
    return (df.withColumn("_spread", spread)
              .join(tickets, [invoice_col, "_spread"], "left")
              .drop("_spread"))


def line_features(normalized: DataFrame, margin: float = GROSS_MARGIN) -> DataFrame:
    """The feature stage over normalised lines; columns of FEATURE_COLUMNS. Lines meet their
    invoice's total before they get the other columns, so those aren't shuffled."""
    out = invoice_ticket(normalized, lines=profit_measures(normalized, margin))
    return calendar_features(profit_measures(out, margin)).select(*FEATURE_COLUMNS)
