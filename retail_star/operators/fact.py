"""Fact table: each feature line with its four surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from retail_star.config import GROSS_MARGIN
from retail_star.operators.features import invoice_ticket, profit_measures
from retail_star.operators.joins import lookup_key

FACT_COLUMNS = (
    "invoice_id", "producto_key", "cliente_key", "fecha_key", "region_key", "quantity",
    "unit_price", "revenue", "cogs", "gross_profit", "gross_margin_pct", "ticket_value",
)


def fact_ventas(lines: DataFrame, dims: Mapping[str, DataFrame], keep: Sequence[str] = (),
                hint: str | None = None) -> DataFrame:
    """One fact row per feature line, repeated lines included. ``keep`` names other
    columns of the lines to carry along, ``hint`` a way to join the dimensions.

    Region follows each line's own country, not the customer's first one.
    Null stock codes and countries find their dimension's null row.
    """
    return _with_keys(lines, dims, hint).select(*FACT_COLUMNS, *keep)


def fact_of_sales(sales: DataFrame, dims: Mapping[str, DataFrame], margin: float = GROSS_MARGIN) -> DataFrame:
    """As :func:`fact_ventas`, from normalised lines with their ``date`` but without measures.
    Lines meet their invoice's total with keys instead of texts, so less is shuffled."""
    keyed = _with_keys(sales, dims).select("line_no", "quantity", "unit_price", "invoice_id", "producto_key", "cliente_key", "fecha_key", "region_key")
    priced = profit_measures(invoice_ticket(keyed, lines=profit_measures(sales, margin)), margin)
    return priced.select(*FACT_COLUMNS)


def _with_keys(lines: DataFrame, dims: Mapping[str, DataFrame], hint: str | None = None) -> DataFrame:
    out = lookup_key(lines, dims["dim_producto"], "stock_code", "producto_key",
                     null_safe=True, hint=hint)
    out = lookup_key(out, dims["dim_cliente"], "customer_id", "cliente_key", hint=hint)
    out = lookup_key(out, dims["dim_fecha"], "date", "fecha_key", hint=hint)
    return lookup_key(out, dims["dim_region"], "country", "region_key",
                      null_safe=True, hint=hint)
