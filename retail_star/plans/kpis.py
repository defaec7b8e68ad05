"""Dashboard queries over the published star.

Each query reads the fact and only the dimensions it names. Small
dimensions are joined before aggregating (Spark broadcasts them when their
size is under its broadcast threshold, so the fact is not shuffled for them); where a query groups by a fact key,
the fact is aggregated first and the dimension joined to the much smaller
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.functions.dates import iso_day_index, iso_week, iso_week_year
from retail_star.operators.joins import join_dimension
from retail_star.operators.measures import (
    KPI_COLUMNS, invoices, kpi_aggregates, lines, ratio, with_kpi_ratios)
from retail_star.operators.running import running_total
from retail_star.sources.tables import read_warehouse_table

# Weekday names as the date dimension stores them, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_warehouse_table(spark, folder, "fact_ventas")


def _dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_warehouse_table(spark, folder, name)


def fact_with_region_and_month(spark: SparkSession, folder: str) -> DataFrame:
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_region"),
                          "region_key", ["country"])
    return join_dimension(fact, _dim(spark, folder, "dim_fecha"), "fecha_key", ["year", "month"])


def share_of_total(fact: DataFrame, col: str) -> Column:
    """``col`` over its total across all rows of ``fact``: a scalar subquery
    that is a global aggregate with map-side partial sums (no shuffle)."""
    return ratio(F.col(col), fact.agg(F.sum(col)).scalar())


def share_of_few(col: str) -> Column:
    """``col`` over its total across the rows of a small aggregated frame
    (one row per year or region): a window over all of them."""
    return ratio(F.col(col), F.sum(col).over(Window.partitionBy()))


def kpi_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI set by line country, calendar year and month."""
    out = fact_with_region_and_month(spark, folder).groupBy("country", "year", "month") \
        .agg(*kpi_aggregates())
    return with_kpi_ratios(out).select("country", "year", "month", *KPI_COLUMNS)


def kpi_slice(fact: DataFrame, region: DataFrame, fecha: DataFrame, *,
              countries: Sequence[str] | None = None, years: Sequence[int] | None = None,
              months: Sequence[int] | None = None) -> DataFrame:
    """The KPI set over all lines inside a slicer selection, as one row.

    The slicers filter the small dimensions first; their keys then restrict
    the fact (a semi-join the optimiser can turn into partition pruning).
    An empty or missing slicer means no filter.
    """
    if countries:
        region = region.where(F.col("country").isin(list(countries)))
        fact = fact.join(region.select("region_key"), "region_key", "left_semi")
    date_filter = F.lit(True)
    if years:
        date_filter = date_filter & F.col("year").isin(list(years))
    if months:
        date_filter = date_filter & F.col("month").isin(list(months))
    if years or months:
        fact = fact.join(fecha.where(date_filter).select("fecha_key"), "fecha_key", "left_semi")
    out = fact.agg(*kpi_aggregates()).fillna(0, subset=["units", "revenue", "cogs", "gross_profit"])
    return with_kpi_ratios(out).select(*KPI_COLUMNS)


def kpi_sliced(spark: SparkSession, folder: str) -> DataFrame:
    """KPI cards for one dashboard selection: three countries, Q4 2022."""
    return kpi_slice(_fact(spark, folder), _dim(spark, folder, "dim_region"),
                     _dim(spark, folder, "dim_fecha"),
                     countries=("United Kingdom", "Netherlands", "Eire"),
                     years=(2022,), months=(10, 11, 12))


def kpi_profitability_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost, gross profit, margin and share of profit per year."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_fecha"),
                          "fecha_key", ["year"])
    per_year = fact.groupBy("year").agg(F.sum("revenue").alias("revenue"),
                                        F.sum("cogs").alias("cogs"),
                                        F.sum("gross_profit").alias("gross_profit"))
    return per_year.select("year", "revenue", "cogs", "gross_profit",
                           ratio("gross_profit", "revenue").alias("margin"),
                           share_of_few("gross_profit").alias("profit_share"))


def kpi_avg_ticket_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Average ticket per invoice next to the per-line mean ticket."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_region"),
                          "region_key", ["country"])
    out = fact.groupBy("country").agg(
        invoices(), F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("invoice_id").isNotNull(), F.col("revenue"))).alias("_invoiced"),
        F.avg("ticket_value").alias("avg_ticket_per_line"))
    return out.select("country", "invoices", "revenue",
                      ratio("_invoiced", "invoices").alias("avg_ticket"), "avg_ticket_per_line")


def kpi_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Month, quarter, year and grand-total rows in one rollup; distinct
    invoices are counted per group, never summed from finer rows. The fact
    is first reduced to one row per month and invoice, so the rollup's
    grouping-set expansion works on that, not on every line."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_fecha"),
                          "fecha_key", ["year", "quarter", "month"])
    per_invoice = fact.groupBy("year", "quarter", "month", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"))
    out = per_invoice.rollup("year", "quarter", "month").agg(
        F.sum("lines").alias("lines"), invoices(), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter") \
        .when(F.col("_gid") == 3, "year").otherwise("total")
    return out.select(level.alias("level"), "year", "quarter", "month", "lines", "invoices",
                      "revenue", "gross_profit")


def kpi_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales by ISO week and ISO week-numbering year; the week
    attributes are derived on the date dimension, the small side."""
    fecha = _dim(spark, folder, "dim_fecha").select(
        "fecha_key", iso_week_year(F.col("date")).cast("int").alias("week_year"),
        iso_week(F.col("date")).alias("week"),
        F.date_sub(F.col("date"), iso_day_index(F.col("date")) - 1).alias("week_start"))
    fact = join_dimension(_fact(spark, folder), fecha, "fecha_key",
                          ["week_year", "week", "week_start"])
    return fact.groupBy("week_year", "week", "week_start").agg(
        lines(), invoices(), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"))


def weekday_index(name: Column) -> Column:
    """1 for Monday to 7 for Sunday, from the English weekday name."""
    out = F.lit(None).cast("int")
    for i, day in reversed(list(enumerate(WEEKDAYS, start=1))):
        out = F.when(name == day, F.lit(i)).otherwise(out)
    return out


def kpi_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by day of week, with the number of trading days of each. The
    two distinct counts run over one row per date and invoice, not per line."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_fecha"),
                          "fecha_key", ["day_of_week", "date"])
    per_day_invoice = fact.groupBy("day_of_week", "date", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"))
    return per_day_invoice.groupBy("day_of_week").agg(
        F.sum("lines").alias("lines"), invoices(), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"), F.count_distinct("date").alias("days"),
    ).select("day_of_week", weekday_index(F.col("day_of_week")).alias("day_index"),
             "lines", "invoices", "revenue", "gross_profit", "days")


def kpi_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI set per region with distinct customers and revenue share. The
    fact is first reduced to one row per region, invoice and customer, so
    the two distinct counts do not expand every line."""
    per_pair = _fact(spark, folder).groupBy("region_key", "invoice_id", "cliente_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
        F.sum("gross_profit").alias("gross_profit"))
    per_region = per_pair.groupBy("region_key").agg(
        F.sum("lines").alias("lines"), invoices(), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
        F.sum("gross_profit").alias("gross_profit"),
        F.count_distinct("cliente_key").alias("customers"))
    out = join_dimension(with_kpi_ratios(per_region), _dim(spark, folder, "dim_region"),
                         "region_key", ["country"])
    return out.select("region_key", "country", *KPI_COLUMNS, "customers",
                      share_of_few("revenue").alias("revenue_share"))


def kpi_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product, aggregated before the product lookup."""
    per_product = _fact(spark, folder).groupBy("producto_key").agg(
        lines(), invoices(), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"))
    out = join_dimension(per_product, _dim(spark, folder, "dim_producto"), "producto_key",
                         ["stock_code", "description"])
    return out.select("producto_key", "stock_code", "description", "lines", "invoices", "units",
                      "revenue", "gross_profit", ratio("revenue", "units").alias("avg_unit_price"))


def kpi_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer with average ticket and first and last sale date."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_fecha"),
                          "fecha_key", ["date"])
    per_customer = fact.groupBy("cliente_key").agg(
        lines(), invoices(), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    out = join_dimension(per_customer, _dim(spark, folder, "dim_cliente"), "cliente_key",
                         ["customer_id", "country"])
    return out.select("cliente_key", "customer_id", "country", "lines", "invoices", "revenue",
                      "gross_profit", ratio("revenue", "invoices").alias("avg_ticket"),
                      "first_date", "last_date")


def top_products_per_country(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each line country."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_region"),
                          "region_key", ["country"])
    per_pair = fact.groupBy("country", "producto_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    rank = F.row_number().over(Window.partitionBy("country")
                               .orderBy(F.col("revenue").desc(), F.col("producto_key").asc()))
    best = per_pair.withColumn("rank", rank).where(F.col("rank") <= top)
    out = join_dimension(best, _dim(spark, folder, "dim_producto"), "producto_key",
                         ["stock_code", "description"])
    return out.select("country", F.col("rank").cast("int").alias("rank"), "producto_key",
                      "stock_code", "description", "revenue", "units")


def top_customers_by_revenue(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by revenue with their share of all revenue.
    A distributed top-k (each partition keeps its best rows), never a sort
    of all customers into one task."""
    fact = _fact(spark, folder)
    per_customer = fact.groupBy("cliente_key").agg(invoices(), F.sum("revenue").alias("revenue"))
    best = per_customer.orderBy(F.col("revenue").desc(), F.col("cliente_key").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("cliente_key").asc())).cast("int"))
    out = join_dimension(ranked, _dim(spark, folder, "dim_cliente"), "cliente_key",
                         ["customer_id", "country"])
    return out.select("rank", "cliente_key", "customer_id", "country", "invoices", "revenue",
                      share_of_total(fact, "revenue").alias("revenue_share"))


def _previous_period(values: DataFrame, series: str, index: Column, value: str,
                     out: str) -> DataFrame:
    """``out`` = ``value`` of the same series one period earlier, null when
    that period has no row (a gap is not skipped)."""
    w = Window.partitionBy(series).orderBy(index)
    prev = F.when(F.lag(index).over(w) == index - 1, F.lag(value).over(w))
    return values.withColumn(out, prev)


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue change per line country."""
    per_month = fact_with_region_and_month(spark, folder).groupBy("country", "year", "month") \
        .agg(F.sum("revenue").alias("revenue"))
    month_index = F.col("year") * 12 + F.col("month")
    out = _previous_period(per_month, "country", month_index, "revenue", "prev_revenue")
    growth = ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return out.select("country", "year", "month", "revenue", "prev_revenue",
                      growth.alias("growth"))


def kpi_year_over_year_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per country and year beside the previous year."""
    per_year = fact_with_region_and_month(spark, folder).groupBy("country", "year").agg(
        F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"))
    out = _previous_period(per_year, "country", F.col("year"), "revenue", "prev_revenue")
    change = ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return out.select("country", "year", "revenue", "gross_profit", "prev_revenue",
                      change.alias("change"))


def cumulative_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with a year-to-date running total (a window per year)."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_fecha"),
                          "fecha_key", ["date", "year"])
    per_day = fact.groupBy("date", "year").agg(lines(), F.sum("revenue").alias("revenue"))
    ytd = F.sum("revenue").over(Window.partitionBy("year").orderBy("date")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select("date", "year", "lines", "revenue", ytd.alias("ytd_revenue"))


def customer_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose country differs from the customer's recorded country.
    The fact is first reduced to one row per (customer, region)."""
    pairs = _fact(spark, folder).groupBy("cliente_key", "region_key").agg(
        lines(), F.sum("revenue").alias("revenue"))
    pairs = join_dimension(pairs, _dim(spark, folder, "dim_cliente").select(
        "cliente_key", F.col("country").alias("customer_country")), "cliente_key",
        ["customer_country"])
    pairs = join_dimension(pairs, _dim(spark, folder, "dim_region").select(
        "region_key", F.col("country").alias("line_country")), "region_key", ["line_country"])
    return (pairs.where(~F.col("customer_country").eqNullSafe(F.col("line_country")))
            .groupBy("customer_country", "line_country")
            .agg(F.sum("lines").alias("lines"), F.count_distinct("cliente_key").alias("customers"),
                 F.sum("revenue").alias("revenue")))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes: A while the products before reach under 80% of revenue,
    B under 95%, C after. The running share is a distributed prefix sum."""
    fact = _fact(spark, folder)
    per_product = fact.groupBy("producto_key").agg(F.sum("revenue").alias("revenue"))
    total = fact.agg(F.sum("revenue")).scalar()
    cum = running_total(per_product, "revenue", "_cum",
                        [F.col("revenue").desc(), F.col("producto_key").asc()])
    cum_share = F.col("_cum") / total
    start = cum_share - F.col("revenue") / total
    abc = F.when(start < 0.8, "A").when(start < 0.95, "B").otherwise("C")
    out = join_dimension(cum.select("producto_key", "revenue", cum_share.alias("cum_share"),
                                    abc.alias("abc")),
                         _dim(spark, folder, "dim_producto"), "producto_key", ["stock_code"])
    return out.select("producto_key", "stock_code", "revenue", "cum_share", "abc")


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Active and first-time customers per month, with their revenue.
    The fact is reduced to one row per customer and month first."""
    fact = join_dimension(_fact(spark, folder), _dim(spark, folder, "dim_fecha"),
                          "fecha_key", ["year", "month"])
    per_cm = fact.groupBy("cliente_key", "year", "month").agg(F.sum("revenue").alias("revenue"))
    month_index = F.col("year") * 12 + F.col("month")
    first = F.min(month_index).over(Window.partitionBy("cliente_key"))
    per_cm = per_cm.withColumn("_new", month_index == first)
    return per_cm.groupBy("year", "month").agg(
        F.count_distinct("cliente_key").alias("customers"),
        F.count_distinct(F.when(F.col("_new"), F.col("cliente_key"))).alias("new_customers"),
        F.sum(F.when(F.col("_new"), F.col("revenue")).otherwise(0.0)).alias("new_revenue"),
        F.sum(F.when(~F.col("_new"), F.col("revenue")).otherwise(0.0)).alias("returning_revenue"))


def basket_size_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and distinct products per invoice, averaged per country."""
    fact = join_dimension(_fact(spark, folder).where(F.col("invoice_id").isNotNull()),
                          _dim(spark, folder, "dim_region"), "region_key", ["country"])
    baskets = fact.groupBy("country", "invoice_id").agg(
        lines(), F.sum("quantity").alias("units"),
        F.count_distinct("producto_key").alias("products"))
    out = baskets.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("_lines"),
        F.sum("units").alias("_units"), F.avg("products").alias("avg_products"),
        F.max("lines").alias("max_lines"))
    return out.select("country", "invoices", ratio("_lines", "invoices").alias("avg_lines"),
                      ratio("_units", "invoices").alias("avg_units"), "avg_products", "max_lines")


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, highest and distinct unit prices and weighted price per product."""
    per_product = _fact(spark, folder).groupBy("producto_key").agg(
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        F.count_distinct("unit_price").alias("prices"), lines(),
        F.sum("revenue").alias("_revenue"), F.sum("quantity").alias("_units"))
    out = join_dimension(per_product, _dim(spark, folder, "dim_producto"), "producto_key",
                         ["stock_code"])
    return out.select("producto_key", "stock_code", "min_price", "max_price", "prices", "lines",
                      ratio("_revenue", "_units").alias("weighted_price"))


# Attributes a KPI query can group by, and the dimension that carries each.
_ATTRIBUTES = {
    "country": ("dim_region", "region_key", "country"),
    "year": ("dim_fecha", "fecha_key", "year"),
    "quarter": ("dim_fecha", "fecha_key", "quarter"),
    "month": ("dim_fecha", "fecha_key", "month"),
    "month_name": ("dim_fecha", "fecha_key", "month_name"),
    "week": ("dim_fecha", "fecha_key", "week"),
    "day_of_week": ("dim_fecha", "fecha_key", "day_of_week"),
    "date": ("dim_fecha", "fecha_key", "date"),
    "stock_code": ("dim_producto", "producto_key", "stock_code"),
    "description": ("dim_producto", "producto_key", "description"),
    "customer_id": ("dim_cliente", "cliente_key", "customer_id"),
    "customer_country": ("dim_cliente", "cliente_key", "country"),
}


def kpis(star: dict[str, DataFrame], by: Sequence[str] = (), *,
         countries: Sequence[str] | None = None, years: Sequence[int] | None = None,
         months: Sequence[int] | None = None) -> DataFrame:
    """The KPI set grouped by any dimension attributes under the dashboard
    slicers (country of the line, calendar year and month; empty means no
    filter). Only the dimensions that ``by`` and the slicers name are
    joined; slicers filter the dimensions before the fact is touched."""
    unknown = [b for b in by if b not in _ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown KPI attributes {unknown}; choose from {sorted(_ATTRIBUTES)}")
    fact = star["fact_ventas"]
    if countries:
        region = star["dim_region"].where(F.col("country").isin(list(countries)))
        fact = fact.join(region.select("region_key"), "region_key", "left_semi")
    if years or months:
        cond = F.lit(True)
        if years:
            cond = cond & F.col("year").isin(list(years))
        if months:
            cond = cond & F.col("month").isin(list(months))
        fact = fact.join(star["dim_fecha"].where(cond).select("fecha_key"), "fecha_key",
                         "left_semi")
    needed: dict[str, list[tuple[str, str]]] = {}
    for b in by:
        table, key, column = _ATTRIBUTES[b]
        needed.setdefault(table, []).append((column, b))
    for table, cols in needed.items():
        key = _ATTRIBUTES[cols[0][1]][1]
        dim = star[table].select(key, *[F.col(c).alias(alias) for c, alias in cols])
        fact = join_dimension(fact, dim, key, [alias for _, alias in cols])
    out = fact.groupBy(*by).agg(*kpi_aggregates())
    if not by:
        out = out.fillna(0, subset=["units", "revenue", "cogs", "gross_profit"])
    return with_kpi_ratios(out).select(*by, *KPI_COLUMNS)
