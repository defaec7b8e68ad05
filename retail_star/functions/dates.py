"""Date and time expressions: tolerant parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_star.config import INVOICE_DATE_FORMAT

# Strict shape of 'yyyy-MM-dd HH:mm:ss'; field ranges are checked on build.
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def try_parse_invoice_time(c: Column | str, fmt: str = INVOICE_DATE_FORMAT) -> Column:
    """Parse invoice time text to ``timestamp_ntz``; null when missing or invalid.

    Independent of the session time zone and of ANSI mode: the text is checked
    against the pattern and built with ``try_make_timestamp_ntz``, which
    rejects impossible dates such as February 30.
    """
    if fmt != INVOICE_DATE_FORMAT:
        return F.to_timestamp_ntz(F.col(c) if isinstance(c, str) else c, F.lit(fmt))
    c = F.col(c) if isinstance(c, str) else c

    def part(start: int, length: int) -> Column:
        return c.substr(start, length).cast("int")

    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        c.substr(18, 2).cast("decimal(8,6)"),
    )
    return F.when(c.rlike(_TIME_SHAPE), built)


def day_name(c: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(c, "EEEE")


def month_name(c: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(c, "MMMM")


def iso_week(c: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(c)


def iso_week_year(c: Column) -> Column:
    """ISO-8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), c)


def iso_day_index(c: Column) -> Column:
    """Day of week, 1 for Monday to 7 for Sunday."""
    return (F.dayofweek(c) + 5) % 7 + 1


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar attributes of a date, as the date dimension stores them."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "week": iso_week(date),
        "day_of_week": day_name(date),
        "month_name": month_name(date),
    }
