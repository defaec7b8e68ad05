"""Normalising stage: text rules that merge spelling variants.

description: null becomes 'UNKNOWN', then strip and upper-case (blank text
becomes '', not 'UNKNOWN'); stock_code: strip and upper-case, then internal
codes are dropped (null kept); country: strip and title-case; customer_id:
strip only, so '100.0' and '100' stay different customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.config import INTERNAL_STOCK_CODES, UNKNOWN_DESCRIPTION
from retail_star.functions.text import strip_ws, title_case, upper_full


def normal_description(c: Column | str = "description",
                       unknown: str = UNKNOWN_DESCRIPTION) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return upper_full(strip_ws(F.coalesce(c, F.lit(unknown))))


def normal_stock_code(c: Column | str = "stock_code") -> Column:
    return upper_full(strip_ws(c))


def normal_country(c: Column | str = "country") -> Column:
    return title_case(strip_ws(c))


def normal_customer_id(c: Column | str = "customer_id") -> Column:
    return strip_ws(c)


def is_internal_code(stock_code: Column | str = "stock_code",
                     codes: Sequence[str] = INTERNAL_STOCK_CODES) -> Column:
    """True for a normalised internal code; false for null and other codes."""
    c = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    return F.coalesce(c.isin(list(codes)), F.lit(False))


def normalize_text(df: DataFrame) -> DataFrame:
    """Apply the four text rules; no row is dropped."""
    return df.withColumns({
        "description": normal_description(),
        "stock_code": normal_stock_code(),
        "country": normal_country(),
        "customer_id": normal_customer_id(),
    })


def exclude_internal_codes(df: DataFrame,
                           codes: Sequence[str] = INTERNAL_STOCK_CODES) -> DataFrame:
    """Drop lines whose normalised stock code is an internal code."""
    return df.filter(~is_internal_code("stock_code", codes))


def normalize_lines(clean: DataFrame,
                    codes: Sequence[str] = INTERNAL_STOCK_CODES) -> DataFrame:
    """The normalising stage over cleaned lines; same columns."""
    return exclude_internal_codes(normalize_text(clean), codes)
