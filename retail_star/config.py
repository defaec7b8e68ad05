"""Defaults of the retail job: tokens, codes and business constants."""

from __future__ import annotations

# Text read as a missing value: the default missing-value tokens of pandas'
# CSV reader, which the exports these lines come from were read with.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Stock codes of internal adjustments (postage, discounts, manual entries,
# bank charges, pads, dotcom postage, charity), which are not products.
INTERNAL_STOCK_CODES: tuple[str, ...] = (
    "POST", "D", "M", "BANK CHARGES", "PADS", "DOT", "CRUK",
)

# Invoices starting with this prefix are returns (cancellations).
RETURN_PREFIX = "C"

# Assumed gross margin: cost of goods sold is revenue * (1 - margin).
GROSS_MARGIN = 0.40

# Outlier fence: keep x <= Q3 + FENCE_FACTOR * (Q3 - Q1).
FENCE_FACTOR = 3.0

# Format of the invoice date text.
INVOICE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Description given to lines without one.
UNKNOWN_DESCRIPTION = "UNKNOWN"

# The eight source columns of a raw line, in canonical names.
SOURCE_COLUMNS: tuple[str, ...] = (
    "invoice_id", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
)

STAR_TABLES: tuple[str, ...] = (
    "dim_producto", "dim_cliente", "dim_fecha", "dim_region", "fact_ventas",
)
