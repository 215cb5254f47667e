"""Business rules for individual invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-product stock codes: postage, manual adjustments and charges.
FEE_CODES = ("POST", "M", "BANK CHARGES", "DOT", "C2")

# Placeholder for a missing product description.
UNKNOWN_PRODUCT = "Unknown Product"

# Invoice number prefix that marks a cancellation.
CANCELLATION_PREFIX = "C"


def clean_stock_code(code: Column) -> Column:
    """Trim and uppercase a stock code. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(code))


def clean_description(description: Column) -> Column:
    """Trim a description, returning null if the result is empty."""
    return F.nullif(F.trim(description), F.lit(""))


def fill_description(description: Column, default: str = UNKNOWN_PRODUCT) -> Column:
    """Return the trimmed description, or ``default`` if it is null or empty."""
    return F.coalesce(clean_description(description), F.lit(default))


def is_product_code(clean_code: Column, fee_codes: Sequence[str] = FEE_CODES) -> Column:
    """Return whether a cleaned code identifies a product: not null, empty or a fee code."""
    return clean_code.isNotNull() & ~clean_code.isin("", *fee_codes)


def is_cancellation(invoice: Column, any_case: bool = False) -> Column:
    """Return whether the raw invoice number has the cancellation prefix, or null for null input."""
    has_prefix = invoice.startswith(CANCELLATION_PREFIX)
    return (
        has_prefix | invoice.startswith(CANCELLATION_PREFIX.lower())
        if any_case
        else has_prefix
    )
