"""Reconcile returns with sales chronologically, per customer and stock code.

A cancellation has its own invoice number and no reference to the sale, so matching relies on
timestamps. The reports use running aggregates over one timeline and never join returns to sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.products.silver import is_sale, units

CUSTOMER_PRODUCT_KEYS = ("customer_id", "stock_code")

# Sales sort before returns with the same timestamp.
_TIME_ORDER = ("invoice_date", "is_cancelled", "invoice")


def customer_transactions(product_lines: DataFrame) -> DataFrame:
    """Filter to sale and return lines that have a customer ID and an invoice date."""
    valid_lines = product_lines.dropna(subset=["customer_id", "invoice_date"])
    return valid_lines.where(F.col("is_cancelled") | is_sale())


def _build_return_timelines(product_lines: DataFrame) -> DataFrame:
    """Sum ``units`` per invoice and timestamp, only for the few customer/code pairs with returns."""
    transactions = customer_transactions(product_lines)
    return_keys = (
        transactions.where("is_cancelled").select(*CUSTOMER_PRODUCT_KEYS).distinct()
    )
    return (
        join_lookup(
            transactions,
            Lookup.store(return_keys, "returned"),
            CUSTOMER_PRODUCT_KEYS,
            "left_semi",
        )
        .groupBy(*CUSTOMER_PRODUCT_KEYS, *_TIME_ORDER)
        .agg(sum_or_zero(units()).alias("units"))
    )


def returns_matched_to_sales(product_lines: DataFrame) -> DataFrame:
    """Match each return to the latest sale at or before it, if any, and add the days elapsed."""
    sale = F.when(~F.col("is_cancelled"), F.struct("invoice_date", "invoice"))
    timelines = with_running_aggregates(
        _build_return_timelines(product_lines),
        CUSTOMER_PRODUCT_KEYS,
        _TIME_ORDER,
        maxima={"sale": sale},
    )
    return timelines.where("is_cancelled").select(
        *CUSTOMER_PRODUCT_KEYS,
        F.col("invoice").alias("return_invoice"),
        F.col("invoice_date").alias("return_date"),
        F.col("units").alias("returned_quantity"),
        F.col("sale.invoice").alias("sale_invoice"),
        F.col("sale.invoice_date").alias("sale_date"),
        F.datediff("invoice_date", "sale.invoice_date").alias("days_to_return"),
    )


def return_delays(matched_returns: DataFrame) -> DataFrame:
    """Count returns and units by whole ``weeks_to_return``, which is null for unmatched returns."""
    weeks = F.floor(F.col("days_to_return") / 7).cast("int")
    return matched_returns.groupBy(weeks.alias("weeks_to_return")).agg(
        F.count("*").alias("return_count"),
        F.sum("returned_quantity").alias("returned_quantity"),
    )


def excess_returns(product_lines: DataFrame) -> DataFrame:
    """Compute units returned in excess of prior purchases, per customer and code with a return.

    A balance floored at zero equals the raw running balance plus its largest deficit so far. The
    excess is therefore the magnitude of the most negative balance, and no iteration is needed.
    """
    is_cancelled = F.col("is_cancelled")
    quantity = F.col("units")
    timelines = with_running_aggregates(
        _build_return_timelines(product_lines.where(F.col("quantity").isNotNull())),
        CUSTOMER_PRODUCT_KEYS,
        _TIME_ORDER,
        sums={"balance": F.when(is_cancelled, -quantity).otherwise(quantity)},
    )
    sold = sum_or_zero(F.when(~is_cancelled, quantity))
    returned = sum_or_zero(F.when(is_cancelled, quantity))
    excess = F.greatest(-F.min("balance"), F.lit(0))
    return timelines.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
        sold.alias("sold_quantity"),
        returned.alias("returned_quantity"),
        excess.alias("excess_quantity"),
        (sold - returned + excess).alias("kept_quantity"),
    )
