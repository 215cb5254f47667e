"""Queries for the product dashboard tiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double, sum_or_zero
from tillhouse.functions.periods import year_and_month
from tillhouse.operators.top import top, top_per_group
from tillhouse.products.gold import (
    PRODUCT_KEYS,
    PRODUCT_TOTALS,
    SALES_MEASURES,
    has_min_volume,
)
from tillhouse.products.silver import is_sale

BY_REVENUE = ("total_revenue", "total_quantity_sold")
BY_QUANTITY = ("total_quantity_sold", "total_revenue")


def descending_order(*measures: str) -> list[Column | str]:
    """Return descending sort keys for ``measures``, with the product keys as tiebreakers."""
    return [*map(F.desc, measures), *PRODUCT_KEYS]


def cancellation_rate_order() -> list[Column | str]:
    """Return the cancellation table's sort keys: rate, then volume, both descending."""
    return descending_order(
        "cancellation_rate", "cancelled_quantity", "total_quantity_related"
    )


def best_sellers(
    products: DataFrame, k: int = 10, by: Sequence[str] = BY_REVENUE
) -> DataFrame:
    """Return the top ``k`` rows of the best-seller table or product totals, sorted on ``by``."""
    return cast_decimals_to_double(
        top(products.select(*PRODUCT_KEYS, *SALES_MEASURES), k, descending_order(*by))
    )


def best_sellers_from_lines(
    silver: DataFrame, k: int = 10, by: Sequence[str] = BY_REVENUE
) -> DataFrame:
    """Compute :func:`best_sellers` directly from Silver when no Gold table is stored.

    The top ``k`` products are selected from sums alone, then broadcast to a second scan that counts
    only their invoices. This avoids shuffling every product's invoices.
    """
    totals = (
        PRODUCT_TOTALS.facts(silver)
        .groupBy(*PRODUCT_KEYS)
        .agg(*PRODUCT_TOTALS.merged_measures())
    )
    top_k = F.broadcast(totals.orderBy(*descending_order(*by)).limit(k))
    return best_sellers(
        PRODUCT_TOTALS.of(silver.join(top_k, list(PRODUCT_KEYS), "left_semi")), k, by
    )


def best_sellers_net(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by net revenue (gross revenue minus cancellations).

    A mistyped order that is cancelled immediately can top the gross ranking; here it nets out.
    """
    amount = F.col("total_amount")
    is_cancelled = F.col("is_cancelled")
    gross_revenue = sum_or_zero(F.when(is_sale(), amount))
    returned_amount = sum_or_zero(F.when(is_cancelled, F.abs(amount)))
    totals = (
        silver.where("is_product_code")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            gross_revenue.alias("gross_revenue"),
            returned_amount.alias("returned_amount"),
            (gross_revenue - returned_amount).alias("net_revenue"),
        )
    )
    return cast_decimals_to_double(top(totals, k, descending_order("net_revenue")))


def top_returned(rates: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by cancellation rate among those meeting the minimum volume."""
    volume_cols = ["sold_quantity", "cancelled_quantity", "total_quantity_related"]
    eligible = rates.where(has_min_volume()).select(
        *PRODUCT_KEYS, *volume_cols, "cancellation_rate"
    )
    return top(eligible, k, cancellation_rate_order())


def product_kpis(products: DataFrame) -> DataFrame:
    """Return one row with the count, total units and gross revenue of all sold products."""
    return cast_decimals_to_double(
        products.agg(
            F.count("*").alias("products"),
            sum_or_zero("total_quantity_sold").alias("total_quantity_sold"),
            sum_or_zero(F.col("total_revenue").cast("decimal(38,2)")).alias(
                "total_revenue"
            ),
        )
    )


def filter_products(
    products: DataFrame, stock_codes: Sequence[str] = (), text: str | None = None
) -> DataFrame:
    """Return products listed in ``stock_codes`` or whose description contains the literal text."""
    matches_code = F.col("stock_code").isin(list(stock_codes))
    return products.where(
        matches_code
        if text is None
        else matches_code | F.col("description").contains(text)
    )


def non_product_codes(silver: DataFrame) -> DataFrame:
    """Return the line count, net units and net amount per code excluded from product analysis."""
    return cast_decimals_to_double(
        silver.where(~F.col("is_product_code"))
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def market_top_products(product_lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by gross revenue for each country and month."""
    market_keys = ["year", "month", "country"]
    totals = (
        PRODUCT_TOTALS.facts(product_lines.where(F.col("invoice_date").isNotNull()))
        .withColumns(year_and_month())
        .groupBy(*market_keys, *PRODUCT_KEYS)
        .agg(*PRODUCT_TOTALS.merged_measures())
    )
    return cast_decimals_to_double(
        top_per_group(totals, market_keys, k, descending_order(*BY_REVENUE))
    )
