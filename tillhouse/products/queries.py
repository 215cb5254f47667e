"""Entry points that build product tables and reports from a data directory.

Queries that persist output write to the lakehouse at ``root``, or to scratch space if it is unset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.lines import FEE_CODES
from tillhouse.products import (
    bookings,
    catalogue,
    dashboard,
    exports,
    gold,
    inventory,
    pricing,
    returns,
    silver,
)
from tillhouse.sources import inputs, lakehouse
from tillhouse.sources.lakehouse import Lakehouse


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_product(inputs.invoice_lines(spark, data_dir))


def _load_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.goods_lines(inputs.invoice_lines(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.PRODUCT_TOTALS.of(_load_silver(spark, data_dir))


def _load_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.product_cancellation_rate(_load_silver(spark, data_dir))


def silver_product(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    fee_codes: Sequence[str] = FEE_CODES,
) -> DataFrame:
    """Write and return the Silver product table: all lines, cleaned, with flags and amounts."""
    cleaned_lines = silver.silver_product(
        inputs.invoice_lines(spark, data_dir), fee_codes
    )
    return (
        Lakehouse.at(spark, root).write(lakehouse.SILVER_PRODUCT, cleaned_lines).read()
    )


def top_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the Gold table of best sellers, ranked by revenue and by units."""
    ranked = gold.top_products(_load_silver(spark, data_dir))
    return Lakehouse.at(spark, root).write(lakehouse.TOP_PRODUCTS, ranked).read()


def product_cancellation_rate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the Gold table of cancellation rates per product."""
    rates = _load_cancellation_rates(spark, data_dir)
    return Lakehouse.at(spark, root).write(lakehouse.CANCELLATION_RATE, rates).read()


def top_products_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rank_limit: int = exports.RANK_LIMIT,
) -> DataFrame:
    """Write the best-seller table, export the top revenue ranks and return the exported rows."""
    lake = Lakehouse.at(spark, root)
    lake.write(lakehouse.TOP_PRODUCTS, gold.top_products(_load_silver(spark, data_dir)))
    return exports.export_top_products(lake, rank_limit).read_in_order()


def cancellation_rate_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    min_sold: int = gold.MIN_SOLD,
    min_related: int = gold.MIN_RELATED,
) -> DataFrame:
    """Write the cancellation rates, then export and return those meeting the minimum volume."""
    lake = Lakehouse.at(spark, root)
    lake.write(lakehouse.CANCELLATION_RATE, _load_cancellation_rates(spark, data_dir))
    return exports.export_cancellation_rates(
        lake, min_sold, min_related
    ).read_in_order()


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by gross revenue."""
    return dashboard.best_sellers_from_lines(
        _load_silver(spark, data_dir), k, dashboard.BY_REVENUE
    )


def top_products_by_quantity(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    return dashboard.best_sellers_from_lines(
        _load_silver(spark, data_dir), k, dashboard.BY_QUANTITY
    )


def top_products_net(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue net of cancellations."""
    return dashboard.best_sellers_net(_load_silver(spark, data_dir), k)


def top_returned_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by cancellation rate among those meeting the minimum volume."""
    return dashboard.top_returned(
        gold.cancellation_rates_without_invoices(_load_silver(spark, data_dir)), k
    )


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs across all sold products, not just the exported ones."""
    return dashboard.product_kpis(_totals(spark, data_dir))


def product_slice(
    spark: SparkSession,
    data_dir: str,
    stock_codes: Sequence[str] = ("610000A", "610011"),
    text: str | None = "LANTERN",
) -> DataFrame:
    """Filter best sellers by stock code or description, preserving their global ranks."""
    return dashboard.filter_products(
        gold.top_products(_load_silver(spark, data_dir)), stock_codes, text
    )


def non_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the postage, fee and adjustment codes excluded from product analysis."""
    return dashboard.non_product_codes(_load_silver(spark, data_dir))


def market_top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by gross revenue for each country and month."""
    return dashboard.market_top_products(_load_goods(spark, data_dir), k)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold code, with its most frequent name and days since its last sale."""
    return catalogue.build_product_catalogue(_load_goods(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock codes of renamed or renumbered products by their shared descriptions."""
    return catalogue.resolve_product_identities(_load_goods(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative share of gross revenue."""
    return inventory.assign_abc_classes(_totals(spark, data_dir))


def stock_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's monthly inventory movement and running net outflow."""
    return inventory.compute_stock_outflow(_load_goods(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Return sale lines priced far from their code's median, which distort revenue rankings."""
    return pricing.find_price_outliers(_load_goods(spark, data_dir), factor)


def unlisted_fee_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely fee, voucher or adjustment codes that are missing from the fee list."""
    return bookings.find_unlisted_fee_codes(_load_goods(spark, data_dir))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest sale at or before it for the same customer and code."""
    return returns.returns_matched_to_sales(_load_goods(spark, data_dir))


def return_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns by whole weeks since the sale, to help choose a return period."""
    return returns.return_delays(returns_matched_to_sales(spark, data_dir))


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units returned in excess of prior purchases, which inflate cancellation rates."""
    return returns.excess_returns(_load_goods(spark, data_dir))
