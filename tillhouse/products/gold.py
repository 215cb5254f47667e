"""Gold best-seller and cancellation-rate tables, keyed by stock code and description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double, rounded_share
from tillhouse.operators.ranking import SortKey, with_dense_ranks
from tillhouse.operators.totals import InvoiceTotals
from tillhouse.products.silver import is_sale, units
from tillhouse.sources.lakehouse import CANCELLATION_RATE, TOP_PRODUCTS, Dataset
from tillhouse.sources.scratch import materialize

PRODUCT_KEYS = ("stock_code", "description")
SALES_MEASURES = ("total_quantity_sold", "total_revenue", "total_invoices")

# Minimum volumes for a meaningful cancellation rate: units sold, and units sold plus cancelled.
MIN_SOLD = 1
MIN_RELATED = 20

_REVENUE_DESC = SortKey("total_revenue", descending=True)
_QUANTITY_DESC = SortKey("total_quantity_sold", descending=True)
_RANK_ORDERS = {
    "revenue_rank": [_REVENUE_DESC, _QUANTITY_DESC],
    "quantity_rank": [_QUANTITY_DESC, _REVENUE_DESC],
}


def _sale_facts(silver: DataFrame) -> DataFrame:
    measures = {
        "total_quantity_sold": F.col("quantity"),
        "total_revenue": F.col("total_amount"),
    }
    return silver.where(is_sale()).withColumns(measures)


PRODUCT_TOTALS = InvoiceTotals(
    PRODUCT_KEYS,
    _sale_facts,
    "total_invoices",
    sums=("total_quantity_sold", "total_revenue"),
)


def rank_products(totals: DataFrame) -> DataFrame:
    """Build the Gold best-seller table from materialized exact totals.

    Products tie only when both revenue and quantity are equal.
    """
    ranked = with_dense_ranks(
        totals.select(*PRODUCT_KEYS, *SALES_MEASURES), _RANK_ORDERS
    )
    return cast_decimals_to_double(ranked)


def top_products(silver: DataFrame) -> DataFrame:
    """Return sales totals per sold product, with dense ranks by gross revenue and by quantity."""
    return rank_products(materialize(PRODUCT_TOTALS.of(silver), "product-totals"))


def _quantity_aggregates() -> list[Column]:
    return [
        F.sum(F.when(is_sale(), units()).otherwise(0)).alias("sold_quantity"),
        F.sum(F.when(F.col("is_cancelled"), units()).otherwise(0)).alias(
            "cancelled_quantity"
        ),
    ]


def product_activity(silver: DataFrame) -> DataFrame:
    """Aggregate the measures for both Gold product tables, for every product with any line.

    The invoice determines whether a line is cancelled, so pre-aggregating by invoice yields all
    three distinct counts from one shuffle. Otherwise Spark would expand the input once per count.
    """
    is_cancelled = F.col("is_cancelled")
    sold_quantity = F.col("sold_quantity")
    invoice_totals = (
        silver.where("is_product_code")
        .groupBy(*PRODUCT_KEYS, "invoice", is_cancelled)
        .agg(
            *_quantity_aggregates(),
            F.sum(F.when(is_sale(), F.col("total_amount"))).alias("revenue")
        )
    )
    return invoice_totals.groupBy(*PRODUCT_KEYS).agg(
        F.sum(sold_quantity).alias("sold_quantity"),
        F.sum("cancelled_quantity").alias("cancelled_quantity"),
        F.count_if(~is_cancelled).alias("successful_invoices"),
        F.count_if(is_cancelled).alias("cancelled_invoices"),
        F.sum("revenue").alias("total_revenue"),
        F.count_if(sold_quantity > 0).alias("total_invoices"),
    )


def cancelled_share(places: int = 4, percent: bool = False) -> Column:
    """Return cancelled units as a share of sold plus cancelled units, or zero if both are zero."""
    cancelled_quantity = F.col("cancelled_quantity")
    return rounded_share(
        cancelled_quantity, F.col("sold_quantity") + cancelled_quantity, places, percent
    )


def has_min_volume(min_sold: int = MIN_SOLD, min_related: int = MIN_RELATED) -> Column:
    """Return whether a row has enough volume for a meaningful cancellation rate."""
    sold_quantity = F.col("sold_quantity")
    return (sold_quantity >= min_sold) & (
        sold_quantity + F.col("cancelled_quantity") >= min_related
    )


def _with_cancellation_rates(activity: DataFrame) -> DataFrame:
    return activity.drop(*SALES_MEASURES).withColumns(
        {
            "total_quantity_related": F.col("sold_quantity")
            + F.col("cancelled_quantity"),
            "cancellation_rate": cancelled_share(),
            "cancellation_rate_percent": cancelled_share(places=2, percent=True),
        }
    )


def product_cancellation_rate(silver: DataFrame) -> DataFrame:
    """Return the cancellation rate with unit and invoice counts for every product, sold or not."""
    return _with_cancellation_rates(product_activity(silver))


def cancellation_rates_without_invoices(silver: DataFrame) -> DataFrame:
    """Return cancellation rates without invoice counts, which would shuffle nearly every line."""
    return _with_cancellation_rates(
        silver.where("is_product_code")
        .groupBy(*PRODUCT_KEYS)
        .agg(*_quantity_aggregates())
    )


def gold_product_tables(silver: DataFrame) -> dict[Dataset, DataFrame]:
    """Build both Gold product tables in a single pass over Silver."""
    activity = materialize(product_activity(silver), "product-activity")
    sold_products = activity.where(F.col("sold_quantity") > 0)
    return {
        TOP_PRODUCTS: rank_products(
            sold_products.withColumnRenamed("sold_quantity", "total_quantity_sold")
        ),
        CANCELLATION_RATE: _with_cancellation_rates(activity),
    }
