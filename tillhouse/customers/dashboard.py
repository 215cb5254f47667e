"""Datasets for the customer dashboard's tiles and charts, built from the Gold customer table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.customers.rfm import METRICS
from tillhouse.customers.segments import SCORES, VIP_SEGMENT
from tillhouse.functions.lines import FEE_CODES, clean_stock_code, is_product_code
from tillhouse.functions.money import (
    EXACT_AMOUNT,
    cast_decimals_to_double,
    ratio,
    rounded_share,
)
from tillhouse.operators.histogram import compute_histograms
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.operators.top import top, top_lists, top_per_group

_CUSTOMER_LIST_COLUMNS = ("customer_id", *METRICS, "rfm_score", "segment")


def score_distribution(rfm: DataFrame) -> DataFrame:
    """Return the customer count and value range for each metric and score."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(score).alias("score"),
            F.col(metric).cast("double").alias("value"),
        )
        for metric, score in zip(METRICS, SCORES, strict=True)
    ]
    return (
        rfm.select(F.inline(F.array(*metric_structs)))
        .groupBy("metric", "score")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .orderBy("metric", "score")
    )


def segment_share(rfm: DataFrame) -> DataFrame:
    """Rank segments by size and compute their percentage of all customers.

    The unpartitioned window is safe: 125 score combinations give at most 125 segment rows.
    """
    rank_window = Window.orderBy(F.desc("customers"), "segment")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = rounded_share(
        F.col("customers"), F.sum("customers").over(total_window), 1, percent=True
    )
    return (
        rfm.groupBy("segment")
        .agg(F.count("*").alias("customers"))
        .select(
            F.row_number().over(rank_window).alias("place"),
            "segment",
            "customers",
            share.alias("share_percent"),
        )
    )


def rfm_histograms(metrics: DataFrame, bins: int = 30) -> DataFrame:
    """Count customers per equal-width bin of each metric."""
    return compute_histograms(metrics, METRICS, bins).withColumnRenamed(
        "count", "customers"
    )


def top_customers(rfm: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by spend."""
    return top(
        rfm.select(*_CUSTOMER_LIST_COLUMNS), k, [F.desc("monetary"), "customer_id"]
    )


def customer_extremes(
    metrics: DataFrame, k: int = 10, by: Sequence[str] = ("frequency", "recency")
) -> DataFrame:
    """Return the top ``k`` customers per metric in ``by`` (default: most frequent, longest inactive)."""
    sort_orders = {metric: [F.desc(metric), "customer_id"] for metric in by}
    return cast_decimals_to_double(
        top_lists(metrics.select("customer_id", *METRICS), k, sort_orders)
    )


def customer_kpis(rfm: DataFrame, vip_segment: str = VIP_SEGMENT) -> DataFrame:
    """Return a single row with the customer count, VIP customer count and mean spend."""
    spend = F.sum(F.col("monetary").cast(EXACT_AMOUNT))
    return rfm.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("segment") == vip_segment).alias("vip_customers"),
        ratio(spend, F.count("monetary")).alias("mean_spend"),
    )


def frequency_monetary_points(rfm: DataFrame) -> DataFrame:
    """Return one scatter plot point per customer."""
    return rfm.select("customer_id", "frequency", "monetary", "segment")


def filter_by_segments(rfm: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Return the customers in the given segments."""
    return rfm.where(F.col("segment").isin(list(segments))).select(
        *_CUSTOMER_LIST_COLUMNS
    )


def segment_top_products(
    purchases: DataFrame,
    rfm: DataFrame,
    k: int = 10,
    fee_codes: Sequence[str] = FEE_CODES,
) -> DataFrame:
    """Return each segment's top ``k`` stock codes by revenue, with customer counts.

    Purchases are pre-aggregated by customer and stock code before the segment join to avoid
    join key skew from high-volume resellers.
    """
    spend = (
        purchases.withColumn("stock_code", clean_stock_code(F.col("stock_code")))
        .where(is_product_code(F.col("stock_code"), fee_codes))
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    segment_lookup = Lookup.store(rfm.select("customer_id", "segment"), "segments")
    totals = (
        join_lookup(spend, segment_lookup, ["customer_id"])
        .groupBy("segment", "stock_code")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("customers"))
    )
    return cast_decimals_to_double(
        top_per_group(totals, ["segment"], k, [F.desc("revenue"), "stock_code"])
    )
