"""Approximate aggregates from bounded-size, mergeable sketches, for when exact ones are costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import year_and_month
from tillhouse.sales.gold import (
    BY_COUNTRY,
    BY_MONTH,
    BY_MONTH_AND_COUNTRY,
    OVERALL,
    explode_by_grain,
)

# 2**15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error of 0.6%.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_SKETCH_COLUMNS = {"invoices": "invoice", "customers": "customer_id"}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_sales_sketches(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``invoices`` and ``customers`` per month and country.

    Values are hashed first because the sketch would skip an empty invoice number.
    """
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        ).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    return (
        lines.withColumns(year_and_month())
        .groupBy(*BY_MONTH_AND_COUNTRY)
        .agg(*sketches)
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct invoices and customers at every sales grain from the sketches alone."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    )
    exploded_df = explode_by_grain(
        sketches_df, [BY_MONTH_AND_COUNTRY, BY_MONTH, BY_COUNTRY, OVERALL]
    )
    return exploded_df.groupBy("grain", *BY_MONTH_AND_COUNTRY).agg(*estimates)


def invoice_value_quantiles(silver: DataFrame) -> DataFrame:
    """Count non-cancelled invoices per country and estimate their p50, p90 and p99 values."""
    invoices_df = (
        silver.where(~F.col("is_cancelled"))
        .dropna(subset=["invoice", "total_amount"])
        .groupBy("country", "invoice")
        .agg(F.sum("total_amount").cast("double").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return invoices_df.groupBy("country").agg(
        F.count("*").alias("invoices"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
