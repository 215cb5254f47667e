"""Equal-width histograms that assign bins using exact decimal arithmetic."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import EXACT_AMOUNT, integer_divide


def compute_histograms(
    df: DataFrame, metrics: Sequence[str], num_bins: int
) -> DataFrame:
    """Return ``lower_edge``, ``upper_edge`` and ``count`` per metric and zero-based ``bin``.

    Bins span the metric's minimum to its maximum, or its value +/- 0.5 if it is constant. Empty
    bins are included. Lower edges are inclusive, as is the last bin's upper edge. Nulls are
    ignored, and values are rounded to four decimal places. ``df`` is read twice and should be
    materialized.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values_df = (
        df.select(*(F.col(name).cast(EXACT_AMOUNT) for name in metrics))
        .unpivot([], list(metrics), "metric", "value")
        .where(value.isNotNull())
    )
    margin = F.when(F.min(value) == F.max(value), F.lit(Decimal("0.5"))).otherwise(0)
    bounds_df = values_df.groupBy("metric").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )

    # Both broadcasts are small: one row per metric, and one row per metric and bin.
    bin_index = F.least(
        integer_divide((value - low) * num_bins, high - low), F.lit(num_bins - 1)
    )
    counts_df = (
        values_df.join(F.broadcast(bounds_df), "metric")
        .groupBy("metric", bin_index.cast("int").alias("bin"))
        .count()
    )

    def compute_edge(edge_index: Column) -> Column:
        steps = edge_index.cast("decimal(6,0)")
        return (low * num_bins + (high - low) * steps).cast("double") / num_bins

    return (
        bounds_df.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .join(F.broadcast(counts_df), ["metric", "bin"], "left")
        .select(
            "metric",
            "bin",
            compute_edge(F.col("bin")).alias("lower_edge"),
            compute_edge(F.col("bin") + 1).alias("upper_edge"),
            F.coalesce("count", F.lit(0)).alias("count"),
        )
    )
