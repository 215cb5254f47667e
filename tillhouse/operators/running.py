"""Running sums and maxima within groups of any size, and exact medians built on them.

A window partitioned by group would put a skewed group in one task. Here the rows are
range-partitioned by group and sort order, so a skewed group spans as many partitions as it needs.
Each partition is aggregated locally, then merged with its first group's carry-over from the
preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

_PARTITION_KEYS = ["_range", "_group"]


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running ``sums`` and ``maxima``, up to and including the current row.

    ``sort_cols`` sort ascending with nulls first and must be unique within a group; negate a
    numeric column to sort descending. Without ``group_cols`` the whole table is one group. Null
    values are ignored.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    def build_running_exprs(window: Window) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: agg_fn(name).over(running_window)
            for name, agg_fn in aggregates.items()
        }

    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partials_df = materialize(
        df.repartitionByRange(*group_cols, *sort_cols)
        .withColumns({"_range": F.spark_partition_id(), **sums, **maxima})
        .withColumns(
            build_running_exprs(
                Window.partitionBy(*group_cols, "_range").orderBy(*sort_cols)
            )
        ),
        "running",
    ).withColumn("_group", F.struct(F.lit(0), *group_cols))

    # Two marker rows per partition: its first group with null values, then its last row's values.
    last_row = F.max_by(F.struct("_group", *aggregates), F.struct("_group", *sort_cols))
    boundaries_df = partials_df.groupBy("_range").agg(
        F.min("_group").alias("first"), last_row.alias("last")
    )
    is_last = F.col("_is_last")
    markers_df = boundaries_df.withColumn(
        "_is_last", F.explode(F.lit([False, True]))
    ).select(
        "_range",
        is_last,
        F.when(is_last, F.col("last._group")).otherwise(F.col("first")).alias("_group"),
        *(F.when(is_last, F.col("last")[name]).alias(name) for name in aggregates),
    )
    carryover_df = (
        markers_df.withColumns(
            build_running_exprs(Window.partitionBy("_group").orderBy("_range", is_last))
        )
        .where(~is_last)
        .select(*_PARTITION_KEYS, F.struct(*aggregates).alias("_carried"))
    )

    def merge_carryover(name: str) -> Column:
        local_value = F.col(name)
        carryover = F.col("_carried")[name]
        if name in maxima:
            return F.greatest(local_value, carryover).alias(name)
        return F.coalesce(local_value + carryover, local_value, carryover).alias(name)

    # One row per partition, so the shuffle partition count bounds the broadcast.
    joined_df = partials_df.join(F.broadcast(carryover_df), _PARTITION_KEYS, "left")
    return joined_df.select(*df.columns, *map(merge_carryover, aggregates))


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``lowest``, ``median`` and ``highest`` value.

    The median of an even-sized group is the mean of its two middle values. Spark's built-in
    ``median`` holds a group's distinct values in one task's memory and computes in doubles. This
    pre-aggregates counts per value and keeps decimals exact.
    """
    counts_df = (
        df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_df = with_running_aggregates(
        counts_df, group_cols, [value_col], sums={"_up_to": F.col("count")}
    )
    sizes_df = materialize(
        cumulative_df.groupBy(*group_cols).agg(F.sum("count").alias("_size")), "sizes"
    )
    midpoint_offset = F.col("_up_to") * 2 - F.col("_size")
    lower_median = F.min(F.when(midpoint_offset >= 0, F.col(value_col)))
    upper_median = F.min(F.when(midpoint_offset > 0, F.col(value_col)))
    return (
        join_null_safe(cumulative_df, sizes_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.min(value_col).alias("lowest"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.max(value_col).alias("highest"),
        )
    )
