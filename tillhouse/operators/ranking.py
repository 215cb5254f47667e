"""Exact global ranks and ntiles, without a single-partition window.

A window with no partition key sends every row to one task. Here the rows are range-partitioned and
sorted instead; a row's position is its index within its partition plus the sizes of all preceding
partitions. Multiple orderings share one sort by stacking one copy of the rows per ordering.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import integer_divide
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row index, below the partition ID.
_INDEX_BITS = 33


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort last in both directions."""

    column: str
    descending: bool = False


Orderings = Mapping[str, Sequence[SortKey]]


def with_dense_ranks(df: DataFrame, orderings: Orderings) -> DataFrame:
    """Add one ``dense_rank`` column per named ordering of the same measures.

    Only distinct measure values are sorted, so ties add no sorting cost.
    ``df`` is read twice and should be materialized.
    """
    measures = sorted({key.column for keys in orderings.values() for key in keys})
    if any(len(keys) != len(measures) for keys in orderings.values()):
        raise ValueError(f"Every ordering must use each of {measures} once")
    positions_df = _stack_with_positions(
        df.select(*measures).distinct(), orderings, F.lit(0)
    )
    ranks_df = _unstack(positions_df, measures, orderings, F.col("_position") + 1)
    return join_null_safe(df, ranks_df, measures)


def with_ntiles(
    df: DataFrame, orderings: Orderings, num_tiles: int, population: str | None = None
) -> DataFrame:
    """Add one ``ntile(num_tiles)`` column per named ordering, each of which must break all ties.

    ``population`` names an integer column with a narrow range, such as a month number; ntiles are
    then computed separately for each of its values.
    """
    population_id = F.col(population) if population else F.lit(0)
    positions_df = _stack_with_positions(df, orderings, population_id)
    ntile = _ntile_from_position(F.col("_position"), F.col("_size"), num_tiles)
    return _unstack(positions_df, df.columns, orderings, ntile)


def _ntile_from_position(position: Column, size: Column, num_tiles: int) -> Column:
    """Return the ntile of a zero-based position. Remainder rows go to the first tiles, one each."""
    base_size = integer_divide(size, F.lit(num_tiles))
    remainder = size % num_tiles
    in_large_tile = position < remainder * (base_size + 1)
    return 1 + F.when(in_large_tile, integer_divide(position, base_size + 1)).otherwise(
        integer_divide(position - remainder, base_size)
    )


def _stack_with_positions(
    df: DataFrame, orderings: Orderings, population: Column
) -> DataFrame:
    """Replicate each row per ordering, adding its zero-based ``_position`` and group ``_size``."""
    ordering = F.col("_ordering")
    stacked_df = df.withColumn(
        "_ordering", F.explode(F.lit(list(range(len(orderings)))))
    )
    stacked_df = stacked_df.withColumn("_list", population * len(orderings) + ordering)
    sort_cols = [F.col("_list")]
    for ordering_id, keys in enumerate(orderings.values()):
        for key in keys:
            value = F.when(ordering == ordering_id, F.col(key.column))
            sort_cols.append(
                value.desc_nulls_last() if key.descending else value.asc_nulls_last()
            )

    # Range boundaries are sampled, so materialize the sort: the counts and the rows below must
    # see the same partitions, even after an executor is lost.
    sorted_df = stacked_df.orderBy(*sort_cols).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    partitioned_df = materialize(sorted_df, "sorted").withColumn(
        "_range", F.shiftright("_slot", _INDEX_BITS)
    )

    # Groups (``_list``) are contiguous, so this collects fewer rows than partitions plus groups.
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group_id, size in (
        partitioned_df.groupBy("_range", "_list").count().collect()
    ):
        partition_sizes[partition_id] += size
        group_sizes[group_id] += size
    partition_offset, _ = _range_offset_and_size(partition_sizes, F.col("_range"))
    group_offset, group_size = _range_offset_and_size(group_sizes, F.col("_list"))
    row_index = F.col("_slot").bitwiseAND(2**_INDEX_BITS - 1)
    return partitioned_df.withColumns(
        {"_position": partition_offset + row_index - group_offset, "_size": group_size}
    )


def _range_offset_and_size(sizes: Counter, range_id: Column) -> tuple[Column, Column]:
    """Return the start offset and size of ``range_id``, given contiguous ranges in ID order."""
    min_id = min(sizes, default=0)
    max_id = max(sizes, default=0)
    lengths = [sizes[i] for i in range(min_id, max_id + 1)]

    def look_up(values: list[int]) -> Column:
        return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[
            range_id - min_id
        ]

    return look_up(list(accumulate(lengths, initial=0))), look_up(lengths)


def _unstack(
    stacked_df: DataFrame, columns: Sequence[str], orderings: Orderings, value: Column
) -> DataFrame:
    """Pivot the copies of each row back into a single row, with one column per ordering."""
    agg_exprs = [
        F.max(F.when(F.col("_ordering") == ordering_id, F.col("_value"))).alias(name)
        for ordering_id, name in enumerate(orderings)
    ]
    return (
        stacked_df.withColumn("_value", value.cast("int"))
        .groupBy(*columns)
        .agg(*agg_exprs)
    )
