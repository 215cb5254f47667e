"""Single-pass data profiling for any DataFrame."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to the column name."""
    return [F.count_if(F.col(name).isNull()).alias(name) for name in columns]


def null_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*null_counts(df.columns))


def distinct_values(column: str, among: Column | None = None) -> Column:
    """Build a distinct count that includes null, optionally filtered by the ``among`` predicate."""
    value = F.struct(column)
    return F.count_distinct(value if among is None else F.when(among, value))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``line_count`` for each value of a column, including null."""
    return df.groupBy(column).agg(F.count("*").alias("line_count"))


def numeric_summary(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per measure, ignoring nulls."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.try_divide(F.sum(name).cast("double"), F.count(name)).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
            F.min(name).cast("double").alias("minimum"),
            F.max(name).cast("double").alias("maximum"),
        )
        for name in measures
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def preview(df: DataFrame, num_rows: int, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, numbered by ``row_no``.

    ``take`` scans only as many splits as it needs. A limit followed by further transformations
    would open every split of the table.
    """
    selected_df = df.select(*columns)
    rows = selected_df.take(num_rows)
    values = {name: [row[name] for row in rows] for name in selected_df.columns}
    arrow_table = pa.table({"row_no": range(1, len(rows) + 1), **values})
    return df.sparkSession.createDataFrame(
        arrow_table, f"row_no int, {selected_df.schema.toDDL()}"
    )
