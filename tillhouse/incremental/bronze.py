"""Incremental Bronze ingestion that stores each delivered line exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.periods import year_and_month
from tillhouse.incremental.deliveries import get_new_lines
from tillhouse.quality.row_counts import reconcile_counts
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SchemaChangedError, Table


def initialise_bronze(bronze: Table, history_df: DataFrame) -> None:
    """Overwrite the table with the initial load, keeping duplicates and leaving ``line_id`` null."""
    bronze.overwrite(
        history_df.select(F.lit(None).cast("bigint").alias("line_id"), *LINE_COLUMNS)
    )


def merge_delivery(bronze: Table, delivery_df: DataFrame) -> int:
    """Append lines with new IDs, reconcile row counts and return the number inserted.

    The merge is idempotent: deliveries may overlap, arrive out of order or be replayed, and a
    partially failed merge can be retried.
    """
    existing_df = bronze.read()
    if "line_id" not in existing_df.columns:
        raise SchemaChangedError(
            f"{bronze.path} keeps no line ids; start it from a history first"
        )
    existing_count = existing_df.count()
    lines_df = delivery_df.select("line_id", *LINE_COLUMNS)
    new_lines_df = materialize(get_new_lines(lines_df, existing_df), "new-lines")
    inserted_count = new_lines_df.count()
    if inserted_count:
        bronze.append(new_lines_df)
    reconcile_counts(
        "Bronze merge",
        existing_count + inserted_count,
        bronze.read().count(),
        strict=True,
    )
    return inserted_count


def summarise_by_month(bronze_df: DataFrame) -> DataFrame:
    """Return row counts (initial load, incremental and total) and total quantity per month."""
    return (
        bronze_df.withColumns(year_and_month())
        .groupBy("year", "month")
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("history_rows"),
            F.count("line_id").alias("added_rows"),
            F.count("*").alias("row_count"),
            sum_or_zero("quantity").alias("total_quantity"),
        )
    )
