"""Streaming jobs that append invoice lines to Bronze and Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.bronze import cast_to_bronze_types
from tillhouse.sales.silver import silver_sales
from tillhouse.sources import csv_source
from tillhouse.sources.lakehouse import Dataset, Lakehouse
from tillhouse.streaming.runtime import (
    Pace,
    append_to_table,
    deduplicate_stream,
    read_feed,
)

LIVE_BRONZE = Dataset("bronze", "live_lines")
LIVE_SILVER_SALES = Dataset("silver", "live_sales")


def stream_bronze(
    lake: Lakehouse, folder: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Ingest each CSV file in ``folder`` exactly once, as typed records with their file name."""
    raw_df = csv_source.stream_as_text(lake.spark, folder, pace.files_per_batch)
    return [append_to_table(cast_to_bronze_types(raw_df), lake, LIVE_BRONZE, pace)]


def current_bronze(lake: Lakehouse) -> DataFrame:
    """Return the Bronze records from all committed micro-batches."""
    return lake.read(LIVE_BRONZE)


def stream_silver_sales(
    lake: Lakehouse, folder: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Stream the feed into Silver sales, deduplicating on ``line_id`` with no lateness limit."""
    sales_df = silver_sales(read_feed(lake.spark, folder, pace), keep=["line_id"])
    return [
        append_to_table(
            deduplicate_stream(sales_df, ["line_id"]), lake, LIVE_SILVER_SALES, pace
        )
    ]


def current_silver_sales(lake: Lakehouse) -> DataFrame:
    """Return the Silver sales rows from all committed micro-batches."""
    return lake.read(LIVE_SILVER_SALES)
