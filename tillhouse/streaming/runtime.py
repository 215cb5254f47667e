"""Shared streaming utilities for triggers, rate limits, checkpointing and deduplication."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import INVOICE_FEED
from tillhouse.sources.lakehouse import Dataset, Lakehouse

# Defaults that the session config can override. Spark's default state store keeps all state on the
# heap, and tracking the state row count would cost RocksDB a read before every write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Pace(NamedTuple):
    """Batch size, trigger and state partitioning options for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available files and
    stops. ``state_partitions`` defaults to the session's shuffle partitions and cannot be changed
    after the first run.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


def read_feed(spark: SparkSession, feed_dir: str, options: Pace) -> DataFrame:
    """Read the feed's Parquet files as a stream, including redelivered lines."""
    reader = spark.readStream.schema(INVOICE_FEED)
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(
        feed_dir, recursiveFileLookup=True
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, within and across micro-batches.

    Streaming deduplication has no map-side combine, so every duplicate of a hot key would go to one
    task. To limit this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """
    key_cols = list(keys)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_table.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(key_cols)


def start(
    writer: DataStreamWriter, lake: Lakehouse, name: str, options: Pace
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` if one exists."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = {
        key: lake.spark.conf.get(key, value)
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _temporary_settings(lake.spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=lake.path("_checkpoints", name)
        )


def append_to_table(
    stream_df: DataFrame, lake: Lakehouse, dataset: Dataset, options: Pace
) -> StreamingQuery:
    """Append a stream to a table via Spark's file sink, whose log ensures exactly-once commits."""
    table = lake.table(dataset)
    writer = stream_df.writeStream.format(table.format).option("path", table.path)
    return start(writer, lake, dataset.name, options)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    A streaming query copies the session config at startup, so it is safe to restore right after.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
