"""Helpers for running NumPy code over DataFrame partitions in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bounds worker memory, since intermediate arrays are many times larger than the input text.
SLICE_BYTES = 2**20

# Spark's default 64 MB batch is copied several times off-heap. A session setting takes precedence.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices of ``df``. It must return the columns of ``schema`` by name.

    A slice holds about ``slice_bytes`` of string and binary data, plus at most one oversized row.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, spark_schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the batch's columns as a dict keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def iter_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive non-empty slices of the batch, each of about ``slice_bytes``."""
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((row_sizes.cumsum() - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a NumPy array, copying only if necessary."""
    return column.to_numpy(zero_copy_only=False)


def flatten_to_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its values."""
    binary_array = column.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def positions_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group. ``group_ids`` must be sorted."""
    counts = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (counts.cumsum() - counts)[group_ids]


def factorise(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)
