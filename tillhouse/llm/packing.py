"""Best-fit decreasing bin packing of documents into training sequences.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, into full-length chunks and one remainder. Chunks are hash-partitioned
into shards of a fixed mean size, and each shard is packed independently.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    build_binary_array,
    map_slices,
    positions_within_group,
    to_numpy,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tokens import ENCODING_SLICE_BYTES, TOKEN_ID, Encoder
from tillhouse.operators.joins import Lookup

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each row (``doc_id``, ``text``), append ``eos_id``, and chunk to fit a sequence.

    Returns one row per chunk with ``doc_id``, ``start`` (its token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` as little-endian 32-bit integers. A null or empty text
    yields only the EOS token. Duplicate rows are each chunked. Rows with a null id are dropped.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, n_ids = encoder.encode(batch["text"])
        ids = np.insert(ids, n_ids.cumsum(), eos_id)
        doc_tokens = n_ids + 1
        text_idx = np.repeat(np.arange(len(n_ids)), -(-doc_tokens // sequence_length))
        start = positions_within_group(text_idx) * sequence_length
        length = np.minimum(doc_tokens[text_idx] - start, sequence_length)
        return {
            "doc_id": to_numpy(batch["doc_id"])[text_idx],
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[text_idx],
            "ids": build_binary_array(
                ids, np.append(0, length.cumsum()) * TOKEN_ID.itemsize
            ),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(select_texts(docs), chunk_batch, schema, ENCODING_SLICE_BYTES)


def pack_chunks(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, shard_size: int = 4096
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Other columns are passed through, so drop ``ids`` first if only the packing plan is needed.
    Ties in length are broken by ``doc_id`` and ``start``, so the result is deterministic.
    """
    stored = Lookup.store(chunks.drop("sequence_id", "offset"), "pieces")
    n_shards = max(1, math.ceil(stored.n_rows / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), sequence_length)
        sequence_id = np.array(bin_ids) * n_shards + to_numpy(shard["sequence_id"])
        packed = shard.drop_columns(["sequence_id", "offset"])
        return packed.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offsets]
        )

    # Before packing, sequence_id holds the shard id, which is also the shard's first sequence id.
    shard_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards))
    sharded = stored.rows.withColumns({"sequence_id": shard_id, "offset": F.expr("0L")})
    return sharded.groupBy("sequence_id").applyInArrow(
        pack_shard, sharded.schema.toNullable()
    )


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``. Requires the ``ids`` column.

    Each row has ``ids`` padded to full length, the unpadded count ``n_tokens``, and the
    ``doc_ids`` and ``offsets`` of its chunks, from which a trainer builds its attention mask.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(token_ids, sequence_length * TOKEN_ID.itemsize, padding).alias(
                "ids"
            ),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits. Return the bin ids and offsets."""
    open_bins = _CapacitySegmentTree(capacity)
    n_bins = 0
    bin_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        if remaining := open_bins.tightest(length):
            bin_id = open_bins.take(remaining)
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """Segment tree of bins indexed by remaining capacity. Each node holds its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._windows: list[list[int]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if no bin fits it."""
        if self._most[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < length)
        return self._most[node]

    def put(self, bin_id: int, remaining: int) -> None:
        self._windows[remaining].append(bin_id)
        self._refresh(remaining)

    def take(self, remaining: int) -> int:
        bin_id = self._windows[remaining].pop()
        self._refresh(remaining)
        return bin_id

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        node_max = remaining if self._windows[remaining] else 0
        while node and self._most[node] != node_max:
            self._most[node] = node_max
            node, node_max = node // 2, max(node_max, self._most[node ^ 1])
