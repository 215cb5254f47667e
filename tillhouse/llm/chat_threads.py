"""Reconstruct reply threads by linking quotes to their source messages, then strip the quotes.

A message replies to the message it quotes, or otherwise to the previous message. The first reply
continues its parent's thread, and later replies start new branches. Within a thread, every message
therefore answers its predecessor, as required for chat-model training. No step needs a whole
conversation in one task.

Links and threads are computed from hashes and message numbers. Message text is shuffled once, by
conversation part, where it is merged with the thread structure and can be formatted. Only
multi-part conversations need an additional, earlier shuffle to assign each message its part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import batch_to_columns, map_slices, to_numpy
from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.quotations import parse_message, passage_hashes
from tillhouse.operators.joins import Lookup, join_lookup, join_salted
from tillhouse.operators.running import with_running_aggregates
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

# ChatML message template, with placeholders for the role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_DEDUP_KEYS = ["conv_id", "digest"]
_MESSAGE_KEYS = ["conv_id", "number"]
_PART_KEYS = ["conv_id", "part"]


def link_quotations(
    conversations: DataFrame, max_messages: int = 1024, block_size: int = 4096
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into reply threads.

    Returns each message with quotes stripped from its ``text``. These columns hold one-based
    message numbers within the conversation: ``number`` (the message itself), ``replies_to`` (its
    parent), ``quoted`` (all messages it quotes) and ``thread`` (its thread's first message). A
    quote is attributed to the earlier message that introduced the largest share of its text, with
    ties going to the later one. The outermost quote with a source determines the reply link.
    Unmatched quotes are also stripped. A new ``part`` starts every ``max_messages`` messages.

    Rows are deduplicated. Distinct messages with the same turn are ordered by hash, and null turns
    sort last. Null text is treated as empty and a null role as ``unknown``; rows with a null
    ``conv_id`` are dropped. ``block_size`` only limits memory use per task.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    id_columns = (F.col(name).cast("bigint") for name in ("conv_id", "turn"))
    messages = (
        conversations.where(F.col("conv_id").isNotNull())
        .select(*id_columns, role, null_to_empty("text"))
        .withColumn(
            "digest", F.unhex(F.md5(F.to_json(F.struct("turn", "role", "text"))))
        )
    )
    has_markers = F.bool_or(F.col("text").contains(">"))
    is_long = F.count("*") > max_messages
    conv_flags = messages.groupBy("conv_id").agg(
        has_markers.alias("has_marks"), is_long.alias("is_long")
    )
    conv_flags = materialize(
        conv_flags.where("has_marks OR is_long"), "conversation-shapes"
    )
    thread_structure = _compute_thread_structure(messages, conv_flags, block_size)
    thread_structure = thread_structure.withColumn(
        "part", F.floor((F.col("number") - 1) / max_messages)
    )
    texts = _strip_message_quotes(_assign_parts(messages, conv_flags, thread_structure))

    # A join would shuffle by message. Union and aggregate to keep rows partitioned for formatting.
    value_columns = ["thread", "number", "turn", "replies_to", "quoted", "role", "text"]
    merged = (
        union_by_name([texts, thread_structure])
        .repartition(*_PART_KEYS)
        .groupBy(*_PART_KEYS, "digest")
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in value_columns))
    )
    # Short conversations without quote markers have no structure rows; default to a single thread.
    row_number = F.row_number().over(
        Window.partitionBy(_PART_KEYS).orderBy(*_turn_order())
    )
    thread_defaults = {
        "thread": F.coalesce("thread", F.lit(1)),
        "replies_to": F.coalesce("replies_to", _previous_message_number()),
        "quoted": F.coalesce("quoted", F.array().cast("array<bigint>")),
    }
    numbered = merged.withColumn("number", F.coalesce("number", row_number))
    return numbered.withColumns(thread_defaults).select(
        "conv_id", *value_columns, "part"
    )


def format_threads(messages: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render each thread from :func:`link_quotations` as ``text``, with messages in reply order.

    Returns one row per ``conv_id``, ``thread`` and ``part``, with ``replies_to`` (the parent of its
    first message), its ``turns``, and ``n_quoted`` (the total number of quote links).
    """
    text = F.format_string(template, "role", "text").alias("text")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("number", "turn", "replies_to", text))
    )
    return (
        messages.groupBy(*_PART_KEYS, "thread")
        .agg(
            sorted_messages.alias("messages"), F.sum(F.size("quoted")).alias("n_quoted")
        )
        .select(
            "conv_id",
            "thread",
            "part",
            F.col("messages")[0]["replies_to"].alias("replies_to"),
            F.col("messages.turn").alias("turns"),
            "n_quoted",
            F.array_join("messages.text", "").alias("text"),
        )
    )


def _turn_order() -> list[Column | str]:
    return [F.col("turn").isNull(), "turn", "digest"]


def _previous_message_number() -> Column:
    return F.nullif(F.col("number") - 1, F.lit(0))


def _filter_by_conversations(
    messages: DataFrame, conversations: DataFrame
) -> DataFrame:
    return join_lookup(
        messages,
        Lookup.measure(conversations.select("conv_id")),
        ["conv_id"],
        "left_semi",
    )


def _compute_thread_structure(
    messages: DataFrame, conv_flags: DataFrame, block_size: int
) -> DataFrame:
    """Compute each message's number, links and thread for the conversations in ``conv_flags``."""
    message_ids = _filter_by_conversations(
        messages.select(*_DEDUP_KEYS, "turn"), conv_flags
    )
    message_ids = materialize(message_ids.distinct(), "identities")
    numbered = with_running_aggregates(
        message_ids, ["conv_id"], _turn_order(), sums={"number": F.lit(1)}
    )
    numbered = materialize(numbered.drop("turn"), "message-numbers")
    link_candidates = _filter_by_conversations(messages, conv_flags.where("has_marks"))
    links = Lookup.store(_resolve_quote_links(link_candidates, numbered), "quote-links")
    replies = numbered.join(links.hinted(), _MESSAGE_KEYS, "left")
    replies = replies.withColumn(
        "replies_to", F.coalesce("source", _previous_message_number())
    ).drop("source")
    return replies.join(_assign_threads(replies, block_size), _MESSAGE_KEYS)


def _assign_parts(
    messages: DataFrame, conv_flags: DataFrame, thread_structure: DataFrame
) -> DataFrame:
    """Add the ``part`` column. Long conversations are deduplicated first to shrink the shuffle."""
    long_conversations = Lookup.measure(
        conv_flags.where("is_long").select("conv_id", "is_long")
    )
    flagged = join_lookup(messages, long_conversations, ["conv_id"], "left")
    single_part = flagged.where(F.isnull("is_long")).withColumn("part", F.lit(0))
    multi_part = flagged.where("is_long").dropDuplicates(_DEDUP_KEYS)
    multi_part = multi_part.join(
        thread_structure.select(*_DEDUP_KEYS, "part"), _DEDUP_KEYS
    )
    return single_part.unionByName(multi_part).drop("is_long")


def _resolve_quote_links(messages: DataFrame, numbered: DataFrame) -> DataFrame:
    """Return each quoting message's parent (``source``) and all messages it quotes (``quoted``)."""
    hashed = materialize(
        _hash_message_passages(messages).join(numbered, _DEDUP_KEYS), "passages"
    )
    first_occurrences = (
        hashed.select(*_MESSAGE_KEYS, F.explode("own").alias("hash"))
        .groupBy("conv_id", "hash")
        .agg(F.min("number").alias("source"))
    )
    precedence = F.struct(-F.col("level"), "matched", "source")
    return (
        join_salted(
            hashed.select(*_MESSAGE_KEYS, F.inline("quotes")),
            first_occurrences,
            ["conv_id", "hash"],
        )
        .where("source < number")
        .groupBy(*_MESSAGE_KEYS, "quote", "level", "source")
        .agg(F.sum("length").alias("matched"))
        .groupBy(*_MESSAGE_KEYS, "quote")
        .agg(F.max(precedence).alias("best"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.max("best")["source"].alias("source"),
            F.sort_array(F.collect_set("best.source")).alias("quoted"),
        )
    )


def _hash_message_passages(messages: DataFrame) -> DataFrame:
    def hash_passages(batch: pa.RecordBatch) -> dict:
        parsed = [parse_message(text) for text in batch["text"].to_pylist()]
        quotes = [
            [
                (quote_index, level, *passage)
                for quote_index, (level, text) in enumerate(message.quotes)
                for passage in passage_hashes(text).items()
            ]
            for message in parsed
        ]
        body_hashes = [list(passage_hashes(message.body)) for message in parsed]
        return {
            **{name: batch[name] for name in _DEDUP_KEYS},
            "own": body_hashes,
            "quotes": quotes,
        }

    schema = """
        conv_id bigint, digest binary, own array<bigint>,
        quotes array<struct<quote: int, level: int, hash: bigint, length: int>>
    """
    return map_slices(messages, hash_passages, schema)


def _assign_threads(replies: DataFrame, block_size: int) -> DataFrame:
    """Assign each message a ``thread`` by following its chain of first replies to the root.

    Chains are resolved within blocks first. Those that cross blocks are marked ``open`` and
    resolved by pointer jumping, which doubles the distance covered on each pass.
    """

    def resolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((3, 0), np.int64)
        for batch in batches:
            buffer = np.hstack([buffer, [to_numpy(column) for column in batch.columns]])
            conv_id = buffer[0]
            block = buffer[1] // block_size
            in_last_block = (conv_id == conv_id[-1]) & (block == block[-1])
            yield _resolve_block_pointers(*buffer[:, ~in_last_block])
            buffer = buffer[:, in_last_block]
        yield _resolve_block_pointers(*buffer)

    first_replies = replies.groupBy("conv_id", "replies_to").agg(
        F.min("number").alias("number")
    )
    parent_links = replies.select(_MESSAGE_KEYS).join(
        first_replies, _MESSAGE_KEYS, "left"
    )
    chains = (
        parent_links.select(
            *_MESSAGE_KEYS, F.coalesce("replies_to", "number").alias("thread")
        )
        .repartition("conv_id", F.floor(F.col("number") / block_size))
        .sortWithinPartitions(*_MESSAGE_KEYS)
        .mapInArrow(
            resolve_blocks, "conv_id bigint, number bigint, thread bigint, open boolean"
        )
    )
    while not (chains := materialize(chains, "threads")).where("open").isEmpty():
        ancestors = chains.toDF("conv_id", "thread", "further", "open")
        advanced = (
            chains.where("open").drop("open").join(ancestors, ["conv_id", "thread"])
        )
        chains = chains.where("NOT open").union(
            advanced.select(*_MESSAGE_KEYS, "further", "open")
        )
    return chains.drop("open")


def _resolve_block_pointers(
    conv_id: np.ndarray, number: np.ndarray, thread: np.ndarray
) -> pa.RecordBatch:
    """Follow pointers in sorted message blocks until they reach a root or leave the batch."""
    indices = np.arange(len(number))
    target = np.maximum(indices - (number - thread), 0)
    in_batch = (conv_id[target] == conv_id) & (number[target] == thread)
    pointers = np.where(in_batch, target, indices)
    while (pointers != pointers[pointers]).any():
        pointers = pointers[pointers]
    columns = {
        "number": number,
        "thread": thread[pointers],
        "open": ~in_batch[pointers],
    }
    return pa.record_batch({"conv_id": conv_id, **columns})


def _strip_message_quotes(messages: DataFrame) -> DataFrame:
    def strip_quotes(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        bodies = [parse_message(text).body if ">" in text else text for text in texts]
        return {**batch_to_columns(batch), "text": bodies}

    return map_slices(messages, strip_quotes, messages.schema.toNullable())
