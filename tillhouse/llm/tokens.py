"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

import json
import os
import string
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import flatten_to_bytes, build_binary_array, to_numpy

TOKEN_ID = np.dtype("<u4")

# Larger slices contain more repeated words, which lowers the encoding cost per word.
ENCODING_SLICE_BYTES = 4 * 2**20

_WORD_CACHE_MAX_BYTES = 48 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 128

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Produces the same ids as the tokenizer, without adding special tokens.

    Special token strings in the input are encoded as plain text. A byte-level tokenizer never
    merges across the start of a word, so texts are split there and the ids of recent words are
    cached. Other tokenizers receive each text unsplit.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None) -> None:
        config_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        self._by_words = _splits_at_words(json.loads(config_json))
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        self._memory = spark.sparkContext.broadcast(
            _create_word_cache(Tokenizer.from_str(config_json))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        cache = self._memory.value
        if not self._by_words:
            per_text = _encode(cache.tokenizer, texts.to_pylist())
            return np.concatenate(per_text), np.array([len(ids) for ids in per_text])
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_word_starts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(build_binary_array(data, word_offsets))
        ids, id_offsets = flatten_to_bytes(
            _encode_with_cache(cache, words.dictionary).take(words.indices)
        )
        per_text = np.diff(id_offsets[np.searchsorted(word_offsets, text_offsets)])
        return ids.view(TOKEN_ID), per_text // TOKEN_ID.itemsize


def _create_word_cache(tokenizer: Tokenizer) -> SimpleNamespace:
    """Create a cache with the tokenizer, its token ``sizes`` in bytes and empty ``batches``."""
    token_sizes = [
        len(tokenizer.id_to_token(n) or "") for n in range(tokenizer.get_vocab_size())
    ]
    return SimpleNamespace(tokenizer=tokenizer, sizes=np.array(token_sizes), batches=[])


def _encode(
    tokenizer: Tokenizer, inputs: list, as_words: bool = False
) -> list[np.ndarray]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode_batch_fast([item], as_words, False)[0] for item in inputs
    )
    return [np.array(encoding.ids, TOKEN_ID) for encoding in encodings]


def _encode_with_cache(cache: SimpleNamespace, words: pa.Array) -> pa.Array:
    """Return the token ids of distinct ``words`` as bytes, encoding and caching any misses."""
    if sum(batch.nbytes for batch in cache.batches) > _WORD_CACHE_MAX_BYTES:
        cache.batches.clear()
    cached = pa.Table.from_batches(cache.batches, _WORD_CACHE_SCHEMA)
    positions = pc.index_in(cached["word"], words)
    hit_idx = to_numpy(positions.drop_null())
    miss_idx = np.delete(np.arange(len(words)), hit_idx)
    new_words = words.take(miss_idx)
    texts = to_numpy(new_words.cast(pa.string())).tolist()
    word_batches = [
        texts[n : n + _WORDS_PER_CALL] for n in range(0, len(texts), _WORDS_PER_CALL)
    ]
    flat_ids = np.concatenate(
        [np.zeros(0, TOKEN_ID), *_encode(cache.tokenizer, word_batches, as_words=True)]
    )
    offsets = np.searchsorted(
        cache.sizes[flat_ids].cumsum(), flatten_to_bytes(new_words)[1], side="right"
    )
    new_ids = build_binary_array(flat_ids, offsets * TOKEN_ID.itemsize)
    ids = pa.concat_arrays(
        [*cached["ids"].filter(positions.is_valid()).chunks, new_ids]
    )
    if len(miss_idx):
        cache.batches.append(pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA))
    return ids.take(np.argsort(np.append(hit_idx, miss_idx)))


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context.

    These are a space before a visible character, a line feed after a visible character, and a
    comma or full stop after a letter.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    line_feeds = np.flatnonzero(data[1:] == ord("\n")) + 1
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return np.concatenate(
        [
            spaces[~_MAY_START_SPACE[data[spaces + 1]]],
            line_feeds[(data[line_feeds - 1] > 0x20) & (data[line_feeds - 1] < 0x7F)],
            punctuation[_IS_LETTER[data[punctuation - 1]]],
        ]
    )
