"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import to_numpy


class TokenizedWords(NamedTuple):
    """The ``vocabulary`` index (``ids``) and text index (``owner``) of each word, in order."""

    ids: np.ndarray
    owner: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    ids = to_numpy(encoded.indices).astype(np.int64)
    text_idx = np.repeat(np.arange(len(texts)), to_numpy(word_lists.value_lengths()))
    is_word = (to_numpy(pc.binary_length(encoded.dictionary)) > 0)[ids]
    return TokenizedWords(ids[is_word], text_idx[is_word], encoded.dictionary)


def hash_strings(strings: pa.Array | Sequence[str]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    if not isinstance(strings, pa.Array):
        strings = pa.array(strings, pa.string())
    values = to_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def splitmix64_advance(seeds: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Advance SplitMix64 states by ``steps``. Also combines a hash and a small int into a key."""
    return seeds + np.atleast_1d(steps).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
