"""Document profiles: fixed-size hashed feature vectors small enough to store for a whole corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import flatten_to_bytes, build_binary_array, to_numpy
from tillhouse.llm.words import (
    splitmix64_advance,
    hash_strings,
    splitmix64_finalise,
    split_words,
)

PROFILE_SIZE = 2**9


def count_hashed_features(
    row_idx: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the hashes in each profile bucket for every row."""
    flat_idx = row_idx * PROFILE_SIZE + (hashes.view(np.int64) & PROFILE_SIZE - 1)
    return np.bincount(flat_idx, minlength=n_rows * PROFILE_SIZE).reshape(
        n_rows, PROFILE_SIZE
    )


def pack_profiles(counts: np.ndarray) -> pa.Array:
    """Quantise the square roots of relative frequencies (a unit vector) to one byte per bucket."""
    frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    quantised = np.rint(255 * np.sqrt(frequencies)).astype(np.uint8)
    return build_binary_array(
        quantised.ravel(), np.arange(len(counts) + 1) * PROFILE_SIZE
    )


def unpack_profiles(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode packed profiles into a matrix with one row per profile."""
    return flatten_to_bytes(profiles)[0].reshape(-1, PROFILE_SIZE) / np.float32(255)


def build_text_profiles(texts: pa.Array) -> pa.Array:
    """Build each text's packed profile from words, prefixes, suffixes and adjacent word repeats."""
    words = split_words(texts)
    feature_hashes = [hash_strings(pc.utf8_lower(words.vocabulary))]
    for salt, bounds in enumerate([(0, 2), (-2, None)], 1):
        affixes = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, *bounds)
        )
        hashes = splitmix64_finalise(
            splitmix64_advance(hash_strings(affixes.dictionary), salt)
        )
        feature_hashes.append(hashes[to_numpy(affixes.indices)])
    counts = sum(
        count_hashed_features(words.owner, hashes[words.ids], len(texts))
        for hashes in feature_hashes
    )
    repeats_previous_word = (np.diff(words.ids) == 0) & (np.diff(words.owner) == 0)
    counts[:, 0] += np.bincount(
        words.owner[1:][repeats_previous_word], minlength=len(texts)
    )
    return pack_profiles(counts)
