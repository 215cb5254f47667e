"""Build multisets of word shingles and compute their exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import factorise, positions_within_group
from tillhouse.llm.words import (
    splitmix64_advance,
    hash_strings,
    splitmix64_finalise,
    split_words,
)


class ShingleBags(NamedTuple):
    """The distinct shingles of each text in a batch, as arrays of text index, hash and count."""

    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    n_texts: int

    def sizes(self) -> np.ndarray:
        """Return the total shingle count of each text, including repeats."""
        return np.bincount(self.owner, self.weight, self.n_texts).astype(np.int64)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a text index and unique token per occurrence, giving sets with equal overlaps."""
        indices = np.repeat(np.arange(len(self.weight)), self.weight)
        return self.owner[indices], splitmix64_advance(
            self.shingle[indices], positions_within_group(indices)
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count ``width``-word shingles, ignoring ASCII case. A shorter text yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    n_shingles = np.maximum(
        np.bincount(words.owner, minlength=len(texts)) - width + 1, 1
    )
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)

    # Zero-pad short texts so that no shingle crosses a text boundary.
    padded_lengths = n_shingles + width - 1
    text_offsets = padded_lengths.cumsum() - padded_lengths
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_positions = text_offsets[words.owner] + positions_within_group(words.owner)
    word_hashes[word_positions] = hash_strings(words.vocabulary)[words.ids]
    factors = splitmix64_finalise(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    n_windows = len(word_hashes) - width + 1
    window_hashes = sum(
        word_hashes[k : k + n_windows] * factor for k, factor in enumerate(factors)
    )
    shingle_hashes = window_hashes[np.arange(len(text_idx)) + text_idx * (width - 1)]

    codes = factorise(splitmix64_advance(shingle_hashes, text_idx))
    counts = np.bincount(codes)
    unique_idx = np.empty(len(counts), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return ShingleBags(
        text_idx[unique_idx], shingle_hashes[unique_idx], counts, len(texts)
    )


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return the weighted Jaccard similarity per text pair: sum(min weight) / sum(max weight)."""
    codes = factorise(
        np.concatenate([splitmix64_advance(b.shingle, b.owner) for b in (left, right)])
    )
    left_weights = np.zeros(len(codes), np.int64)
    left_weights[codes[: len(left.weight)]] = left.weight
    min_weights = np.minimum(right.weight, left_weights[codes[len(left.weight) :]])
    overlap = np.bincount(right.owner, min_weights, right.n_texts)
    return overlap / (left.sizes() + right.sizes() - overlap)
