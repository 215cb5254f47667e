"""Per-line counts and classification features for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import flatten_to_bytes, factorise, to_numpy
from tillhouse.llm.words import split_words

SYMBOLS = b"#*$%&|<>"
N_FEATURES = 12

_PUNCTUATION = b"!\"'()+,-./:;=?@[\\]^_`{}~"
_SENTENCE_ENDS = b".!?\"')"


class LineFeatures(NamedTuple):
    """Parallel arrays with one entry per line that contains a word, in input order.

    ``owner`` is the index of the source text and ``number`` is the line's index within that text.
    ``is_repeat`` flags duplicates of an earlier line in the same text. ``repeat_words`` counts the
    line's words that belong to a trigram occurring more than once in the text.
    """

    owner: np.ndarray
    number: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    is_repeat: np.ndarray
    repeat_words: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute line features. Comparisons are exact, not hashed."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    n_lines = to_numpy(lines_by_text.value_lengths())
    line_to_text = np.repeat(np.arange(len(texts)), n_lines)
    words = split_words(lines)
    first_word = np.flatnonzero(np.diff(words.owner, prepend=-1))
    nonblank_idx = words.owner[first_word]
    text_idx = line_to_text[nonblank_idx]
    n_words = np.diff(first_word, append=len(words.ids))

    def sum_by_line(per_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_word, first_word, dtype=np.int64)

    word_features = _extract_word_features(words.vocabulary)
    ends_sentence = word_features.pop("ends_sentence")[
        words.ids[first_word + n_words - 1]
    ]
    sums = {
        name: sum_by_line(values[words.ids]) for name, values in word_features.items()
    }
    repeat_words = sum_by_line(
        _in_repeated_trigram(words.ids, line_to_text[words.owner])
    )
    line_ids = to_numpy(pc.dictionary_encode(lines).indices)[nonblank_idx]
    is_repeat = _flag_duplicates(factorise(text_idx * len(lines) + line_ids))
    repeats_previous_word = np.diff(words.ids, prepend=-1) == 0
    repeats_previous_word[first_word] = False
    features = [
        np.ones(len(text_idx)),
        np.log(n_words) / 4,
        np.log(sums["chars"] / n_words) / 2,
        sums["symbols"] / sums["chars"],
        sums["punctuation"] / sums["chars"],
        sums["digits"] / sums["chars"],
        sums["upper_case"] / n_words,
        sums["letterless"] / n_words,
        repeat_words / n_words,
        sum_by_line(repeats_previous_word) / n_words,
        ends_sentence,
        is_repeat,
    ]
    line_number = nonblank_idx - (n_lines.cumsum() - n_lines)[text_idx]
    counts = n_words, sums["chars"], sums["symbols"], is_repeat, repeat_words
    return LineFeatures(text_idx, line_number, *counts, np.column_stack(features))


def _extract_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(vocabulary)

    def cumulative_count(characters: bytes) -> np.ndarray:
        return np.append(0, np.isin(np.arange(256), list(characters))[data].cumsum())

    symbols, punctuation, digits = (
        np.diff(cumulative_count(characters)[offsets])
        for characters in (SYMBOLS, _PUNCTUATION, b"0123456789")
    )
    chars = to_numpy(pc.utf8_length(vocabulary))
    return {
        "chars": chars,
        "symbols": symbols,
        "punctuation": punctuation,
        "digits": digits,
        "letterless": symbols + punctuation + digits == chars,
        "upper_case": to_numpy(pc.utf8_is_upper(vocabulary)) & (chars > 1),
        "ends_sentence": np.isin(np.append(0, data)[offsets[1:]], list(_SENTENCE_ENDS)),
    }


def _in_repeated_trigram(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    vocab_size = word_ids.max(initial=0) + 1
    codes = text_idx[starts]
    for offset in range(3):
        # A trigram can only repeat if its prefix does, which quickly prunes most candidates.
        codes = factorise(codes * vocab_size + word_ids[starts + offset])
        repeated = np.bincount(codes)[codes] > 1
        starts, codes = starts[repeated], codes[repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _flag_duplicates(codes: np.ndarray) -> np.ndarray:
    """Flag previously seen codes. Assumes codes are numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
