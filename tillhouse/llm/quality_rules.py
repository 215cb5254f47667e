"""Quality filtering by fixed length and repetition thresholds, then by the share of content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. It is
trained on document-level labels: in a good document every line is content unless it duplicates an
earlier line, and in a bad document every line is boilerplate. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    batch_to_columns,
    map_slices,
    positions_within_group,
    to_numpy,
)
from tillhouse.llm.chain_crf import ChainCRF
from tillhouse.llm.corpus import sample_labelled_rows, select_texts
from tillhouse.llm.line_features import N_FEATURES, extract_line_features

CONTENT, BOILERPLATE = 0, 1

_LINES_PER_CHUNK = 3
_REG_PARAM = 0.1

_QUALITY_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,
    boilerplate_lines array<int>
"""


def train_line_labeller(
    docs: DataFrame, labels: DataFrame, max_documents: int = 3000, max_lines: int = 40
) -> ChainCRF:
    """Train the line labeller on ``labels`` (``doc_id``, ``quality`` of 0 or 1; nulls are ignored).

    Samples at most ``max_documents`` documents and at most ``max_lines`` lines from each, spread
    over the whole text. With no labelled documents, the model labels every line as content.
    """

    def build_examples(batch: pa.RecordBatch) -> dict:
        lines = extract_line_features(batch["text"])
        is_low_quality = to_numpy(batch["quality"])[lines.owner] == 0
        is_sampled = sample_line_chunks(lines.owner, max_lines)
        return {
            "doc_id": to_numpy(batch["doc_id"])[lines.owner[is_sampled]],
            "number": lines.number[is_sampled],
            "state": np.where(is_low_quality | lines.is_repeat, BOILERPLATE, CONTENT)[
                is_sampled
            ],
            "features": list(lines.features[is_sampled]),
        }

    sample = sample_labelled_rows(select_texts(docs), labels, "quality", max_documents)
    schema = "doc_id bigint, number bigint, state bigint, features array<double>"
    rows = map_slices(sample, build_examples, schema).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("number", "ascending")])
    features = to_numpy(rows["features"].combine_chunks().flatten()).reshape(
        -1, N_FEATURES
    )
    order = _shuffle_line_chunks(len(rows))
    chain_ids = np.arange(len(rows)) // max_lines
    return ChainCRF.fit(
        features[order], to_numpy(rows["state"])[order], chain_ids, 2, _REG_PARAM
    )


def sample_line_chunks(text_idx: np.ndarray, max_lines: int) -> np.ndarray:
    """Return a mask selecting up to ``max_lines`` lines per text, in short, evenly spaced chunks.

    Boilerplate is concentrated at both ends of a page, so the first lines alone would miss half.
    """
    chunk_size = min(_LINES_PER_CHUNK, max_lines)
    n_lines = np.bincount(text_idx)[text_idx]
    chunk = positions_within_group(text_idx) // chunk_size
    last_chunk = np.maximum((n_lines - 1) // chunk_size, 1)
    n_strides = max_lines // chunk_size - 1
    return (
        (n_lines <= max_lines)
        | (chunk == 0)
        | (chunk * n_strides % last_chunk < n_strides)
    )


def _shuffle_line_chunks(n_lines: int) -> np.ndarray:
    """Return a permutation that shuffles short chunks of lines, keeping each chunk intact.

    Document-level labels provide no transitions between content and boilerplate, so a CRF trained
    on whole documents would let one line determine the labels of all the others.
    """
    chunk = np.arange(n_lines) // _LINES_PER_CHUNK
    return np.argsort(
        np.random.default_rng(0).permutation(n_lines)[chunk], kind="stable"
    )


@dataclass(frozen=True)
class QualityRules:
    """Filter that keeps documents within the length and repetition limits and with enough content.

    Words are delimited by ASCII whitespace. Null or empty texts have no words and are rejected.
    Each row is evaluated independently, including duplicates. Rows with a null id are dropped.
    """

    labeller: ChainCRF
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def judge(self, docs: DataFrame) -> DataFrame:
        """Compute quality metrics and the ``kept`` flag for each row (``doc_id``, ``text``).

        ``word_chars`` counts code points in words, ``n_symbols`` counts the characters
        ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
        ``n_repeat_words`` counts words in a repeated trigram. ``base_failed`` is true if the length
        or repetition check fails. ``content_share`` is the fraction of ``word_chars`` outside
        ``boilerplate_lines``, which holds zero-based line numbers.
        """
        return map_slices(
            select_texts(docs),
            lambda batch: {"doc_id": batch["doc_id"], **self._verdicts(batch["text"])},
            _QUALITY_RESULT_SCHEMA,
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the quality rules, with all columns unchanged."""

        def filter_batch(batch: pa.RecordBatch) -> dict:
            return batch_to_columns(
                batch.filter(self._verdicts(batch["text"].fill_null(""))["kept"])
            )

        return map_slices(
            docs.where(F.col("doc_id").isNotNull()), filter_batch, docs.schema
        )

    def _verdicts(self, texts: pa.Array) -> dict:
        lines = extract_line_features(texts)

        def sum_by_text(per_line: np.ndarray) -> np.ndarray:
            return np.bincount(lines.owner, per_line, len(texts)).astype(np.int64)

        is_boilerplate = (
            self.labeller.decode(lines.features, lines.owner) == BOILERPLATE
        )
        n_words = sum_by_text(lines.words)
        n_repeat_words = sum_by_text(lines.repeat_words)
        word_chars = sum_by_text(lines.word_chars)
        content_share = sum_by_text(lines.word_chars * ~is_boilerplate) / np.maximum(
            word_chars, 1
        )
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        base_failed = (n_words < self.min_words) | too_repetitive
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": sum_by_text(lines.symbols),
            "n_dup_lines": sum_by_text(lines.is_repeat),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                np.append(0, sum_by_text(is_boilerplate).cumsum()),
                lines.number[is_boilerplate],
            ),
        }
