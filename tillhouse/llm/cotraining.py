"""Semi-supervised quality classification by co-training (Blum and Mitchell, 1998).

One classifier uses a document's words. The other uses only its metadata: source, language,
length, layout and compression ratio. In each round, both score every unlabelled document, and
each is retrained with a sample of the other's high-confidence pseudo-labels. Both are then
calibrated on held-out labels and blended. Text is scanned once; rounds read materialized profiles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_slices, to_numpy
from tillhouse.llm.corpus import (
    sample_labelled_rows,
    hash_to_unit_interval,
    null_to_empty,
    select_texts,
)
from tillhouse.llm.linear import Softmax, sigmoid
from tillhouse.llm.profiles import (
    count_hashed_features,
    pack_profiles,
    build_text_profiles,
    unpack_profiles,
)
from tillhouse.llm.words import splitmix64_advance, hash_strings, splitmix64_finalise
from tillhouse.sources.scratch import materialize

VIEWS = ("content", "metadata")

_VIEW_L2_PENALTY = 0.01
_CALIBRATION_L2_PENALTY = 0.5
_HOLDOUT_FRACTION = 0.25


class QualityClassifier(NamedTuple):
    """Per-view classifiers and calibrations, their ``blend`` model, and the pseudo-label count."""

    views: dict[str, Softmax]
    calibrations: dict[str, Softmax]
    blend: Softmax
    n_pseudo_labels: int

    def score(self, profiles: DataFrame) -> DataFrame:
        """Predict the probability that each row from :func:`build_view_profiles` is high quality.

        Returns ``doc_id``, the calibrated ``content_score`` and ``metadata_score``, the blended
        ``score``, and ``kept``, which is true when the score is at least 0.5.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            log_odds = _calibrated_log_odds(self.views, self.calibrations, batch)
            score = sigmoid(self.blend.log_odds(log_odds))
            view_scores = {
                f"{view}_score": sigmoid(logits)
                for view, logits in zip(VIEWS, log_odds.T)
            }
            return {
                "doc_id": batch["doc_id"],
                **view_scores,
                "score": score,
                "kept": score >= 0.5,
            }

        columns = (
            "content_score double, metadata_score double, score double, kept boolean"
        )
        return map_slices(profiles, score_batch, f"doc_id bigint, {columns}")


def classify_quality(
    docs: DataFrame, labels: DataFrame, **cotrain_kwargs: float
) -> DataFrame:
    """Co-train on ``docs`` and score them all; ``cotrain_kwargs`` are passed to :func:`cotrain`.

    Null text, language and source are treated as empty, and null ``n_chars`` as 0. Every row with
    a non-null id is scored, including duplicates. With no labels, every score is 0.5.
    """
    profiles = build_view_profiles(docs)
    return cotrain(profiles, labels, **cotrain_kwargs).score(profiles)


def build_view_profiles(docs: DataFrame) -> DataFrame:
    """Materialize both views from ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""

    def extract_features(batch: pa.RecordBatch) -> dict:
        views = {
            "content": build_text_profiles(batch["text"]),
            "metadata": _build_metadata_profiles(batch),
        }
        return {"doc_id": batch["doc_id"], **views}

    length = F.greatest("n_chars", F.lit(0)).alias("n_chars")
    cleaned_docs = select_texts(
        docs, null_to_empty("lang"), null_to_empty("source"), length
    )
    schema = "doc_id bigint, content binary, metadata binary"
    return materialize(
        map_slices(cleaned_docs, extract_features, schema), "view-profiles"
    )


def _build_metadata_profiles(batch: pa.RecordBatch) -> pa.Array:
    texts = batch["text"]
    lang = hash_strings(batch["lang"])
    source = hash_strings(batch["source"])
    n_bytes = to_numpy(pc.binary_length(texts))
    n_lines, n_words = (
        to_numpy(pc.count_substring(texts, separator)) + 1 for separator in "\n "
    )
    codec = pa.Codec("lz4_raw")
    compressed_bytes = np.array(
        [codec.compress(text.as_buffer()).size for text in texts]
    )

    def to_log_bins(values: np.ndarray, bins_per_doubling: int) -> np.ndarray:
        return (bins_per_doubling * np.log2(1 + values)).astype(np.uint64)

    length = to_log_bins(to_numpy(batch["n_chars"]), 1)
    word_length = to_log_bins(n_bytes / n_words, 10)
    compression = to_log_bins(n_bytes / compressed_bytes, 10)
    features = [
        source,
        lang,
        length,
        to_log_bins(n_lines, 1),
        to_log_bins(n_bytes / n_lines, 2),
        word_length,
    ]
    features += [
        compression,
        splitmix64_advance(lang, word_length),
        splitmix64_advance(length, compression),
    ]
    hashes = splitmix64_finalise(
        splitmix64_advance(
            splitmix64_finalise(np.column_stack(features)), np.arange(len(features))
        )
    )
    row_indices = np.repeat(np.arange(len(texts)), len(features))
    return pack_profiles(count_hashed_features(row_indices, hashes.ravel(), len(texts)))


def cotrain(
    profiles: DataFrame,
    labels: DataFrame,
    max_labelled: int = 6000,
    rounds: int = 3,
    per_round: int = 1500,
    confidence: float = 0.9,
) -> QualityClassifier:
    """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1; nulls are ignored).

    Uses at most ``max_labelled`` labels, with a quarter held out for calibration. In each of the
    ``rounds``, a view gives the other at most ``per_round`` pseudo-labels predicted with
    probability of at least ``confidence``. These are sampled uniformly to preserve class ratios.
    """
    is_holdout = (
        hash_to_unit_interval("doc_id", "calibration") < _HOLDOUT_FRACTION
    ).alias("held_out")
    sample = sample_labelled_rows(profiles, labels, "quality", max_labelled)
    label = (F.col("quality") != 0).cast("int").alias("label")
    sample = materialize(
        sample.select("doc_id", *VIEWS, label, is_holdout), "labelled-profiles"
    )
    unlabelled = profiles.join(
        F.broadcast(sample.select("doc_id")), "doc_id", "left_anti"
    )
    labelled = sample.toArrow().sort_by("doc_id")
    seed_set = labelled.filter(pc.invert(labelled["held_out"]))
    train_sets = {view: seed_set.select([view, "label"]) for view in VIEWS}
    models = {view: _fit_view(train_sets[view]) for view in VIEWS}
    for round_number in range(rounds):
        predictions = materialize(
            _predict_pseudo_labels(unlabelled, models, confidence), "votes"
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            pseudo_labelled = _sample_pseudo_labels(
                predictions,
                teacher,
                profiles.select("doc_id", student),
                per_round,
                round_number,
            )
            train_sets[student] = pa.concat_tables(
                [train_sets[student], pseudo_labelled.cast(train_sets[student].schema)]
            )
            models[student] = _fit_view(train_sets[student])
    n_pseudo_labels = sum(len(train_sets[view]) - len(seed_set) for view in VIEWS)
    calibrations, blend = _calibrate(models, labelled.filter(labelled["held_out"]))
    return QualityClassifier(models, calibrations, blend, n_pseudo_labels)


def _fit_view(train_set: pa.Table) -> Softmax:
    profiles, label = train_set.columns
    return Softmax.fit(unpack_profiles(profiles), to_numpy(label), 2, _VIEW_L2_PENALTY)


def _predict_pseudo_labels(
    profiles: DataFrame, models: dict[str, Softmax], confidence: float
) -> DataFrame:
    """Predict one label column per view, with nulls where probability is below ``confidence``."""

    def predict_batch(batch: pa.RecordBatch) -> dict:
        predictions = {"doc_id": batch["doc_id"]}
        for view, model in models.items():
            probs = np.exp(model.log_chances(unpack_profiles(batch[view])))
            predictions[view] = pa.array(
                probs.argmax(1), mask=probs.max(1) < confidence
            )
        return predictions

    return map_slices(
        profiles, predict_batch, "doc_id bigint, content int, metadata int"
    )


def _sample_pseudo_labels(
    predictions: DataFrame,
    teacher: str,
    student_profiles: DataFrame,
    max_rows: int,
    round_number: int,
) -> pa.Table:
    """Sample at most ``max_rows`` student profiles with the teacher view's pseudo-labels."""
    pseudo_labels = predictions.select("doc_id", F.col(teacher).alias("label"))
    sample = sample_labelled_rows(
        student_profiles, pseudo_labels, "label", max_rows, f"{teacher} {round_number}"
    )
    return sample.toArrow().drop_columns("doc_id")


def _calibrate(
    models: dict[str, Softmax], holdout: pa.Table
) -> tuple[dict[str, Softmax], Softmax]:
    """Fit Platt scaling for each view, then a logistic regression on the calibrated log-odds."""

    def fit(log_odds: np.ndarray) -> Softmax:
        return Softmax.fit(
            log_odds, to_numpy(holdout["label"]), 2, _CALIBRATION_L2_PENALTY
        )

    calibrations = {view: fit(_raw_log_odds(models, view, holdout)) for view in VIEWS}
    return calibrations, fit(_calibrated_log_odds(models, calibrations, holdout))


def _raw_log_odds(
    models: dict[str, Softmax], view: str, batch: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return models[view].log_odds(unpack_profiles(batch[view]))[:, None]


def _calibrated_log_odds(
    models: dict[str, Softmax],
    calibrations: dict[str, Softmax],
    batch: pa.Table | pa.RecordBatch,
) -> np.ndarray:
    return np.column_stack(
        [
            calibrations[view].log_odds(_raw_log_odds(models, view, batch))
            for view in VIEWS
        ]
    )
