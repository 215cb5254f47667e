"""Corpus resampling to target domain weights, using soft domain assignments.

A classifier gives each document a posterior over the domains, and the document's tokens count
towards each domain in that proportion. Every document then gets its own sampling rate. The rates
are fitted by projected gradient descent on a bounded least-squares problem that matches expected
tokens per domain to the targets. Each step is one pass that sums a short vector over all documents.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import batch_to_columns, map_slices, to_numpy
from tillhouse.llm.corpus import (
    sample_labelled_rows,
    hash_to_unit_interval,
    select_texts,
)
from tillhouse.llm.linear import Softmax
from tillhouse.llm.profiles import build_text_profiles, unpack_profiles
from tillhouse.llm.tokens import ENCODING_SLICE_BYTES, Encoder
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize

UNKNOWN_DOMAIN = "unknown"

_L2_PENALTY = 0.002
_POSTERIOR_TYPE = "array<struct<domain: string, chance: double>>"

# Errors for domains below this share of all tokens are weighted as if the domain had this share.
_MIN_SHARE = 0.01

# The default budget uses at most this fraction of the tokens any domain can supply at max_rate.
_HEADROOM = 0.97


class Mixture(NamedTuple):
    """Per-document sampling ``rates``, with the target and expected token counts per domain.

    ``rates`` has ``doc_id``, ``tokens``, the most likely ``domain``, the full ``posterior``, the
    ``rate``, and ``copies``: the rate after stochastic rounding, which preserves its expectation.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def sample(self, docs: DataFrame) -> DataFrame:
        """Emit each row of ``docs`` as many times as its id's ``copies``, keeping all columns."""
        copies_by_id = self.rates.groupBy("doc_id").agg(F.max("copies").alias("copies"))
        overrides = Lookup.store(copies_by_id.where("copies != 1"), "resampled")
        rows = docs.where(F.col("doc_id").isNotNull()).select(
            "doc_id", F.struct("*").alias("row")
        )
        copies = F.array_repeat("row", F.coalesce("copies", F.lit(1)).cast("int"))
        return rows.join(overrides.hinted(), "doc_id", "left").select(F.inline(copies))


def fit_mixture(
    docs: DataFrame,
    examples: DataFrame,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    token_budget: float | None = None,
    max_examples: int = 8000,
    max_steps: int = 40,
    tolerance: float = 2e-4,
    tokenizer_file: str | None = None,
) -> Mixture:
    """Fit a sampling rate from 0 to ``max_rate`` for each row (``doc_id``, ``text``) of ``docs``.

    The classifier is trained on at most ``max_examples`` rows of ``examples`` (``doc_id``,
    ``domain``; nulls are ignored). A domain with no weight has a target of zero tokens, and the
    weight of a domain with no examples is redistributed to the others. If no weighted domain has
    an example, the mixture is unchanged. ``token_budget`` defaults to the corpus size, reduced if
    the scarcest domain could not meet its target at ``max_rate``. Optimisation stops when a step
    changes no domain total by more than ``tolerance`` times the corpus size.

    Null or empty texts have no tokens and do not affect the totals. Duplicate rows are each
    counted and share the same random draw. Rows with a null id are dropped.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("A domain's weight must not be negative")
    domains, memberships = _classify_domains(
        docs, examples, max_examples, tokenizer_file
    )
    gram = _sum_over_slices(
        memberships, len(domains) ** 2, lambda tokens, p: ((p.T * tokens) @ p).ravel()
    )
    gram = gram.reshape(len(domains), -1)
    target_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    targets = _compute_token_targets(
        target_weights, gram.sum(1), max_rate, token_budget
    )
    model, expected = _optimise_rates(
        memberships, gram, targets, max_rate, max_steps, tolerance
    )
    by_domain = (dict(zip(domains, totals.tolist())) for totals in (targets, expected))
    return Mixture(_build_rates_table(memberships, domains, model), *by_domain)


def _classify_domains(
    docs: DataFrame, examples: DataFrame, max_examples: int, tokenizer_file: str | None
) -> tuple[list[str], DataFrame]:
    """Return the domains and a materialized table of per-document ``tokens`` and ``posterior``."""
    encoder = Encoder(docs.sparkSession, tokenizer_file)

    def extract_features(batch: pa.RecordBatch) -> dict:
        tokens = encoder.encode(batch["text"])[1]
        profile = build_text_profiles(batch["text"])
        return {"doc_id": batch["doc_id"], "tokens": tokens, "profile": profile}

    schema = "doc_id bigint, tokens bigint, profile binary"
    profiles = map_slices(
        select_texts(docs), extract_features, schema, ENCODING_SLICE_BYTES
    )
    profiles = materialize(profiles, "domain-profiles")
    sample = sample_labelled_rows(profiles, examples, "domain", max_examples).toArrow()
    names, labels = np.unique(to_numpy(sample["domain"]), return_inverse=True)
    domains = names.tolist() or [UNKNOWN_DOMAIN]
    model = Softmax.fit(
        unpack_profiles(sample["profile"]), labels, len(domains), _L2_PENALTY
    )

    def classify(batch: pa.RecordBatch) -> dict:
        posterior = np.exp(model.log_chances(unpack_profiles(batch["profile"])))
        return {
            "doc_id": batch["doc_id"],
            "tokens": batch["tokens"],
            "posterior": list(posterior),
        }

    schema = "doc_id bigint, tokens bigint, posterior array<double>"
    return domains, materialize(map_slices(profiles, classify, schema), "memberships")


def _posterior_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_numpy(batch["posterior"].flatten()).reshape(len(batch), -1)


def _sum_over_slices(
    memberships: DataFrame,
    size: int,
    term_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``term_fn`` to each slice's token counts and posteriors, and sum the vectors."""

    def compute_partial_sum(batch: pa.RecordBatch) -> dict:
        return {"term": [term_fn(to_numpy(batch["tokens"]), _posterior_matrix(batch))]}

    partial_sums = map_slices(
        memberships.drop("doc_id"), compute_partial_sum, "term array<double>"
    )
    sums = partial_sums.agg(
        *(F.sum(F.col("term")[index]) for index in range(size))
    ).first()
    return np.array([value or 0.0 for value in sums])


def _compute_token_targets(
    weights: np.ndarray, available: np.ndarray, max_rate: float, budget: float | None
) -> np.ndarray:
    if not weights.any():
        return (
            available
            if budget is None
            else available * budget / max(available.sum(), 1)
        )
    shares = weights / weights.sum()
    if budget is None:
        bottleneck_budget = (available[shares > 0] / shares[shares > 0]).min()
        budget = min(available.sum(), _HEADROOM * max_rate * bottleneck_budget)
    return shares * budget


class _SamplingRateModel(NamedTuple):
    """Gradient descent history. Replaying ``steps`` computes a document's rate from its posterior.

    No rates are stored between steps, so a failed task has no state to recover.
    """

    start: float
    limit: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.limit)
        return rates

    def totals(self, tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        return (tokens * self.of(posteriors)) @ posteriors


def _optimise_rates(
    memberships: DataFrame,
    gram: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    max_steps: int,
    tolerance: float,
) -> tuple[_SamplingRateModel, np.ndarray]:
    """Minimise the squared errors weighted by the inverse Gram matrix, starting from uniform rates.

    With this weighting a unit step size is safe, and nearly exact as long as no rate is clipped.
    """
    total_tokens = max(gram.sum(), 1.0)
    inverse_gram = np.linalg.inv(
        gram + _MIN_SHARE * total_tokens * np.eye(len(targets))
    )
    model = _SamplingRateModel(
        min(targets.sum() / total_tokens if gram.any() else 1.0, max_rate), max_rate
    )
    expected = model.start * gram.sum(1)
    for _ in range(max_steps):
        model = model._replace(
            steps=(*model.steps, inverse_gram @ (expected - targets))
        )
        previous = expected
        expected = _sum_over_slices(memberships, len(targets), model.totals)
        if np.abs(expected - previous).max() <= tolerance * total_tokens:
            break
    return model, expected


def _build_rates_table(
    memberships: DataFrame, domains: list[str], model: _SamplingRateModel
) -> DataFrame:
    def add_rate(batch: pa.RecordBatch) -> dict:
        return {**batch_to_columns(batch), "rate": model.of(_posterior_matrix(batch))}

    with_rates = map_slices(
        memberships, add_rate, f"{memberships.schema.toDDL()}, rate double"
    )
    top_domain_pos = F.array_position("posterior", F.array_max("posterior")).cast("int")
    return with_rates.select(
        "doc_id",
        "tokens",
        F.element_at(F.lit(domains), top_domain_pos).alias("domain"),
        F.arrays_zip(F.lit(domains), "posterior")
        .cast(_POSTERIOR_TYPE)
        .alias("posterior"),
        "rate",
        F.floor(F.col("rate") + hash_to_unit_interval("doc_id", "mixing")).alias(
            "copies"
        ),
    )
