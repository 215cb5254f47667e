"""Linear-chain conditional random field with batched training and decoding of short sequences.

Sequences are concatenated, and a ``sequence_ids`` array maps each item to its sequence. Each
timestep of a recursion is vectorised across all sequences.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import positions_within_group
from tillhouse.llm.linear import log_sum_exp, minimise


def _indices_by_timestep(sequence_ids: np.ndarray) -> list[np.ndarray]:
    """Group item indices by timestep, skipping the first timestep."""
    positions = positions_within_group(sequence_ids)
    return np.split(
        np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()[:-1]
    )[1:]


class ChainCRF(NamedTuple):
    """CRF weights, indexed as ``emission[feature, state]`` and ``transition[previous, state]``."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        states: np.ndarray,
        sequence_ids: np.ndarray,
        n_states: int,
        l2_penalty: float = 1.0,
    ) -> "ChainCRF":
        """Maximise the conditional likelihood of ``states`` with L2 regularisation."""
        timesteps = _indices_by_timestep(sequence_ids)
        one_hot = np.eye(n_states)[states]
        non_initial = np.flatnonzero(positions_within_group(sequence_ids) > 0)
        observed = np.vstack(
            [one_hot[non_initial - 1].T @ one_hot[non_initial], features.T @ one_hot]
        ).ravel()

        def unpack(params: np.ndarray) -> "ChainCRF":
            weights = params.reshape(-1, n_states)
            return cls(weights[n_states:], weights[:n_states])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = unpack(params)._expectations(
                features, timesteps, non_initial
            )
            loss = (
                log_partition - observed @ params + l2_penalty * (params @ params) / 2
            )
            return loss, expected - observed + l2_penalty * params

        return unpack(minimise(objective, len(observed), max_steps=100))

    def _expectations(
        self, features: np.ndarray, timesteps: list[np.ndarray], non_initial: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Run forward-backward; return the total log partition and expected feature counts."""
        scores = features @ self.emission
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in timesteps:
            forward[indices] += log_sum_exp(
                forward[indices - 1, :, None] + self.transition, 1
            )
        for indices in reversed(timesteps):
            suffix_scores = scores[indices] + backward[indices]
            backward[indices - 1] = log_sum_exp(
                suffix_scores[:, None, :] + self.transition, 2
            )
        log_partition = log_sum_exp(forward + backward, 1)[:, None]
        state_marginals = np.exp(forward + backward - log_partition)
        suffix_scores = (scores + backward - log_partition)[non_initial, None, :]
        transition_counts = np.exp(
            forward[non_initial - 1, :, None] + self.transition + suffix_scores
        ).sum(0)
        total_log_partition = np.delete(log_partition, non_initial).sum()
        return (
            total_log_partition,
            np.vstack([transition_counts, features.T @ state_marginals]).ravel(),
        )

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely states using Viterbi. Ties go to the lower state."""
        best_scores = features @ self.emission
        timesteps = _indices_by_timestep(sequence_ids)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in timesteps:
            path_scores = best_scores[indices - 1, :, None] + self.transition
            backpointers[indices] = path_scores.argmax(1)
            best_scores[indices] += path_scores.max(1)
        states = best_scores.argmax(1)
        for indices in reversed(timesteps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return states
