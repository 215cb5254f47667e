"""Histogram-based gradient-boosted decision trees for binary classification."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.linear import sigmoid

_N_BINS = 32
_LEAF_L2_PENALTY = 2.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node 1 is the root; node n has children 2n and 2n+1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
        rows_per_tree: int = 10_000,
    ) -> "BoostedTrees":
        """Minimise logistic loss with Newton boosting, fitting each tree on a random subsample."""
        bin_edges = np.quantile(
            features, np.arange(1, _N_BINS) / _N_BINS, axis=0, method="lower"
        ).T
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        binned = binned.astype(np.uint8)
        rng = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            rows = rng.permutation(len(labels))[:rows_per_tree]
            probs = sigmoid(scores[rows])
            residuals = labels[rows] - probs
            hessians = probs * (1 - probs)
            feature, split_bin, leaf_value = _grow_tree(
                binned[rows], residuals, hessians, depth
            )
            trees.append(
                cls(
                    feature[None],
                    bin_edges[feature, split_bin][None],
                    learning_rate * leaf_value[None],
                )
            )
            scores += trees[-1].log_odds(features)
        return cls(*map(np.concatenate, zip(*trees)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        n_rows = len(features)
        n_leaves = self.leaf_value.shape[1]
        flat_features = features.ravel("F")
        rows = np.arange(n_rows)
        scores = np.zeros(n_rows)
        for feature, threshold, leaf_value in zip(*self):
            node = np.ones(n_rows, np.int64)
            column_start = feature * n_rows
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    flat_features[column_start[node] + rows] > threshold[node]
                )
            scores += leaf_value[node - n_leaves]
        return scores


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return split features, split bins (last left bin) and leaf values."""
    n_rows, n_features = binned.shape
    feature, split_bin = np.zeros((2, 2**depth), np.int64)
    node, bin_offsets = (
        np.ones(n_rows, np.int64),
        binned + np.arange(n_features) * _N_BINS,
    )
    hist_weights = np.repeat(residuals, n_features), np.repeat(hessians, n_features)

    def leaf_gain(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY)

    for width in 2 ** np.arange(depth):
        hist_indices = (
            bin_offsets + (node[:, None] - width) * n_features * _N_BINS
        ).ravel()
        histograms = [
            np.bincount(hist_indices, weights, width * n_features * _N_BINS)
            for weights in hist_weights
        ]
        cumulative = np.reshape(histograms, (2, width, n_features, _N_BINS)).cumsum(3)
        left = cumulative[..., :-1]
        best_split = (
            (leaf_gain(*left) + leaf_gain(*(cumulative[..., -1:] - left)))
            .reshape(width, -1)
            .argmax(1)
        )
        feature[width : 2 * width], split_bin[width : 2 * width] = np.divmod(
            best_split, _N_BINS - 1
        )
        node = 2 * node + (binned[np.arange(n_rows), feature[node]] > split_bin[node])
    residual_sums, hessian_sums = (
        np.bincount(node - 2**depth, v, 2**depth) for v in (residuals, hessians)
    )
    return feature, split_bin, residual_sums / (hessian_sums + _LEAF_L2_PENALTY)
