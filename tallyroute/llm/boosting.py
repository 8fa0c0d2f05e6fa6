"""Gradient-boosted decision trees for binary classification, stored as arrays for vectorized batch inference."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
# Rows whose absolute residual is within this tolerance are excluded from split finding.
_CONVERGENCE_TOLERANCE = 0.003


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of the feature matrix."""
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (values[row_offsets + features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return margins


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.25,
    l2: float = 3.0,
) -> BoostedTrees:
    """Fit by Newton boosting with logistic loss and quantile histograms. Each tree samples half of the features."""
    bin_edges = np.quantile(
        samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
    ).T
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.uint8,
    )
    shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(shape, np.intp),
        np.zeros(shape, samples.dtype),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(len(samples))
    row_indices = np.arange(len(samples))
    rng = np.random.RandomState(0)

    for tree in range(trees):
        probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(binned))[: (len(binned) + 1) // 2]
        active_rows = np.flatnonzero(np.abs(residuals) > _CONVERGENCE_TOLERANCE)
        nodes, active_bins = np.zeros(len(samples), np.intp), binned[
            sampled_features
        ].take(active_rows, axis=1)
        for num_nodes in 2 ** np.arange(depth):
            hist_indices = nodes[active_rows] * _NUM_BINS + active_bins
            left_residual, left_hessian = (
                np.cumsum(
                    [
                        np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(
                            num_nodes, _NUM_BINS
                        )
                        for idx in hist_indices
                    ],
                    axis=2,
                )
                for values in (residuals[active_rows], hessians[active_rows])
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            gains = left_residual**2 / (left_hessian + l2) + right_residual**2 / (
                right_hessian + l2
            )
            best_indices, split_bins = np.divmod(
                gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1),
                _NUM_BINS,
            )
            features = sampled_features[best_indices]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                features,
                bin_edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], row_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sums / (hessian_sums + l2)
        margins += model.leaves[tree, nodes]
    return model
