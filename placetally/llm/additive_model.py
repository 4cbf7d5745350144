"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's logit is a sum of lookup table entries: one table per binned feature and one per selected
feature pair. The tables are learned by cyclic boosting, one shallow tree at a time. A tree over
bins is itself a lookup table, so it is added directly to the table being trained.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

import numpy as np

from placetally.llm.binning import Bins

_FINE_BINS, _COARSE_BINS = 64, 12
_MAX_LEAVES = 3
_LEARNING_RATE = 0.05

# Added to each leaf's Hessian sum, to shrink the updates of leaves with few rows.
_L2_REGULARIZATION = 1.0

# Minimum gain for a tree to be applied, so a table stops changing once it has converged.
_MIN_GAIN = 0.3


class AdditiveModel:
    """Binary classifier that sums per-feature and pairwise lookup tables.

    ``tables[i]`` corresponds to feature ``i``, and ``pair_tables[i]`` to the features ``pairs[i]``.
    With no rows, or only one class, every prediction is the smoothed positive rate.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 80,
        pairs: int = 8,
    ):
        self._fine = Bins(features, _FINE_BINS)
        self._coarse = Bins(features, _COARSE_BINS)
        self.intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        logits = np.full(len(labels), self.intercept)
        self.tables = _boost(
            self._fine.of(features),
            _FINE_BINS,
            _fit_feature_tree,
            labels,
            logits,
            num_rounds,
        )

        # Rank pairs by the gain of a single tree fitted to the residuals of the main effects.
        coarse_bins = self._coarse.of(features)
        grad_hess = _gradients_and_hessians(labels, logits)
        gains = {
            pair: _fit_pair_tree(
                _histogram(_pair_cells(coarse_bins, pair), _COARSE_BINS**2, grad_hess)
            )[0]
            for pair in combinations(range(len(coarse_bins)), 2)
        }
        self.pairs = sorted(filter(gains.get, gains), key=gains.get, reverse=True)[
            :pairs
        ]
        pair_bins = [_pair_cells(coarse_bins, pair) for pair in self.pairs]
        self.pair_tables = _boost(
            pair_bins, _COARSE_BINS**2, _fit_pair_tree, labels, logits, num_rounds
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        logits = np.full(len(features), self.intercept)
        coarse_bins = self._coarse.of(features)
        for table, bins in zip(self.tables, self._fine.of(features)):
            logits += table[bins]
        for table, pair in zip(self.pair_tables, self.pairs):
            logits += table[_pair_cells(coarse_bins, pair)]
        return 1 / (1 + np.exp(-logits))


def _boost(
    term_bins: Sequence,
    num_bins: int,
    fit_tree: Callable,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
) -> np.ndarray:
    """Fit a table of ``num_bins`` entries per row of ``term_bins``, updating ``logits`` in place."""
    tables = np.zeros((len(term_bins), num_bins))
    grad_hess = _gradients_and_hessians(labels, logits)
    for _ in range(num_rounds):
        for table, bins in zip(tables, term_bins):
            gain, values = fit_tree(_histogram(bins, num_bins, grad_hess))
            if gain:
                table += _LEARNING_RATE * values
                logits += _LEARNING_RATE * values[bins]
                grad_hess = _gradients_and_hessians(labels, logits)
    return tables


def _pair_cells(coarse_bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
    return coarse_bins[pair[0]] * _COARSE_BINS + coarse_bins[pair[1]]


def _gradients_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probabilities = 1 / (1 + np.exp(-logits))
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(bins: np.ndarray, num_bins: int, grad_hess: tuple) -> np.ndarray:
    return np.stack([np.bincount(bins, weights, num_bins) for weights in grad_hess])


def _leaf_value(sums: np.ndarray) -> float:
    return sums[0].sum() / (sums[1].sum() + _L2_REGULARIZATION)


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _split_scores(sums: np.ndarray) -> np.ndarray:
    """Score a split after each bin on the last axis. The final entry is the unsplit score."""
    left_sums = sums.cumsum(axis=-1)
    return _leaf_score(left_sums) + _leaf_score(left_sums[..., -1:] - left_sums)


def _fit_feature_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a greedy tree on one feature, and return its gain and per-bin values."""
    edges, total_gain = [0, sums.shape[1]], 0.0
    for _ in range(_MAX_LEAVES - 1):
        scores_by_leaf = [
            _split_scores(sums[:, start:stop]) for start, stop in pairwise(edges)
        ]
        gains = np.concatenate([scores - scores[-1] for scores in scores_by_leaf])
        if gains.max() < _MIN_GAIN:
            break
        edges, total_gain = (
            sorted([*edges, gains.argmax() + 1]),
            total_gain + gains.max(),
        )
    leaf_values = [_leaf_value(sums[:, start:stop]) for start, stop in pairwise(edges)]
    return total_gain, np.repeat(leaf_values, np.diff(edges))


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature of a pair, then each child on the other."""
    grid = sums.reshape(2, _COARSE_BINS, _COARSE_BINS)
    gain, values = _split_rows_then_columns(grid)
    transposed_gain, transposed_values = _split_rows_then_columns(grid.swapaxes(1, 2))
    if transposed_gain > gain:
        gain = transposed_gain
        values = transposed_values.T
    return gain if gain >= _MIN_GAIN else 0.0, values.ravel()


def _split_rows_then_columns(grid: np.ndarray) -> tuple[float, np.ndarray]:
    prefix_sums = grid.cumsum(axis=1)
    child_scores = _split_scores(prefix_sums), _split_scores(
        prefix_sums[:, -1:] - prefix_sums
    )
    row_scores = child_scores[0].max(axis=1) + child_scores[1].max(axis=1)
    split_row = row_scores.argmax()
    values = np.zeros(grid.shape[1:])
    for rows, scores in zip(
        (slice(split_row + 1), slice(split_row + 1, None)), child_scores
    ):
        split_column = scores[split_row].argmax()
        for columns in (slice(split_column + 1), slice(split_column + 1, None)):
            values[rows, columns] = _leaf_value(grid[:, rows, columns])
    return row_scores[split_row] - _leaf_score(grid.sum(axis=(1, 2))), values
