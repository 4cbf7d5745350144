"""A random forest held in arrays, so that a task can score rows where it finds them."""

import math

import numpy as np

from placetally.llm.binning import Bins

_BINS = 32


class RandomForest:
    """Trees grown on bootstrap samples, each split chosen by Gini impurity among a few features.

    A tree is complete, with the children of node ``i`` at ``2 * i`` and ``2 * i + 1``. A node that
    has nothing to gain sends all rows to the left.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 48,
        depth: int = 9,
        seed: int = 0,
    ):
        self._bins = Bins(features, _BINS)
        self._depth = depth
        binned = self._bins.of(features)
        random = np.random.default_rng(seed)
        draws = random.integers(len(labels), size=(trees, len(labels)))
        self._trees = [
            self._grow(binned[:, rows], labels[rows], random) for rows in draws
        ]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """For each row, the mean over all trees of its leaf's share of true labels."""
        binned = self._bins.of(features)
        rows = np.arange(len(features))
        votes = np.zeros(len(features))
        for feature, threshold, share in self._trees:
            nodes = np.ones(len(features), np.intp)
            for _ in range(self._depth):
                nodes = 2 * nodes + (binned[feature[nodes], rows] > threshold[nodes])
            votes += share[nodes - len(share)]
        return votes / len(self._trees)

    def _grow(
        self, binned: np.ndarray, labels: np.ndarray, random: np.random.Generator
    ) -> tuple:
        """Split all nodes of a level at once, from a histogram per node and tried feature."""
        leaves = 2**self._depth
        rows = np.arange(len(labels))
        tries = math.isqrt(len(binned)) + 1
        feature = np.zeros(leaves, np.intp)
        threshold = np.full(leaves, _BINS)
        nodes = np.ones(len(labels), np.intp)
        for _ in range(self._depth):
            level, own = np.unique(nodes, return_inverse=True)
            tried = random.random((len(level), len(binned))).argsort()[:, :tries]
            bins = binned[tried[own], rows[:, None]]
            cells = (own[:, None] * tries + np.arange(tries)) * _BINS + bins
            count, true = (
                np.bincount(part.ravel(), minlength=tried.size * _BINS)
                .reshape(*tried.shape, _BINS)
                .cumsum(axis=2)
                for part in (cells, cells[labels])
            )
            purity = _purity(true, count) + _purity(
                true[..., -1:] - true, count[..., -1:] - count
            )
            gain = (purity - purity[..., -1:]).reshape(len(level), -1)
            choice, edge = np.divmod(gain.argmax(axis=1), _BINS)
            feature[level] = tried[np.arange(len(level)), choice]
            threshold[level] = np.where(gain.max(axis=1) > 1e-9, edge, _BINS)
            nodes = 2 * nodes + (binned[feature[nodes], rows] > threshold[nodes])
        count, true = (
            np.bincount(n - leaves, minlength=leaves) for n in (nodes, nodes[labels])
        )
        return feature, threshold, true / np.maximum(count, 1)


def _purity(true: np.ndarray, count: np.ndarray) -> np.ndarray:
    return true**2 / np.maximum(count, 1)
