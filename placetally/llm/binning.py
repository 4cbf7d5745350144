"""Quantile binning of numeric features for training the tree models."""

import numpy as np


class Bins:
    """Discretizes each column of a feature matrix into at most ``size`` bins."""

    def __init__(self, features: np.ndarray, size: int):
        self.size = size
        self.edges = [_edges(column, size) for column in features.T]

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )


def _edges(values: np.ndarray, size: int) -> np.ndarray:
    """Return bin edges midway between distinct values, capping each value at one bin's weight."""
    distinct_values, counts = np.unique(values, return_counts=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < size:
        return midpoints
    cumulative_weights = np.cumsum(np.minimum(counts, len(values) / size))
    split_indices = np.searchsorted(
        cumulative_weights, np.arange(1, size) / size * cumulative_weights[-1]
    )
    return midpoints[np.unique(np.minimum(split_indices, len(midpoints) - 1))]
