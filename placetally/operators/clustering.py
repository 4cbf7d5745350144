"""One-dimensional k-means with caller-supplied initial centroids."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placetally.functions.bins import Bins


def nearest_centroid(x: Column, centroids: Sequence[float]) -> Column:
    """Return the 1-based index of the nearest centroid, choosing the lower one on ties.

    ``centroids`` must be sorted in ascending order.
    """
    midpoints = [(lower + upper) / 2 for lower, upper in pairwise(centroids)]
    return Bins([-math.inf, *midpoints, math.inf], list(map(str, centroids))).order(x)


def fit_centroids(
    points: DataFrame, initial_centroids: Sequence[float], max_iter: int
) -> list[float]:
    """Fit centroids to ``(x, weight)`` points until convergence or ``max_iter`` iterations.

    Each iteration is one aggregation with a row per cluster. Empty clusters keep their centroid.
    """
    x, weight = col("x"), col("weight")
    centroids, sizes = list(initial_centroids), None
    for _ in range(max_iter):
        clusters = (
            points.groupBy(nearest_centroid(x, centroids).alias("number"))
            .agg(
                F.sum(weight).alias("size"),
                (F.sum(weight * x) / F.sum(weight)).alias("mean"),
            )
            .collect()
        )
        for cluster in clusters:
            centroids[cluster.number - 1] = cluster.mean
        # Clusters are ranges of x, so unchanged sizes mean that no point was reassigned.
        previous_sizes = sizes
        sizes = {cluster.number: cluster.size for cluster in clusters}
        if sizes == previous_sizes:
            break
    return centroids
