"""Descriptive statistics with exact quartiles.

Spark's ``summary`` approximates quartiles, and ``percentile`` holds all values of a group in one
task. This module counts values first and derives quartiles from the cumulative counts.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from placetally.functions.numbers import nan_to_null
from placetally.operators.metrics import GroupSum, RunningSum
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import Groups, assume_small_groups
from placetally.sources.files import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def describe(
    df: DataFrame, groups: Groups, measures: Sequence[str], drop_copies: bool = False
) -> DataFrame:
    """Compute n, mean, std, minimum, q25, median, q75 and maximum per group and measure.

    Null and NaN values are skipped. ``std`` is the sample standard deviation, and quartiles are
    linearly interpolated. A measure without values has an ``n`` of 0 and nulls elsewhere.

    Non-hot groups are shuffled once into partitions of bounded size. That shuffle is reused to
    count values, sort them and, if ``drop_copies`` is set, deduplicate rows.
    """
    subsets = [] if groups.is_hot is None else [(df.filter(groups.is_hot), groups)]
    if groups.columns:
        subsets.append((groups.spread(df), assume_small_groups(*groups.columns)))
    summaries = (
        _describe(subset.distinct() if drop_copies else subset, subset_groups, measures)
        for subset, subset_groups in subsets or [(df, groups)]
    )
    return reduce(DataFrame.unionByName, summaries)


def _describe(df: DataFrame, groups: Groups, measures: Sequence[str]) -> DataFrame:
    measure_cols = (nan_to_null(col(name).cast("double")) for name in measures)
    measure_map = create_map(
        *chain.from_iterable(zip(map(lit, measures), measure_cols))
    )
    # Unlike ``unpivot``, ``explode`` preserves the existing partitioning.
    unpivoted = df.select(
        *groups.columns, explode(measure_map).alias("measure", "value")
    )
    groups = groups.subdivided("measure")
    counts = unpivoted.groupBy(*groups.columns, "value").agg(
        count("value").alias("weight")
    )
    value = col("value")
    weight = col("weight")
    n = col("n")
    ranked = with_window_metrics(
        counts if groups.is_hot is None else materialize(counts, "value-counts"),
        groups,
        ["value"],
        reached=RunningSum(weight),
        n=GroupSum(weight),
        total=GroupSum(weight * value),
    )
    mean = try_divide("total", n)
    sum_squares = F.sum(weight * (value - mean) * (value - mean))
    stddev = when(
        F.min(value) < F.max(value), sqrt(try_divide(sum_squares, F.max(n) - 1))
    )
    return ranked.groupBy(*groups.columns).agg(
        F.max(n).alias("n"),
        F.max(mean).alias("mean"),
        when(F.max(n) > 1, coalesce(stddev, lit(0.0))).alias("std"),
        F.min(value).alias("minimum"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("maximum"),
    )


def _quantile(probability: float) -> Column:
    """Return an aggregate interpolating the value at 0-based position ``probability * (n - 1)``."""
    position = (col("n") - 1) * probability
    lower = F.min(when(col("reached") > floor(position), col("value")))
    upper = F.min(when(col("reached") > ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
