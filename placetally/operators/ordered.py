"""Window functions over groups of any size, up to the whole table.

A standard window sorts each group in one task. Here, hot groups are range-partitioned by sort key
into slices. Each slice is windowed independently, and a small table with one row per slice supplies
the carry-over from preceding slices. Without hot groups, the plan is a standard window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from placetally.functions import ColumnOrName, as_column
from placetally.operators.metrics import WindowMetric
from placetally.operators.skew import MAX_SLICES, Groups

_SLICE = "_slice"
_SAMPLES_PER_SLICE = 32


def descending_sort_keys(int_col: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that order an integer column descending, with nulls last.

    Slices are assigned by struct comparison, which has no per-field sort direction. The bitwise
    complement reverses integer order and, unlike negation, cannot overflow.
    """
    return [as_column(int_col).isNull(), bitwise_not(int_col)]


def with_window_metrics(
    rows: DataFrame,
    groups: Groups,
    order_by: Sequence[ColumnOrName],
    *,
    base_df: DataFrame | None = None,
    keep_order: bool = False,
    **metrics: WindowMetric,
) -> DataFrame:
    """Add one column per metric, computed within each group and ordered by ``order_by``.

    Sort keys are ascending with nulls first, and together must be unique within each group.

    Hot groups are scanned twice more, to sample boundaries and to aggregate slices, so ``rows``
    must be deterministic. If given, ``base_df`` is used for these two scans and must hold the same
    rows, before expensive columns were added. With ``keep_order``, the partitions of a sliced
    result are in sort order.
    """
    base_df = rows if base_df is None else base_df
    boundaries = _sample_slice_boundaries(
        base_df, groups, _build_sort_key([*groups.columns, *order_by])
    )
    if boundaries is None:
        window = Window.partitionBy(*groups.columns).orderBy(*order_by)
        return rows.withColumns(
            {name: m.over(window, lit(None)) for name, m in metrics.items()}
        )

    slice_key = (*groups.columns, _SLICE)
    sliced = boundaries.number_slices(rows)
    if keep_order:
        partitioned = sliced.repartitionById(boundaries.count + 1, _SLICE)
    else:
        partitioned = sliced.repartition(*slice_key)
    offsets = _compute_slice_offsets(
        boundaries.number_slices(base_df.filter(groups.is_hot)),
        groups,
        order_by,
        metrics,
    )
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(f"_of_{key}")) for key in slice_key)
    )
    window = Window.partitionBy(*slice_key).orderBy(*order_by)
    metric_cols = (
        m.over(window, col(f"_carried_{name}")).alias(name)
        for name, m in metrics.items()
    )
    return partitioned.join(broadcast(offsets), join_condition, "left").select(
        *rows.columns, *metric_cols
    )


@dataclass(frozen=True, eq=False)
class _SliceBoundaries:
    """Slice upper bounds, stored as an ascending array of ``count`` values of ``sort_key``."""

    sort_key: Column
    keys: Column
    count: int

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index, using a binary search unrolled into projections."""
        sliced = rows.withColumns({"_sort_key": self.sort_key, _SLICE: lit(0)})
        slice_id = col(_SLICE)
        for step in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            exceeds_boundary = get(self.keys, slice_id + (step - 1)) < col("_sort_key")
            sliced = sliced.withColumn(
                _SLICE, when(exceeds_boundary, slice_id + step).otherwise(slice_id)
            )
        return sliced.drop("_sort_key")


def _build_sort_key(keys: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(as_column(key).alias(f"key{index}") for index, key in enumerate(keys))
    )


def _sample_slice_boundaries(
    rows: DataFrame, groups: Groups, sort_key: Column
) -> _SliceBoundaries | None:
    """Return up to ``MAX_SLICES`` evenly spaced keys sampled from hot groups, or None if empty."""
    if groups.is_hot is None:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, groups.slice_rows)
    sample = (
        rows.filter(groups.is_hot)
        .select(sort_key.alias("key"))
        .sample(samples_per_slice / groups.slice_rows, seed=0)
        .limit(samples_per_slice * MAX_SLICES)
        .agg(sort_array(collect_list("key")).alias("keys"))
    )
    boundary_keys = F.filter(
        "keys", lambda _, index: (index + 1) % samples_per_slice == 0
    )
    boundaries_df = sample.select(boundary_keys.alias("cuts"))
    # Collect once so that every scan and every task retry uses the same boundaries.
    arrow_table = boundaries_df.toArrow()
    count = len(arrow_table["cuts"][0])
    if count == 0:
        return None
    return _SliceBoundaries(
        sort_key,
        rows.sparkSession.createDataFrame(arrow_table, boundaries_df.schema).scalar(),
        count,
    )


def _compute_slice_offsets(
    hot_df: DataFrame,
    groups: Groups,
    order_by: Sequence[ColumnOrName],
    metrics: Mapping[str, WindowMetric],
) -> DataFrame:
    """Return one row of carry-over values for each slice of a hot group.

    ``MAX_SLICES`` bounds the number of both slices and hot groups, so the result is small.
    """
    summaries = hot_df.groupBy(*groups.columns, _SLICE).agg(
        *(
            metric.summary(_build_sort_key(order_by)).alias(name)
            for name, metric in metrics.items()
        )
    )
    slice_window = Window.partitionBy(*groups.columns).orderBy(_SLICE)
    return summaries.select(
        *(col(key).alias(f"_of_{key}") for key in (*groups.columns, _SLICE)),
        *(
            m.carried(col(name), slice_window).alias(f"_carried_{name}")
            for name, m in metrics.items()
        ),
    )
