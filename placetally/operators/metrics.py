"""Window functions that can be computed per slice, applied by ``ordered.with_window_metrics``."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    count_distinct,
    dense_rank,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from placetally.functions import ColumnOrName, as_column


class WindowMetric(ABC):
    """A three-phase window function: aggregate slices, propagate carry-over, evaluate rows."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return an aggregate expression that summarizes one slice for use by the others."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the slice summaries of its group."""

    @abstractmethod
    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        """Evaluate the metric within one slice. ``carry`` is null if there is no carry-over."""


class RowNumber(WindowMetric):
    """The 1-based row number, as a bigint."""

    def summary(self, sort_key: Column) -> Column:
        return count("*")

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(slice_window))

    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        return row_number().over(row_window).cast("bigint") + _coalesce_zero(carry)


class _ValueMetric(WindowMetric):
    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)


class RunningSum(_ValueMetric):
    """The cumulative sum. A null value yields null for that row without resetting the sum."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(slice_window))

    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        total = F.sum(self.value).over(_cumulative_frame(row_window)) + _coalesce_zero(
            carry
        )
        return when(self.value.isNotNull(), total)


class GroupSum(_ValueMetric):
    """The sum over the row's whole group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(slice_window))

    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        return coalesce(carry, F.sum(self.value).over(_unbounded_frame(row_window)))


class Lag(_ValueMetric):
    """The previous row's value, or null for the first row."""

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        # F.lag accepts only a literal default value, not a Column.
        return call_function("lag", self.value, lit(1), carry).over(row_window)


class Lead(_ValueMetric):
    """The next row's value, or null for the last row."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        return call_function("lead", self.value, lit(1), carry).over(row_window)


class DescendingDenseRank(_ValueMetric):
    """The 1-based dense rank in descending order, or null for a null value.

    The window ordering must begin with ``descending_sort_keys(value)``. Additional sort keys allow
    a heavily repeated value to span multiple slices.
    """

    def summary(self, sort_key: Column) -> Column:
        return struct(
            count_distinct(self.value).alias("values"),
            F.max(self.value).alias("first"),
            F.min(self.value).alias("last"),
        )

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        has_boundary_tie = (
            lag(summary["last"]).over(slice_window).eqNullSafe(summary["first"])
        )
        n_new_values = summary["values"] - has_boundary_tie.cast("int")
        return (
            F.sum(n_new_values).over(_cumulative_frame(slice_window))
            - summary["values"]
        )

    def over(self, row_window: WindowSpec, carry: Column) -> Column:
        rank = (
            dense_rank()
            .over(row_window.orderBy(self.value.desc_nulls_last()))
            .cast("bigint")
        )
        return when(self.value.isNotNull(), rank + _coalesce_zero(carry))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _coalesce_zero(carry: Column) -> Column:
    return coalesce(carry, lit(0))
