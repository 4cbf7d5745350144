"""Labelled bins for numeric values."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import when

from placetally.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Bins:
    """Right-closed bins, ``(lower, upper]``, defined by ascending edges."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "Bins need at least one label, and one edge more than labels"
            )
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"Bin edges must ascend: {list(self.edges)}")

    def label(self, value: ColumnOrName) -> Column:
        """Return the bin label, or null for null, NaN and out-of-range values."""
        return self._choose(as_column(value), self.labels)

    def order(self, value: ColumnOrName) -> Column:
        """Return the 1-based bin index, or null wherever ``label`` is null."""
        return self._choose(as_column(value), range(1, len(self.labels) + 1))

    def _choose(self, value: Column, bin_values: Sequence) -> Column:
        case_expr = when(value <= self.edges[0], None)
        for upper, bin_value in zip(self.edges[1:], bin_values):
            case_expr = case_expr.when(value <= upper, bin_value)
        return case_expr


# The population categories shown in reports and on the dashboard.
SIZE_CATEGORIES = Bins(
    edges=(0, 10_000_000, 50_000_000, 100_000_000, 500_000_000, math.inf),
    labels=("Pequeño", "Mediano", "Grande", "Muy Grande", "Mega Poblado"),
)
