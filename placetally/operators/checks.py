"""Fail-fast input validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` for the first missing column in ``names`` (case-sensitive)."""
    for name in names:
        if name not in df.columns:
            raise ValueError(f"Required column not found: {name}")
