"""Fuzzy joins within a small edit distance, using blocking to avoid a cross join.

Each entry is split into ``max_distance + 1`` segments. At least one is unaffected by the edits and
appears in the text at nearly the same offset, so joining on segments misses no matches (Li, Deng,
Wang and Feng, "Pass-Join", VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substr,
)

from placetally.operators.lookup import Lookup

_BLOCKING_KEYS = ["_length", "_number", "_piece"]


def fuzzy_join(
    df: DataFrame,
    text_col: str,
    entries: DataFrame,
    entry_text_col: str,
    max_distance: int,
) -> DataFrame:
    """Join each row to the entries within ``max_distance`` edits, adding ``distance``.

    A pair appears once per matching segment, so callers must aggregate the result.
    """
    n_segments = max_distance + 1
    segment_index = (
        entries.withColumn("_length", length(entry_text_col))
        .withColumn("_number", explode(lit(list(range(n_segments)))))
        .withColumn("_piece", _extract_segment(entry_text_col, n_segments, lit(0)))
    )
    probes = (
        df.select("*", inline(_probes(max_distance)))
        .withColumn("_length", length(text_col) - col("_growth"))
        .withColumn("_piece", _extract_segment(text_col, n_segments, col("_shift")))
        .drop("_growth", "_shift")
    )
    return (
        Lookup(segment_index, _BLOCKING_KEYS)
        .join(probes, "inner")
        .drop(*_BLOCKING_KEYS)
        .withColumn("distance", levenshtein(text_col, entry_text_col, max_distance))
        .filter(col("distance") >= 0)
    )


def _extract_segment(text_col: str, n_segments: int, shift: Column) -> Column:
    """Extract segment ``_number`` for an entry of ``_length`` characters, offset by ``shift``."""
    start = floor(col("_number") * col("_length") / n_segments).cast("int")
    end = floor((col("_number") + 1) * col("_length") / n_segments).cast("int")
    return substr(text_col, start + shift + 1, end - start)


def _probes(max_distance: int) -> Column:
    """Enumerate the alignments of segment n, allowing n edits before it and the rest after it."""
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        f"named_struct('_growth', {length_diff}, '_number', {segment_id}, '_shift', {shift})"
        for length_diff in offsets
        for segment_id in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_id
        and abs(length_diff - shift) <= max_distance - segment_id
    ]
    return expr(f"array({', '.join(alignments)})")
