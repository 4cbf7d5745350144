"""Traversal of ``(place, parent)`` edges to any depth using pointer jumping.

Each iteration replaces a place's pointer with its target's pointer, doubling the distance
covered. A chain of n edges takes about log2(n) iterations, and cycles also terminate.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from placetally.operators.lookup import Lookup
from placetally.operators.skew import (
    estimate_group_sizes,
    get_min_slice_rows,
    assume_small_groups,
)
from placetally.sources.files import materialize, scratch_tables


def nearest_anchor(edges: DataFrame, anchors: Lookup) -> DataFrame:
    """Return ``(place, anchor, hops)`` for each place's nearest ancestor-or-self in ``anchors``.

    ``anchor`` and ``hops`` are null if the chain ends or cycles before reaching an anchor.
    """
    flagged = anchors.mark(edges.select("place", "parent"), "place", "is_anchor")
    flagged = anchors.mark(flagged, "parent", "below_anchor")
    is_anchor = col("is_anchor")
    has_next = col("next").isNotNull()
    anchor = when(is_anchor, col("place")).when(col("below_anchor"), col("parent"))
    initial_state = flagged.select(
        "place",
        when(anchor.isNull(), col("parent")).alias("next"),
        anchor.alias("anchor"),
        when(is_anchor, 0).otherwise(1).cast("bigint").alias("hops"),
    )
    total_hops = (col("hops") + col("ahead.hops")).alias("hops")
    with scratch_tables(edges.sparkSession, "chains") as checkpoint:
        state = frontier = checkpoint(initial_state)
        resolved, previous_n_active = [], None
        # Each iteration resolves at least one place until only chains that lead to cycles remain.
        while (n_active := frontier.filter(has_next).count()) not in (
            0,
            previous_n_active,
        ):
            resolved.append(frontier.filter(~has_next))
            joined = _join_next_hop(frontier.filter(has_next), n_active, state, "left")
            frontier = checkpoint(
                joined.select("place", "ahead.next", "ahead.anchor", total_hops)
            )
            state, previous_n_active = (
                reduce(DataFrame.unionByName, [*resolved, frontier]),
                n_active,
            )
        hops = when(col("anchor").isNotNull(), col("hops")).alias("hops")
        return materialize(state.select("place", "anchor", hops), "anchors")


def ancestors(places: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(place, ancestor)`` rows pairing each place with itself and all its ancestors.

    ``places`` must be distinct. All other places store only a single pointer, so a long chain is
    cheap unless its places are requested.
    """
    next_hop_cols = ("place", "ahead.next")
    with scratch_tables(edges.sparkSession, "ancestors") as checkpoint:
        pointers = edges.select("place", col("parent").alias("next")).dropna()
        closure = active = checkpoint(
            places.select("place", col("place").alias("next"))
        )
        while True:
            # Following n-hop pointers from the nearest n ancestors yields the next n.
            reachable = _join_next_hop(
                active, closure.count(), pointers, "inner"
            ).select(*next_hop_cols)
            new_pairs = checkpoint(reachable.subtract(active))
            if new_pairs.isEmpty():
                return materialize(closure.toDF("place", "ancestor"), "ancestors")
            closure = closure.unionByName(new_pairs)
            active = closure.join(new_pairs, "place", "left_semi")
            doubled = _join_next_hop(pointers, pointers.count(), pointers, "inner")
            pointers = checkpoint(doubled.select(*next_hop_cols))


def _join_next_hop(
    df: DataFrame, max_rows: int, state: DataFrame, how: str
) -> DataFrame:
    """Add the ``state`` row referenced by ``next`` as ``ahead``. The join key may be skewed."""
    is_small = max_rows <= get_min_slice_rows(df.sparkSession)
    groups = (
        assume_small_groups("next") if is_small else estimate_group_sizes(df, "next")
    )
    next_hops = state.select(
        col("place").alias("next"), struct(*state.columns).alias("ahead")
    )
    return groups.join(df, next_hops, how)
