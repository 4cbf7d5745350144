"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from placetally.operators.lookup import Lookup
from placetally.sources.files import Keep


def connected_components(edges_df: DataFrame, materialize: Keep) -> DataFrame:
    """Given edges ``(node, other)``, map each node to the smallest node in its component.

    The smallest node itself has no row. Each iteration links nodes to their smallest neighbour and
    contracts the resulting trees; two iterations at least halve the nodes that still have edges.
    """
    edges_df = materialize(_orient_edges(edges_df))
    labels_df = None
    while not edges_df.isEmpty():
        roots = _find_roots(
            materialize(edges_df.groupBy("node").agg(F.min("other").alias("other"))),
            materialize,
        )
        if labels_df is None:
            labels_df = roots.entries
        else:
            labels_df = materialize(
                remap_nodes(labels_df, "other", roots).unionByName(roots.entries)
            )
        edges_df = materialize(
            _orient_edges(
                remap_nodes(remap_nodes(edges_df, "other", roots), "node", roots)
            )
        )
    return edges_df if labels_df is None else labels_df


def remap_nodes(df: DataFrame, column: str, pointers: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its target in ``pointers``, keeping unmatched nodes."""
    aliases = {name: f"_{name}" for name in df.columns}
    joined_df = pointers.join(
        df.withColumnsRenamed(aliases), "left", on=[aliases[column]]
    )
    return joined_df.withColumn(
        aliases[column], coalesce("other", aliases[column])
    ).select(*(col(alias).alias(name) for name, alias in aliases.items()))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    no_self_loops_df = edges_df.filter(col("node") != col("other"))
    return no_self_loops_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )


def _find_roots(parents_df: DataFrame, materialize: Keep) -> Lookup:
    """Map each node of a forest to its root by pointer jumping, doubling the distance each step."""
    while True:
        pointers = Lookup(parents_df, ["node"])
        if pointers.join(
            parents_df.select(col("other").alias("node")), "left_semi"
        ).isEmpty():
            return pointers
        parents_df = materialize(remap_nodes(parents_df, "other", pointers))
