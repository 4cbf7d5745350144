"""Cluster near-duplicate documents using min-max hashing.

Documents whose signatures match in a band share an LSH bucket, and every edge is verified against
the full shingle sets. Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are linked directly and deduplicated before later steps.
2. Each bucket member is compared with the bucket's pivot, its most central member. This connects
   a cluster of near-duplicates in time linear in its size.
3. A pivot's neighbourhood is the members of its buckets. If it still spans multiple components, a
   member is pruned when too few of its shingles occur in other components, or when all possible
   matches have too many exclusive shingles. This rules out clusters that only share a passage,
   and pairs of clusters just below the similarity threshold.
4. The remaining members of each neighbourhood are compared exactly in bounded-size tiles, which
   emit only the edges that merge components.

Each step is materialized to shared storage, so losing an executor only reruns its active tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from placetally.llm.batches import chunked_udf
from placetally.llm.columns import (
    broadcast_if_small,
    document_key,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from placetally.llm.components import connected_components, remap_nodes
from placetally.llm.shingles import HASHES_TYPE, SKETCH_TYPE, JaccardSimilarity
from placetally.operators.lookup import Lookup
from placetally.operators.skew import estimate_group_sizes
from placetally.operators.topk import top_k_per_group
from placetally.sources.files import Keep, materialize, scratch_tables

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 100_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and document ``key`` per row.

    Each group is a connected component of the similarity graph. Its id is the smallest document id
    in it, and that document is marked as kept. A text shorter than the shingle size has one
    shingle. A null text, or one with no words, has none and forms a singleton component. Rows are
    grouped by text even when ids are null or duplicated: null ids sort last, and a hash of the text
    breaks ties. Duplicate rows get identical results. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession, "near-duplicates") as keep:
        texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
        sketches = keep(
            with_struct_fields(
                texts, chunked_udf(similarity.sketch, SKETCH_TYPE)("text")
            )
            .drop("text")
            .withColumn("node", monotonically_increasing_id())
        )
        exact_edges = keep(_exact_duplicate_edges(sketches, keep))
        members = keep(_shared_buckets(sketches, exact_edges, keep))
        pivot_pairs = keep(_assign_pivots(members, keep))
        candidates = keep(_get_candidate_texts(members, sketches, texts))
        verified_edges = _verify_pivot_edges(pivot_pairs, candidates, similarity)
        labels = Lookup(
            connected_components(exact_edges.unionByName(verified_edges), keep),
            ["node"],
        )

        neighbours = _with_component(pivot_pairs.select("pivot", "node"), labels)
        unsettled = keep(_filter_cross_component(neighbours, "pivot", keep))
        if not unsettled.isEmpty():
            remaining_texts = _with_component(
                _semi_join_on_node(candidates, unsettled), labels
            )
            sets = keep(_cross_component_candidates(remaining_texts, similarity, keep))
            verified_edges = _links_in_tiles(
                unsettled, sets, similarity, tile_shingles, keep
            )
            edges = labels.entries.unionByName(verified_edges)
            labels = Lookup(connected_components(edges, keep), ["node"])
        grouped = _with_component(sketches.select("node", "key", "n_shingles"), labels)
        return materialize(
            _with_representatives(keep(grouped), keep), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return one row per ``near_duplicate_groups`` group, with all columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    join_key = unique_column_name(docs)
    duplicates = materialize(
        near_duplicate_groups(docs, similarity)
        .groupBy(col("key").alias(join_key), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1)),
        "surplus",
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    remaining = keyed_docs.join(
        broadcast_if_small(duplicates.select(join_key)), join_key, "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select(join_key)
    if not repeated_keys.isEmpty():
        deduplicated = keyed_docs.join(
            broadcast_if_small(repeated_keys), join_key, "left_semi"
        ).dropDuplicates([join_key])
        remaining = remaining.union(deduplicated)
    return remaining.drop(join_key)


def _exact_duplicate_edges(sketches: DataFrame, keep: Keep) -> DataFrame:
    """Return an edge from each duplicate to the first node with the same non-empty shingle set."""
    duplicate_groups = keep(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("node").alias("other"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return (
        Lookup(duplicate_groups, ["fingerprint"])
        .join(sketches.select("fingerprint", "node"), "inner")
        .filter(col("node") != col("other"))
        .select("node", "other")
    )


def _shared_buckets(
    sketches: DataFrame, exact_edges: DataFrame, keep: Keep
) -> DataFrame:
    """Return members of non-singleton buckets. ``company`` is the sum of a member's bucket sizes."""
    entries = (
        sketches.select("node", "n_shingles", "buckets")
        .join(broadcast_if_small(exact_edges.select("node")), "node", "left_anti")
        .select("node", "n_shingles", explode("buckets").alias("bucket"))
    )
    bucket_sizes = keep(entries.groupBy("bucket").count().filter(col("count") > 1))
    return (
        Lookup(bucket_sizes, ["bucket"])
        .join(entries, "inner")
        .withColumn("company", F.sum("count").over(Window.partitionBy("node")))
        .drop("count")
    )


def _assign_pivots(members: DataFrame, keep: Keep) -> DataFrame:
    """Return distinct member-pivot pairs. A bucket's ``pivot`` has its highest ``company``."""
    most_central = F.max(struct("company", "node", "n_shingles"))
    pivots = members.groupBy("bucket").agg(
        most_central["node"].alias("pivot"),
        most_central["n_shingles"].alias("pivot_shingles"),
    )
    return (
        Lookup(keep(pivots), ["bucket"])
        .join(members.drop("company"), "inner")
        .filter(col("node") != col("pivot"))
        .drop("bucket")
        .distinct()
    )


def _get_candidate_texts(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``(node, text)`` for documents in shared buckets, deduplicated as rows may repeat."""
    candidate_keys = broadcast_if_small(
        _semi_join_on_node(sketches.select("key", "node"), members)
    )
    return texts.join(candidate_keys, "key").select("node", "text").distinct()


def _verify_pivot_edges(
    pivot_pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    sizes = col("n_shingles"), col("pivot_shingles")
    pairs = pivot_pairs.filter(similarity.links(least(*sizes), *sizes)).select(
        "node", "pivot"
    )
    # Force a sort-merge join: near-duplicates compress too well for file size to justify a broadcast.
    node_texts, pivot_texts = (
        texts.toDF(key, f"{key}_text").hint("merge") for key in pairs.columns
    )
    text_pairs = estimate_group_sizes(pairs, "pivot").join(
        pairs.join(node_texts, "node"), pivot_texts
    )
    is_match = chunked_udf(similarity.confirm, pa.bool_())(
        "node_text", "pivot_text"
    ).alias("linked")
    verified = with_struct_fields(text_pairs, struct(is_match)).filter("linked")
    return verified.select("node", col("pivot").alias("other"))


def _semi_join_on_node(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(nodes.select("node")), "node", "left_semi")


def _with_component(rows: DataFrame, labels: Lookup) -> DataFrame:
    return remap_nodes(rows.withColumn("component", col("node")), "component", labels)


def _filter_cross_component(rows: DataFrame, column: str, keep: Keep) -> DataFrame:
    """Return the rows whose value in ``column`` occurs in more than one component."""
    cross_component_keys = keep(
        rows.groupBy(column)
        .agg((F.min("component") < F.max("component")).alias("crosses"))
        .filter("crosses")
        .select(column)
    )
    return Lookup(cross_component_keys, [column]).join(rows, "left_semi")


def _cross_component_candidates(
    texts: DataFrame, similarity: JaccardSimilarity, keep: Keep
) -> DataFrame:
    """Return documents that could match another component, with their cross-component shingles.

    No other shingles are shared across components, so intersection sizes remain exact.
    """
    shingles = chunked_udf(similarity.set_lists, HASHES_TYPE)("text").alias("shingles")
    sets = keep(texts.select("node", "component", shingles))
    entries = sets.withColumn("n_shingles", size("shingles").cast("long")).select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    n_shared = size("shingles").cast("long")
    return (
        _filter_cross_component(entries, "shingle", keep)
        .groupBy("node", "n_shingles")
        .agg(collect_list("shingle").alias("shingles"))
        .filter(similarity.links(n_shared, n_shared, col("n_shingles")))
    )


def _within_reach(
    unsettled: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, keep: Keep
) -> DataFrame:
    """Prune members whose similarity upper bound in their neighbourhood is below the threshold.

    Shingles exclusive to one component (``private``) only enlarge the union. The bound therefore
    assumes a best-case match that has all of the member's cross-component shingles, and the minimum
    exclusive shingle count among members of the neighbourhood's other components. The added
    ``load`` column is the member's cross-component shingle count.
    """
    n_shared = col("load")
    n_exclusive = col("private")
    sizes = sets.select(
        "node", "n_shingles", size("shingles").cast("long").alias("load")
    )
    members = unsettled.join(broadcast_if_small(sizes), "node")
    min_exclusive_counts = members.groupBy("pivot", "component").agg(
        F.min(col("n_shingles") - n_shared).alias("private")
    )
    # Members of the component with the lowest count are bounded by the second-lowest count.
    bounds = keep(
        top_k_per_group(min_exclusive_counts, ["pivot"], [n_exclusive, "component"], 2)
        .groupBy("pivot")
        .agg(
            min_by("component", "position").alias("leanest"),
            F.min(n_exclusive).alias("fewest"),
            F.min(when(col("position") == 2, n_exclusive)).alias("runner_up"),
        )
    )
    is_min_component = col("component") == col("leanest")
    best_match_size = n_shared + when(is_min_component, col("runner_up")).otherwise(
        col("fewest")
    )
    return (
        Lookup(bounds, ["pivot"])
        .join(members, "inner")
        .filter(similarity.links(n_shared, col("n_shingles"), best_match_size))
        .select(*unsettled.columns, n_shared)
    )


def _links_in_tiles(
    unsettled: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    keep: Keep,
) -> DataFrame:
    """Compare each neighbourhood with its probes (members outside its largest component) in tiles."""
    members = keep(_within_reach(unsettled, sets, similarity, keep))
    largest = F.max(struct("load", "component"))
    grids = keep(
        members.groupBy("pivot", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            largest["component"].alias("largest"),
            ceil((F.sum("load") - largest["load"]) / tile_shingles).alias("rows"),
            ceil(F.sum("load") / tile_shingles).alias("columns"),
        )
        .filter(col("rows") > 0)
    )
    grid_members = Lookup(grids, ["pivot"]).join(members, "inner")

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replicate_axis: str, is_probe: bool
    ) -> DataFrame:
        return rows.select(
            "pivot",
            "node",
            "component",
            lit(is_probe).alias("is_probe"),
            pmod(xxhash64("node"), hash_axis).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
        )

    probes = assign_tiles(
        grid_members.filter(col("component") != col("largest")), "rows", "columns", True
    )
    tiles = probes.unionByName(
        assign_tiles(grid_members, "columns", "rows", False)
    ).join(sets, "node")
    return tiles.groupBy("pivot", "rows", "columns").applyInArrow(
        lambda tile: _spanning_edges(similarity, tile), "node long, other long"
    )


def _spanning_edges(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the components connected by matches in this tile."""
    is_probe = tile["is_probe"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    sets = tile["shingles"].combine_chunks()
    offsets = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    unique_shingles, shingle_ids = np.unique(
        sets.flatten().to_numpy(), return_inverse=True
    )
    sources, targets = [], []
    for probe in np.flatnonzero(is_probe):
        in_other_component = components != components[probe]
        if not in_other_component.any():
            break
        in_probe = np.zeros(len(unique_shingles), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        n_shared = np.add.reduceat(in_probe[shingle_ids], offsets[:-1])
        matched = np.unique(
            components[
                in_other_component & similarity.links(n_shared, sizes[probe], sizes)
            ]
        )
        sources += matched.tolist()
        targets += [components[probe]] * len(matched)
        components[np.isin(components, matched)] = components[probe]
    return pa.table(
        {"node": pa.array(sources, pa.int64()), "other": pa.array(targets, pa.int64())}
    )


def _with_representatives(grouped: DataFrame, keep: Keep) -> DataFrame:
    min_key = min_by("key", struct(col("key.doc_id").isNull(), "key")).alias("leader")
    representatives = grouped.groupBy("component").agg(
        min_key, count("*").alias("size")
    )
    joined = Lookup(keep(representatives.filter(col("size") > 1)), ["component"]).join(
        grouped
    )
    representative = coalesce("leader", "key")
    return joined.select(
        "key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (col("key") == representative).alias("kept"),
        "key",
    )
