import random
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest

from placetally.llm import near_duplicates
from placetally.llm.components import connected_components
from placetally.llm.near_duplicates import near_duplicate_groups
from placetally.llm.shingles import JaccardSimilarity
from placetally.sources.files import store
from tests.helpers import as_if_large, assert_rows_equal, make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    lower_words,
    generate_text,
)


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(texts: list, width: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(lower_words, texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    labels = label_connected_components(range(len(texts)), edges)
    return [
        (len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(0, len(words), 8), num_edits):
        words[index] = rng.choice(["x", "y"])
    return " ".join(words)


def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark):
    rng = random.Random(2)
    words = generate_text(1, 400).split()
    cluster = [
        mutate_text(generate_text(2, 80), rng.randint(1, 6), rng) for _ in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    boundary_cases = [
        "p q r s t u v",
        "P q r s t u v w",
        "p q r s t u",
        "p  q\n",
        "p q",
        "p q r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *cluster,
        *chain,
        *boundary_cases,
        *[generate_text(3)] * 90,
    ]
    rng.shuffle(texts)
    with as_if_large(spark):
        groups_df = near_duplicate_groups(
            make_documents(spark, texts), JaccardSimilarity(4), tile_shingles=900
        )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(texts, 4)


def test_texts_sharing_only_a_passage_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    row_counts = []
    links_in_tiles = near_duplicates._links_in_tiles

    def spy_links_in_tiles(unresolved_df, shingles_df, *args):
        row_counts.append(
            (unresolved_df.select("node").distinct().count(), shingles_df.count())
        )
        return links_in_tiles(unresolved_df, shingles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    texts = [
        f"{generate_text(0, 90)} {generate_text(seed, 30)}" for seed in range(1, 201)
    ]
    assert all(
        collect_by_doc_id(near_duplicate_groups(make_documents(spark, texts)), "kept")
    )
    ((num_unresolved, num_compared),) = row_counts
    assert num_unresolved > 150 and num_compared == 0


def make_two_clusters(suffix_length: int) -> list[str]:
    """Build two near-duplicate clusters that share 160 words. Each text ends in a unique word."""
    prefix = " ".join(f"c{i}" for i in range(160))
    suffixes = [
        " ".join(f"{cluster}{i}" for i in range(suffix_length - 1)) for cluster in "ab"
    ]
    return [f"{prefix} {suffixes[doc_id % 2]} {doc_id}" for doc_id in range(120)]


def test_clusters_just_below_threshold_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    row_counts = []
    within_reach = near_duplicates._within_reach

    def spy_within_reach(unresolved_df, shingles_df, *args):
        members_df = within_reach(unresolved_df, shingles_df, *args)
        row_counts.append((shingles_df.count(), members_df.count()))
        return members_df

    monkeypatch.setattr(near_duplicates, "_within_reach", spy_within_reach)
    groups_df = near_duplicate_groups(
        make_documents(spark, make_two_clusters(21)), JaccardSimilarity(1)
    )
    assert collect_by_doc_id(groups_df, "component_id") == [0, 1] * 60
    ((num_candidates, num_compared),) = row_counts
    assert num_candidates > 100 and num_compared == 0


def test_single_pair_at_threshold_merges_two_clusters(spark):
    cluster_texts = make_two_clusters(21)
    texts = [*cluster_texts, *(text.rpartition(" ")[0] for text in cluster_texts[:2])]
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), JaccardSimilarity(1)
    )
    expected = brute_force_near_duplicates(texts, 1)
    assert (
        collect_by_doc_id(groups_df, "n_shingles", "component_id", "kept") == expected
    )
    assert {component for _, component, _ in expected} == {0}


def test_null_and_duplicate_ids_are_grouped_by_text(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (7, "B"),
        (None, "c"),
        (None, None),
    ]
    docs = make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA)
    assert_rows_equal(
        near_duplicate_groups(docs).select("doc_id", "component_id", "kept"),
        [
            (None, 5, False),
            *[(5, 5, True)] * 3,
            (7, 5, False),
            *[(None, None, True)] * 2,
        ],
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark, tmp_path):
    path = random.Random(3).sample(range(40), 40)
    step_counter = count()
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (50, 50),
        (99, 60),
    ]
    labels_df = connected_components(
        make_df(spark, edges, "node bigint, other bigint"),
        lambda df: store(df, tmp_path / str(next(step_counter))),
    )
    expected = label_connected_components(range(100), edges)
    assert_rows_equal(
        labels_df, [(node, label) for node, label in expected.items() if node != label]
    )


def test_min_and_max_hashes_estimate_jaccard_with_lower_combined_variance():
    similarity = JaccardSimilarity(shingle_words=1)
    left, right = (
        pa.array(
            [" ".join(f"{pair_id}.{i}" for i in word_ids) for pair_id in range(2000)]
        )
        for word_ids in (range(3), range(1, 4))
    )
    matches = similarity.signatures(similarity.sets(left)) == similarity.signatures(
        similarity.sets(right)
    )
    for half in np.split(matches, 2):
        assert half.mean() == pytest.approx(0.5, abs=0.01)
    assert matches.mean(axis=0).var() < 0.8 * 0.25 / len(matches)


def test_pairs_at_threshold_share_an_lsh_bucket():
    def get_buckets(word_ids: range) -> list[list[int]]:
        texts = pa.array(
            [" ".join(f"{pair_id}.{i}" for i in word_ids) for pair_id in range(3000)]
        )
        return (
            JaccardSimilarity(shingle_words=1)
            .sketch(texts)
            .field("buckets")
            .to_pylist()
        )

    assert all(
        set(a) & set(b)
        for a, b in zip(get_buckets(range(45)), get_buckets(range(5, 50)))
    )
