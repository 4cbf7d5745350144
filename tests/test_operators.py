"""Check operators against plain Python and pandas on skewed data: half the rows share one key."""

import math
import random
from collections import Counter
from itertools import groupby, product

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from placetally.operators import metrics
from placetally.operators.distinct import count_distinct_ids
from placetally.operators.fuzzy import fuzzy_join
from placetally.operators.hierarchy import ancestors, nearest_anchor
from placetally.operators.lookup import Lookup
from placetally.operators.ordered import descending_sort_keys, with_window_metrics
from placetally.operators.skew import (
    estimate_group_sizes,
    assume_small_groups,
    as_single_group,
)
from placetally.operators.statistics import describe
from placetally.operators.topk import top_k_per_group
from placetally.sources import files
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df, get_query_plan, rows_of, setting
from tests.odd_tables import MAX_LONG, PARENT_EDGES

_rng = random.Random(3)

ROWS = [
    (
        _rng.choice(["hot", "hot", "hot", None, f"g{row_id % 40}", f"g{row_id % 7}"]),
        row_id,
        _rng.choice([None, 5, 5, 5, _rng.randrange(-50, 50)]),
    )
    for row_id in _rng.sample(range(5000), 1200)
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "key string, id bigint, value bigint")


def largest_first(row: tuple) -> tuple:
    return row[2] is None, -(row[2] or 0), row[1]


def get_sorted_groups(sort_key) -> list[list[tuple]]:
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), sort_key(row)))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def get_largest_partition_fraction(df) -> float:
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", False):
        sizes = Counter(
            partition_id
            for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
        )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("sliced", [False, True])
def test_window_metrics_in_source_order(rows, at_scale, sliced):
    expected = []
    for group in get_sorted_groups(lambda row: row[1]):
        values = [row[2] for row in group]
        total = None if set(values) == {None} else sum(filter(None, values))
        for index, (row, lag, lead) in enumerate(
            zip(group, [None, *values], [*values[1:], None])
        ):
            running_sum = (
                None if row[2] is None else sum(filter(None, values[: index + 1]))
            )
            expected.append((*row, index + 1, running_sum, total, lag, lead))
    result_df = with_window_metrics(
        rows,
        estimate_group_sizes(rows, "key") if sliced else assume_small_groups("key"),
        ["id"],
        position=metrics.RowNumber(),
        so_far=metrics.RunningSum("value"),
        total=metrics.GroupSum("value"),
        before=metrics.Lag("value"),
        after=metrics.Lead("value"),
    )
    assert ("_slice" in get_query_plan(result_df)) == sliced
    assert_rows_equal(result_df, expected)


def test_dense_rank_handles_ties_across_slices(rows, at_scale):
    expected = []
    for group in get_sorted_groups(largest_first):
        distinct_values = sorted({row[2] for row in group} - {None}, reverse=True)
        expected += [
            (*r, None if r[2] is None else distinct_values.index(r[2]) + 1)
            for r in group
        ]
    order_by = [*descending_sort_keys("value"), "id"]
    rank = metrics.DescendingDenseRank("value")
    assert_rows_equal(
        with_window_metrics(
            rows, estimate_group_sizes(rows, "key"), order_by, rank=rank
        ),
        expected,
    )


def test_keep_order_preserves_sort_order_across_partitions(rows):
    numbered_df = with_window_metrics(
        rows, as_single_group(rows), ["id"], keep_order=True, n=metrics.RowNumber()
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row.n for row in numbered_df.collect()] == list(range(1, len(ROWS) + 1))


def test_sliced_window_spreads_hot_key_across_partitions(spark, rows, at_scale):
    with setting(spark, "spark.sql.shuffle.partitions", 16):
        order_by = [*descending_sort_keys("value"), "id"]
        row_number = metrics.RowNumber()
        unsliced_df = with_window_metrics(
            rows, assume_small_groups("key"), order_by, position=row_number
        )
        sliced_df = with_window_metrics(
            rows, estimate_group_sizes(rows, "key"), order_by, position=row_number
        )
        assert (
            get_largest_partition_fraction(sliced_df)
            < 0.25
            < 0.45
            < get_largest_partition_fraction(unsliced_df)
        )


def test_salting_spreads_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(0, 1600, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    with setting(spark, "spark.sql.shuffle.partitions", 16):
        joined_df = estimate_group_sizes(duplicates_df, "key").join(
            duplicates_df, spark.range(3).toDF("key")
        )
        assert joined_df.count() == 1600
        assert get_largest_partition_fraction(joined_df) < 1 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, rows, at_scale, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("g1", 3), ("none", 4)], "key string, tag int"
    )
    joined_df = Lookup(lookup_df, ["key"]).join(rows, how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows_equal(joined_df, rows_of(rows.join(lookup_df, "key", how)))


def test_unique_lookup_rejects_duplicate_keys(rows):
    with pytest.raises(ValueError, match="repeats values of key"):
        Lookup(rows, ["key"], unique=True)


@pytest.mark.parametrize("count", [0, 3, 100])
def test_top_k_below_and_above_window_group_limit_threshold(
    spark, rows, at_scale, count
):
    expected = [
        (*row, position)
        for group in get_sorted_groups(largest_first)
        for position, row in enumerate(group[:count], 1)
    ]
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", 10):
        assert_rows_equal(
            top_k_per_group(
                rows, ["key"], [*descending_sort_keys("value"), "id"], count
            ),
            expected,
        )


def test_describe_matches_pandas(spark, at_scale):
    edge_cases = [
        ("one", 1, 7.0),
        ("none", 2, None),
        ("nan", 3, math.nan),
        *[("same", 4, 0.1)] * 3,
    ]
    records = [(key or "", row_id, value) for key, row_id, value in ROWS] + edge_cases
    summary = (
        pd.DataFrame(records, columns=["key", "id", "value"])
        .groupby("key")["value"]
        .describe()
    )
    expected = [
        (key, "value", int(n), *(None if math.isnan(stat) else stat for stat in stats))
        for key, n, *stats in summary.itertuples()
    ]
    df = make_df(spark, records, "key string, id bigint, value double")
    assert_rows_equal(
        describe(df, estimate_group_sizes(df, "key"), ["value"]), expected
    )


def test_counts_distinct_ids_at_bitmap_word_boundaries(spark):
    ids = [0, 1, 62, 63, 64, 127, 128, -1, -64, -65, MAX_LONG, -MAX_LONG - 1]
    df = make_df(
        spark, [("a", n) for n in ids * 3] + [("b", 63)], "key string, id bigint"
    )
    conditions = {"all": lit(True), "negative": col("id") < 0, "unknown": lit(None) > 0}
    counts_df = count_distinct_ids(df, ["key"], "id", conditions)
    assert_rows_equal(counts_df, [("a", 36, 12, 4, 0), ("b", 1, 1, 0, 0)])


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_fuzzy_join_finds_all_pairs_within_max_distance(spark, max_distance):
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("a𠮷", repeat=length)
    ]
    words_df = make_df(spark, [(word,) for word in words], "text string")
    matches_df = fuzzy_join(
        words_df, "text", words_df.toDF("entry"), "entry", max_distance
    )
    pairs = ((a, b, brute_force.edit_distance(a, b)) for a, b in product(words, words))
    assert_rows_equal(
        matches_df.distinct(), [pair for pair in pairs if pair[2] <= max_distance]
    )


def get_ancestor_chain(place: str) -> list[str]:
    chain, parents = [], dict(PARENT_EDGES)
    while place is not None and place not in chain:
        chain.append(place)
        place = parents.get(place)
    return chain


def test_ancestors_handles_long_chains_and_cycles(spark):
    places = [place for place, _ in PARENT_EDGES[::2]] + ["Unlisted"]
    places_df = make_df(spark, zip(places), "place string")
    ancestors_df = ancestors(places_df, make_df(spark, PARENT_EDGES, "place_parents"))
    assert_rows_equal(
        ancestors_df,
        [
            (place, ancestor)
            for place in places
            for ancestor in get_ancestor_chain(place)
        ],
    )


def test_ancestors_expands_only_requested_places(spark, monkeypatch):
    row_counts, original_store = [], files.store

    def count_and_store(df, path):
        row_counts.append(df.count())
        return original_store(df, path)

    monkeypatch.setattr(files, "store", count_and_store)
    edges_df = make_df(
        spark, [(str(n), str(n + 1)) for n in range(4000)], "place_parents"
    )
    assert_rows_equal(
        ancestors(make_df(spark, [("Ho",)], "place string"), edges_df), [("Ho", "Ho")]
    )
    assert max(row_counts) == 1


def test_finds_nearest_anchor_and_hop_count(spark):
    anchors = ["Loop C", "Step 17", "Realm", "Self"]
    expected = []
    for place, _ in PARENT_EDGES:
        matches = [
            (name, hops)
            for hops, name in enumerate(get_ancestor_chain(place))
            if name in anchors
        ]
        expected.append((place, *(matches[0] if matches else (None, None))))
    anchor_lookup = Lookup(
        make_df(spark, [(name,) for name in anchors], "name string"), ["name"]
    )
    assert_rows_equal(
        nearest_anchor(make_df(spark, PARENT_EDGES, "place_parents"), anchor_lookup),
        expected,
    )
