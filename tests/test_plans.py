"""Check the physical plan properties that jobs rely on to scale to large tables."""

import inspect
import re
from datetime import datetime

import pytest

from placetally.jobs import JOBS
from placetally.operators.skew import estimate_group_sizes
from placetally.plans.continents import read_continents
from placetally.plans.reports import get_leading_places, compute_run_statistics
from placetally.plans.views import get_places_per_request
from placetally.sources import files
from placetally.sources.tables import read_table
from tests.helpers import make_df, get_query_plan

LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if {"output_dir", "folder"}.isdisjoint(inspect.signature(job).parameters)
]

# Single-partition shuffles per job. Each moves only partial aggregates or one row per slice.
EXPECTED_SINGLE_PARTITION_EXCHANGES = {
    "natural_size_breaks": 1,
    "global_dense_rank": 1,
    "global_previous_row_gap": 1,
    "global_running_percentage": 1,
    "summary_statistics": 1,
}


@pytest.mark.parametrize(
    "job", ["top_places_feed", "treemap_feed", "share_of_shown_feed"]
)
def test_top_k_jobs_apply_group_limit_before_single_shuffle(spark, small_data_dir, job):
    post_shuffle, pre_shuffle = get_query_plan(JOBS[job](spark, small_data_dir)).split(
        "Exchange hashpartitioning"
    )
    assert (
        re.search(r"WindowGroupLimit .*, Partial", pre_shuffle)
        and "Window" in post_shuffle
    )


@pytest.mark.parametrize("job", ["transform_scraped_rows", "run_summary_statistics"])
def test_unskewed_runs_use_single_shuffle(spark, small_data_dir, job):
    assert get_query_plan(JOBS[job](spark, small_data_dir)).count("Exchange") == 1


def test_leading_places_apply_group_limit_before_single_shuffle(spark, small_data_dir):
    plan = get_query_plan(
        get_leading_places(read_table(spark, small_data_dir, "scraped_rows"))
    )
    _, pre_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .*, 10, Partial", pre_shuffle)


def test_large_top_k_request_preserves_group_limit_for_other_datasets(
    spark, small_data_dir
):
    requests_df = make_df(
        spark, [(1, -5, datetime(2024, 1, 1), 1001, None, None)], "dashboard_requests"
    )
    figures_df = read_table(spark, small_data_dir, "place_figures")
    plan = get_query_plan(
        get_places_per_request(
            requests_df, figures_df, read_continents(spark, small_data_dir)
        )
    )
    assert re.search(r"WindowGroupLimit .*, 50, Partial", plan) and "LeftSemi" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    plan = get_query_plan(
        JOBS["approx_summary_statistics"](spark, small_data_dir), "formatted"
    )
    assert "GreaterThan(population_numeric,0)" in plan
    assert "ReadSchema: struct<country_clean:string,population_numeric:bigint>" in plan


def test_hot_key_filter_is_pushed_down(spark, odd_dir, at_scale):
    raw_df = read_table(spark, odd_dir, "scraped_rows")
    plan = get_query_plan(
        raw_df.filter(estimate_group_sizes(raw_df, "run_id").is_hot), "formatted"
    )
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(run_id", plan)


def test_statistics_partition_count_scales_with_row_count(spark, at_scale):
    def get_partition_count(num_rows: int) -> int:
        rows = [
            (n, 1, "Town", "5", "1%", "", "", datetime(2024, 1, 1))
            for n in range(num_rows)
        ]
        plan = get_query_plan(
            compute_run_statistics(make_df(spark, rows, "scraped_rows"))
        )
        (num_partitions,) = re.findall(
            r"hashpartitioning\(run_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
        )
        return int(num_partitions)

    assert (get_partition_count(120), get_partition_count(1200)) == (10, 100)
