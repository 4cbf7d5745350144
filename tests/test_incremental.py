"""Incremental loads must match a full load, regardless of load order, reruns and crashes."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from placetally.plans.incremental import (
    CurrentFigures,
    FigureHistory,
    PublishedLists,
    TransformedRuns,
)
from placetally.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    rows_of,
    stop_before_commit,
)

# Job name -> (table class, load method, directory that a load commits last).
MERGED_TABLES = {
    "publish_latest_list": (PublishedLists, PublishedLists.load, "index"),
    "upsert_current_figures": (CurrentFigures, CurrentFigures.merge, "commit="),
    "merge_figure_history": (FigureHistory, FigureHistory.merge, "versions"),
}


def get_committed_file_mtimes(table_dir) -> dict:
    commit_dirs = (marker.parent for marker in table_dir.rglob("_COMMITTED"))
    return {
        file: file.stat().st_mtime_ns
        for commit in commit_dirs
        for file in commit.iterdir()
    }


@pytest.mark.parametrize("job", MERGED_TABLES)
def test_merge_handles_late_data_crashes_and_reruns(spark, odd_dir, tmp_path, job):
    table_cls, merge, last_commit_dir = MERGED_TABLES[job]
    runs_df, raw_df = (
        read_table(spark, odd_dir, name) for name in ("scrape_runs", "scraped_rows")
    )

    def load(runs_df, raw_df):
        return merge(table_cls(spark, str(tmp_path)), runs_df, raw_df)

    def read_target():
        return table_cls(spark, str(tmp_path)).read()

    load(runs_df.filter("run_id % 2 = 0"), raw_df.filter("rank % 2 = 0"))
    rows_before_crash = rows_of(read_target())
    with pytest.raises(SimulatedCrash), stop_before_commit(last_commit_dir):
        load(runs_df.filter("year(started_at) = 2024"), raw_df)
    assert rows_of(read_target()) == rows_before_crash

    assert load(runs_df.filter("year(started_at) > 2023"), raw_df)
    assert load(runs_df, raw_df)
    assert_matches_sql(read_target().toArrow(), job, odd_dir)

    mtimes = get_committed_file_mtimes(tmp_path)
    assert not load(runs_df, raw_df)
    assert get_committed_file_mtimes(tmp_path) == mtimes


def test_restart_transforms_only_runs_with_new_rows(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "scraped_rows")
    initial_df = raw_df.filter("run_id <> 99 AND NOT (run_id = 2 AND rank < 100)")

    def load(source_df, year: int) -> int:
        return TransformedRuns(spark, str(tmp_path)).load(
            source_df, datetime(year, 1, 1)
        )

    def read_target():
        return TransformedRuns(spark, str(tmp_path)).read()

    load(initial_df, 2030)
    rows_before_crash = rows_of(read_target())
    with pytest.raises(SimulatedCrash), stop_before_commit("index"):
        load(raw_df, 2031)
    assert rows_of(read_target()) == rows_before_crash

    assert [load(raw_df, 2032), load(raw_df, 2033), load(initial_df, 2034)] == [2, 0, 0]
    updated_df = (
        read_target()
        .filter(col("extraction_year") != 2030)
        .select("run_id", "extraction_year")
    )
    assert set(rows_of(updated_df)) == {(2, 2032), (99, 2032)}
    metric_cols = (
        "country_clean",
        "population_numeric",
        "relative_rank",
        "population_diff",
    )
    table = read_target().select("run_id", "rank", *metric_cols).toArrow()
    assert_matches_sql(table, "resume_etl_after_stop", odd_dir)
