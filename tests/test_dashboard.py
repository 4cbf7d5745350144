"""Tests for dashboard job outputs and input validation. All input files are synthetic."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from placetally.jobs import JOBS
from placetally.plans.continents import BUILT_IN_SETTING
from placetally.plans.views import read_stored_views
from placetally.schemas import INPUT_TABLES
from tests.helpers import (
    make_arrow_table,
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    setting,
    write_tables,
)
from tests.odd_tables import UPLOADS

FEED_JOBS = {
    "kpi_cards": "kpi_cards",
    "shares": "share_of_shown_feed",
    "category_counts": "category_counts_feed",
    "treemap": "treemap_feed",
}


def test_refresh_overwrites_all_feeds_and_leaves_kpi_cards_unfiltered(
    spark, odd_dir, tmp_path
):
    def assert_feed_matches_sql(feed: str, job: str) -> None:
        assert_matches_sql(pq.read_table(tmp_path / feed), job, odd_dir)

    JOBS["dashboard_refresh"](spark, odd_dir, tmp_path, top_n=50, continent="Asia")
    assert_feed_matches_sql("cumulative", "cumulative_population_feed")
    assert_feed_matches_sql("kpi_cards", "kpi_cards")

    result_df = JOBS["dashboard_refresh"](spark, odd_dir, tmp_path)
    for feed, job in FEED_JOBS.items():
        assert_feed_matches_sql(feed, job)
    bars = pq.read_table(tmp_path / "bars")
    detail = pq.read_table(tmp_path / "detail_table")
    assert_rows_equal(result_df.select(bars.schema.names), as_tuples(bars))
    assert detail.schema.names[2:] == ["País", "Población (M)", "% Mundial"]
    assert len(detail) == result_df.filter("in_detail_table").count()


@pytest.mark.parametrize(
    "job",
    ["dashboard_refresh", "dashboard_prepare_parquet", "kpi_cards", "stream_kpi_cards"],
)
def test_missing_column_error_includes_column_name(spark, tmp_path, job):
    figures = make_arrow_table([], INPUT_TABLES["place_figures"]).drop_columns(
        "percentage_numeric"
    )
    pq.write_table(figures, tmp_path / "place_figures.parquet")
    with pytest.raises(
        ValueError, match="Required column not found: percentage_numeric"
    ):
        JOBS[job](spark, str(tmp_path))


def test_falls_back_to_built_in_continent_lookup_only_when_enabled(spark, tmp_path):
    figures = make_arrow_table([(1, 1, "Japan", 5, 1.0)], INPUT_TABLES["place_figures"])
    pq.write_table(figures, tmp_path / "place_figures.parquet")
    with pytest.raises(FileNotFoundError, match="continent_lookup"):
        JOBS["cumulative_population_feed"](spark, str(tmp_path))
    with setting(spark, BUILT_IN_SETTING, True):
        assert JOBS["cumulative_population_feed"](spark, str(tmp_path)).count() == 1


def test_input_continents_and_categories_take_precedence_in_all_feeds(spark, tmp_path):
    input_dir = write_tables(tmp_path, continent_lookup=[("Peru", "Americas")])
    figures = [
        (1, 1, "Peru", 5, 1.0, "Asia", "tiny"),
        (2, 1, "Peru", 6, 1.0, None, None),
    ]
    optional_columns_ddl = ", continent string, population_category string"
    table = make_arrow_table(
        figures, INPUT_TABLES["place_figures"] + optional_columns_ddl
    )
    pq.write_table(table, tmp_path / "place_figures.parquet")

    def assert_job_output(
        job: str, columns: str, *expected: tuple, **job_kwargs
    ) -> None:
        assert_rows_equal(
            JOBS[job](spark, input_dir, **job_kwargs).select(columns.split()), expected
        )

    assert_job_output(
        "dashboard_prepare_parquet", "position continent", (1, None), (2, "Asia")
    )
    assert_job_output(
        "dashboard_refresh",
        "continent population_category",
        (None, None),
        ("Asia", "tiny"),
    )
    assert_job_output(
        "top_places_feed",
        "continent_filter figure_id",
        ("all", 1),
        ("all", 2),
        ("Asia", 1),
    )
    assert_job_output(
        "treemap_feed", "node_id", ("",), ("/Peru",), ("Asia",), ("Asia/Peru",)
    )
    assert_job_output("category_counts_feed", "population_category places", ("tiny", 1))
    assert_job_output("cumulative_population_feed", "figure_id", (1,))
    assert_job_output("detail_table_feed", "pais", continent="Americas")


def test_optional_upload_columns_are_preserved_in_all_feeds(spark, tmp_path):
    header = "country_clean,population_numeric,percentage_numeric"
    contents = [
        f"{header}\nPeru,30,3\nPeru,10,\nHo,60,6\nLu,-5,1\n",
        f"continent,population_category,{header}\nAsia,big,Peru,3,1\n,,Peru,1,1\n",
        f"{header}\nHo,0,1\n",
        "country_clean\nHo\n",
    ]
    files = [
        (file_id, "a.csv", datetime(2024, 1, 1), 1, text)
        for file_id, text in enumerate(contents)
    ]
    input_dir = write_tables(
        tmp_path, upload_files=files, continent_lookup=[("Peru", "Americas")]
    )
    assert_rows_equal(
        JOBS["uploads_to_dashboard"](spark, input_dir, tmp_path / "out"),
        [
            (0, "Americas", 2, 40, 40.0, 4, 95, 10.0),
            (0, "Other", 1, 60, 60.0, 4, 95, 10.0),
            (1, "Asia", 1, 3, 75.0, 2, 4, 2.0),
            (1, "", 1, 1, 25.0, 2, 4, 2.0),
        ],
    )
    assert as_tuples(pq.read_table(tmp_path / "out" / "category_counts")) == [
        (1, "big", 1, 1)
    ]
    assert pq.read_table(tmp_path / "out" / "refused_files")["file_id"].to_pylist() == [
        3
    ]
    filtered_df = JOBS["uploads_to_dashboard"](
        spark, input_dir, tmp_path / "out", continent="Asia"
    )
    assert_rows_equal(filtered_df, [(1, "Asia", 1, 3, 100.0, 2, 4, 2.0)])


def test_reports_rejected_files_and_quarantines_records_with_extra_fields(
    spark, odd_dir, tmp_path
):
    figures_df = JOBS["dashboard_load_files"](spark, odd_dir, tmp_path)
    rejected_files = {
        row[0]: row[2:] for row in as_tuples(pq.read_table(tmp_path / "refused_files"))
    }
    assert rejected_files.keys() == {*range(6, len(UPLOADS)), 99}
    assert rejected_files.keys().isdisjoint(row[0] for row in rows_of(figures_df))
    assert rejected_files[8] == ("missing_column", "percentage_numeric")
    assert rejected_files[99] == ("not_found", None)
    assert as_tuples(pq.read_table(tmp_path / "quarantined_records")) == [
        (1, 3, "too,1,2,many")
    ]


def test_reads_precomputed_views_by_dataset_id(spark, odd_dir, tmp_path):
    all_views = rows_of(JOBS["precompute_all_views"](spark, odd_dir, tmp_path))
    dataset_views = rows_of(read_stored_views(spark, tmp_path / "views", 21))
    assert len(dataset_views) == 60 and dataset_views == [
        view for view in all_views if view[0] == 21
    ]


def test_rows_are_globally_sorted_across_part_files(spark, data_dir, tmp_path):
    row_count = JOBS["global_population_order"](spark, data_dir, tmp_path).count()
    part_files = sorted((tmp_path / "by_population").glob("part-*"))
    positions = [
        n
        for part_file in part_files
        for n in pq.read_table(part_file)["position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, row_count + 1))
