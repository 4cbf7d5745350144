"""Small test cases with hand-calculated expected results. All places and figures are fictional."""

import math
from datetime import date, datetime, timedelta

import pytest

from placetally.jobs import JOBS
from tests.helpers import assert_rows_equal, write_tables

URL = "https://gazetteer.example/list"
NOW = datetime(2025, 6, 1)
MAX_LONG = 2**63 - 1


def make_scraped_row(
    run_id: int, rank: int, name, population, share=None, day=None
) -> tuple:
    return run_id, rank, name, population, share, day, None, NOW


def make_run_log_row(run_id: int, month: int = 1, url: str = URL) -> tuple:
    return run_id, url, datetime(2024, month, 15), 50, None, None


def figures(*rows: tuple) -> list[tuple]:
    """Build place_figures rows from (dataset, name, population) tuples, with IDs starting at 1."""
    return [(figure_id, *row, None) for figure_id, row in enumerate(rows, 1)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_detects_changes_between_runs(run):
    rows = [
        *[
            make_scraped_row(1, 1, "Ho", "10"),
            make_scraped_row(1, 2, "Lu", "20"),
            make_scraped_row(1, 3, "Mi", "30"),
        ]
        * 2,
        make_scraped_row(2, 1, "Ho", "n/a"),
        *[
            make_scraped_row(3, 1, "Lu[a]", "20"),
            make_scraped_row(3, 2, "Ho", "11"),
            make_scraped_row(3, 3, "Ho", "10"),
        ],
        *[
            make_scraped_row(3, 4, "Ve", "5"),
            make_scraped_row(3, 5, None, "5"),
            make_scraped_row(3, 6, "(x)", "5"),
        ],
        make_scraped_row(9, 1, "Ho", "99"),
    ]
    assert_rows_equal(
        run(
            "run_to_run_changes",
            scrape_runs=[make_run_log_row(1), make_run_log_row(2), make_run_log_row(3)],
            scraped_rows=rows,
        ),
        [
            (3, "Ho", 1, "revised", 10, 11, 1, 2),
            (3, "Mi", 1, "removed", 30, None, 3, None),
            (3, "Ve", 1, "added", None, 5, None, 4),
        ],
    )


def test_aggregates_monthly_totals_by_continent(run):
    result_df = run(
        "monthly_continent_totals",
        scrape_runs=[
            make_run_log_row(1),
            make_run_log_row(2),
            make_run_log_row(3),
            make_run_log_row(4, month=2),
            make_run_log_row(5, month=4),
        ],
        scraped_rows=[
            make_scraped_row(1, 1, "Ho", "99"),
            *[
                make_scraped_row(2, 1, "Ho", "10"),
                make_scraped_row(2, 2, "Ho (old)", "5"),
            ]
            * 2,
            make_scraped_row(2, 3, None, "1"),
            make_scraped_row(3, 1, "Ho", "0"),
            make_scraped_row(4, 1, "ho", "2"),
            make_scraped_row(5, 1, "Ho", "17"),
        ],
        continent_lookup=[("Ho", "Asia")],
    )
    assert_rows_equal(
        result_df,
        [
            (URL, date(2024, 1, 1), "Asia", 2, 2, 15, None),
            (URL, date(2024, 1, 1), "Other", 2, 1, 1, None),
            (URL, date(2024, 2, 1), "Other", 4, 1, 2, 1),
            (URL, date(2024, 4, 1), "Asia", 5, 1, 17, 15),
        ],
    )


def test_detects_rank_order_violations(run):
    populations = [
        "9",
        "9",
        "n/a",
        "8",
        "7",
        "6",
        "5",
        "4",
        "3",
        "2",
        "1",
        "50",
        "50",
        "1",
        "3",
    ]
    rows = [
        make_scraped_row(1, rank, "Ho", population)
        for rank, population in enumerate(populations, 1)
    ]
    rows += [
        rows[11],
        make_scraped_row(2, 4, "Ho", "5"),
        make_scraped_row(2, 7, "Lu", "5"),
        make_scraped_row(3, 1, "Ho", None),
    ]
    assert_rows_equal(
        run("rank_order_audit", scraped_rows=rows),
        [(1, 14, 2, 12, 12, 8), (2, 2, 0, None, 4, 2)],
    )


def test_detects_conflicting_figures(run):
    observations = [
        (1, "7"),
        (1, "7"),
        (1, "7"),
        (2, "7"),
        (2, "5"),
        (3, "5"),
        (4, "9"),
        (5, "0"),
    ]
    rows = [
        make_scraped_row(run_id, rank, "Ho[b]", population, day="2020")
        for rank, (run_id, population) in enumerate(observations)
    ]
    rows += [
        make_scraped_row(run_id, 20, "Lu", str(run_id), day=None) for run_id in (1, 2)
    ]
    rows += [make_scraped_row(run_id, 21, "Mi", "4", day="2020") for run_id in (1, 2)]
    assert_rows_equal(
        run("conflicting_figures", scraped_rows=rows * 2),
        [("Ho", "2020", 3, 4, 5, 9, 5, 2)],
    )


def test_forecasts_population_doubling_every_four_years(run):
    valid_points = [
        ("1,000", "1 Jan 2015"),
        ("2,000", "1 Jan 2019"),
        ("4000", "01 Jan 2023"),
    ]
    invalid_points = [
        ("9[1]", "1 Jan 2016"),
        ("9", "30 Feb 2017"),
        ("9", "1 Jan 2026"),
        ("0", "1 Jan 2018"),
    ]
    rows = [
        make_scraped_row(1, rank, "Ho", population, day=day)
        for rank, (population, day) in enumerate(valid_points * 2 + invalid_points)
    ]
    dates = [date(2020, 1, 1) + timedelta(offset_days) for offset_days in (0, 100, 364)]
    rows += [
        make_scraped_row(2, rank, "Lu", "5", day=f"{day:%d %b %Y}")
        for rank, day in enumerate(dates)
    ]
    assert_rows_equal(
        run("forecast_population", scraped_rows=rows), [("Ho", 3, 2**0.25, 8000.0)]
    )


def test_rolls_up_population_through_place_hierarchy(run):
    result_df = run(
        "place_tree_rollup",
        place_parents=[
            ("Town", "Shire"),
            ("Shire", "Realm"),
            ("A", "B"),
            ("B", "A"),
            ("S", "S"),
        ],
        place_figures=figures(
            *[
                (1, "Town", 5),
                (1, "Town", 5),
                (1, "Shire", 100),
                (1, "Realm", 0),
                (1, None, 7),
            ],
            *[(2, "A", MAX_LONG), (2, "B", 1), (2, "S", 3), (2, "Alone", 4)],
        ),
    )
    assert_rows_equal(
        result_df,
        [
            *[
                (1, "Town", 2, 10, 10),
                (1, "Shire", 3, 100, 110),
                (1, "Realm", 3, 0, 110),
            ],
            *[(2, "A", 2, MAX_LONG, MAX_LONG + 1), (2, "B", 2, 1, MAX_LONG + 1)],
            *[(2, "S", 1, 3, 3), (2, "Alone", 1, 4, 4)],
        ],
    )


def test_returns_top_places_for_dashboard_requests(run):
    request_params = [
        (1, 2, None),
        (1, None, "Asia"),
        (1, 1001, "Other"),
        (1, 0, "all"),
        (1, 5, "asia"),
    ]
    requests = [
        (request_id, dataset_id, NOW, top_n, continent, "bar")
        for request_id, (dataset_id, top_n, continent) in enumerate(
            [*request_params, (7, 5, None)]
        )
    ]
    result_df = run(
        "answer_dashboard_requests",
        dashboard_requests=requests * 2,
        place_figures=figures(
            (1, "Ho", None), (1, None, 5), (1, "Ho", 5), (1, "Lu", 9), (2, "Ho", 99)
        ),
        continent_lookup=[("Ho", "Asia")],
    )
    assert_rows_equal(
        result_df,
        [
            *[(0, 1, 4, "Lu", 9), (0, 2, 2, None, 5)],
            *[(1, 1, 3, "Ho", 5), (1, 2, 1, "Ho", None)],
            *[(2, 1, 4, "Lu", 9), (2, 2, 2, None, 5)],
        ],
    )


def test_validates_uploaded_files(run):
    header = "country_clean,population_numeric,percentage_numeric"
    cases = [
        ("a.csv", 1, f"\ufeff\r\n\n{header}", "csv", "ok", None),
        ("a.csv", 1, f'"two\nlines, quoted",{header}\r\n', "csv", "ok", None),
        ("a.csv", 1, f'"x,{header},y"\n', "csv", "missing_column", "country_clean"),
        (
            "a.csv",
            1,
            header.replace(",", ", "),
            "csv",
            "missing_column",
            "population_numeric",
        ),
        ("a.csv", 1, "\ufeff\n", "csv", "empty", None),
        ("a.CSV", 1, header, None, "unsupported_format", None),
        ("a.csv/b.xls", 1, None, "excel", "not_inspected", None),
        ("a.txt", None, None, None, "not_found", None),
    ]
    files = [
        (file_id, path, NOW, size, text)
        for file_id, (path, size, text, *_) in enumerate(cases)
    ]
    expected = [(file_id, *case[3:]) for file_id, case in enumerate(cases)]
    assert_rows_equal(run("validate_uploaded_files", upload_files=files), expected)


def test_detects_misclassified_source_hosts(run):
    urls = [
        "https://gazetteer.example.evil.test/a",
        "https://gazetteer.example.evil.test:8443?b",
        "https://gazetteer.example@other.test/",
        "https://EN.Gazetteer.Example#c",
        "https://en.gazetteer.example/",
        "https://other.test/gazetteer.example",
        "http://notgazetteer.example/",
    ]
    result_df = run(
        "lookalike_source_hosts",
        scrape_runs=[
            make_run_log_row(run_id, url=url) for run_id, url in enumerate(urls)
        ],
        scraped_rows=[
            make_scraped_row(0, 1, "Ho", "5"),
            make_scraped_row(1, 1, "Ho", None),
            make_scraped_row(4, 1, "Ho", "5"),
        ]
        * 2,
    )
    assert_rows_equal(
        result_df,
        [
            ("gazetteer.example.evil.test", "wrongly_accepted", 2, 2),
            ("other.test", "wrongly_accepted", 1, 0),
            ("en.gazetteer.example", "wrongly_refused", 1, 0),
        ],
    )


def test_computes_population_concentration(run):
    populations_by_dataset = {
        1: [5, 15, 30, 50, 0, -9, None],
        2: [MAX_LONG] * 3,
        3: [None],
    }
    rows = figures(
        *(
            (dataset_id, "Ho", population)
            for dataset_id, populations in populations_by_dataset.items()
            for population in populations
        )
    )
    expected = [(1, 4, 100, 1, 2, 3), (2, 3, 3 * MAX_LONG, 2, 3, 3)]
    assert_rows_equal(run("population_concentration", place_figures=rows), expected)


def test_top_countries_report_returns_first_ten_valid_rows(run):
    rows = [
        make_scraped_row(1, 1, "Ho", "none"),
        *[make_scraped_row(1, 2, " Lu [a]", "125,000", "nan%")] * 20,
    ]
    rows += [
        make_scraped_row(1, rank, None, "50,000,000", "1.5 %") for rank in range(4, 20)
    ]
    expected = [(1, 2, "Lu", 0.12, None, "Pequeño")]
    expected += [(1, rank, None, 50.0, 1.5, "Mediano") for rank in range(4, 13)]
    assert_rows_equal(run("top_countries_report", scraped_rows=rows), expected)


def test_computes_run_summary_statistics(run):
    rows = [
        make_scraped_row(1, rank, "Ho", population)
        for rank, population in enumerate(["1", "1", "3", "7", "0"])
    ]
    assert_rows_equal(
        run("run_summary_statistics", scraped_rows=rows * 2),
        [
            (1, "population_numeric", 4, 3.0, math.sqrt(8), 1.0, 1.0, 2.0, 4.0, 7.0),
            (1, "population_millions", 4, *[0.0] * 7),
            (1, "percentage_numeric", 0, *[None] * 7),
        ],
    )


def test_renders_closing_report(spark, tmp_path):
    rows = [
        *[
            make_scraped_row(1, 1, "Ho", "?"),
            make_scraped_row(1, 2, "Lu[a]", "1,250,500,000", "48.3%"),
        ]
        * 2,
        make_scraped_row(1, 3, "Mi", "2,000,000,001", "-"),
        *[make_scraped_row(2, 1, None, "1"), make_scraped_row(2, 2, "Ho", "2")],
        *[
            make_scraped_row(3, 1, "Ho", str(MAX_LONG)),
            make_scraped_row(3, 2, "Ho", str(MAX_LONG - 3)),
        ],
    ]
    input_dir = write_tables(tmp_path, scraped_rows=rows)
    assert_rows_equal(
        JOBS["render_closing_report"](spark, input_dir, tmp_path / "out"),
        [
            (1, "1,625,250,000", "Lu (1250.50M)", "48.30%"),
            (2, "2", " (0.00M)", "0.00%"),
            (3, f"{MAX_LONG - 1:,}", "Ho (9223372036854.78M)", "0.00%"),
        ],
    )
    report_text = (
        spark.read.parquet(str(tmp_path / "out" / "text"))
        .filter("run_id = 1")
        .first()
        .text
    )
    expected_fragments = [
        "3 in total, 2 valid, 1 invalid",
        "2 Lu 1250.50 48.30 Mega Poblado 3 Mi 2000.00 - Mega Poblado",
        "percentage_numeric 1 48.30 - 48.30",
        "3,250,500,001",
        "1,625,250,000",
        "Lu (1250.50M)",
        "Mega Poblado 2 Pequeño 0",
        "48.30%",
    ]
    positions = [
        " ".join(report_text.split()).index(fragment) for fragment in expected_fragments
    ]
    assert positions == sorted(positions)
