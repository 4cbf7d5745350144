"""End-to-end CLI tests, from a saved HTML page to the dashboard feeds."""

import csv

import pyarrow.parquet as pq
import pytest

from placetally.cli import main
from placetally.jobs import JOBS
from tests.helpers import as_tuples, assert_rows_equal
from tests.odd_tables import make_list_page, make_html_row

# Synthetic test page containing public population figures.
PAGE = make_list_page(
    make_html_row("India", "1,417,492,000", "17.2%"),
    make_html_row("China[b]", "1,404,890,000", "17.1%"),
    make_html_row("United States", "341,784,857", "4.2%"),
    make_html_row("Antarctica", "uninhabited"),
    make_html_row("Tuvalu", "10,643", "<0.1%"),
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr("placetally.cli.build_session", lambda master: spark)

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_saved_page_to_dashboard_end_to_end(run, tmp_path):
    (tmp_path / "list.html").write_text(PAGE)
    source_args = ("--url", "https://en.atlas.test/list", "--domains", "atlas.test")
    stdout = run(
        "etl",
        tmp_path / "list.html",
        tmp_path / "out",
        *source_args,
        "--formats",
        "csv"
    )
    assert '"valid_records": 4' in stdout and '"invalid_records": 1' in stdout
    (report,) = pq.read_table(tmp_path / "out" / "report" / "text")["text"].to_pylist()
    assert report in stdout and "Leading place: India (1417.49M)" in report

    table_path = tmp_path / "out" / "countries_population.csv"
    lines_per_file = [
        part_file.read_text("utf-8").splitlines()
        for part_file in table_path.glob("part-*")
    ]
    rows = [
        list(row.values()) for lines in lines_per_file for row in csv.DictReader(lines)
    ]
    assert [[row[9], row[13], *row[16:]] for row in rows] == [
        ["India", "Mega Poblado", "1417.49", "17.2", "1.0", "", ""],
        ["China", "Mega Poblado", "1404.89", "34.3", "2.0", "12602000.0", "12.6"],
        [
            "United States",
            "Muy Grande",
            "341.78",
            "38.5",
            "3.0",
            "1063105143.0",
            "1063.11",
        ],
        ["Tuvalu", "Pequeño", "0.01", "", "4.0", "341774214.0", "341.77"],
    ]

    stdout = run(
        "dashboard", table_path, tmp_path / "feeds", "--continent", "Asia", "--top-n", 1
    )
    assert all(kpi in stdout for kpi in ("3.16B", "791.0M", "38.5%"))
    bars = as_tuples(pq.read_table(tmp_path / "feeds" / "bars"))
    assert [bar[3:] for bar in bars] == [("India", 1417.49)]


def test_rejected_page_fails_without_exporting(run, capsys, tmp_path):
    (tmp_path / "list.html").write_text(PAGE)
    with pytest.raises(SystemExit):
        run(
            "etl",
            tmp_path / "list.html",
            tmp_path / "out",
            "--url",
            "http://atlas.test/",
        )
    assert "No records were extracted: not_https" in capsys.readouterr().err
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "page_results",
        "run_metadata",
    }


def test_list_prints_every_job_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_job_parameters_are_parsed_as_declared_types(run, odd_dir, tmp_path):
    overrides = ("--set", "edges=0,7,inf", "--set", "labels=few,many")
    run("run", "classify_population_size", odd_dir, *overrides, "--save", tmp_path)
    categories = {row[1:3] for row in as_tuples(pq.read_table(tmp_path))}
    assert_rows_equal(list(categories), [(None, None), ("few", 1), ("many", 2)])


@pytest.mark.parametrize(
    "arguments, message",
    [(["--set", "top=1"], "takes top_n, continent"), ([], "No such file or folder")],
)
def test_invalid_arguments_exit_with_error_message(
    run, capsys, tmp_path, arguments, message
):
    with pytest.raises(SystemExit):
        run("run", "treemap_feed", tmp_path, *arguments)
    assert message in capsys.readouterr().err
