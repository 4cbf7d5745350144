"""Command-line interface. Run ``python -m placetally --help`` to list the commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from placetally.functions.urls import AllowList
from placetally.jobs import JOBS
from placetally.plans import dashboard
from placetally.plans.continents import build_default_dictionary, continent_lookup
from placetally.plans.etl import run_etl
from placetally.plans.export import DEFAULT_FILENAME
from placetally.plans.extraction import DEFAULT_MAX_RECORDS
from placetally.plans.handover import load_figures
from placetally.session import build_session
from placetally.sources.files import FORMATS, load_by_suffix, write_files
from placetally.sources.tables import read_saved_pages

# Parsers for ``--set`` values, keyed by the job parameter's type annotation.
_PARSERS_BY_TYPE = {
    bool: json.loads,
    int: int,
    int | None: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: lambda text: datetime.fromisoformat(text) if text else None,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(item) for item in text.split(",")],
    Sequence[float]: lambda text: [float(item) for item in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error message on invalid arguments or input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("placetally").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_params = dict(_parse_job_param(job, assignment) for assignment in options.set)
    result = job(build_session(options.master), options.data_dir, **job_params)
    if options.save:
        print(write_files(result, options.save, options.format))
    else:
        result.show(options.rows, truncate=40)


def _run_etl(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    pages = read_saved_pages(spark, options.pages, options.url, options.max_records)
    allow_list = AllowList(options.domains, options.strict)
    export_args = options.output_dir, options.filename, options.formats
    result = run_etl(
        pages, *export_args, allow_list, allow_empty=False, with_report=True
    )
    for report in result.reports.orderBy("run_id").take(options.reports):
        print(report.text)
    result.pages.show(truncate=False)
    print(json.dumps(asdict(result.metadata), indent=2))


def _refresh_dashboard(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    figures = load_figures(spark, options.table)
    if options.lookup:
        continents = continent_lookup(load_by_suffix(spark, options.lookup))
    else:
        logging.getLogger(__name__).info(
            "Without --lookup, the built-in continents are used"
        )
        continents = continent_lookup(build_default_dictionary(spark))
    outputs = dashboard.refresh_dashboard(
        figures, continents, options.output_dir, options.top_n, options.continent
    )
    card_columns = ("total_text", "mean_text", "share_text", "countries_text")
    outputs["kpi_cards"].select("dataset_id", *card_columns).show()


def _parse_job_param(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the job parameter's annotated type."""
    name, _, value = assignment.partition("=")
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in parameters:
        raise ValueError(
            f"{job.__name__} takes {', '.join(parameters) or 'no parameters'}"
        )
    return name, _PARSERS_BY_TYPE.get(parameters[name].annotation, str)(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placetally")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, description: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("list", _list_jobs, "name every job and say what it does")

    add = add_command("run", _run_job, "run one job on a folder of input tables")
    add("job", choices=JOBS, metavar="JOB")
    add("data_dir", metavar="DATA_DIR")
    add(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    add("--save", metavar="PATH", help="write the result instead of showing it")
    add("--format", choices=FORMATS, default="parquet", help="the format for --save")
    add("--rows", type=int, default=20, help="how many rows to show")

    add = add_command(
        "etl", _run_etl, "extract, transform, export and report on saved HTML pages"
    )
    add("pages", metavar="PAGES", help="an HTML file, or a folder of them")
    add("output_dir", metavar="OUTPUT_DIR")
    add("--url", required=True, help="the address that the pages were saved from")
    add(
        "--domains",
        nargs="+",
        default=AllowList.domains,
        help="the domains allowed as sources",
    )
    add(
        "--strict",
        action="store_true",
        help="refuse hosts that only contain an allowed domain",
    )
    add(
        "--max-records",
        type=int,
        default=DEFAULT_MAX_RECORDS,
        help="rows to consider per page",
    )
    add("--formats", nargs="+", choices=FORMATS, default=FORMATS)
    add(
        "--filename",
        default=DEFAULT_FILENAME,
        help="the name of the export, without suffix",
    )
    add(
        "--reports",
        type=int,
        default=3,
        help="how many of the written closing reports to print",
    )

    add = add_command(
        "dashboard", _refresh_dashboard, "write the KPI cards and six feeds of a table"
    )
    add("table", metavar="TABLE", help="a path that ends in .csv, .json or .parquet")
    add("output_dir", metavar="OUTPUT_DIR")
    add(
        "--top-n",
        type=int,
        default=dashboard.DEFAULT_TOP_N,
        help="how many places to show",
    )
    add(
        "--continent",
        default=dashboard.ALL,
        help="show only the places of this continent",
    )
    add(
        "--lookup",
        help="a table of country and continent, in place of the built-in one",
    )
    return parser
