"""Plain-text rendering of each run's summary report."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from placetally.functions.display import format_fixed, thousands_text
from placetally.functions.numbers import rounded_mean
from placetally.plans.reports import REPORT_HEADINGS
from placetally.sources.files import store
from placetally.sources.folders import join_path

_STATISTICS = ("mean", "std", "minimum", "q25", "median", "q75", "maximum")

_PLACE_LINE = "%7s  %-32s %14s %10s  %s"
_STATISTICS_LINE = "%-20s %9s" + " %17s" * len(_STATISTICS)
_CATEGORY_LINE = "%-14s %s"

_REPORT_TEMPLATE = """\
Run %s
Records: %s in total, %s valid, %s invalid

First places
%s

Summary statistics
%s

Total population: %s
Mean population: %s
Leading place: %s

Places by category
%s

Share of the first ten places: %s
"""


def write_report_text(report: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the ``text`` table, with three display strings and the full report ``text`` per run.

    ``report`` is the result of ``write_report``. Each of its tables has at most ten rows per run.
    """
    places = _table(
        report["first_ten"].toDF("run_id", *REPORT_HEADINGS),
        "rank",
        _PLACE_LINE,
        REPORT_HEADINGS.values(),
        [
            col("rank"),
            regexp_replace("country_clean", r"\R", " "),
            format_fixed("population_millions", 2),
            format_fixed("percentage_numeric", 2),
            col("population_category"),
        ],
    )
    statistics = _table(
        report["statistics"],
        "measure",
        _STATISTICS_LINE,
        ("measure", "n", *_STATISTICS),
        [col("measure"), col("n"), *(format_fixed(name, 2) for name in _STATISTICS)],
    )
    categories = _table(
        report["category_counts"],
        "position",
        _CATEGORY_LINE,
        ("category", "places"),
        [col("population_category"), col("places")],
    )
    first_place_fields = coalesce("first_country", lit("")), format_fixed(
        "first_millions", 2, "M"
    )
    display_columns = {
        "mean_text": thousands_text(rounded_mean("total_population", "valid_records")),
        "leader_text": format_string("%s (%s)", *first_place_fields),
        "share_text": format_fixed("top10_share", 2, "%"),
    }
    report_text = format_string(
        _REPORT_TEMPLATE,
        *(
            "run_id",
            "total_records",
            "valid_records",
            "invalid_records",
            "places",
            "measures",
        ),
        *("total_text", "mean_text", "leader_text", "sizes", "share_text"),
    )
    joined = (
        report["report"]
        .join(
            report["counters"].select("run_id", "total_records", "invalid_records"),
            "run_id",
        )
        .join(places.toDF("run_id", "places"), "run_id")
        .join(statistics.toDF("run_id", "measures"), "run_id")
        .join(categories.toDF("run_id", "sizes"), "run_id")
        .withColumns(display_columns)
    )
    return store(
        joined.select("run_id", *display_columns, report_text.alias("text")),
        join_path(folder, "text"),
    )


def _table(
    df: DataFrame,
    order_by: str,
    line_format: str,
    headings: Iterable[str],
    cells: Sequence[Column],
) -> DataFrame:
    """Render each run's rows as a text table with a header line. Nulls are shown as dashes."""
    formatted_cells = (coalesce(cell.cast("string"), lit("-")) for cell in cells)
    sortable_line = struct(
        order_by, format_string(line_format, *formatted_cells).alias("line")
    )
    lines = sort_array(collect_list(sortable_line))["line"]
    return df.groupBy("run_id").agg(
        concat_ws("\n", lit(line_format % tuple(headings)), lines)
    )
