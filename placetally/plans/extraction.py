"""Extract phase: parse page snapshots into raw records.

Pages are parsed map-side, before redelivered fetches are deduplicated, so only the extracted
cells are shuffled, never the HTML.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    posexplode,
    when,
)

from placetally.functions.urls import ACCEPTED, AllowList
from placetally.operators.metrics import Lag
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import estimate_group_sizes
from placetally.plans.records import is_valid
from placetally.schemas import RAW_FIELDS
from placetally.sources.files import materialize
from placetally.sources.html import Layout, parse_table_rows

# A list table starts with a header row and a total row. Its sixth column (remarks) is not read.
LIST_LAYOUT = Layout(".wikitable", skip_rows=2, min_cells=6, cells_read=len(RAW_FIELDS))

DEFAULT_MAX_RECORDS = 50
HEADERS_CAPTURED = 7


def parse_pages(
    snapshots: DataFrame,
    allow_list: AllowList = AllowList(),
    layout: Layout = LIST_LAYOUT,
) -> DataFrame:
    """Run ``parse_deliveries`` and deduplicate the result to one row per fetch."""
    return deduplicate_fetches(parse_deliveries(snapshots, allow_list, layout))


def parse_deliveries(
    snapshots: DataFrame,
    allow_list: AllowList = AllowList(),
    layout: Layout = LIST_LAYOUT,
) -> DataFrame:
    """Return each delivery of a fetch with its URL check ``verdict`` and ranked table ``rows``.

    The HTML of a rejected URL is not parsed, so its ``rows`` is null, as it is for a page
    without a table.
    """
    html = when(allow_list.accepts("url"), col("html"))
    return snapshots.select(
        "snapshot_id",
        "fetched_at",
        allow_list.verdict("url").alias("verdict"),
        parse_table_rows(html, layout, col("max_records")).alias("rows"),
    )


def deduplicate_fetches(deliveries: DataFrame) -> DataFrame:
    """Deduplicate on ``snapshot_id``. Redelivered fetches are exact duplicates."""
    return deliveries.dropDuplicates(["snapshot_id"])


def raw_records(pages: DataFrame, layout: Layout = LIST_LAYOUT) -> DataFrame:
    """Explode parsed pages into records, dropping short rows and naming cells by position."""
    cells = (get("cells", index).alias(name) for index, name in enumerate(RAW_FIELDS))
    rows = pages.select("snapshot_id", inline("rows"))
    return rows.filter(col("cell_count") >= layout.min_cells).select(
        "snapshot_id", "rank", *cells
    )


def find_short_rows(
    snapshots: DataFrame,
    allow_list: AllowList = AllowList(),
    layout: Layout = LIST_LAYOUT,
) -> DataFrame:
    """Return the rows that extraction skips for having too few cells. Each explains a rank gap."""
    rows = parse_table_rows("html", replace(layout, cells_read=1), col("max_records"))
    return (
        snapshots.filter(allow_list.accepts("url"))
        .select("snapshot_id", rows.alias("rows"))
        .select("snapshot_id", inline("rows"))
        .filter(col("cell_count") < layout.min_cells)
        .select(
            "snapshot_id", "rank", "cell_count", get("cells", 0).alias("first_cell")
        )
        .distinct()
    )


def page_results(pages: DataFrame, layout: Layout = LIST_LAYOUT) -> DataFrame:
    """Return the extraction status, failure reason and record counts for each parsed page."""
    records = F.filter("rows", lambda row: row["cell_count"] >= layout.min_cells)
    population_index = RAW_FIELDS.index("population")
    valid = F.filter(records, lambda row: is_valid(get(row["cells"], population_index)))
    with_counts = pages.withColumns(
        {
            "total_records": _array_size_or_zero(records),
            "valid_records": _array_size_or_zero(valid),
        }
    )
    error = (
        when(col("verdict") != ACCEPTED, col("verdict"))
        .when(col("rows").isNull(), "no_table")
        .when(col("total_records") == 0, "no_records")
    )
    return with_counts.select(
        "snapshot_id",
        "fetched_at",
        error.isNull().alias("success"),
        error.alias("error"),
        "total_records",
        "valid_records",
        (col("total_records") - col("valid_records")).alias("invalid_records"),
    )


def extract_rows(
    pages: DataFrame, id_column: str, layout: Layout, max_rows: int | None = None
) -> DataFrame:
    """Extract ``(id_column, rank, cell_count, cells)`` for any layout, without a URL check."""
    return (
        pages.select(
            id_column, parse_table_rows("html", layout, max_rows).alias("rows")
        )
        .select(id_column, inline("rows"))
        .filter(col("cell_count") >= layout.min_cells)
    )


def extract_header_cells(
    snapshots: DataFrame, allow_list: AllowList = AllowList()
) -> DataFrame:
    """Extract the first ``HEADERS_CAPTURED`` header cells of each list table, from any row."""
    layout = Layout(
        LIST_LAYOUT.container, row=None, cell="th", cells_read=HEADERS_CAPTURED
    )
    return (
        snapshots.filter(allow_list.accepts("url"))
        .select("snapshot_id", parse_table_rows("html", layout).alias("rows"))
        .select(
            "snapshot_id", posexplode(get("rows", 0)["cells"]).alias("index", "header")
        )
        .select("snapshot_id", (col("index") + 1).alias("position"), "header")
        .distinct()
    )


def detect_header_changes(
    snapshots: DataFrame, allow_list: AllowList = AllowList()
) -> DataFrame:
    """Return fetches whose first-row headers differ from the previous fetch of the same URL."""
    first_row = parse_table_rows(
        "html", Layout(LIST_LAYOUT.container, cell="th"), max_rows=1
    )
    headers = concat_ws("|", get("rows", 0)["cells"])
    fetches = materialize(
        snapshots.filter(allow_list.accepts("url"))
        .select("snapshot_id", "url", "fetched_at", first_row.alias("rows"))
        .filter(col("rows").isNotNull())
        .select("snapshot_id", "url", "fetched_at", headers.alias("headers"))
        .distinct(),
        "headers",
    )
    with_previous = with_window_metrics(
        fetches,
        estimate_group_sizes(fetches, "url"),
        ["fetched_at", "snapshot_id"],
        previous_snapshot_id=Lag("snapshot_id"),
        previous_headers=Lag("headers"),
    )
    return with_previous.filter(col("headers") != col("previous_headers")).select(
        "snapshot_id", "url", "previous_snapshot_id", "previous_headers", "headers"
    )


def _array_size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0)).cast("bigint")
