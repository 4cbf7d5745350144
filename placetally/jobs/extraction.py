"""Jobs that extract records and headers from stored HTML pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from placetally.functions.urls import AllowList
from placetally.plans import extraction, headings
from placetally.sources.files import store, write_files
from placetally.sources.folders import join_path, resolve_output_folder
from placetally.sources.html import Layout
from placetally.sources.tables import read_documents

RAW_RECORDS = "raw_records"


def extract_table_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domains: Sequence[str] = AllowList.domains,
) -> DataFrame:
    """Extract raw records from allowlisted pages and store them for the transform phase."""
    pages = extraction.parse_pages(_read_snapshots(spark, data_dir), AllowList(domains))
    path = join_path(resolve_output_folder(spark, output_dir), RAW_RECORDS)
    return store(extraction.raw_records(pages), path)


def quarantine_short_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domains: Sequence[str] = AllowList.domains,
) -> DataFrame:
    """Quarantine the table rows that extraction skips for having too few cells."""
    rows = extraction.find_short_rows(
        _read_snapshots(spark, data_dir), AllowList(domains)
    )
    return store(
        rows, join_path(resolve_output_folder(spark, output_dir), "short_rows")
    )


def capture_table_headers(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = AllowList.domains
) -> DataFrame:
    """Extract the first seven header cells of each page's list table."""
    return extraction.extract_header_cells(
        _read_snapshots(spark, data_dir), AllowList(domains)
    )


def header_drift(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = AllowList.domains
) -> DataFrame:
    """Detect header changes between fetches of a list, which may indicate schema drift."""
    return extraction.detect_header_changes(
        _read_snapshots(spark, data_dir), AllowList(domains)
    )


def extract_by_header_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domains: Sequence[str] = AllowList.domains,
) -> DataFrame:
    """Extract records by header name, tolerating added columns and multi-row headers.

    Pages that yield no records are written to ``unusable_pages`` with the reason.
    """
    folder = resolve_output_folder(spark, output_dir)
    pages = headings.parse_by_heading(
        _read_snapshots(spark, data_dir), AllowList(domains)
    )
    pages = store(pages, join_path(folder, "pages"))
    write_files(headings.get_unusable_pages(pages), join_path(folder, "unusable_pages"))
    return headings.extract_records_by_heading(pages)


def extract_with_selectors(
    spark: SparkSession,
    data_dir: str,
    container: str = "nav",
    row: str = "li",
    cell: str = "a",
    skip_rows: int = 0,
    max_rows: int | None = None,
    min_cells: int = 1,
) -> DataFrame:
    """Extract rows from arbitrary pages using selectors; the defaults match navigation entries."""
    layout = Layout(container, row, cell, skip_rows, min_cells, cells_read=1)
    pages = read_documents(spark, data_dir, "pages")
    rows = extraction.extract_rows(pages, "page_id", layout, max_rows)
    return rows.select(
        "page_id", "rank", "cell_count", get("cells", 0).alias("first_cell")
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "page_snapshots")
