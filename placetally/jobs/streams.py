"""Streaming jobs over the input tables.

Each job processes the available files, stops, and returns its stored result. A rerun with the same
``output_dir`` processes only new files. Use ``TableStream.start`` to run a stream continuously.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placetally.functions.urls import AllowList
from placetally.plans.continents import read_continents
from placetally.plans.dashboard import DEFAULT_TOP_N
from placetally.sources.folders import resolve_output_folder
from placetally.sources.tables import read_table, stream_documents, stream_table
from placetally.streaming.dashboard import (
    DashboardRequestStream,
    KpiStream,
    TopPlacesStream,
)
from placetally.streaming.pages import ExtractedPagesStream, TransformedPagesStream
from placetally.streaming.records import (
    CleanRecordsStream,
    DailyQualityStream,
    LatestFiguresStream,
)


def stream_extract_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domains: Sequence[str] = AllowList.domains,
) -> DataFrame:
    """Append the raw records of each incoming page to a stored table, exactly once."""
    stream = ExtractedPagesStream(
        spark, resolve_output_folder(spark, output_dir), AllowList(domains)
    )
    return stream.catch_up(stream_documents(spark, data_dir, "page_snapshots"))


def stream_etl_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domains: Sequence[str] = AllowList.domains,
) -> DataFrame:
    """Extract and transform each incoming page, and append its 20-column table exactly once."""
    stream = TransformedPagesStream(
        spark, resolve_output_folder(spark, output_dir), AllowList(domains)
    )
    return stream.catch_up(stream_documents(spark, data_dir, "page_snapshots")).select(
        "snapshot_id",
        "rank",
        "population_numeric",
        "percentage_numeric",
        "cumulative_percentage",
    )


def stream_clean_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming records, routing valid ones to a clean table and the rest to quarantine."""
    stream = CleanRecordsStream(spark, resolve_output_folder(spark, output_dir))
    return stream.catch_up(stream_table(spark, data_dir, "scraped_rows")).select(
        "run_id",
        "rank",
        "destination",
        "country_clean",
        "population_numeric",
        "percentage_numeric",
        "population_category",
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily total, valid and invalid record counts, including arbitrarily late data."""
    stream = DailyQualityStream(spark, resolve_output_folder(spark, output_dir))
    return stream.catch_up(stream_table(spark, data_dir, "scraped_rows"))


def stream_latest_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the most recently scraped valid figure per place, handling out-of-order records."""
    stream = LatestFiguresStream(spark, resolve_output_folder(spark, output_dir))
    return stream.catch_up(stream_table(spark, data_dir, "scraped_rows"))


def stream_kpi_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each dataset's KPIs as its rows arrive."""
    stream = KpiStream(spark, resolve_output_folder(spark, output_dir))
    return stream.catch_up(stream_table(spark, data_dir, "place_figures"))


def stream_top_places(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Maintain the ``top_n`` largest places per continent across all datasets."""
    continents = read_continents(spark, data_dir)
    stream = TopPlacesStream(
        spark, resolve_output_folder(spark, output_dir), continents, top_n
    )
    return stream.catch_up(stream_table(spark, data_dir, "place_figures"))


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Respond to each incoming dashboard request once, with a summary of the requested view."""
    figures_df = read_table(spark, data_dir, "place_figures")
    continents = read_continents(spark, data_dir)
    stream = DashboardRequestStream(
        spark, resolve_output_folder(spark, output_dir), figures_df, continents
    )
    return stream.catch_up(stream_table(spark, data_dir, "dashboard_requests"))
