"""Jobs that compare runs over time and maintain incrementally loaded tables.

For an incremental update, pass the table's existing ``output_dir``. To backfill in two batches,
pass the cutoff timestamp as ``split``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally.functions.dates import timestamp_ntz_literal
from placetally.plans import trends
from placetally.plans.continents import read_continents
from placetally.plans.incremental import (
    CurrentFigures,
    FigureHistory,
    PublishedLists,
    TransformedRuns,
)
from placetally.sources.folders import resolve_output_folder
from placetally.sources.tables import read_table


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places added, removed or changed between consecutive runs of a list."""
    return trends.diff_consecutive_runs(*_read_runs_and_rows(spark, data_dir))


def monthly_continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly population totals per list and continent, using one run per month."""
    return trends.compute_monthly_totals(
        *_read_runs_and_rows(spark, data_dir), read_continents(spark, data_dir)
    )


def resume_etl_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: datetime | None = None,
    run_clock: datetime | None = None,
) -> DataFrame:
    """Incrementally transform and store runs, processing only those that are new or have new rows.

    With ``split``, the first load covers rows scraped before that time and is restarted twice from
    persisted state alone: the first restart completes the table and the second is a no-op.
    """
    raw = read_table(spark, data_dir, "scraped_rows")
    folder = resolve_output_folder(spark, output_dir)
    batches = (
        [raw.filter(col("scraped_at") < timestamp_ntz_literal(split)), raw, raw]
        if split
        else [raw]
    )
    for batch in batches:
        TransformedRuns(spark, folder).load(batch, run_clock or datetime.now())
    metrics = ("population_numeric", "relative_rank", "population_diff")
    return (
        TransformedRuns(spark, folder)
        .read()
        .select("run_id", "rank", "country_clean", *metrics)
    )


def publish_latest_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: datetime | None = None,
) -> DataFrame:
    """Publish one table per URL, fully overwriting it with each newer non-empty run."""
    runs, raw = _read_runs_and_rows(spark, data_dir)
    published = PublishedLists(spark, resolve_output_folder(spark, output_dir))
    for batch in _split_runs(runs, split):
        published.load(batch, raw)
    return published.read()


def upsert_current_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: datetime | None = None,
) -> DataFrame:
    """Upsert the latest figure per list and place. A backfill merges the newer runs first."""
    runs, raw = _read_runs_and_rows(spark, data_dir)
    current = CurrentFigures(spark, resolve_output_folder(spark, output_dir))
    for batch in reversed(_split_runs(runs, split)):
        current.merge(batch, raw)
    return current.read()


def merge_figure_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: datetime | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of figures per list and place, with validity periods."""
    runs, raw = _read_runs_and_rows(spark, data_dir)
    history = FigureHistory(spark, resolve_output_folder(spark, output_dir))
    for batch in _split_runs(runs, split):
        history.merge(batch, raw)
    return history.read()


def _read_runs_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "scrape_runs"), read_table(
        spark, data_dir, "scraped_rows"
    )


def _split_runs(runs: DataFrame, split: datetime | None) -> list[DataFrame]:
    if split is None:
        return [runs]
    is_before_split = col("started_at") < timestamp_ntz_literal(split)
    return [runs.filter(is_before_split), runs.filter(~is_before_split)]
