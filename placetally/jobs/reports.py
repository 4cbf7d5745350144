"""Jobs that build the end-of-run report."""

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import reports
from placetally.plans.records import deduplicate_with_counts, aggregate_delivery_counts
from placetally.plans.report_text import write_report_text
from placetally.sources.files import scratch_tables, store
from placetally.sources.folders import join_path, resolve_output_folder
from placetally.sources.tables import read_table

# The report's headings as plain column names.
_PLAIN_HEADINGS = ("ranking", "pais", "poblacion_m", "pct_mundial", "categoria")


def etl_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each run's total, mean, top place and the share of its first ten places.

    Also writes each run's counters, first ten places, statistics and category counts.
    """
    return _write_report(spark, data_dir, resolve_output_folder(spark, output_dir))[
        "report"
    ]


def render_closing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's full report to the ``text`` table, and return its three display strings."""
    folder = resolve_output_folder(spark, output_dir)
    return write_report_text(_write_report(spark, data_dir, folder), folder).drop(
        "text"
    )


def top_countries_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    places: int = reports.LEADING_PLACE_COUNT,
) -> DataFrame:
    """Write each run's first valid places in source order, using the report's column headings."""
    top_places_df = reports.get_leading_places(
        read_table(spark, data_dir, "scraped_rows"), places
    )
    path = join_path(resolve_output_folder(spark, output_dir), "top_places")
    report_df = store(top_places_df.withColumnsRenamed(reports.REPORT_HEADINGS), path)
    return report_df.toDF("run_id", *_PLAIN_HEADINGS)


def run_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run statistics for population, percentage and millions, with exact quartiles."""
    return reports.compute_run_statistics(read_table(spark, data_dir, "scraped_rows"))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's places per size category, including empty categories."""
    return reports.category_counts(read_table(spark, data_dir, "scraped_rows"))


def _write_report(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Write and return all report tables, scanning the raw records only once."""
    raw_df = read_table(spark, data_dir, "scraped_rows")
    with scratch_tables(spark, "records") as materialize:
        records_df = materialize(
            deduplicate_with_counts(raw_df, "country_clean", "percentage_numeric")
        )
        valid_df = records_df.filter("population_numeric > 0")
        counts_df = aggregate_delivery_counts(records_df)
        return reports.write_report(valid_df, counts_df, folder)
