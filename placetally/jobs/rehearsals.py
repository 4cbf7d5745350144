"""Job wrappers with a fixed clock and fixed load boundaries, for deterministic output.

Run these before and after an upgrade and compare the results. Those with stored tables simulate a
backfill, with late and repeated loads, in a new folder. For routine work, use the underlying jobs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from placetally.jobs import etl, history, phases

RUN_CLOCK = datetime(2026, 2, 1, 12)
BACKFILL_SPLIT = datetime(2025, 1, 1)
INITIAL_LOAD_CUTOFF = datetime(2024, 8, 23, 0, 0, 20)


def transform_scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all runs with the clock fixed at ``RUN_CLOCK``."""
    return etl.transform_scraped_rows(spark, data_dir, run_clock=RUN_CLOCK)


def etl_phase_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three ETL phases with the clock fixed at ``RUN_CLOCK``."""
    return phases.etl_phase_by_phase(spark, data_dir, run_clock=RUN_CLOCK)


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load at ``INITIAL_LOAD_CUTOFF``, and restart it twice."""
    return history.resume_etl_after_stop(
        spark, data_dir, split=INITIAL_LOAD_CUTOFF, run_clock=RUN_CLOCK
    )


def publish_latest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the runs from before ``BACKFILL_SPLIT``, then the rest."""
    return history.publish_latest_list(spark, data_dir, split=BACKFILL_SPLIT)


def upsert_current_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the runs from ``BACKFILL_SPLIT`` on, then the earlier ones as late-arriving data."""
    return history.upsert_current_figures(spark, data_dir, split=BACKFILL_SPLIT)


def merge_figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runs from before ``BACKFILL_SPLIT``, then the rest."""
    return history.merge_figure_history(spark, data_dir, split=BACKFILL_SPLIT)
