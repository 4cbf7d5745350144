"""The ETL as three jobs that can be scheduled, inspected and rerun independently.

``extract_table_rows`` runs first. The other two take its output folder instead of a folder of
input tables, and read only the output of the previous phase.
"""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placetally.functions.urls import AllowList
from placetally.jobs.extraction import RAW_RECORDS, extract_table_rows
from placetally.plans.export import DEFAULT_FILENAME, export_table
from placetally.plans.records import record_counts
from placetally.plans.transform import require_records, transform_pages
from placetally.sources.files import check_formats, read_files, store_all
from placetally.sources.folders import exists, join_path, resolve_output_folder

TRANSFORMED = "transformed"


def transform_stored_records(
    spark: SparkSession, folder: str, run_clock: datetime | None = None
) -> DataFrame:
    """Transform the raw records in a folder, and write the result and per-page record counts."""
    raw_df = _read_phase_output(spark, folder, RAW_RECORDS, "extraction")
    require_records(raw_df, "snapshot_id")
    counts_df = record_counts(raw_df.withColumnRenamed("snapshot_id", "run_id"))
    tables = {
        TRANSFORMED: transform_pages(raw_df, run_clock),
        "record_counts": counts_df.withColumnRenamed("run_id", "snapshot_id"),
    }
    return store_all(tables, folder)[TRANSFORMED]


def load_stored_table(
    spark: SparkSession,
    folder: str,
    formats: Sequence[str] = ("csv",),
    filename: str = DEFAULT_FILENAME,
) -> DataFrame:
    """Export the transformed table stored in a folder, and return the output path per format."""
    transformed_df = _read_phase_output(spark, folder, TRANSFORMED, "transform")
    paths = export_table(transformed_df, folder, filename, formats)
    return spark.createDataFrame(
        pa.table({"format": list(paths), "path": list(paths.values())})
    )


def etl_phase_by_phase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Sequence[str] = ("csv",),
    filename: str = DEFAULT_FILENAME,
    domains: Sequence[str] = AllowList.domains,
    run_clock: datetime | None = None,
) -> DataFrame:
    """Run extract, transform and load in sequence, and return the 20-column table for all pages."""
    check_formats(formats)
    folder = resolve_output_folder(spark, output_dir)
    extract_table_rows(spark, data_dir, folder, domains)
    transformed_df = transform_stored_records(spark, folder, run_clock)
    load_stored_table(spark, folder, formats, filename)
    return transformed_df


def _read_phase_output(
    spark: SparkSession, folder: str, name: str, phase: str
) -> DataFrame:
    path = join_path(folder, name)
    if not exists(spark, path):
        raise FileNotFoundError(
            f"There is no table {name} in {folder}; run the {phase} first"
        )
    return read_files(spark, path, "parquet")
