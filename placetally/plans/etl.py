"""End-to-end ETL pipeline, from page snapshots to exported files."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.urls import AllowList
from placetally.plans.export import (
    DEFAULT_FILENAME,
    export_paths,
    store_master,
    write_text_formats,
)
from placetally.plans.extraction import (
    deduplicate_fetches,
    page_results,
    parse_deliveries,
    raw_records,
)
from placetally.plans.report_text import write_report_text
from placetally.plans.reports import write_report
from placetally.plans.transform import transform_pages
from placetally.sources.files import FORMATS, store, write_files
from placetally.sources.folders import join_path, scratch_folder

logger = logging.getLogger(__name__)

_METADATA_SCHEMA = (
    "extraction_date string, success boolean, error string, files_created array<string>, "
    "total_records bigint, valid_records bigint, invalid_records bigint, "
    "extraction_time double, transformation_time double, load_time double"
)


@dataclass
class RunMetadata:
    """Status and metrics of one ETL run. Durations are in seconds, or null for unfinished phases."""

    extraction_date: str
    success: bool = False
    error: str | None = None
    files_created: list[str] = field(default_factory=list)
    total_records: int = 0
    valid_records: int = 0
    invalid_records: int = 0
    extraction_time: float | None = None
    transformation_time: float | None = None
    load_time: float | None = None

    @contextmanager
    def timed(self, phase: str) -> Iterator[None]:
        """Record the block's elapsed time as the duration of ``phase``."""
        logger.info("Starting %s", phase)
        start_time = time.perf_counter()
        yield
        setattr(self, f"{phase}_time", time.perf_counter() - start_time)

    def count(self, page_results: DataFrame) -> None:
        """Set the record counts by summing the per-page results."""
        total, valid = page_results.agg(
            F.sum("total_records"), F.sum("valid_records")
        ).first()
        self.total_records, self.valid_records = total or 0, valid or 0
        self.invalid_records = self.total_records - self.valid_records

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the metadata as a single JSON record."""
        record = spark.createDataFrame(
            pa.Table.from_pylist([asdict(self)]), _METADATA_SCHEMA
        )
        write_files(record, path, "json")


@dataclass(frozen=True)
class EtlResult:
    """Per-page results, run metadata and optional text summary reports of an ETL run."""

    pages: DataFrame
    metadata: RunMetadata
    reports: DataFrame | None


def run_etl(
    snapshots: DataFrame,
    output_dir: str,
    filename: str = DEFAULT_FILENAME,
    formats: Sequence[str] = FORMATS,
    allow_list: AllowList = AllowList(),
    run_clock: datetime | None = None,
    allow_empty: bool = True,
    with_report: bool = False,
) -> EtlResult:
    """Validate, extract, transform and export every page snapshot.

    Alongside the exported table, ``page_results`` records the status of each page and
    ``run_metadata`` the status of the run. Page failures are only reported; a run failure is
    recorded in ``run_metadata`` and re-raised. If ``allow_empty`` is false and no records are
    extracted, the run fails and leaves any previous export in place. ``with_report`` also writes
    the summary report to ``report``, treating each fetch as a separate run.
    """
    paths = export_paths(output_dir, filename, formats)
    spark = snapshots.sparkSession
    run_clock = run_clock or datetime.now()
    metadata = RunMetadata(extraction_date=run_clock.isoformat())
    try:
        with scratch_folder(spark, "etl") as scratch_dir:
            with metadata.timed("extraction"):
                parsed = store(
                    parse_deliveries(snapshots, allow_list),
                    join_path(scratch_dir, "pages"),
                )
                results = page_results(parsed).distinct()
                results = store(results, join_path(output_dir, "page_results"))
                metadata.count(results)
            if not (metadata.total_records or allow_empty):
                errors = [
                    error for (error,) in results.select("error").distinct().collect()
                ]
                raise ValueError(
                    f"No records were extracted: {', '.join(errors) or 'no pages'}"
                )
            with metadata.timed("transformation"):
                # The cells are shuffled only here, for both deduplication and per-page ranking.
                records = raw_records(deduplicate_fetches(parsed))
                table = store_master(
                    transform_pages(records, run_clock), paths, scratch_dir
                )
            with metadata.timed("load"):
                write_text_formats(table, paths)
            reports = (
                _write_summary_reports(table, results, output_dir)
                if with_report
                else None
            )
        metadata.success, metadata.files_created = True, list(paths.values())
    except Exception as error:
        metadata.error = str(error)
        raise
    finally:
        logger.info("%s", metadata)
        metadata.write(spark, join_path(output_dir, "run_metadata"))
    return EtlResult(results, metadata, reports)


def _write_summary_reports(
    table: DataFrame, record_counts: DataFrame, output_dir: str
) -> DataFrame:
    report_dir = join_path(output_dir, "report")
    report_inputs = (
        df.withColumnRenamed("snapshot_id", "run_id") for df in (table, record_counts)
    )
    return write_report_text(write_report(*report_inputs, report_dir), report_dir)
