"""Tests for ETL side outputs and error handling."""

import gzip
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from placetally.jobs import JOBS
from placetally.plans.etl import run_etl
from placetally.plans.records import record_counts
from placetally.schemas import build_transformed_schema
from placetally.sources.files import FORMATS, load_by_suffix, write_files
from placetally.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    read_input_rows,
    read_json_record,
    rows_of,
)


def read_exported_rows(spark, output_dir, name: str, id_column: str) -> list[tuple]:
    """Read exported rows, converting empty strings to null because CSV cannot distinguish them."""
    df = load_by_suffix(spark, output_dir / name, build_transformed_schema(id_column))
    return rows_of(df.replace("", None))


def test_rerun_overwrites_all_export_formats_and_metadata(spark, odd_dir, tmp_path):
    snapshots_df = read_table(spark, odd_dir, "page_snapshots")
    run_timestamp = datetime(2031, 5, 6, 7, 8, 9)
    run_etl(snapshots_df.limit(30), tmp_path, "lists")
    result = run_etl(snapshots_df, tmp_path, "lists", run_clock=run_timestamp)

    pages = brute_force.build_pages(read_input_rows(odd_dir, "page_snapshots"))
    total_count = sum(len(p.records) for p in pages)
    valid_count = sum(len(p.valid) for p in pages)
    exports = [
        read_exported_rows(spark, tmp_path, f"lists.{fmt}", "snapshot_id")
        for fmt in FORMATS
    ]
    assert exports[0] == exports[1] == exports[2] and len(exports[0]) == valid_count
    assert {row[14:16] for row in exports[0]} == {("2031-05-06 07:08:09", 2031)}

    metadata = read_json_record(tmp_path / "run_metadata")
    assert metadata == vars(result.metadata)
    assert all(
        metadata.pop(f"{phase}_time")
        for phase in ("extraction", "transformation", "load")
    )
    assert metadata == {
        "extraction_date": "2031-05-06T07:08:09",
        "success": True,
        "error": None,
        "files_created": [f"{tmp_path}/lists.{fmt}" for fmt in FORMATS],
        "total_records": total_count,
        "valid_records": valid_count,
        "invalid_records": total_count - valid_count,
    }


def test_failed_run_records_error_in_metadata(spark, odd_dir, tmp_path):
    (tmp_path / "lists.csv").write_text("in the way")
    with pytest.raises(FileExistsError):
        run_etl(
            read_table(spark, odd_dir, "page_snapshots"), tmp_path, "lists", ["csv"]
        )
    metadata = read_json_record(tmp_path / "run_metadata")
    assert not metadata["success"] and "lists.csv" in metadata["error"]
    assert metadata["transformation_time"] > 0 and metadata["load_time"] is None


def test_running_phases_separately_matches_single_run(spark, odd_dir, tmp_path):
    run_timestamp = datetime(2031, 5, 6, 7, 8, 9)
    run_etl(
        read_table(spark, odd_dir, "page_snapshots"),
        tmp_path,
        "lists",
        ["csv"],
        run_clock=run_timestamp,
    )
    phased_df = JOBS["etl_phase_by_phase"](
        spark, odd_dir, tmp_path / "phases", run_clock=run_timestamp
    )
    single_run_rows = read_exported_rows(spark, tmp_path, "lists.csv", "snapshot_id")
    assert single_run_rows and rows_of(phased_df.replace("", None)) == single_run_rows
    assert (
        read_exported_rows(
            spark, tmp_path, "phases/countries_population.csv", "snapshot_id"
        )
        == single_run_rows
    )
    record_counts = pq.read_table(tmp_path / "phases" / "record_counts")
    assert sum(record_counts["valid_records"].to_pylist()) == len(single_run_rows)

    started_at = datetime.now().replace(microsecond=0)
    rerun_df = JOBS["transform_stored_records"](spark, tmp_path / "phases")
    timestamps = [
        datetime.fromisoformat(text)
        for (text,) in rows_of(rerun_df.select("processed_at"))
    ]
    assert (
        len(timestamps) == len(single_run_rows)
        and started_at <= min(timestamps) <= max(timestamps) <= datetime.now()
    )


def test_phases_report_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run the extraction first"):
        JOBS["transform_stored_records"](spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="run the transform first"):
        JOBS["load_stored_table"](spark, tmp_path)
    write_files(spark.range(1), tmp_path / "raw_records")
    with pytest.raises(ValueError, match="Required column not found: snapshot_id"):
        JOBS["transform_stored_records"](spark, tmp_path)
    write_files(spark.range(1).toDF("snapshot_id"), tmp_path / "scraped_rows.parquet")
    with pytest.raises(ValueError, match="Required column not found: run_id"):
        JOBS["transform_scraped_rows"](spark, tmp_path)


def test_union_of_valid_and_quarantined_rows_equals_deduplicated_input(
    spark, odd_dir, tmp_path
):
    JOBS["quarantine_invalid_rows"](spark, odd_dir, tmp_path)
    outputs = [
        as_tuples(pq.read_table(tmp_path / name)) for name in ("valid", "quarantine")
    ]
    assert all(brute_force.parse_population(row[3]) for row in outputs[0])
    assert_rows_equal(
        [row[:8] for row in sum(outputs, [])],
        set(read_input_rows(odd_dir, "scraped_rows")),
    )


def test_closing_report_writes_all_tables(spark, odd_dir, tmp_path):
    JOBS["render_closing_report"](spark, odd_dir, tmp_path)
    outputs = {
        table_dir.name: pq.read_table(table_dir) for table_dir in tmp_path.iterdir()
    }
    assert_matches_sql(outputs["statistics"], "run_summary_statistics", odd_dir)
    assert_matches_sql(outputs["category_counts"], "category_distribution", odd_dir)
    display_columns = ["Ranking", "País", "Población (M)", "% Mundial", "Categoría"]
    assert outputs["first_ten"].schema.names == ["run_id", *display_columns]
    distinct_rows = set(read_input_rows(odd_dir, "scraped_rows"))
    assert sum(outputs["counters"]["total_records"].to_pylist()) == len(distinct_rows)
    counts_df = record_counts(read_table(spark, odd_dir, "scraped_rows"))
    assert_rows_equal(counts_df, as_tuples(outputs["counters"]))
    assert len(outputs["text"]) == len(outputs["report"])
