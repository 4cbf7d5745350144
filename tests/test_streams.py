"""Streaming output must match a full batch run, regardless of arrival order and restarts."""

import os
import random
import shutil
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placetally.jobs import JOBS
from placetally.sources.stored import AppendTable
from placetally.sources.tables import stream_table
from placetally.streaming.dashboard import KpiStream
from placetally.streaming.redelivery import drop_redelivered_rows
from tests import brute_force
from tests.helpers import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    read_input_rows,
    stop_before_commit,
)

# Job name -> (source table, last table that a micro-batch commits to).
STREAMS = {
    "stream_extract_pages": ("page_snapshots", "page_results"),
    "stream_etl_pages": ("page_snapshots", "page_results"),
    "stream_clean_rows": ("scraped_rows", "quarantine"),
    "stream_daily_quality": ("scraped_rows", "days"),
    "stream_latest_figures": ("scraped_rows", "figures"),
    "stream_kpi_cards": ("place_figures", "kpis"),
    "stream_top_places": ("place_figures", "lists"),
    "stream_answer_requests": ("dashboard_requests", "answers"),
}

PAGE_STREAMS = {
    "stream_extract_pages": brute_force.raw_records,
    "stream_etl_pages": brute_force.running_percentages,
}


class StreamingFileSource:
    """A file source that delivers one table as three shuffled files, scattering duplicate rows.

    Each file's mtime is a year older than the previous one's, to simulate an archive restore.
    """

    def __init__(self, source: str, data_dir: Path, name: str):
        shutil.copytree(
            source, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        self.data_dir = str(data_dir)
        self._table = data_dir / f"{name}.parquet"
        self._table.mkdir()
        rows = pq.read_table(f"{source}/{name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        self._parts = [rows.take(shuffled_indices[start::3]) for start in range(3)]

    def deliver(self) -> None:
        """Publish the next file with an atomic rename so streams never read a partial write."""
        pq.write_table(self._parts.pop(), self._table / "_arriving")
        mtime = time.time() - (2 - len(self._parts)) * 365 * 24 * 3600
        os.utime(self._table / "_arriving", (mtime, mtime))
        (self._table / "_arriving").rename(self._table / f"{len(self._parts)}.parquet")


def uncommit_batch(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between its writes and its commit."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS)
def test_exactly_once_output_despite_crashes_and_backdated_files(
    spark, odd_dir, tmp_path, job
):
    source_table, last_table = STREAMS[job]
    source = StreamingFileSource(odd_dir, tmp_path / "in", source_table)
    output_dir = tmp_path / "out"

    def run_stream():
        return JOBS[job](spark, source.data_dir, output_dir)

    source.deliver()
    run_stream()
    source.deliver()
    with pytest.raises(StreamingQueryException), stop_before_commit(
        f"{last_table}/commit=1"
    ):
        run_stream()
    run_stream()
    uncommit_batch(output_dir, 1)
    source.deliver()
    result_df = run_stream()

    if job in PAGE_STREAMS:
        pages = brute_force.build_pages(read_input_rows(odd_dir, source_table))
        assert_rows_equal(result_df, PAGE_STREAMS[job](pages))
        page_results = pq.read_table(output_dir / "page_results").drop_columns(
            ["fetched_at", "commit"]
        )
        assert_rows_equal(as_tuples(page_results), brute_force.page_results(pages))
    else:
        assert_matches_sql(result_df.toArrow(), job, odd_dir)


def test_deduplication_reads_only_day_partitions_in_batch(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id int, at timestamp_ntz")
    backfill_days = range(1, 21)
    days_with_late_duplicate = [2, 25, 26]
    with monkeypatch.context() as patch:
        patch.delattr(AppendTable, "commits")
        for batch_id, days in enumerate(
            [backfill_days, [21], [], [22, 23], [24], [25], days_with_late_duplicate]
        ):
            batch_df = make_df(
                spark, [(day, datetime(2024, 1, day)) for day in days], table.schema
            )
            deduplicated_df = drop_redelivered_rows(
                batch_df, table, batch_id, ["id"], "at"
            )
            table.append(deduplicated_df, batch_id)
    assert_rows_equal(table.read().select("id"), [(day,) for day in range(1, 27)])
    scanned_partitions = {
        Path(file).parent.name for file in deduplicated_df.inputFiles()
    }
    assert scanned_partitions == {"day=2024-01-02", "day=2024-01-25"}


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    source = StreamingFileSource(odd_dir, tmp_path / "in", "place_figures")
    stream = KpiStream(spark, tmp_path)
    query = stream.start(
        stream_table(spark, source.data_dir, "place_figures"), "100 milliseconds"
    )
    try:
        for _ in range(3):
            source.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(stream.read().toArrow(), "stream_kpi_cards", odd_dir)
