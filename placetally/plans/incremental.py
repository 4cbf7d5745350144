"""Incrementally maintained tables.

A load writes only the affected runs, lists or places. Loads are idempotent, can arrive in any
order, and can be retried safely after a partial failure.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
)

from placetally.functions.dates import timestamp_ntz_literal
from placetally.operators.lookup import Lookup
from placetally.operators.metrics import Lead, WindowMetric, Lag, RunningSum
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import Groups, estimate_group_sizes
from placetally.plans.records import (
    RECORD_KEY,
    with_cleaned_columns,
    count_records,
    has_name,
    is_valid,
    get_run_entries,
    valid_records,
    with_run_metadata,
)
from placetally.plans.transform import transform_runs
from placetally.schemas import build_transformed_schema
from placetally.sources.files import materialize, store
from placetally.sources.folders import join_path, scratch_folder
from placetally.sources.stored import AppendTable, GroupTable, KeyedTable

# The name comes first because Spark sorts on an eight-byte prefix, which is the same for all URLs.
PLACE_KEY = ["country_clean", "url"]


class TransformedRuns:
    """The transformed list of every run, with the raw record count it was built from.

    Delivered records are immutable, so the count is enough to detect that a run has changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        index_schema = "run_id bigint, records bigint"
        self.table = GroupTable(
            spark, path, build_transformed_schema("run_id"), index_schema, "run_id"
        )

    def load(self, raw: DataFrame, run_clock: datetime) -> int:
        """Transform the runs in ``raw`` that are new or have new records, and return their count.

        ``raw`` must contain all records delivered so far for each of its runs. Text columns of
        unchanged runs are neither cleaned nor shuffled.
        """
        loaded_counts = self.table.index().withColumnRenamed("records", "loaded")
        counts = count_records(raw).join(loaded_counts, "run_id", "left")
        changed_runs = counts.filter(_exceeds("records", "loaded"))
        with scratch_folder(raw.sparkSession, "runs") as scratch:
            index_updates = store(
                changed_runs.select("run_id", "records"), join_path(scratch, "progress")
            )
            pending_runs = Lookup(index_updates.select("run_id"), ["run_id"])
            if pending_runs.count:
                self.table.replace(
                    index_updates,
                    transform_runs(pending_runs.join(raw, "left_semi"), run_clock),
                )
        return pending_runs.count

    def read(self) -> DataFrame:
        return self.table.read()


class PublishedLists:
    """The valid records of the latest non-empty run for each URL."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = GroupTable(
            spark,
            path,
            "url string, rank bigint, run_id bigint, country_clean string, "
            "population_numeric bigint",
            "url string, edition struct<started_at:timestamp_ntz,run_id:bigint,records:bigint>",
            "url",
        )

    def load(self, runs: DataFrame, raw: DataFrame) -> int:
        """Publish the runs that supersede their URL's current edition, and return their count.

        The current run is republished when its record count grows, to include late-arriving rows.
        """
        candidates = (
            runs.join(count_records(raw), "run_id")
            .groupBy("url")
            .agg(F.max(struct("started_at", "run_id", "records")).alias("edition"))
        )
        published = self.table.index().withColumnRenamed("edition", "published")
        updates = candidates.join(published, "url", "left").filter(
            _exceeds("edition", "published")
        )
        with scratch_folder(raw.sparkSession, "editions") as scratch:
            updates = store(updates.drop("published"), join_path(scratch, "newer"))
            pending_runs = Lookup(updates.select("edition.run_id", "url"), ["run_id"])
            if pending_runs.count:
                records = pending_runs.join(
                    raw.drop("date", "source", "scraped_at"), "inner"
                )
                self.table.replace(
                    updates, valid_records(records, "country_clean", "url")
                )
        return pending_runs.count

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentFigures:
    """The latest figure and the first-seen timestamp for each URL and place."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "url string, country_clean string, first_seen_at timestamp_ntz, "
            "latest struct<started_at:timestamp_ntz,run_id:bigint,precedence:bigint,"
            "population_numeric:bigint,date:string>"
        )
        self.table = KeyedTable(spark, path, schema, PLACE_KEY)

    def merge(self, runs: DataFrame, raw: DataFrame) -> bool:
        """Upsert the records of ``runs``, and return whether the table changed."""
        named_records = with_cleaned_columns(with_run_metadata(raw, runs)).filter(
            is_valid() & has_name()
        )
        # Invert the rank so that the max struct is the latest run's record with the lowest rank.
        precedence = bitwise_not("rank").alias("precedence")
        figure = struct(
            "started_at", "run_id", precedence, "population_numeric", "date"
        )
        incoming = named_records.groupBy(*PLACE_KEY).agg(
            F.max(figure).alias("offered"), F.min("started_at").alias("seen_at")
        )
        changed = incoming.join(self.table.read(), PLACE_KEY, "left").filter(
            _exceeds("offered", "latest") | _exceeds("first_seen_at", "seen_at")
        )
        merged_columns = {
            "latest": greatest("offered", "latest"),
            "first_seen_at": least("seen_at", "first_seen_at"),
        }
        return self.table.upsert(changed.withColumns(merged_columns))

    def read(self) -> DataFrame:
        figure_columns = ("latest.run_id", "latest.population_numeric", "latest.date")
        return self.table.read().select(
            "url", "country_clean", *figure_columns, "first_seen_at"
        )


class FigureHistory:
    """SCD Type 2 history of the figure for each URL and place, with validity intervals.

    Run entries are stored alongside the versions. A merge replays them from the start of its
    earliest new run, so only the new entries are replayed when runs arrive in order.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "url string, country_clean string"
        self.entries = AppendTable(
            spark,
            join_path(path, "entries"),
            f"{key_schema}, started_at timestamp_ntz, run_id bigint, rank bigint, "
            "population_numeric bigint",
        )
        self.versions = KeyedTable(
            spark,
            join_path(path, "versions"),
            f"{key_schema}, version int, run_id bigint, population_numeric bigint, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz",
            [*PLACE_KEY, "version"],
        )

    def merge(self, runs: DataFrame, raw: DataFrame) -> bool:
        """Merge the records of ``runs``, and return whether any new entries were appended."""
        (min_started_at,) = runs.agg(F.min("started_at")).first()
        if min_started_at is None:
            return False
        existing = self.entries.read().filter(
            col("started_at") >= timestamp_ntz_literal(min_started_at)
        )
        incoming = get_run_entries(with_run_metadata(raw, runs), "url", "started_at")
        has_new_entries = self.entries.append(
            incoming.join(existing, list(RECORD_KEY), "left_anti")
        )
        # Apply pending entry commits to the versions in order. This also resumes a failed merge.
        for commit_id in sorted({*self.entries.commits()} - {*self.versions.commits()}):
            self._replay(commit_id)
        return has_new_entries

    def read(self) -> DataFrame:
        return self.versions.read()

    def _replay(self, commit_id: int) -> None:
        """Rebuild versions for the places in an entry commit, starting at its earliest run."""
        new_entries = self.entries.read_commits([commit_id])
        replay_from = timestamp_ntz_literal(
            new_entries.agg(F.min("started_at")).first()[0]
        )
        affected_keys = new_entries.select(PLACE_KEY).distinct()
        existing_entries = self.entries.read_commits(range(commit_id)).filter(
            col("started_at") >= replay_from
        )
        entries = new_entries.unionByName(
            existing_entries.join(affected_keys, PLACE_KEY, "left_semi")
        )
        affected_versions = (
            self.versions.read()
            .filter(col("valid_to").isNull() | (col("valid_to") >= replay_from))
            .join(affected_keys, PLACE_KEY, "left_semi")
        )
        predates_replay = col("valid_from") < replay_from
        timeline = entries.withColumnRenamed("started_at", "valid_from").unionByName(
            affected_versions.filter(predates_replay).drop("valid_to"),
            allowMissingColumns=True,
        )
        place_groups = estimate_group_sizes(
            new_entries.unionByName(existing_entries), *PLACE_KEY
        )
        self.versions.upsert(
            _build_versions(timeline, place_groups),
            commit_id,
            remove=affected_versions.filter(~predates_replay),
        )


def _build_versions(timeline: DataFrame, place_groups: Groups) -> DataFrame:
    """Build one version per change in a figure, numbering on from any existing ``version``."""

    def with_timeline_metrics(df: DataFrame, **metrics: WindowMetric) -> DataFrame:
        # Slicing hot keys scans the input three times. Materialize so the scans do not compound.
        df = df if place_groups.is_hot is None else materialize(df, "timeline")
        return with_window_metrics(
            df, place_groups, ["valid_from", "run_id", "rank"], **metrics
        )

    def filter_changed(df: DataFrame, column: str) -> DataFrame:
        lagged = with_timeline_metrics(df, previous=Lag(column))
        return lagged.filter(~col(column).eqNullSafe(col("previous"))).drop("previous")

    # A late-arriving row with a lower rank gives a run two entries for a place. Keep the lower rank.
    changes = filter_changed(filter_changed(timeline, "run_id"), "population_numeric")
    version_number = RunningSum(coalesce("version", lit(1)))
    numbered = with_timeline_metrics(
        changes, number=version_number, valid_to=Lead("valid_from")
    )
    return numbered.withColumn("version", col("number").cast("int"))


def _exceeds(value_col: str, baseline_col: str) -> Column:
    return col(baseline_col).isNull() | (col(value_col) > col(baseline_col))
