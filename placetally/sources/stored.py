"""Parquet tables with numbered commits, for incremental loads and streams.

A commit is a ``commit=<n>`` folder that is visible only once its marker file exists. A job that
fails during a write therefore exposes no partial data, and the retry overwrites the same folder.
Commit IDs are consecutive, committed files are immutable, and a table has one writer at a time.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from placetally.operators.skew import estimate_group_sizes
from placetally.sources import folders
from placetally.sources.files import store, write_files

logger = logging.getLogger(__name__)

COMMIT = "commit"

_COMMIT_MARKER = "_COMMITTED"
_TOMBSTONE = "_removed"

# A KeyedTable writes a full snapshot whenever the commit ID is a multiple of this interval.
_SNAPSHOT_INTERVAL = 16


class AppendTable:
    """An append-only table, read as the union of all its commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def commits(self) -> list[int]:
        """Return the IDs of the completed commits in ascending order."""
        markers = folders.glob(self.spark, self._marker("*"))
        return sorted(
            int(re.search(rf"=(\d+)/{_COMMIT_MARKER}$", marker)[1])
            for marker in markers
        )

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def append(self, df: DataFrame, commit_id: int | None = None) -> bool:
        """Append ``df`` and return whether a new commit was created.

        Streams pass their batch ID as ``commit_id``, so a replayed batch is skipped if it is already
        committed. Without ``commit_id``, the next ID is used and an empty ``df`` is not committed.
        """
        if commit_id is not None and folders.exists(
            self.spark, self._marker(commit_id)
        ):
            return False
        folder = self.folder(self.next_commit() if commit_id is None else commit_id)
        written_df = store(df.select(self.columns), folder)
        if commit_id is None and written_df.isEmpty():
            return False
        folders.touch(self.spark, folders.join_path(folder, _COMMIT_MARKER))
        logger.info("Committed %s", folder)
        return True

    def read(self) -> DataFrame:
        return self.read_commits(self.commits()).drop(COMMIT)

    def read_commits(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column."""
        schema = f"{self.schema}, {COMMIT} bigint"
        if not commit_ids:
            fields = StructType.fromDDL(schema).fields
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return self.spark.range(1).select(null_columns).filter(lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, commit_ids))

    def folder(self, commit_id: int | str) -> str:
        return folders.join_path(self.path, f"{COMMIT}={commit_id}")

    def _marker(self, commit_id: int | str) -> str:
        return folders.join_path(self.folder(commit_id), _COMMIT_MARKER)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as deltas and periodic snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        self._changes = AppendTable(spark, path, f"{schema}, {_TOMBSTONE} boolean")
        self.columns = self._changes.columns[:-1]

    def commits(self) -> list[int]:
        return self._changes.commits()

    def next_commit(self) -> int:
        return self._changes.next_commit()

    def upsert(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        remove: DataFrame | None = None,
    ) -> bool:
        """Delete the keys in ``remove``, then upsert ``df``, in a single commit.

        See ``AppendTable.append`` for ``commit_id`` and the return value.
        """
        changes_df = df.select(self.columns).withColumn(_TOMBSTONE, lit(False))
        if remove is not None:
            tombstones_df = remove.select(self.key).withColumn(_TOMBSTONE, lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        next_commit_id = self.next_commit() if commit_id is None else commit_id
        if next_commit_id > 0 and next_commit_id % _SNAPSHOT_INTERVAL == 0:
            if commit_id is None and changes_df.isEmpty():
                return False
            current_df = self.read(before=next_commit_id).withColumn(
                _TOMBSTONE, lit(False)
            )
            changes_df = self._overlay(current_df, changes_df)
        return self._changes.append(changes_df, commit_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot merged with the latest subsequent change for each key.

        Writers pass their upcoming commit ID as ``before`` to avoid a directory listing.
        """
        commit_ids = self._current_commits(before)
        changes_df = self._changes.read_commits(commit_ids[1:])
        if len(commit_ids) > 2:
            newest_first = Window.partitionBy(*self.key).orderBy(
                desc(COMMIT), _TOMBSTONE
            )
            changes_df = changes_df.withColumn("_age", row_number().over(newest_first))
            changes_df = changes_df.filter(col("_age") == 1).drop("_age")
        merged_df = self._overlay(
            self._changes.read_commits(commit_ids[:1]), changes_df
        )
        return merged_df.filter(~col(_TOMBSTONE)).select(self.columns)

    def superseded_folders(self) -> list[str]:
        """List commit folders older than the latest snapshot, deletable once no reader uses them."""
        active_commit_ids = self._current_commits()
        return [
            self._changes.folder(commit_id)
            for commit_id in self.commits()
            if commit_id not in active_commit_ids
        ]

    def _current_commits(self, before: int | None = None) -> Sequence[int]:
        stop = self.next_commit() if before is None else before
        return range(max(stop - 1, 0) // _SNAPSHOT_INTERVAL * _SNAPSHOT_INTERVAL, stop)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.join(changes_df, self.key, "left_anti").unionByName(changes_df)


class GroupTable:
    """A table whose rows are replaced by group, such as all the rows of one run.

    The index has one row per group, with the writer's metadata and the ID of the commit that holds
    the group's rows. Rows become visible when the index commits, so both are updated atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, index_schema: str, key: str
    ):
        self.key = key
        self._rows = AppendTable(spark, folders.join_path(path, "rows"), schema)
        self._index = KeyedTable(
            spark,
            folders.join_path(path, "index"),
            f"{index_schema}, rows_commit bigint",
            [key],
        )

    def index(self) -> DataFrame:
        return self._index.read().drop("rows_commit")

    def replace(self, index_df: DataFrame, rows_df: DataFrame) -> None:
        """Overwrite the groups in ``index_df`` with ``rows_df``, emptying any absent from it."""
        commit_id = self._index.next_commit()
        write_files(rows_df.select(self._rows.columns), self._rows.folder(commit_id))
        self._index.upsert(
            index_df.withColumn("rows_commit", lit(commit_id).cast("bigint")), commit_id
        )

    def read(self) -> DataFrame:
        """Read each group's rows from the commit referenced by its index entry."""
        index_df = self._row_commits()
        active_commit_ids = _collect_distinct_commits(index_df)
        rows_df = self._rows.read_commits(active_commit_ids)
        if len(active_commit_ids) > 1:
            rows_df = estimate_group_sizes(rows_df, self.key, COMMIT).join(
                rows_df, index_df, "left_semi"
            )
        return rows_df.select(self._rows.columns)

    def superseded_folders(self) -> list[str]:
        """List commit folders that no group needs any more, deletable once no reader uses them."""
        unused_commit_ids = sorted(
            {*self._index.commits()} - {*_collect_distinct_commits(self._row_commits())}
        )
        return [
            *map(self._rows.folder, unused_commit_ids),
            *self._index.superseded_folders(),
        ]

    def _row_commits(self) -> DataFrame:
        return self._index.read().select(self.key, col("rows_commit").alias(COMMIT))


def _collect_distinct_commits(df: DataFrame) -> list[int]:
    return sorted(commit_id for (commit_id,) in df.select(COMMIT).distinct().collect())
