"""Skew detection and salted joins for hot groups, which are too large for one task.

Size estimates only affect how rows are distributed across tasks. Results never depend on them.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

logger = logging.getLogger(__name__)

# Groups up to this many rows are never split, however small the rest of the table is.
MIN_SLICE_ROWS_SETTING = "spark.placetally.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Upper bound on both the number of hot groups and their total number of slices.
MAX_SLICES = 16_384

# Slices are hash-partitioned, which balances the load only if each partition gets several.
_SLICES_PER_PARTITION = 4

# This sampling density estimates the size of the smallest hot group to within about 5%.
_SAMPLED_ROWS_PER_SLICE = 500

# ``Groups.spread`` targets this multiple of the minimum slice size per task.
_SALT_SLICES = 4

_MIN_WHOLE_TABLE_SLICE_ROWS = 256
_SALT = "_salt"


@dataclass(frozen=True, eq=False)
class Groups:
    """A table's grouping columns, and the hot groups that must be split into slices.

    ``is_hot`` is a predicate matching rows in hot groups, or None if there are none. It applies to
    any table with the same columns, so a raw table can be sampled instead of an expensive derived
    one. ``slice_rows`` is the target slice size, and ``largest`` is the largest group's estimated
    size. ``total`` is the estimated row count, or 0 if the table is small or was not measured.
    """

    columns: tuple[str, ...]
    is_hot: Column | None = None
    slice_rows: int = DEFAULT_MIN_SLICE_ROWS
    largest: int = 0
    total: int = 0

    def subdivided(self, *columns: str) -> "Groups":
        """Return a copy with extra grouping columns. Subgroups of a hot group are also hot."""
        return replace(self, columns=(*self.columns, *columns))

    def spread(self, df: DataFrame) -> DataFrame:
        """Filter out hot groups and repartition by key, scaling partitions with the row count.

        Adaptive query execution (AQE) sizes tasks by compressed bytes. That can give a task
        millions of narrow rows, which need far more memory once exploded, hashed and sorted.
        """
        spark = df.sparkSession
        non_hot_df = df if self.is_hot is None else df.filter(~self.is_hot)
        n_partitions = math.ceil(
            self.total / (_SALT_SLICES * get_min_slice_rows(spark))
        )
        if n_partitions <= 1:
            return non_hot_df.repartition(*self.columns)
        n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
        return non_hot_df.repartition(n_partitions, *self.columns)

    def join(
        self, df: DataFrame, per_group_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a table with few rows per group, salting only the hot groups.

        AQE cannot be relied on for this: it skips skew join optimization when the other side
        comes directly from an aggregation on the same key.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted join cannot be of type {how!r}")
        join_keys = list(self.columns)
        if self.is_hot is None:
            return df.join(per_group_df, join_keys, how)
        n_salts = when(
            self.is_hot, math.ceil(self.largest / self.slice_rows)
        ).otherwise(1)
        # The partition id spreads even exact duplicates and is stable across task retries.
        salted = df.withColumn(_SALT, pmod(F.hash(spark_partition_id(), "*"), n_salts))
        replicated = per_group_df.withColumns(
            {name: col(name).cast(df.schema[name].dataType) for name in join_keys}
        ).withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def assume_small_groups(*columns: str) -> Groups:
    """Declare groups that are known to fit in one task, such as the records of one page."""
    return Groups(columns)


def as_single_group(df: DataFrame) -> Groups:
    """Treat all rows as a single hot group, regardless of size."""
    total = df.count()
    slice_rows = math.ceil(total / _get_target_slice_count(df.sparkSession))
    return Groups(
        (), lit(True), max(slice_rows, _MIN_WHOLE_TABLE_SLICE_ROWS), total, total
    )


def estimate_group_sizes(df: DataFrame, *columns: str) -> Groups:
    """Estimate group sizes from a sample of the key columns and identify the hot groups."""
    spark = df.sparkSession
    min_slice_rows = get_min_slice_rows(spark)
    n_slices = _get_target_slice_count(spark)
    fraction = min(_SAMPLED_ROWS_PER_SLICE / min_slice_rows, 1.0)
    key_hash = xxhash64(*columns)
    is_integer_key = len(columns) == 1 and isinstance(
        df.schema[columns[0]].dataType, IntegralType
    )
    group_sizes = (
        df.select(
            key_hash.alias("key"),
            (col(columns[0]) if is_integer_key else lit(None)).alias("id"),
        )
        .sample(fraction, seed=0)
        .rollup("key")
        .agg((count("*") / fraction).alias("rows"), F.max("id").alias("id"))
        .filter(col("rows") > min_slice_rows)
        .orderBy(desc("rows"))
        .limit(n_slices + 1)
        .collect()
    )
    # The rollup's grand total sorts first and is the only row with a null key.
    total = math.ceil(group_sizes[0].rows) if group_sizes else 0
    slice_rows = max(min_slice_rows, math.ceil(total / n_slices))
    hot_groups = [
        group
        for group in group_sizes
        if group.key is not None and group.rows > slice_rows
    ]
    if not hot_groups:
        return Groups(columns, None, slice_rows, total=total)
    logger.info(
        "Splitting %d groups by %s into slices of %d rows",
        len(hot_groups),
        columns,
        slice_rows,
    )
    is_hot = key_hash.isin([group.key for group in hot_groups])
    hot_ids = [group.id for group in hot_groups]
    if None not in hot_ids:
        # Filtering on ids instead of hashes lets predicate pushdown skip row groups.
        is_hot = col(columns[0]).isNotNull() & col(columns[0]).isin(hot_ids)
    return Groups(columns, is_hot, slice_rows, int(hot_groups[0].rows), total)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured number of rows that is always assumed to fit in one task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _get_target_slice_count(spark: SparkSession) -> int:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, spark.sparkContext.defaultParallelism)
    return min(_SLICES_PER_PARTITION * n_tasks, MAX_SLICES)
