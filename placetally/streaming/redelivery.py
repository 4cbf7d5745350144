"""Deduplication across micro-batches, regardless of how late a duplicate arrives.

A watermark would admit very late duplicates or drop very late originals, and per-key state would
grow without bound. Instead, committed keys are stored alongside their table, partitioned by day.
A duplicate has the same event time as its original, so each batch reads only the partitions for its
own dates, regardless of how many commits the table has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placetally.operators.lookup import Lookup
from placetally.sources import folders
from placetally.sources.stored import AppendTable

# Subfolder of the table that holds the key index, with one ``day=<date>`` partition per day.
_KEYS = "_keys"


def drop_redelivered_rows(
    batch_df: DataFrame,
    table: AppendTable,
    batch_id: int,
    key: Sequence[str],
    event_time_column: str,
) -> DataFrame:
    """Drop rows of ``batch_df`` whose key was committed to ``table`` by an earlier batch.

    Must be called for every batch, because it indexes the previous commit's keys. Only committed
    keys are indexed and duplicate entries are harmless, so it is safe to retry after a failure.
    """
    if batch_id == 0:
        return batch_df
    keys_path = folders.join_path(table.path, _KEYS)
    day = col(event_time_column).cast("date").alias("day")
    previous_keys_df = table.read_commits([batch_id - 1]).select(*key, day)
    previous_keys_df.hint("rebalance", "day").write.partitionBy("day").mode(
        "append"
    ).parquet(keys_path)

    batch_days = ",".join(
        str(batch_day) for (batch_day,) in batch_df.select(day).distinct().collect()
    )
    partition_paths = folders.glob(
        table.spark, folders.join_path(keys_path, f"day={{{batch_days}}}")
    )
    if not partition_paths:
        return batch_df
    stored_keys_df = table.spark.read.schema(
        previous_keys_df.drop("day").schema
    ).parquet(*partition_paths)
    batch_key_lookup = Lookup(batch_df.select(*key), key)
    if batch_key_lookup.fits_broadcast:
        # Prefilter the stored keys with a broadcast semi-join to avoid shuffling them all.
        stored_keys_df = batch_key_lookup.join(stored_keys_df, "left_semi")
    return batch_df.join(stored_keys_df, list(key), "left_anti")
