"""Joins to lookup tables, which are broadcast only after a size check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    to_json,
)

from placetally.operators.skew import estimate_group_sizes

MAX_BROADCAST_BYTES_SETTING = "spark.placetally.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20


class Lookup:
    """A lookup table that is broadcast if small enough, falling back to a salted shuffle join.

    The table is measured once, on construction. ``count`` is its row count, and ``fits_broadcast``
    indicates whether its JSON-serialized size, an overestimate, is within the broadcast limit.
    """

    def __init__(self, entries: DataFrame, key: Sequence[str], unique: bool = False):
        """If ``unique`` is set, raise on duplicate keys, which would fan out rows in a join."""
        self.entries, self.key = entries, list(key)
        with_sizes = entries.withColumn("_bytes", octet_length(to_json(struct("*"))))
        key_count_expr = count_distinct(struct(*key)) if unique else count("*")
        self.count, n_keys, size_bytes = with_sizes.agg(
            count("*"), key_count_expr, F.sum("_bytes")
        ).first()
        if n_keys < self.count:
            raise ValueError(f"The lookup repeats values of {', '.join(key)}")
        max_bytes = entries.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
        self.fits_broadcast = (size_bytes or 0) <= int(max_bytes)

    def join(
        self, df: DataFrame, how: str = "left", on: Sequence[str] = ()
    ) -> DataFrame:
        """Join on the lookup key. Pass ``on`` if the key columns have other names in ``df``."""
        on = list(on or self.key)
        return self._join(
            df, self.entries.withColumnsRenamed(dict(zip(self.key, on))), on, how
        )

    def mark(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the value in ``column`` is a lookup key."""
        (key,) = self.key
        keys = self.entries.select(col(key).alias(column), lit(True).alias(flag_col))
        return self._join(df, keys, [column], "left").fillna({flag_col: False})

    def _join(
        self, df: DataFrame, entries: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        if self.fits_broadcast:
            return df.join(broadcast(entries), on, how)
        return estimate_group_sizes(df, *on).join(df, entries, how)
