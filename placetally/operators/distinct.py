"""Exact bitmap-based distinct counts for dense integer ids, such as the ranks in a list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    when,
)


def count_distinct_ids(
    df: DataFrame,
    group_by: Sequence[str],
    id_column: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return each group's row count (``rows``) and its distinct id count per named condition.

    Each id maps to one bit in a bitmap of 64 consecutive ids. Bitmaps are merged map-side, so one
    bitmap is shuffled where ``count_distinct`` would shuffle 64 rows. A large group has many
    bitmaps, which are distributed across tasks.
    """
    offset = col(id_column).bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), offset)
    bitmaps = df.groupBy(*group_by, shiftright(id_column, 6).alias("_word")).agg(
        count("*").alias("rows"),
        *(
            bit_or(when(cond, mask).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
    )
    return bitmaps.groupBy(*group_by).agg(
        F.sum("rows").alias("rows"),
        *(F.sum(bit_count(name)).alias(name) for name in conditions),
    )
