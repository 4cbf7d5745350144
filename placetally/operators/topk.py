"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from placetally.functions import ColumnOrName
from placetally.operators.metrics import RowNumber
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import estimate_group_sizes, as_single_group


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Sort keys are ascending, as in ``with_window_metrics``. Up to the window group limit threshold,
    Spark applies the limit in each task before the shuffle, so no task receives an entire hot
    group. For larger ``k``, hot groups are split into slices.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = df.withColumn("position", row_number().over(window))
    else:
        groups = (
            estimate_group_sizes(df, *group_by) if group_by else as_single_group(df)
        )
        ranked = with_window_metrics(
            df.drop("position"), groups, order_by, position=RowNumber()
        )
    position = col("position")
    return ranked.filter(position <= k).withColumn("position", position.cast("int"))
