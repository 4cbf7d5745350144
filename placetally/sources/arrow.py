"""Configure the size of the Arrow batches that Spark sends to Python workers."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Modules that are pickled by value import this one, so it must be pickled by value too.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one.

    Several copies of a batch and its result are held off-heap. With Spark's default of 64 MiB,
    they exceed the typical executor memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
