"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from placetally.operators.checks import require_columns
from placetally.schemas import INPUT_TABLES, OPTIONAL_COLUMNS, get_column_names
from placetally.sources import folders
from placetally.sources.arrow import limit_arrow_batch_size
from placetally.sources.files import read_files

# Spark's minimum file split size per task, regardless of how expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 << 20

# Streams process a backlog in micro-batches of this size to limit the work lost on failure.
MAX_BATCH_BYTES = 256 << 30

# By default Spark silently skips files a week older than the newest, which can include moved or
# restored files. The trade-off of a 100-year limit is that the stream tracks every file name.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    return folders.join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise if a required column is missing."""
    path = table_path(data_dir, table_name)
    return read_files(spark, path, "parquet", _resolve_schema(spark, path, table_name))


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table whose rows hold whole pages or files and are expensive to parse."""
    limit_arrow_batch_size(spark)
    return repartition_if_small(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def read_saved_pages(
    spark: SparkSession, path: str, url: str, max_records: int
) -> DataFrame:
    """Read HTML files saved from ``url`` as ``page_snapshots``, hashing file paths for the IDs."""
    folders.require_path(spark, path)
    limit_arrow_batch_size(spark)
    return spark.read.text(str(path), wholetext=True).select(
        xxhash64("_metadata.file_path").alias("snapshot_id"),
        lit(url).alias("url"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        lit(max_records).alias("max_records"),
        col("value").alias("html"),
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, regardless of file age."""
    path = table_path(data_dir, table_name)
    schema = _resolve_schema(spark, path, table_name)
    if folders.is_file(spark, path):
        # The file stream source accepts only directories and glob patterns.
        path = folders.join_path(data_dir, f"{{{table_name}.parquet}}")
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Streaming equivalent of ``read_documents``."""
    limit_arrow_batch_size(spark)
    return repartition_if_small(
        stream_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` only if its source is too small to provide one split per core."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if folders.get_size_in_bytes(spark, path) >= parallelism * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism)


def _resolve_schema(spark: SparkSession, path: str, table_name: str) -> str:
    """Return the declared schema plus any optional columns present in the files.

    An explicit schema would read missing columns as nulls, so the file schema is validated first.
    """
    try:
        inferred_df = read_files(spark, path, "parquet")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return INPUT_TABLES[table_name]
    require_columns(inferred_df, get_column_names(INPUT_TABLES[table_name]))
    optional_columns = (
        column
        for column in OPTIONAL_COLUMNS.get(table_name, ())
        if column in inferred_df.columns
    )
    return ", ".join(
        [INPUT_TABLES[table_name], *(f"{column} string" for column in optional_columns)]
    )
