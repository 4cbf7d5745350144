"""Read and write tables as folders of CSV, JSON or Parquet files."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import PurePosixPath

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from placetally.functions.display import format_plain
from placetally.sources import folders

FORMATS = ("csv", "json", "parquet")

# A function that materializes a DataFrame by writing it to the shared folder and reading it back.
type Keep = Callable[[DataFrame], DataFrame]

# Standard CSV: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    # Multiline CSV is not splittable, so cap the file size to bound each read task.
    "csv": {**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": 1_000_000},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}

# Gzip is widely supported but not splittable, so cap the file size here too.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 1_000_000,
}
_COMPRESSION = {"csv": _GZIP, "json": _GZIP, "parquet": {"compression": "zstd"}}

_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False},
    "json": {},
    "parquet": {},
}

# Spark's multiline reader re-reads the file for the original text of each number read as a string.
# A separator that cannot occur in JSON makes each file one line, so that text comes from memory.
_WHOLE_JSON_FILE = {"lineSep": "\x01\x02\x03\x04"}

_CONCURRENT_ACTIONS = 8


def check_formats(formats: Iterable[str]) -> None:
    """Raise ``ValueError`` for the first format that is not in ``FORMATS``."""
    for name in formats:
        if name not in FORMATS:
            raise ValueError(
                f"Unsupported format {name!r}; use one of {', '.join(FORMATS)}"
            )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Reject a path containing anything but Spark part files, so a typo cannot delete other data.

    Paths with wildcards are also rejected: they would be written literally but listed as globs.
    """
    if folders.has_wildcards(spark, path):
        raise ValueError(
            f"{path} has wildcards, so a table written there could not be read back"
        )
    if folders.has_non_part_files(spark, path):
        raise FileExistsError(
            f"{path} is not a table written by Spark, so it is not replaced"
        )


def write_files(
    rows: DataFrame, path: str, file_format: str = "parquet", compressed: bool = False
) -> str:
    """Write ``rows`` to ``path``, overwriting any existing table, and return the path.

    CSV doubles are written without scientific notation, as spreadsheet users expect.
    ``compressed`` selects gzip for CSV and JSON, and Zstandard for Parquet.
    """
    check_formats([file_format])
    check_safe_to_overwrite(rows.sparkSession, path)
    if file_format == "csv":
        double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
        rows = rows.withColumns(
            {name: format_plain(rows[f"`{name}`"]) for name in double_columns}
        )
    writer = rows.write.mode("overwrite").options(**_WRITE_OPTIONS[file_format])
    if compressed:
        writer = writer.options(**_COMPRESSION[file_format])
    writer.format(file_format).save(str(path))
    return str(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    numbers_as_text: bool = False,
) -> DataFrame:
    """Read a file or folder. Without a schema, CSV columns are strings named by the header.

    JSON input is either JSON Lines or one array of records per file, with any formatting.
    ``numbers_as_text`` makes arrays much faster to read if ``schema`` reads numbers as strings.
    """
    check_formats([file_format])
    folders.require_path(spark, path)
    reader = spark.read.options(**_READ_OPTIONS[file_format]).format(file_format)
    if file_format == "json" and _is_json_array(spark, str(path)):
        reader = reader.options(
            **(_WHOLE_JSON_FILE if numbers_as_text else {"multiLine": True})
        )
    return reader.load(str(path), schema=schema)


def load_by_suffix(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    numbers_as_text: bool = False,
) -> DataFrame:
    """Read a path ending in ``.csv``, ``.json`` or ``.parquet`` with the matching reader."""
    folders.require_path(spark, path)
    return read_files(spark, path, _infer_format(path), schema, numbers_as_text)


def probe_columns(spark: SparkSession, path: str, wanted: Iterable[str]) -> DataFrame:
    """Read enough of the table at ``path`` to determine which ``wanted`` columns it has.

    JSON schema inference parses every record. The first part file usually has all the columns, so
    the other files are read only if some are missing.
    """
    folders.require_path(spark, path)
    if _infer_format(path) == "json":
        first_file = folders.find_first_match(spark, folders.join_path(path, "part-*"))
        if first_file and set(wanted) <= set(
            (df := read_files(spark, first_file, "json")).columns
        ):
            return df
    return load_by_suffix(spark, path)


def store(
    rows: DataFrame, path: str, file_format: str = "parquet", compressed: bool = False
) -> DataFrame:
    """Write ``rows`` and read the table back, so downstream steps do not recompute it."""
    write_files(rows, path, file_format, compressed)
    return read_files(rows.sparkSession, path, file_format, rows.schema)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by storing ``rows`` in the shared folder, which survives executor loss."""
    return store(rows, folders.generate_folder_path(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Keep]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with folders.scratch_folder(spark, label) as temp_dir:
        table_ids = count()
        yield lambda rows: store(
            rows, folders.join_path(temp_dir, str(next(table_ids)))
        )


def store_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Call ``store`` for each table, writing it under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(store, tables[name], folders.join_path(output_dir, name))
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _infer_format(path: str) -> str:
    suffix = PurePosixPath(path).suffix
    if suffix[1:] not in FORMATS:
        raise ValueError(f"Unsupported suffix {suffix!r} in {path}")
    return suffix[1:]


def _is_json_array(spark: SparkSession, path: str) -> bool:
    """Check whether the first JSON file at ``path`` starts with ``[``."""
    files = spark.read.text(path).inputFiles()
    if not files:
        return False
    first_char = regexp_extract("value", r"[^\s\uFEFF]", 0).alias("opening")
    first_row = (
        spark.read.text(min(files))
        .select(first_char)
        .filter(col("opening") != "")
        .first()
    )
    return first_row is not None and first_row.opening == "["
