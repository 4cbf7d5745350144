"""Validate files uploaded to the dashboard and load the figures they contain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    row_number,
    size,
    transform,
    when,
)

from placetally.functions.numbers import parse_real_number, parse_whole_number
from placetally.functions.text import trim_whitespace
from placetally.operators.lookup import Lookup
from placetally.plans.continents import with_continent
from placetally.plans.dashboard import DatasetKeys
from placetally.schemas import DASHBOARD_COLUMNS, OPTIONAL_FIGURE_COLUMNS
from placetally.sources import csv_text
from placetally.sources.files import store, store_all
from placetally.sources.folders import join_path, scratch_folder

# The reader for each file extension. Only CSV content is text that can be inspected here.
READERS = {".csv": "csv", ".xlsx": "excel", ".xls": "excel", ".parquet": "parquet"}

STATUS_OK = "ok"

FILE_KEYS = DatasetKeys(dataset="file_id", row="record_no")

_KNOWN_COLUMNS = (*DASHBOARD_COLUMNS, *OPTIONAL_FIGURE_COLUMNS)


def validate_files(files: DataFrame) -> DataFrame:
    """Return the validation status of each file, based on its path and header."""
    return _with_validation_status(files).select(
        "file_id", "reader", "status", "missing_column"
    )


def load_files(
    files: DataFrame, continents: Lookup, output_dir: str
) -> dict[str, DataFrame]:
    """Parse the valid CSV files, then write and return three tables.

    ``figures`` holds the typed records, ``refused_files`` the rejected files with the reason, and
    ``quarantined_records`` the raw text of records with more fields than their header.
    ``population_category`` is taken from the source file, and is null if it has no such column.
    """
    validated = _with_validation_status(files)
    is_valid = col("status") == STATUS_OK
    rejected = validated.filter(~is_valid).select(
        "file_id", "path", "status", "missing_column"
    )
    with scratch_folder(files.sparkSession, "uploads") as temp_dir:
        records = store(
            _parse_records(validated.filter(is_valid)), join_path(temp_dir, "records")
        )
        has_extra_fields = col("overlong_record").isNotNull()
        tables = {
            "figures": _build_figures(records.filter(~has_extra_fields), continents),
            "refused_files": rejected,
            "quarantined_records": records.filter(has_extra_fields).select(
                "file_id", "record_no", col("overlong_record").alias("record")
            ),
        }
        return store_all(tables, output_dir)


def _with_validation_status(files: DataFrame) -> DataFrame:
    fields = csv_text.split_fields(csv_text.extract_first_record("content"))
    header = transform(fields, csv_text.field_value)
    path = col("path")
    reader = coalesce(
        *(when(path.endswith(ext), name) for ext, name in READERS.items())
    )
    first_missing = get(array_except(lit(list(DASHBOARD_COLUMNS)), "header"), 0)
    status = (
        when(col("size_bytes").isNull(), "not_found")
        .when(col("reader").isNull(), "unsupported_format")
        .when(col("reader") != "csv", "not_inspected")
        .when(coalesce(csv_text.extract_first_line("content"), lit("")) == "", "empty")
        .when(first_missing.isNotNull(), "missing_column")
        .otherwise(STATUS_OK)
    )
    return (
        files.withColumns({"reader": reader, "header": header})
        .withColumn("status", status)
        .withColumn(
            "missing_column", when(col("status") == "missing_column", first_missing)
        )
    )


def _parse_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, mapping fields to known columns by the file's header."""
    indexes = {
        name: array_position("header", name).cast("int") - 1 for name in _KNOWN_COLUMNS
    }
    records = (
        files.withColumns({**indexes, "width": size("header")})
        .select(
            "file_id",
            "width",
            *_KNOWN_COLUMNS,
            posexplode(csv_text.split_records("content")).alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .withColumn("fields", csv_text.split_fields("record"))
    )
    fields = {name: get("fields", col(name)) for name in _KNOWN_COLUMNS}
    return records.select(
        "file_id",
        col("record_no").cast("bigint"),
        (col("continent") >= 0).alias("has_own_continent"),
        when(size("fields") > col("width"), col("record")).alias("overlong_record"),
        *(csv_text.field_value(field).alias(name) for name, field in fields.items()),
    )


def _build_figures(records: DataFrame, continents: Lookup) -> DataFrame:
    typed_records = records.withColumnRenamed("continent", "own_continent").withColumns(
        {
            "population_numeric": parse_whole_number(
                trim_whitespace("population_numeric")
            ),
            "percentage_numeric": parse_real_number(
                trim_whitespace("percentage_numeric")
            ),
        }
    )
    # A file's records were exploded from a single value, so each window partition fits in one task.
    rank_window = Window.partitionBy("file_id").orderBy(*FILE_KEYS.largest_first())
    source_continent = when(col("has_own_continent"), col("own_continent"))
    return with_continent(typed_records, continents).select(
        "file_id",
        "record_no",
        row_number().over(rank_window).cast("bigint").alias("position"),
        *DASHBOARD_COLUMNS,
        source_continent.otherwise(col("continent")).alias("continent"),
        "population_category",
    )
