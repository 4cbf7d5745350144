"""Test helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placetally.jobs import equivalent_sql
from placetally.operators.lookup import MAX_BROADCAST_BYTES_SETTING
from placetally.operators.skew import MIN_SLICE_ROWS_SETTING
from placetally.schemas import INPUT_TABLES
from placetally.sources import folders


@contextmanager
def setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: sliced windows and salted shuffle joins."""
    with (
        setting(spark, MIN_SLICE_ROWS_SETTING, 3),
        setting(spark, MAX_BROADCAST_BYTES_SETTING, 0),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(path_part: str) -> Iterator[None]:
    """Simulate a crash between a commit's data and marker writes if its path has ``path_part``."""
    original_touch = folders.touch

    def touch_or_crash(spark: SparkSession, path: str) -> None:
        if path_part in path:
            raise SimulatedCrash(path)
        original_touch(spark, path)

    with patch.object(folders, "touch", touch_or_crash):
        yield


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def read_json_record(folder: Path) -> dict:
    """Read the only record of a JSON table."""
    return json.loads(
        "".join(part.read_text("utf-8") for part in folder.glob("part-*"))
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[tuple]:
    return as_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted(as_tuples(df.toArrow()), key=_sort_key)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    actual = (
        rows_of(result)
        if isinstance(result, DataFrame)
        else sorted(result, key=_sort_key)
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, job_name: str, data_dir: str) -> None:
    expected = run_duckdb_query(data_dir, equivalent_sql(job_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if "share_text" in actual.schema.names:
        # Floating-point summation order determines which way a share ending in 5 is rounded.
        for share, text in as_tuples(actual.select(["top10_share", "share_text"])):
            assert text in {f"{share + epsilon:.1f}%" for epsilon in (-1e-9, 1e-9)}
        actual = actual.drop_columns("share_text")
        expected = expected.drop_columns("share_text")
    assert_rows_equal(as_tuples(actual), as_tuples(expected))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so rounding cannot reorder rows with different keys."""
    exact_values = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        exact_values,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        str(row),
    )
