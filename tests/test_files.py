"""Tests for file format interoperability, output path handling and commit-based tables."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from placetally.sources import folders
from placetally.sources.files import (
    probe_columns,
    load_by_suffix,
    materialize,
    read_files,
    store,
    write_files,
)
from placetally.sources.stored import AppendTable, GroupTable, KeyedTable
from tests.helpers import SimulatedCrash, assert_rows_equal, make_df, stop_before_commit

KEY_VALUE_SCHEMA = "key int, value string"


def test_reads_csv_with_bom_and_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    path.write_bytes('\ufeffkey,value\r\n1,"a, ""b"""\r\n2,ñ \r\n3,\r\n'.encode())
    assert_rows_equal(
        load_by_suffix(spark, path, KEY_VALUE_SCHEMA),
        [(1, 'a, "b"'), (2, "ñ "), (3, None)],
    )


def test_missing_paths_and_unknown_formats_fail_early(spark, tmp_path):
    (tmp_path / "table.CSV").touch()
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load_by_suffix(spark, tmp_path / "absent.csv")
    with pytest.raises(ValueError, match="Unsupported suffix '.CSV'"):
        load_by_suffix(spark, tmp_path / "table.CSV")
    with pytest.raises(ValueError, match="Unsupported format 'xml'"):
        read_files(spark, tmp_path, "xml")


def test_overwrites_tables_but_not_unrelated_files(spark, tmp_path):
    write_files(spark.range(5), tmp_path / "table")
    assert_rows_equal(store(spark.range(1), tmp_path / "table"), [(0,)])
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_files(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "name", ["a", "p", "plan", "pa", "page", "par", "park", "part", "parts"]
)
def test_detects_non_part_files_with_similar_names(spark, tmp_path, name):
    for allowed_name in ("part-00000.csv", "_SUCCESS", ".hidden"):
        (tmp_path / allowed_name).touch()
    assert not folders.has_non_part_files(spark, str(tmp_path))
    (tmp_path / name).touch()
    assert folders.has_non_part_files(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["lists[2024]", "{a,b}", "all*"])
def test_write_rejects_paths_with_glob_characters(spark, tmp_path, name):
    (tmp_path / name).mkdir()
    (tmp_path / name / "notes.txt").touch()
    with pytest.raises(ValueError, match="wildcards"):
        write_files(spark.range(1), tmp_path / name)
    assert (tmp_path / name / "notes.txt").exists()


def test_intermediate_tables_are_written_to_shared_directory(spark):
    shared_dir = Path(spark.conf.get(folders.SHARED_FOLDER_SETTING))
    assert all(
        str(shared_dir) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )
    with folders.scratch_folder(spark, "test") as scratch_dir:
        assert Path(scratch_dir).is_dir() and Path(scratch_dir).parent == shared_dir
    assert shared_dir.is_dir() and not Path(scratch_dir).exists()


def test_append_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(SimulatedCrash), stop_before_commit("commit=0"):
        table.append(make_df(spark, [(1, "lost")], KEY_VALUE_SCHEMA), 0)
    assert_rows_equal(table.read(), [])
    assert table.append(make_df(spark, [(1, "kept")], KEY_VALUE_SCHEMA), 0)
    assert not table.append(make_df(spark, [(1, "replayed")], KEY_VALUE_SCHEMA), 0)
    assert not table.append(make_df(spark, [], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(1, "kept")])


def test_keyed_table_applies_upserts_and_deletes_across_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("placetally.sources.stored._SNAPSHOT_INTERVAL", 4)
    table, expected = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]), {}
    for version in range(7):
        deletes = [(key, None) for key in (version - 2, 100 + version % 2)]
        upserts = [
            (version, "new"),
            (100, f"version {version}"),
            (version % 2 * 200, "at times"),
        ]
        table.upsert(
            make_df(spark, dict(upserts).items(), KEY_VALUE_SCHEMA),
            remove=make_df(spark, deletes, KEY_VALUE_SCHEMA),
        )
        expected = {k: v for k, v in expected.items() if k not in dict(deletes)} | dict(
            upserts
        )
        assert_rows_equal(table.read(), expected.items())
        assert not table.upsert(make_df(spark, [], KEY_VALUE_SCHEMA))
    assert table.superseded_folders() == [
        f"{tmp_path}/commit={version}" for version in range(4)
    ]


def test_group_table_replaces_entire_groups(spark, tmp_path):
    table = GroupTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key int", "key")
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    table.replace(
        make_df(spark, [(1,), (2,), (3,)], "key int"),
        make_df(spark, initial_rows, KEY_VALUE_SCHEMA),
    )
    table.replace(
        make_df(spark, [(1,), (2,)], "key int"),
        make_df(spark, [(1, "e")], KEY_VALUE_SCHEMA),
    )
    assert_rows_equal(table.read(), [(1, "e"), (3, "d")])
    assert table.superseded_folders() == []
    table.replace(
        make_df(spark, [(3,)], "key int"), make_df(spark, [], KEY_VALUE_SCHEMA)
    )
    assert table.superseded_folders() == [f"{tmp_path}/rows/commit=0"]


def test_json_probe_reads_more_files_only_when_column_is_missing(spark, tmp_path):
    (table_dir := tmp_path / "table.json").mkdir()
    (table_dir / "part-0.json").write_text('[{"key": 1}]')
    (table_dir / "part-1.json").write_text('[{"key": 2, "value": "b"}]')
    assert len(probe_columns(spark, table_dir, ["key"]).inputFiles()) == 1
    assert probe_columns(spark, table_dir, ["key", "value"]).columns == ["key", "value"]
