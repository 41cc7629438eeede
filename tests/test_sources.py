"""Tests for reading tables and text files, and for scratch folder handling."""

import gzip
import uuid
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapledger.folders import (
    exists,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    touch,
)
from tapledger.sources.tables import MissingColumnError, read_table
from tapledger.sources.text_files import parse_tokens, read_text_lines
from tests.support import at, run_job, settings, values


def test_missing_column_error_names_table_and_columns(spark, tmp_path):
    pq.write_table(pa.table({"tapid": ["t"]}), tmp_path / "tap_temp.parquet")
    with pytest.raises(MissingColumnError, match="tap_temp.*oper_id, server_dttm"):
        read_table(spark, str(tmp_path), "tap_temp")


def test_declared_columns_are_cast_and_extra_columns_pass_through(spark, tmp_path):
    columns = {
        "note.x": ["n"],
        "OPER_ID": pa.array([7], pa.int32()),
        "tapid": ["t"],
        "server_dttm": [at("03-01")],
    }
    pq.write_table(pa.table(columns), tmp_path / "tap_temp.parquet")
    assert read_table(spark, str(tmp_path), "tap_temp").dtypes == [
        ("tapid", "string"),
        ("oper_id", "bigint"),
        ("server_dttm", "timestamp_ntz"),
        ("note.x", "string"),
    ]


def test_table_is_read_from_first_folder_containing_it(spark, source, tmp_path):
    old_dir = source(tap=[{"tapid": "old"}])
    new_dir = source(tap=[{"tapid": "new"}])
    assert values(
        read_table(spark, [str(tmp_path), new_dir, old_dir], "tap"), "tapid"
    ) == ["new"]


def test_lines_are_numbered_across_input_splits_and_in_gzipped_files(spark, tmp_path):
    lines = [f"line {number}\r" if number % 7 else "" for number in range(1, 3000)]
    folder = tmp_path / "my logs"
    folder.mkdir()
    (folder / "a b+c.log").write_bytes("\n".join(lines).encode())
    (folder / "z.log.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (folder / "zz.log").mkdir()
    for number, part in enumerate([lines[:1000], lines[1000:]]):
        (folder / "zz.log" / f"part-{number}.gz").write_bytes(
            gzip.compress("\n".join(part).encode())
        )
    assert read_text_lines(spark, str(folder), "none").isEmpty()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = values(read_text_lines(spark, str(folder)), "file", "line_no", "line")
    files = ("a b+c.log", "z.log.gz", "zz.log")
    assert actual == [
        (file, n, line) for file in files for n, line in enumerate(lines, start=1)
    ]


def test_token_list_operator_is_parsed_from_partition_path(spark, tmp_path):
    file = tmp_path / "oper_id=7" / "list.txt"
    file.parent.mkdir()
    file.write_text("aa\n AA \r\n\nbb\t\n")
    for path in (tmp_path, file):
        assert values(
            parse_tokens(read_text_lines(spark, str(path)), per_operator=True)
        ) == [(7, "aa"), (7, "bb")]


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert create_scratch_folder(spark, "x").path.startswith(
        get_shared_folder(spark).rstrip("/") + "/"
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_path = create_scratch_folder(spark, "before").path
    with scratch_scope():
        scoped_path = create_scratch_folder(spark, "inside").path
        for path in (outer_path, scoped_path):
            touch(spark, f"{path}/file")
    assert exists(spark, outer_path) and not exists(spark, scoped_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
