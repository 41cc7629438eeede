"""Tests for sinks: round trips, sort order, reruns and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapledger.sinks.append_once import append_once
from tapledger.sinks.csv_reports import read_csv_reports, write_csv_reports
from tapledger.sinks.merged_tables import UpsertTable
from tests.support import at, read_csv_rows, values

# Synthetic values that exercise CSV quoting, escaping, encoding and null handling.
EDGE_CASE_STRINGS = [
    "007",
    "a,b",
    '"',
    '\\"',
    "\\",
    " x ",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#c",
    "Šťastnou 😀",
    "null",
    "",
    None,
]


def test_csv_reports_round_trip(spark, out):
    df = spark.createDataFrame(
        [
            (n, text, at("03-09 02:30:00.000001"))
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "n int, text string, t timestamp_ntz",
    )
    write_csv_reports(
        df.withColumn("part", F.lit(1)), out, split_by=["part"], order=["n"]
    )
    assert values(read_csv_reports(spark, out, df.schema), *df.columns) == values(df)
    assert [row["text"] for row in read_csv_rows(Path(out, "part=1"))] == [
        text or "" for text in EDGE_CASE_STRINGS
    ]


def test_small_report_is_written_as_one_sorted_file(spark, out):
    write_csv_reports(
        spark.range(200).withColumn("part", F.col("id") % 2),
        out,
        split_by=["part"],
        order=[F.desc("id")],
    )
    assert len(list(Path(out, "part=1").glob("*.csv"))) == 1
    assert [int(row["id"]) for row in read_csv_rows(Path(out, "part=1"))] == list(
        range(199, 0, -2)
    )


def test_report_partition_contains_only_the_csv_file(spark, out):
    for n_rows in (1, 2):
        write_csv_reports(
            spark.range(n_rows).withColumn("part", F.lit(1)),
            out,
            split_by=["part"],
            order=["id"],
        )
        assert [path.suffix for path in Path(out, "part=1").iterdir()] == [".csv"]
        assert read_csv_reports(spark, out, "id long").count() == n_rows


def test_large_report_is_sorted_across_multiple_files(spark, out, as_if_large):
    write_csv_reports(
        spark.range(200).withColumn("part", F.col("id") % 2),
        out,
        split_by=["part"],
        order=[F.desc("id")],
    )
    assert len(list(Path(out, "part=1").glob("*.csv"))) > 1
    assert [int(row["id"]) for row in read_csv_rows(Path(out, "part=1"))] == list(
        range(199, 0, -2)
    )


@pytest.mark.parametrize(
    "covers, expected",
    [("part > 1", [(None, "old"), (1, "old"), (2, "new")]), ("true", [(2, "new")])],
)
def test_rerun_overwrites_partitions_matching_predicate(
    spark, tmp_path, covers, expected
):
    schema = "part int, text string"
    out = str(tmp_path / "my reports")
    for rows in ([(None, "old"), (1, "old"), (2, "old"), (3, "old")], [(2, "new")]):
        write_csv_reports(
            spark.createDataFrame(rows, schema),
            out,
            split_by=["part"],
            order=["text"],
            covers=F.expr(covers),
        )
    assert values(read_csv_reports(spark, out, schema), "part", "text") == expected
    texts_on_disk = [
        row["text"] for path in Path(out).rglob("part=*") for row in read_csv_rows(path)
    ]
    assert sorted(texts_on_disk) == ["new", "old", "old", "old", "old"]


def test_failed_rerun_preserves_existing_reports(spark, out):
    df = spark.range(1).withColumn("text", F.lit("old"))
    write_csv_reports(df, out, split_by=["id"], order=["text"])
    failing_df = df.withColumn("text", F.raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_csv_reports(failing_df, out, split_by=["id"], order=["text"])
    assert read_csv_rows(Path(out, "id=0")) == [{"text": "old"}]


def test_append_once_inserts_only_new_keys(spark, out):
    for keys in (["a", None], ["a", None, "b"]):
        df = spark.createDataFrame(
            [(key, date(2025, 3, 1)) for key in keys], "key string, day date"
        )
        append_once(df, out, ["key"], split_by=["day"])
    assert values(spark.read.parquet(out), "key") == [None, "a", "b"]


def test_append_once_does_not_commit_files_from_aborted_write(spark, out):
    spark.range(3).write.parquet(
        f"{out}/_temporary/0/task_202503120000000000_0001_m_000000"
    )
    append_once(spark.range(3), out, ["id"])
    assert values(spark.read.parquet(out)) == [0, 1, 2]


def test_upsert_handles_replayed_batches_restarts_and_compaction(spark, out):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key int, version int, value string")

    def open_table():
        return UpsertTable(
            spark, out, make_batch().schema, ["key"], order=["version"], compact_every=2
        )

    assert values(open_table().read()) == []
    assert open_table().merge(make_batch((1, 5, "newest"), (None, 1, "x")), 0)
    table = open_table()
    assert not table.merge(make_batch((1, 9, "repeated batch")), 0)
    for batch_id in range(1, 7):
        table.merge(
            make_batch((1, 4, "late"), (2, 1, f"batch {9 - batch_id}")), batch_id
        )
    assert values(open_table().read()) == [
        (None, 1, "x"),
        (1, 5, "newest"),
        (2, 1, "batch 3"),
    ]
    # Old versions are deleted, except those written by an earlier run.
    assert sorted(int(path.name[:8]) for path in Path(out).iterdir()) == [0, 4, 5, 6]
