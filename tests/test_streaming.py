"""Streams: restarts, repeated batches, late rows, and time passing without input."""

import gzip
import os
import re
import uuid
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapledger.examples import recent_temp_fail_spans
from tapledger.operators.transfers.loading import load_fare_tables
from tapledger.plain_sql import read_job_sql
from tapledger.sinks.merged_tables import MergedTable
from tapledger.sources.tables import MissingColumnError, read_table
from tapledger.streaming import tap_backlog
from tapledger.streaming.denylist import denylist_state_stream, start_denylist_stream
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.log_errors import log_error_stream
from tapledger.streaming.tap_backlog import Backlog, still_waiting, tap_backlog_stream
from tapledger.streaming.tap_ingest import tap_ingest_stream
from tapledger.streaming.temp_failures import temp_fail_stream
from tapledger.streaming.terminals import silent_terminals_stream
from tapledger.streaming.transactions import BucketedLookups, daily_transactions_stream
from tapledger.streaming.uncharged_windows import uncharged_windows_stream
from tests.support import (
    NO_AUTOMATIC_BROADCAST,
    make_arrow_table,
    assert_matches_sql,
    at,
    snapshot_file_states,
    make_df,
    corrupt_parquet_files,
    get_physical_plan,
    count_rows_read,
    run_job,
    settings,
    values,
)

STREAM_INPUT_TABLES = {
    temp_fail_stream: ["auth_tx"],
    daily_transactions_stream: ["auth_tx"],
    denylist_state_stream: ["stoplist_inc"],
    tap_ingest_stream: ["tap"],
    silent_terminals_stream: ["tap"],
    tap_backlog_stream: ["tap_temp", "tap"],
    uncharged_windows_stream: ["pay_window", "auth_tx"],
}


class FeedFolder:
    """A directory of streaming feeds that tests write input files to."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        for name in {name for names in STREAM_INPUT_TABLES.values() for name in names}:
            (folder / name).mkdir(parents=True)

    def deliver(self, name: str, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(name, rows),
            f"{self.path}/{name}/{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def feeds(tmp_path) -> FeedFolder:
    return FeedFolder(tmp_path / "feeds")


def delete_last_commit(out: str) -> None:
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    [commits_dir] = Path(out).glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def write_partitioned_table(
    source_dir: str, folder: Path, name: str, partition_cols: list[str]
) -> None:
    """Write a table as multiple custom-named files, partitioned by the given columns."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    path = folder / f"{name}.parquet"
    max_rows = len(table) // 3 + 1
    pq.write_to_dataset(
        table,
        path,
        partition_cols,
        basename_template="export{i}",
        max_rows_per_file=max_rows,
        row_group_size=max_rows,
    )


def test_replay_uses_multiple_batches_and_is_idempotent(spark, awkward, tmp_path, out):
    write_partitioned_table(awkward, tmp_path, "file_lines", [])
    for _ in range(2):
        counts = log_error_stream(spark, str(tmp_path), out=out)
    assert len(list(Path(out).glob("*/progress/commits/[0-9]*"))) == 3
    assert_matches_sql(counts, awkward, read_job_sql(log_error_stream))


def test_rejects_feed_with_missing_column(spark, empty, feeds):
    pq.write_table(
        make_arrow_table("stoplist_inc", []).drop_columns("type"),
        f"{feeds.path}/stoplist_inc/first.parquet",
    )
    with pytest.raises(MissingColumnError, match="type"):
        denylist_state_stream(spark, empty, feeds=feeds.path)


def test_replays_multi_file_table_without_copying(spark, awkward, out):
    _, summary = run_job(
        load_fare_tables, spark, awkward, tables=["stoplist_inc"], out=out
    )
    assert_matches_sql(
        denylist_state_stream(spark, summary["folder"], out=out),
        awkward,
        read_job_sql(denylist_state_stream),
    )
    assert not list(Path(out).glob("*/replay"))


def test_counts_late_log_lines(spark, empty, tmp_path, out):
    (tmp_path / "logs").mkdir()
    for i, times in enumerate([["08:04:59", "12:00:00"], ["08:00:00"]]):
        lines = "".join(f"2025-03-11 {time} ERROR made up\n" for time in times)
        (tmp_path / "logs" / f"worker.{i}.log.gz").write_bytes(
            gzip.compress(lines.encode())
        )
        counts = log_error_stream(spark, empty, logs=str(tmp_path / "logs"), out=out)
    assert values(counts, "span_start", "n_errors") == [
        (at("03-11 08:00"), 2),
        (at("03-11 12:00"), 1),
    ]


def test_backlog_ages_without_input_and_clears_on_registration(
    spark, source, feeds, out
):
    tables = source(
        monitor_config=[
            {
                "section": "A",
                "operid": 1,
                "tap_enabled": "True",
                "tap_age_minutes": 10,
                "mintaps": 2,
            }
        ]
    )

    def check_backlog(time):
        clock = at(f"03-12 {time}")
        df, summary = run_job(
            tap_backlog_stream, spark, tables, feeds=feeds.path, clock=clock, out=out
        )
        return values(df, "n_waiting"), summary["status"]

    feeds.deliver("tap", [{"tapid": "early", "server_dttm": at("03-12 08:59")}])
    assert check_backlog("09:00") == ([0], 0)
    feeds.deliver(
        "tap_temp",
        [
            {"tapid": key, "oper_id": 1, "server_dttm": at("03-12 10:00")}
            for key in ("a", "b", "c", "early")
        ],
    )
    assert check_backlog("10:10") == ([0], 0)
    assert check_backlog("10:11") == ([3], 2)
    feeds.deliver("tap", [{"tapid": "a"}])
    assert check_backlog("10:12") == ([2], 0)


def test_registration_still_applies_after_compaction(
    spark, empty, feeds, out, monkeypatch
):
    monkeypatch.setattr(tap_backlog, "Backlog", partial(Backlog, merge_every=2))
    for name, key in [("tap", "early"), ("tap_temp", "waiting"), ("tap_temp", "early")]:
        feeds.deliver(name, [{"tapid": key, "oper_id": 1, "server_dttm": at("03-12")}])
        streams = (
            read_table_stream(spark, empty, table, feeds.path)
            for table in ("tap_temp", "tap")
        )
        pending_df = tap_backlog.start_backlog_stream(*streams, out).finish()
    assert values(pending_df, "tapid") == ["waiting"]
    assert not Path(out, "progress", "state").exists()


def test_compaction_drops_registered_taps_from_backlog_table(spark, out):
    queued = make_df(
        spark,
        "tap_temp",
        [{"tapid": key, "oper_id": 1, "server_dttm": at("03-12")} for key in "ab"],
    )
    table = MergedTable(spark, out, queued.schema, still_waiting, compact_every=1)
    table.merge(queued, 0)
    table.merge(make_df(spark, "tap_temp", [{"tapid": "a"}]), 1)
    [compacted_dir] = Path(out).glob("*-full-*")
    assert (
        values(spark.read.parquet(str(compacted_dir)), "tapid")
        == values(table.read(), "tapid")
        == ["b"]
    )


def test_terminal_is_flagged_silent_without_new_input(spark, empty, feeds, out):
    feeds.deliver(
        "tap",
        [{"tapid": "t", "oper_id": 1, "term_id": "T", "server_dttm": at("03-01")}],
    )
    for clock, is_silent in [("03-02", False), ("03-02 00:00:01", True)]:
        terminals = silent_terminals_stream(
            spark, empty, feeds=feeds.path, clock=at(clock), out=out
        )
        assert values(terminals, "silent") == [is_silent]


def test_ingest_routes_taps_to_clean_table_or_quarantine(spark, source, feeds, out):
    valid_tap = {
        "tapid": "good",
        "oper_id": 1,
        "token": "AA",
        "server_dttm": at("03-01"),
    }
    feeds.deliver(
        "tap", [valid_tap, valid_tap, {**valid_tap, "tapid": "bad", "oper_id": 2}]
    )
    tap_ingest_stream(
        spark, source(operators=[{"oper_id": 1}]), feeds=feeds.path, out=out
    )
    clean_df = read_table(spark, f"{out}/tap_ingest_stream", "tap")
    assert Path(
        out, "tap_ingest_stream", "tap.parquet", "stored_day=2025-03-01"
    ).is_dir()
    quarantine_df = spark.read.parquet(f"{out}/tap_ingest_stream/quarantine")
    assert values(clean_df, "tapid", "token") == [("good", "aa")]
    assert values(quarantine_df, "tapid", "token", "outcome") == [
        ("bad", "AA", "no_operator")
    ]


def test_ingest_scans_batch_once_from_feed_and_once_for_write(
    spark, source, feeds, out
):
    n = 2000
    tables = source(operators=[{"oper_id": 1}])
    taps = [
        {"tapid": str(key), "oper_id": 1, "token": "t", "server_dttm": at("03-01")}
        for key in range(n)
    ]
    feeds.deliver("tap", [*taps, {"tapid": "refused"}])
    assert (
        count_rows_read(
            spark, lambda: tap_ingest_stream(spark, tables, feeds=feeds.path, out=out)
        )
        // n
        == 2
    )


@pytest.mark.parametrize("large", [False, True])
def test_ingest_handles_invalid_taps_and_deduplicates_across_batches(
    request, spark, source, feeds, out, large
):
    if large:
        request.getfixturevalue("as_if_large")

    def ingest(taps: list[dict], oper_id: int) -> list:
        feeds.deliver("tap", taps)
        counts = tap_ingest_stream(
            spark, source(operators=[{"oper_id": oper_id}]), feeds=feeds.path, out=out
        )
        return values(counts, "outcome", "oper_id", "n_taps")

    valid_tap = {
        "tapid": "good",
        "oper_id": 1,
        "token": "A",
        "server_dttm": at("03-09 02:30"),
    }
    overrides = [
        {"tapid": "a", "oper_id": 2},
        {"tapid": "b", "token": ""},
        {"tapid": "c", "server_dttm": None},
    ]
    # Distinct rows sharing an ID are both stored, and a tap with a null ID never matches an earlier batch.
    taps = [
        valid_tap,
        valid_tap,
        {**valid_tap, "term_id": "T"},
        {**valid_tap, "tapid": None},
        *[{**valid_tap, **override} for override in overrides],
    ]
    initial_counts = [
        ("no_operator", 2, 1),
        ("no_time", 1, 1),
        ("no_token", 1, 1),
        ("stored", 1, 3),
    ]
    assert ingest([], 1) == []
    assert ingest(taps, 1) == initial_counts
    # Redelivered taps are deduplicated by ID, even if they would now have a different outcome.
    assert ingest(taps, 2) == [("no_operator", 1, 1), *initial_counts]


def test_late_approval_retracts_finding(spark, empty, feeds, out):
    feeds.deliver(
        "pay_window",
        [{"pwid": 1, "amount_to_settle": 5, "open_dttm": at("03-01 23:00")}],
    )
    assert values(
        uncharged_windows_stream(spark, empty, feeds=feeds.path, out=out), "finding"
    ) == ["not_tried"]
    feeds.deliver(
        "auth_tx",
        [
            {
                "uuid": "u",
                "pay_window_id": 1,
                "operation": "SALE",
                "resp_code": 0,
                "timestmp": at("03-03 23:00"),
            }
        ],
    )
    assert uncharged_windows_stream(spark, empty, feeds=feeds.path, out=out).isEmpty()


def test_stream_runs_with_processing_time_trigger(spark, empty, feeds, out):
    stream = start_denylist_stream(
        read_table_stream(spark, empty, "stoplist_inc", feeds.path),
        out,
        every=timedelta(seconds=0.2),
    )
    try:
        for day, change_type, is_denied in [
            ("03-02", 1, True),
            ("03-01", 2, True),
            ("03-02", 2, False),
        ]:
            feeds.deliver(
                "stoplist_inc",
                [{"oper_id": 1, "token": "a", "dttm": at(day), "type": change_type}],
            )
            stream.query.processAllAvailable()
            assert values(stream.read(), "denied") == [is_denied]
    finally:
        stream.query.stop()


def test_initially_empty_live_feed_accepts_any_partition_layout_and_reports_invalid_file(
    spark, empty, feeds, out
):
    def write_feed_file(name, token, *omitted_cols):
        table = make_arrow_table(
            "stoplist_inc",
            [{"oper_id": 7, "token": token, "dttm": at("03-01"), "type": 1}],
        )
        path = Path(feeds.path, "stoplist_inc", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.drop_columns(list(omitted_cols)),
            staging_path := path.with_name("_arriving"),
        )
        staging_path.replace(path)

    def start_stream():
        feed = read_table_stream(spark, empty, "stoplist_inc", feeds.path)
        return start_denylist_stream(feed, out, every=timedelta(seconds=0.2))

    stream = start_stream()
    expected = [(1, "a"), (2, "c/d e+"), (7, "b")]
    try:
        write_feed_file("oper_id=1/first.parquet", "a", "oper_id")
        stream.query.processAllAvailable()
        write_feed_file("flat.parquet", "b")
        write_feed_file(
            "token=c%2Fd e+/oper_id=2/deep.parquet", None, "oper_id", "token"
        )
        stream.query.processAllAvailable()
        assert values(stream.read(), "oper_id", "token") == expected

        write_feed_file("oper_id=3/short.parquet", "z", "oper_id", "type")
        with pytest.raises(
            StreamingQueryException,
            match="oper_id=3/short.parquet lacks the required column type",
        ):
            stream.query.processAllAvailable()
        assert values(stream.read(), "oper_id", "token") == expected

        write_feed_file("oper_id=3/short.parquet", "z", "oper_id")
        stream = start_stream()
        stream.query.processAllAvailable()
        assert values(stream.read(), "oper_id", "token") == sorted(
            [*expected, (3, "z")]
        )
    finally:
        stream.query.stop()


@pytest.mark.parametrize("column", ["timestmp", "resp_core"])
def test_temp_fail_stream_validates_schema_of_later_files(
    spark, source, feeds, out, column
):
    tables = source(operators=[{"oper_id": 1, "entity_type": "operator"}])
    feeds.deliver("auth_tx", [failure("03-01")])
    temp_fail_stream(spark, tables, feeds=feeds.path, out=out)
    pq.write_table(
        make_arrow_table("auth_tx", [failure("03-02")]).drop_columns(column),
        f"{feeds.path}/auth_tx/z.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match=f"z.parquet lacks the required column {column}"
    ):
        temp_fail_stream(spark, tables, feeds=feeds.path, out=out)


def test_feed_columns_are_cast_and_resolved_case_insensitively(spark, empty, feeds):
    columns = {
        "OPER_ID": pa.array([1], pa.int32()),
        "Token": ["a"],
        "dttm": [at("03-01").date()],
        "type": ["1"],
    }
    pq.write_table(pa.table(columns), f"{feeds.path}/stoplist_inc/first.parquet")
    assert values(denylist_state_stream(spark, empty, feeds=feeds.path)) == [
        (1, "a", True, at("03-01"))
    ]


def test_log_stream_splits_backlog_into_batches_and_counts_old_files(
    spark, empty, tmp_path, out
):
    (logs_dir := tmp_path / "logs").mkdir()
    for i in range(6):
        (logs_dir / f"worker.{i}.log").write_text("2025-03-11 08:00:00 WARN made up\n")
    log_error_stream(spark, empty, logs=str(logs_dir), out=out)
    assert len(list(Path(out).glob("*/progress/commits/[0-9]*"))) == 3

    (late_file := logs_dir / "late.log").write_text(
        "2025-03-11 08:00:00 WARN made up\n"
    )
    old_mtime = late_file.stat().st_mtime - timedelta(days=30).total_seconds()
    os.utime(late_file, (old_mtime, old_mtime))
    assert values(
        log_error_stream(spark, empty, logs=str(logs_dir), out=out), "n_warnings"
    ) == [7]


def failure(time: str) -> dict:
    return {"uuid": time, "oper_id": 1, "resp_type": "TEMP_FAIL", "timestmp": at(time)}


def test_temp_fail_spans_prune_partitions_and_support_custom_windows(
    spark, source, feeds, out
):
    tables = source(operators=[{"oper_id": 1, "entity_type": "operator"}])
    feeds.deliver(
        "auth_tx",
        [
            *map(
                failure,
                [
                    "03-01",
                    "03-10 23:59",
                    "03-11 23:49:59",
                    "03-11 23:50",
                    "03-12 00:15",
                ],
            )
        ],
    )
    assert (
        temp_fail_stream(spark, tables, feeds=feeds.path, out=out).count()
        == 12 + 12 + 15
    )
    corrupt_parquet_files(out, "*/tallies/stored_day=2025-03-01/*.parquet")
    corrupt_parquet_files(out, "*/tallies/stored_day=2025-03-10/*.parquet")

    feeds.deliver("auth_tx", [failure("03-12 00:14:59.999"), failure("03-01 09:00")])
    window_args = {"window": timedelta(minutes=25), "slide": timedelta(minutes=10)}
    spans = temp_fail_stream(
        spark,
        tables,
        feeds=feeds.path,
        **window_args,
        since=at("03-12"),
        until=at("03-12"),
        out=out,
    )
    assert values(spans, "span_start", "span_end", "n_failures") == [
        (at("03-11 23:40"), at("03-12 00:05"), 2),
        (at("03-11 23:50"), at("03-12 00:15"), 2),
        (at("03-12 00:00"), at("03-12 00:25"), 2),
    ]
    with pytest.raises(ValueError, match="whole minutes"):
        temp_fail_stream(spark, tables, slide=timedelta(seconds=90))


def test_recent_temp_fail_spans_match_sql(spark, awkward):
    assert assert_matches_sql(
        recent_temp_fail_spans(spark, awkward),
        awkward,
        read_job_sql(recent_temp_fail_spans),
    )


def make_journal_batch(spark, queued: str = "", registered: str = ""):
    rows = [{"tapid": key, "oper_id": 1, "server_dttm": at("03-12")} for key in queued]
    return make_df(spark, "tap_temp", rows + [{"tapid": key} for key in registered])


def test_backlog_matches_pending_taps_to_registrations_incrementally(spark, out):
    backlog = Backlog(spark, out)
    backlog.record(make_journal_batch(spark, registered="xy"), 0)
    assert backlog.waiting().isEmpty()
    backlog.record(make_journal_batch(spark, queued="abx"), 1)
    assert values(backlog.waiting(), "tapid") == ["a", "b"]

    corrupt_parquet_files(out, "journal/*/*.parquet")
    assert values(backlog.waiting(), "tapid") == ["a", "b"]
    backlog.record(make_journal_batch(spark, queued="bc", registered="ac"), 2)
    assert values(Backlog(spark, out).waiting(), "tapid") == ["b"]


def test_late_queued_tap_is_looked_up_in_compacted_segments(spark, out):
    backlog = Backlog(spark, out, merge_every=2)
    for batch_id, key in enumerate("abcde"):
        backlog.record(make_journal_batch(spark, registered=key), batch_id)
    backlog.record(make_journal_batch(spark, registered="z"), 4)
    assert backlog.waiting().isEmpty()
    corrupt_parquet_files(out, "journal/0000000[0-3]-[12]-*/*.parquet")
    backlog.record(make_journal_batch(spark, queued="abcdez"), 5)
    assert values(backlog.waiting(), "tapid") == ["z"]


def write_lookup_tables(source, masked_pan: str) -> str:
    return source(
        card_token=[
            {"id": i, "token": f"T{i}", "masked_pan": masked_pan} for i in range(300)
        ],
        pay_window=[{"pwid": i, "vs": f"{i:03d}"} for i in range(300)],
    )


def test_small_batch_prunes_buckets_and_does_not_shuffle_lookup_tables(
    spark, source, out
):
    lookups = BucketedLookups(spark, write_lookup_tables(source, "99"), out).for_batch(
        0
    )
    batch = make_df(
        spark,
        "auth_tx",
        [{"uuid": "u", "token": "t7", "vs": "008", "timestmp": at("03-01")}],
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        report_df = lookups.report(batch)
        plan_nodes = [
            line.lstrip(" :+-") for line in get_physical_plan(report_df).splitlines()
        ]
        assert values(report_df, "card_id", "pwid") == [(7, 8)]
    plan_nodes = [
        node
        for node in plan_nodes
        if not node.startswith(("Filter", "Sort [", "Project"))
    ]
    scan_indices = [i for i, node in enumerate(plan_nodes) if "Bucketed: true" in node]
    assert len(scan_indices) == 2
    for i in scan_indices:
        assert (
            re.search(r"SelectedBucketsCount: 1 out of", plan_nodes[i])
            and "Exchange" not in plan_nodes[i - 1]
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_lookup_is_rebucketed_only_when_source_table_changes(spark, source, feeds, out):
    def run_report(tables, uuid):
        feeds.deliver(
            "auth_tx", [{"uuid": uuid, "token": "t1", "timestmp": at("03-01")}]
        )
        return values(
            daily_transactions_stream(spark, tables, feeds=feeds.path, out=out),
            "uuid",
            "masked_pan",
        )

    tables = write_lookup_tables(source, "old")
    run_report(tables, "first")
    window_files = snapshot_file_states(out, "*/lookups/pay_window/**/*.parquet")
    new_card = make_arrow_table(
        "card_token", [{"id": 1, "token": "T1", "masked_pan": "new"}]
    )
    pq.write_table(new_card, f"{tables}/card_token.parquet")
    assert run_report(tables, "second") == [("first", "old"), ("second", "new")]
    assert (
        window_files
        and snapshot_file_states(out, "*/lookups/pay_window/**/*.parquet")
        == window_files
    )
