"""Tests for loading, upserting and republishing."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapledger.examples import FEBRUARY, republish_audits_example
from tapledger.operators.lookups.transactions import recent_declines
from tapledger.operators.transfers import republishing
from tapledger.operators.transfers.loading import (
    load_fare_tables,
    merge_window_changes,
    upsert_windows,
)
from tapledger.operators.transfers.republishing import (
    parse_operator_list,
    republish_extract,
    resend_unpublished,
)
from tapledger.sources.tables import MissingColumnError, read_table
from tests.support import make_arrow_table, at, run_job, values


def test_load_cleans_rows_keeps_unknown_columns_and_overwrites_only_affected_partitions(
    spark, source, out
):
    def load(rows):
        tables = source()
        windows = make_arrow_table("pay_window", rows).append_column(
            "note", pa.array(["kept"] * len(rows))
        )
        pq.write_table(windows, f"{tables}/pay_window.parquet")
        return run_job(load_fare_tables, spark, tables, tables=["pay_window"], out=out)

    first_window = {
        "pwid": 1,
        "token": "AA",
        "stage": "debtFINAL",
        "open_dttm": at("02-01"),
    }
    load(
        [
            first_window,
            {"pwid": 2, "stage": "voided"},
            {"pwid": 3, "open_dttm": at("02-02")},
        ]
    )
    counts, summary = load([{"pwid": 4, "open_dttm": at("02-02")}] * 2)
    assert values(counts) == [("pay_window", date(2025, 2, 2), 2, 1, 0)]
    assert values(
        read_table(spark, summary["folder"], "pay_window"),
        "pwid",
        "token",
        "stage",
        "note",
    ) == [
        (1, "aa", "DebtFinal", "kept"),
        (2, None, "voided", "kept"),
        (4, None, None, "kept"),
    ]


def test_load_writes_nothing_if_required_column_is_missing(spark, source, out):
    tables = source(tap=[{"tapid": "t"}])
    pq.write_table(
        make_arrow_table("stoplist_inc", []).drop_columns("dttm"),
        f"{tables}/stoplist_inc.parquet",
    )
    with pytest.raises(MissingColumnError, match="dttm"):
        load_fare_tables(spark, tables, out=out)
    assert not Path(out).exists()


def test_job_prunes_date_partitions_of_loaded_table(spark, source, out):
    auths = [
        {"uuid": day, "resp_code": 5, "timestmp": at(day)}
        for day in ("01-31", "02-01", "03-12")
    ]
    _, summary = run_job(load_fare_tables, spark, source(auth_tx=auths), out=out)
    # Corrupt this partition so that scanning it would fail. The first file stays intact for schema inference.
    next(
        Path(summary["folder"], "auth_tx.parquet", "stored_day=2025-02-01").glob(
            "*.parquet"
        )
    ).write_text("unreadable")
    assert values(recent_declines(spark, summary["folder"]), "uuid") == ["03-12"]
    assert read_table(spark, summary["folder"], "tap").isEmpty()


def test_upserts_are_order_independent_and_resume_after_interruption(spark, out):
    base_df = spark.createDataFrame(
        [(1, "Open", None), (2, "Open", None)],
        "pwid bigint, stage string, changed_dttm timestamp_ntz",
    )
    schema = f"{base_df.schema.toDDL()}, change_id string"
    early_df = spark.createDataFrame(
        [(1, "Debt", at("03-01"), "z"), (3, "Debt", at("03-01"), "b")], schema
    )
    late_df = spark.createDataFrame(
        [(1, None, at("03-02"), "a"), (3, "Closed", at("03-01"), "c")], schema
    )

    def yield_batch_then_fail():
        yield "early", early_df
        raise InterruptedError

    expected = [(1, None), (2, "Open"), (3, "Closed")]
    batches = [("late", late_df), ("early", early_df), ("early again", early_df)]
    assert (
        values(upsert_windows(base_df, batches, f"{out}/a"), "pwid", "stage")
        == expected
    )
    with pytest.raises(InterruptedError):
        upsert_windows(base_df, yield_batch_then_fail(), f"{out}/b")
    reordered_batches = [("late", late_df), ("early", early_df.limit(0))]
    assert (
        values(upsert_windows(base_df, reordered_batches, f"{out}/b"), "pwid", "stage")
        == expected
    )


def test_late_change_batch_is_merged_even_if_its_filename_sorts_first(
    spark, source, tmp_path, out
):
    tables = source(pay_window=[{"pwid": 1, "stage": "Open"}])
    (tmp_path / "changes").mkdir()
    for pwid, expected in [(1, [(1, "Debt")]), (2, [(1, "Debt"), (2, "Debt")])]:
        batch = make_arrow_table("pay_window", [{"pwid": pwid, "stage": "Debt"}])
        batch = batch.append_column("changed_dttm", [[at("03-01")]]).append_column(
            "change_id", [["a"]]
        )
        pq.write_table(batch, tmp_path / "changes" / f"{9 - pwid}.parquet")
        merged_df = merge_window_changes(
            spark, tables, changes=str(tmp_path / "changes"), out=out
        )
        assert values(merged_df, "pwid", "stage") == expected


def test_parse_operator_list_accepts_ids_or_codes():
    assert parse_operator_list(" 7, 3,7") == [3, 7]
    assert parse_operator_list("B,A_1") == ["A_1", "B"]


@pytest.mark.parametrize("operators", ["", "1,,2", "1,abc", "1;2", "1 2", "3O1"])
def test_rejects_malformed_operator_list_before_writing(spark, empty, out, operators):
    with pytest.raises(ValueError, match="comma-separated"):
        republish_extract(spark, empty, operators=operators, **FEBRUARY, out=out)
    assert not Path(out).exists()


def assert_round_trip(messages, topic, source_df, key_col):
    records_by_key = {str(row[key_col]): row.asDict() for row in source_df.collect()}
    topic_messages = messages.filter(messages.topic == topic).collect()
    assert topic_messages
    for message in topic_messages:
        payload = json.loads(message.value)
        for name, value in records_by_key[message.message_key].items():
            if not name.endswith(("properties", "params", "bins", "terminals")):
                assert value == (
                    type(value).fromisoformat(payload[name])
                    if isinstance(value, (date, datetime))
                    else payload[name]
                )


def test_republished_records_round_trip_and_restart_completes_outbox(
    spark, awkward, out
):
    messages, summary = run_job(
        republish_extract, spark, awkward, operators="301,302,555", **FEBRUARY, out=out
    )
    message_rows = values(messages)
    for topic, table, key_col in [
        ("operators", "operators", "oper_id"),
        ("authtxs", "auth_tx", "uuid"),
        ("clearing-items", "clearing_item", "cldi_id"),
    ]:
        assert_round_trip(messages, topic, read_table(spark, awkward, table), key_col)
    assert (summary["status"], summary["unknown_operators"]) == (1, [555])
    assert sum(
        n for topics in summary["n_messages"].values() for n in topics.values()
    ) == len(message_rows)

    for file in Path(summary["outbox"], "topic=taps").glob("*.parquet"):
        file.unlink()
    assert (
        values(
            republish_extract(spark, awkward, operators="302, 301", **FEBRUARY, out=out)
        )
        == message_rows
    )


@pytest.fixture
def deliver(spark, monkeypatch):
    """Provide a function that delivers a store's outbox to a list instead of Kafka and returns the sent records."""

    def deliver_to_list(store):
        sent = []
        monkeypatch.setattr(
            republishing,
            "send_to_kafka",
            lambda df, *_: sent.extend(values(df, "value")),
        )
        assert sum(
            values(
                republishing.deliver_outbox(spark, store, servers="unused"),
                "n_messages",
            )
        ) == len(sent)
        return [json.loads(value) for value in sent]

    return deliver_to_list


def test_audit_records_are_filtered_by_operator_and_time_and_delivered(
    spark, source, out, deliver
):
    records = [
        (7, 1, "02-28 18:00"),
        (7, 1, "02-28 18:00"),
        (8, 1, "02-28 18:00:01"),
        (9, 2, "02-02"),
    ]
    tables = source(operators=[{"oper_id": 1}, {"oper_id": 2}])
    audits = make_arrow_table(
        "audit_record",
        [
            {"audit_id": audit_id, "oper_id": oper_id, "dttm": at(time)}
            for audit_id, oper_id, time in records
        ],
    )
    pq.write_table(
        audits.append_column("changes", [[[{"field": "stage"}]] * 4]),
        f"{tables}/audit_record.parquet",
    )
    job_args = {
        "operators": "1",
        "entities": ["audits", "operators"],
        **FEBRUARY,
        "out": out,
    }
    messages, summary = run_job(republish_extract, spark, tables, **job_args)
    assert values(messages, "topic", "message_key") == [
        ("audits", "7"),
        ("operators", "1"),
    ]
    assert summary["n_messages"] == {1: {"audits": 1, "operators": 1}}
    assert deliver(summary["store"])[0]["changes"] == [{"field": "stage"}]
    with pytest.raises(ValueError, match="choose entities"):
        republish_extract(spark, tables, **job_args | {"entities": ["audit"]})


def test_audit_records_round_trip_through_json_messages(spark, source):
    change = {"field": "007", "old_value": "", "new_value": None}
    extra_fields = [
        ([change, None, change], '{"a": 1}'),
        ([], 'quote " slash \\ bell \x07 é\n'),
        (None, ""),
    ]
    records = [
        {
            "audit_id": audit_id,
            "oper_id": 1,
            "dttm": at("02-02 10:00:00.000001"),
            "changes": changes,
            "note": note,
        }
        for audit_id, (changes, note) in enumerate(extra_fields)
    ]
    tables = source(operators=[{"oper_id": 1, "code": "VELDRO"}])
    pq.write_table(pa.Table.from_pylist(records), f"{tables}/audit_record.parquet")
    payloads = [
        json.loads(value)
        for _, value in values(
            republish_audits_example(spark, tables), "message_key", "value"
        )
    ]
    assert [
        record | {"dttm": datetime.fromisoformat(record["dttm"])} for record in payloads
    ] == records


def test_resend_excludes_previously_delivered_messages(spark, source, out, deliver):
    for pwid in (1, 2):
        _, summary = run_job(
            resend_unpublished, spark, source(pay_window=[{"pwid": pwid}]), out=out
        )
        assert [record["pwid"] for record in deliver(summary["store"])] == [pwid]


@pytest.mark.parametrize(
    "merge, stages, shrunk",
    [
        (False, ["Debt"], {"pay_window": [date(2025, 2, 1)]}),
        (True, ["Debt", "Open"], {}),
    ],
)
def test_load_merges_late_row_or_reports_shrunk_partition(
    spark, source, out, merge, stages, shrunk
):
    windows = [
        {"pwid": pwid, "stage": "Open", "open_dttm": at("02-01")} for pwid in (1, 2)
    ]
    for rows in (windows, [{**windows[0], "stage": "Debt"}]):
        _, summary = run_job(
            load_fare_tables,
            spark,
            source(pay_window=rows),
            tables=["pay_window"],
            merge=merge,
            out=out,
        )
    assert values(read_table(spark, summary["folder"], "pay_window"), "stage") == stages
    assert (summary["status"], summary["shrunk_days"]) == (len(shrunk), shrunk)


@pytest.mark.parametrize("failing_step", ["write_outbox", "write_snapshot"])
def test_records_are_marked_published_only_after_outbox_write(
    spark, awkward, out, monkeypatch, failing_step
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(republishing, failing_step, interrupt)
        resend_unpublished(spark, awkward, out=out)
    assert not list(Path(out).glob("*/*snapshot*"))

    messages, summary = run_job(resend_unpublished, spark, awkward, out=out)
    assert_round_trip(messages, "taps", read_table(spark, awkward, "tap"), "tapid")
    rerun_messages, summary = run_job(
        resend_unpublished, spark, summary["snapshot"], out=out
    )
    assert rerun_messages.isEmpty()
    assert values(spark.read.parquet(summary["outbox"]), *messages.columns) == values(
        messages
    )
