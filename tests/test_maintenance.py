"""Tests for maintenance requests applied incrementally to a versioned copy, and repairs returned as change sets."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tapledger.examples import (
    chained_repairs_example,
    maintenance_requests_example,
    repair_change_set_example,
)
from tapledger.operators.denylist.maintenance import (
    denylist_bulk_add,
    denylist_bulk_remove,
)
from tapledger.operators.repairs import maintained_copy
from tapledger.operators.repairs.maintained_copy import MaintainedCopy
from tapledger.operators.repairs.requests import (
    Request,
    apply_maintenance_request,
    apply_maintenance_requests,
    chained_repairs,
)
from tapledger.plain_sql import read_job_sql
from tapledger.sources.tables import read_table
from tests.support import assert_matches_sql, at, snapshot_file_states, run_job, values


@pytest.fixture
def tables(source):
    list_rows = [
        ("deny_add", 1, " A"),
        ("deny_add", 1, "a"),
        ("deny_add", 1, "b"),
        ("deny_add", 9, "c"),
    ]
    list_rows += [("close_windows", 1, "a"), ("deny_remove", 1, "OLD")]
    window_rows = [
        (1, "A", "Debt"),
        (1, "a", "open"),
        (1, "a", None),
        (1, "b", "Debt"),
        (2, "a", "Open"),
    ]
    property_entry = {"property_key": "key", "value": "1"}
    return source(
        operators=[
            {"oper_id": 1, "code": "VELDRO"},
            {
                "oper_id": 2,
                "code": "OSKDRO",
                "properties": [property_entry] * 3 + [None],
            },
            {
                "oper_id": 3,
                "code": "DAXYLT",
                "properties": [property_entry],
                "aid_bins": [{"aid_bin": "99"}],
            },
        ],
        file_lines=[
            {"file": name, "folder": name, "oper_id": oper_id, "line": line}
            for name, oper_id, line in list_rows
        ],
        stoplist_inc=[{"oper_id": 1, "token": "old", "dttm": at("03-01"), "type": 1}]
        * 2,
        pay_window=[
            dict(zip(("pwid", "oper_id", "token", "stage"), (n, *row)))
            for n, row in enumerate(window_rows)
        ],
        tap=[{"tapid": "done"}],
        tap_temp=[
            {"tapid": "done", "oper_id": 1, "server_dttm": at("03-01 00:00:00.000001")}
        ]
        * 2
        + [{"tapid": "new"}],
    )


def test_interrupted_request_is_not_committed_and_can_be_retried(
    spark, tables, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    request_args = {"name": "case 7", "action": "close_open", "oper_id": 2, "out": out}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintained_copy, "write_note", raise_interrupted)
        apply_maintenance_request(spark, tables, **request_args)
    _, summary = run_job(apply_maintenance_request, spark, tables, **request_args)
    assert (summary["n_changed"], summary["version"]) == ({"case 7": 1}, 1)


@pytest.mark.parametrize("tables_of", ["awkward", "empty"])
@pytest.mark.parametrize(
    "example, job",
    [
        (maintenance_requests_example, apply_maintenance_requests),
        (chained_repairs_example, chained_repairs),
    ],
)
def test_request_sequence_matches_reference_sql(
    spark, request, as_if_large, tables_of, example, job
):
    source_dir = request.getfixturevalue(tables_of)
    assert (
        assert_matches_sql(example(spark, source_dir), source_dir, read_job_sql(job))
        or tables_of == "empty"
    )


def test_rejects_different_request_with_existing_name(spark, tables, tmp_path, out):
    def submit_request(**request_args):
        return run_job(
            apply_maintenance_request,
            spark,
            tables,
            name="daily",
            out=out,
            **request_args,
        )[1]

    (tokens_path := tmp_path / "lists" / "oper_id=1" / "tokens.txt").parent.mkdir(
        parents=True
    )
    tokens_path.write_text("x\ny\n")
    add_args = {
        "action": "deny_add",
        "lists": str(tmp_path / "lists"),
        "at": at("03-12"),
    }
    assert submit_request(**add_args)["n_changed"] == {"daily": 2}
    tokens_path.write_text("Y\n\nx\n")
    assert submit_request(**add_args)["status"] == 0

    conflict_summaries = [
        submit_request(action="close_open", oper_id=1),
        submit_request(**add_args | {"at": at("03-13")}),
    ]
    tokens_path.write_text("x\nz\n")
    for summary in [*conflict_summaries, submit_request(**add_args)]:
        assert (summary["status"], summary["version"], summary["n_changed"]) == (
            2,
            1,
            {},
        )
        assert "taken by another request" in summary["refused"]["daily"]


def test_unknown_operators_produce_warnings_without_copying_tables(spark, tables, out):
    requests = [
        Request("close", "close_open", operator="NOBODY"),
        Request("deny", "deny_add", at=at("03-12")),
    ]
    _, summary = run_job(
        apply_maintenance_requests, spark, tables, requests=requests, out=out
    )
    assert (summary["status"], summary["n_changed"]) == (1, {"close": 0, "deny": 2})
    assert summary["warnings"] == {
        "close": ["unknown operator NOBODY"],
        "deny": ["unknown operator in deny_add"],
    }
    assert not list(Path(out).glob("*/00000001-*/*.parquet"))


@pytest.mark.parametrize(
    "action, complaint",
    [("clone", "needs the operator to copy from"), ("reset_auth", "takes")],
)
def test_request_rejects_missing_or_unexpected_arguments(action, complaint):
    with pytest.raises(ValueError, match=complaint):
        Request("case", action, operator=1)


def test_bulk_jobs_and_requests_share_table_state(spark, tables, out):
    denylist_bulk_add(spark, tables, at=at("03-10"), out=out)
    result_df = apply_maintenance_request(
        spark, tables, name="again", action="deny_add", at=at("03-11"), out=out
    )
    assert values(
        result_df.filter("oper_id = 1"), "version", "n_log_rows", "n_denied"
    ) == [(2, 6, 3)]
    apply_maintenance_request(
        spark, tables, name="close", action="close_open", oper_id=2, out=out
    )
    _, summary = run_job(denylist_bulk_remove, spark, tables, at=at("03-12"), out=out)
    denylist_log_df = read_table(spark, summary["source"], "stoplist_inc")
    assert [timestamp.day for timestamp in values(denylist_log_df, "dttm")] == [
        1,
        1,
        10,
        10,
        11,
        11,
        12,
    ]
    assert values(
        read_table(spark, summary["source"], "pay_window").filter("oper_id = 2"),
        "stage",
    ) == ["Closed"]


@pytest.fixture
def to_repair(source):
    items = [
        ("26", "a"),
        ("26", "A"),
        ("27", "a"),
        ("26", "b"),
        ("27", "b"),
        ("28", "b"),
        ("26", "c"),
        ("27", "c"),
    ]
    return source(
        operators=[
            {
                "oper_id": 1,
                "code": "OSKDRO",
                "type": 4,
                "properties": [None, None],
                "aid_bins": [{"aid_bin": "9"}],
            },
            {"oper_id": 2, "code": "DAXYLT", "name": "kept"},
            {"oper_id": 3, "code": "BREYLT", "type": 1, "brand_params": [{}]},
        ],
        file_lines=[{"file": "list", "folder": "reset_auth", "line": "\u00a0A "}],
        card_token=[
            {"id": n, "oper_id": 1, "token": token, "last_ok_auth": at("03-01")}
            for n, token in enumerate("ab")
        ],
        clearing_day=[
            {"cld_id": str(n), "oper_id": 1, "business_date": date(2025, 2, n)}
            for n in (26, 27, 28)
        ],
        clearing_item=[
            {"cldi_id": str(n), "clearing_day_id": day, "token": token}
            for n, (day, token) in enumerate(items)
        ],
    )


def test_chained_repairs_are_cumulative_and_idempotent(spark, to_repair, out):
    steps_df, summary = run_job(chained_repairs_example, spark, to_repair, out=out)
    assert list(summary["n_changed"].values()) == [1, 3, 3, 1, 1]
    assert list(summary["tables"].values()) == [
        "card_token",
        *["clearing_item"] * 2,
        *["operators"] * 2,
    ]
    step_rows = values(steps_df)
    assert [row[4:] for row in step_rows[::3]] == [
        (0, 8, 0),
        (1, 8, 0),
        (1, 5, 1),
        *[(1, 2, 2)] * 3,
    ]
    assert [row[2:4] for row in step_rows[-9:]] == [
        (4, 3),
        (None, 0),
        (1, 1),
        (4, 3),
        (4, 3),
        (1, 1),
        *[(4, 3)] * 3,
    ]

    versioned_copy = MaintainedCopy.under(spark, to_repair, out)
    item_dfs = (
        read_table(spark, versioned_copy.source(version), "clearing_item")
        for version in (0, 2, 5)
    )
    initial, intermediate, final = (dict(values(df, "token", "vs")) for df in item_dfs)
    assert set(initial.values()) == {None} and intermediate["b"] is None
    assert intermediate["a"] == final["a"] == final["A"] != final["b"] and re.fullmatch(
        "[0-9a-f]{10}", final["b"]
    )
    assert values(read_table(spark, summary["source"], "operators"), "name") == [
        None,
        None,
        "kept",
    ]

    file_states = snapshot_file_states(out, "**/*")
    rerun_df, rerun_summary = run_job(
        chained_repairs_example, spark, to_repair, out=out
    )
    assert (values(rerun_df), rerun_summary, snapshot_file_states(out, "**/*")) == (
        step_rows,
        summary,
        file_states,
    )


def test_invalid_clone_is_rejected_and_reported_as_noop_step(spark, to_repair, out):
    pairs = [("OSKDRO", "NOBODY"), ("OSKDRO", 3), ("DAXYLT", 2)]
    requests = [
        Request(f"to {target}", "clone", original=original, operator=target)
        for original, target in pairs
    ]
    steps_df, summary = run_job(
        chained_repairs, spark, to_repair, requests=requests, out=out
    )
    assert (summary["status"], list(summary["refused"]), summary["version"]) == (
        2,
        ["to NOBODY", "to 2"],
        1,
    )
    assert values(steps_df.filter("oper_id = 3"), "step", "type") == [
        (0, 1),
        (1, 1),
        (2, 4),
        (3, 4),
    ]


def test_change_set_for_three_repairs_includes_deletes(spark, tables):
    changes_df, summary = run_job(repair_change_set_example, spark, tables)
    assert values(changes_df, *changes_df.columns[:5]) == [
        ("aid_bins", "delete", 3, "99", 1),
        ("pay_window", "update", 1, "1", 1),
        ("properties", "insert", 3, "key", 2),
        ("tap_temp", "delete", 1, "done", 2),
    ]
    [(old_row, new_row)] = values(
        changes_df.filter("table_name = 'tap_temp'"), "old_row", "new_row"
    )
    assert json.loads(old_row) == {
        "tapid": "done",
        "oper_id": 1,
        "server_dttm": "2025-03-01T00:00:00.000001",
    }
    assert new_row is None
    assert summary["n_rows"]["tap_temp"] == {"insert": 0, "update": 0, "delete": 2}


@pytest.mark.parametrize(
    "job", [maintenance_requests_example, repair_change_set_example]
)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).isEmpty()
