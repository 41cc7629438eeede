"""Tests for reports: hand-calculated results and output files."""

from datetime import date
from pathlib import Path

import pytest

from tapledger.operators.reports import transactions as transaction_reports
from tapledger.operators.reports.day_closing import day_closing_report
from tapledger.operators.reports.debts import daily_debt_report, debt_auth_report
from tapledger.operators.reports.monthly import (
    active_terminal_report,
    monthly_operator_report,
)
from tapledger.operators.reports.refunds import daily_refund_report
from tapledger.operators.reports.transactions import daily_transaction_report
from tests.support import at, read_csv_rows, run_job, values


def make_debt_row(pwid, **columns):
    defaults = {
        "oper_id": 1,
        "token": "aa",
        "stage": "Debt",
        "amount_to_settle": 100,
        "open_dttm": at(f"02-{pwid:02d}"),
    }
    return {"pwid": pwid, **defaults, **columns}


def read_csv_column(folder, column):
    return [row[column] for row in read_csv_rows(folder)]


def test_total_debt_sums_rounded_amounts_and_appears_on_first_row(spark, source, out):
    windows = [
        make_debt_row(n, amount_to_settle=amount, vs="007")
        for n, amount in enumerate([0, 49, 50, 150, 250], start=1)
    ]
    _, run_info = run_job(daily_debt_report, spark, source(pay_window=windows), out=out)
    report_dir = Path(run_info["folder"], "oper_id=1")
    assert run_info["folder"].endswith("report_date=2025-03-12")
    assert read_csv_column(report_dir, "amount") == ["3", "2", "1", "0"]
    assert read_csv_column(report_dir, "total_debt") == ["6", "", "", ""]
    assert set(read_csv_column(report_dir, "prn")) == {"007"}


def test_cleared_before_ignores_payment_date_but_requires_same_operator(spark, source):
    paid = {"stage": "CLOSED", "amount_settled": 1}
    windows = [
        make_debt_row(1),
        make_debt_row(9, token="AA", **paid),
        make_debt_row(2, token="bb"),
        make_debt_row(3, token="bb", oper_id=2, **paid),
    ]
    report_df = daily_debt_report(spark, source(pay_window=windows))
    assert values(report_df, "pwid", "cleared_before") == [(1, "YES"), (2, "NO")]


def test_debt_reports_use_different_stage_filters_and_card_join_keys(spark, source):
    tables = source(
        pay_window=[
            make_debt_row(1, stage="DebtSettled", token_id=7),
            make_debt_row(2, stage="DebtManual", token_id=7),
        ],
        card_token=[
            {"id": 7, "token": "aa", "masked_pan": "own"},
            {"id": 8, "token": "AA", "masked_pan": "twin"},
        ],
    )
    assert values(daily_debt_report(spark, tables), "pwid", "masked_pan") == [
        (1, "own"),
        (1, "twin"),
    ]
    assert values(debt_auth_report(spark, tables), "pwid", "masked_pan", "uuid") == [
        (2, "own", None)
    ]


def test_rerun_for_one_operator_overwrites_only_its_partition(spark, source, out):
    daily_debt_report(
        spark,
        source(pay_window=[make_debt_row(1), make_debt_row(2, oper_id=2)]),
        out=out,
    )
    _, run_info = run_job(daily_debt_report, spark, source(), oper_ids=[1], out=out)
    [only_row] = read_csv_rows(Path(run_info["folder"], "oper_id=1"))
    assert {name: value for name, value in only_row.items() if value} == {
        "total_debt": "0"
    }
    assert read_csv_column(Path(run_info["folder"], "oper_id=2"), "pwid") == ["2"]


def test_debt_auth_report_is_sorted_by_time_and_cleared_by_empty_rerun(
    spark, source, out
):
    attempts = [
        (1, "02-09", "second"),
        (2, "02-03", "third"),
        (1, "02-02", ' first, "a"\nb '),
    ]
    auths = [
        {
            "uuid": f"u{n}",
            "pay_window_id": pwid,
            "timestmp": at(day),
            "resp_message": message,
        }
        for n, (pwid, day, message) in enumerate(attempts)
    ]
    _, run_info = run_job(
        debt_auth_report,
        spark,
        source(pay_window=[make_debt_row(2), make_debt_row(1)], auth_tx=auths),
        out=out,
    )
    report_dir = Path(run_info["folder"], "oper_id=1")
    assert read_csv_column(report_dir, "resp_message") == [
        ' first, "a"\nb ',
        "second",
        "third",
    ]
    debt_auth_report(spark, source(), oper_ids=[1], out=out)
    assert read_csv_rows(report_dir) == []


def test_duplicate_reference_fans_out_transactions_unless_joined_on_operator(
    spark, source
):
    tables = source(
        auth_tx=[
            {"uuid": vs, "oper_id": 1, "vs": vs, "timestmp": at("03-11 23:59:59.5")}
            for vs in ("x", "y")
        ],
        pay_window=[make_debt_row(1, vs="x"), make_debt_row(2, vs="x", oper_id=2)],
    )
    assert values(daily_transaction_report(spark, tables), "uuid", "vs", "pwid") == [
        ("x", "x", 1),
        ("x", "x", 2),
        ("y", None, None),
    ]
    same_operator_df = daily_transaction_report(spark, tables, same_operator=True)
    assert values(same_operator_df, "uuid", "pwid") == [("x", 1), ("y", None)]


def test_transaction_report_resumes_after_interruption(spark, source, out, monkeypatch):
    times = [f"02-0{day} {hour}:00" for day in range(1, 6) for hour in (10, 11)]
    tables = source(
        auth_tx=[{"uuid": time, "oper_id": 1, "timestmp": at(time)} for time in times]
    )
    job_kwargs = {
        "first_day": date(2025, 2, 1),
        "last_day": date(2025, 2, 5),
        "days_per_step": 2,
        "out": out,
    }
    original_line_digests = transaction_reports.line_digests

    def fail_before_committing_second_step(lines_df):
        if date(2025, 2, 3) in values(lines_df, "report_date"):
            raise InterruptedError
        return original_line_digests(lines_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            transaction_reports, "line_digests", fail_before_committing_second_step
        )
        daily_transaction_report(spark, tables, **job_kwargs)

    report_df, run_info = run_job(daily_transaction_report, spark, tables, **job_kwargs)
    assert run_info["n_days_written"] == 3
    assert values(report_df, "uuid") == times
    for day in range(1, 6):
        report_dir = Path(
            run_info["folder"], f"report_date=2025-02-0{day}", "oper_id=1"
        )
        assert read_csv_column(report_dir, "uuid") == [
            f"02-0{day} 11:00",
            f"02-0{day} 10:00",
        ]
    assert (
        run_job(daily_transaction_report, spark, tables, **job_kwargs)[1][
            "n_days_written"
        ]
        == 0
    )
    daily_transaction_report(
        spark, source(), **job_kwargs | {"first_day": date(2025, 2, 5)}, rewrite=True
    )
    assert read_csv_column(report_dir, "uuid") == []


def test_late_arriving_authorisation_rewrites_only_its_date_partition(
    spark, source, out
):
    job_kwargs = {
        "first_day": date(2025, 2, 1),
        "last_day": date(2025, 2, 3),
        "out": out,
    }
    auths = [
        {"uuid": day, "oper_id": 1, "timestmp": at(day)}
        for day in ("02-01", "02-02", "02-03")
    ]
    daily_transaction_report(spark, source(auth_tx=auths), **job_kwargs)
    late_auths = [
        {"uuid": f"late {oper_id}", "oper_id": oper_id, "timestmp": at("02-02 09:00")}
        for oper_id in (1, 2)
    ]
    report_df, run_info = run_job(
        daily_transaction_report,
        spark,
        source(auth_tx=auths + late_auths),
        **job_kwargs,
    )

    def read_written_uuids():
        return sorted(
            uuid
            for report_dir in Path(run_info["folder"]).glob("*=*/*=*")
            for uuid in read_csv_column(report_dir, "uuid")
        )

    assert run_info["n_days_written"] == 1
    assert (
        read_written_uuids()
        == values(report_df, "uuid")
        == ["02-01", "02-02", "02-03", "late 1", "late 2"]
    )
    daily_transaction_report(
        spark, source(auth_tx=auths[:2]), oper_ids=[1], **job_kwargs
    )
    assert read_written_uuids() == ["02-01", "02-02", "late 2"]


def test_debt_report_stays_within_spark_job_limit(spark, data_dir):
    spark.sparkContext.setJobGroup("debt report", "counted by a test")
    try:
        daily_debt_report(spark, str(data_dir / "sf0.01"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("debt report")) <= 16
    )


def test_refund_matches_latest_charge_and_rerun_overwrites_date_range(
    spark, source, out
):
    def make_auth_row(uuid, operation, day):
        return {
            "uuid": uuid,
            "pay_window_id": 1,
            "operation": operation,
            "resp_code": 0,
            "timestmp": at(day),
        }

    charges = [
        make_auth_row("a", "SALE", "02-01"),
        make_auth_row("c", "sale", "02-02"),
        make_auth_row("b", "SALE", "02-02"),
        make_auth_row("d", "SALE", "02-03"),
    ]
    refunds = [
        make_auth_row("r2", "REFUND", "02-02"),
        make_auth_row("r3", "REFUND", "02-03"),
        make_auth_row("r4", "REFUND", "02-04"),
    ]
    daily_refund_report(spark, source(auth_tx=charges + refunds), out=out)
    date_range = {"first_day": date(2025, 2, 3), "last_day": date(2025, 2, 4)}
    _, run_info = run_job(
        daily_refund_report, spark, source(auth_tx=refunds[:2]), **date_range, out=out
    )
    report_dirs = [
        Path(run_info["folder"], f"report_date=2025-02-0{day}") for day in (2, 3, 4)
    ]
    assert [
        read_csv_column(report_dir, "charge_uuid") for report_dir in report_dirs
    ] == [["b"], [""], []]


def test_day_closing_deduplicates_windows_across_clearing_runs(spark, source, out):
    stages = {"1-0001": None, "1-FINAL": "Closed", "1-Payment": "ToSend"}
    runs = [
        {
            "cld_id": key,
            "oper_id": 1,
            "business_date": date(2025, 3, 1),
            "clearing_stage": stage,
        }
        for key, stage in stages.items()
    ]
    items = [
        {"cldi_id": key, "clearing_day_id": key, "paywindow_id": 1} for key in stages
    ]
    _, run_info = run_job(
        day_closing_report,
        spark,
        source(clearing_day=runs, clearing_item=items, pay_window=[make_debt_row(1)]),
        out=out,
    )
    [row] = read_csv_rows(Path(run_info["folder"], "business_date=2025-03-01"))
    assert list(row.values()) == ["1", "", "", "tosend", "1", "1", "100", "0"]


def test_monthly_reports_filter_by_month_and_overwrite_on_rerun(spark, source, out):
    times = ["01-01", "01-31 23:59:59.999", "02-01"]
    tables = source(
        operators=[
            {"oper_id": 1, "terminals": [{"id": "T1"}, {"id": "T2"}]},
            {"oper_id": 2},
        ],
        tap=[
            {"tapid": time, "oper_id": 1, "term_id": "T1", "server_dttm": at(time)}
            for time in times * 2
        ],
    )
    for _ in range(2):
        _, operator_run_info = run_job(
            monthly_operator_report,
            spark,
            tables,
            month=date(2025, 1, 15),
            oper_ids=[1],
            out=out,
        )
        _, terminal_run_info = run_job(
            active_terminal_report, spark, tables, month=date(2025, 1, 15), out=out
        )
    assert read_csv_column(operator_run_info["folder"], "n_taps") == ["2"]
    assert read_csv_column(
        Path(terminal_run_info["folder"], "oper_id=1"), "status"
    ) == ["active", "idle"]
    assert read_csv_column(
        Path(terminal_run_info["folder"], "oper_id=1"), "n_days"
    ) == ["2", "0"]
