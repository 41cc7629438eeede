"""Tests for restating transaction reports after corrections and late-arriving records."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapledger.operators.reports.transaction_lines import (
    LINE_SCHEMA,
    TransactionLookups,
    line_digests,
)
from tapledger.operators.reports.transactions import (
    daily_transaction_report,
    restate_transaction_reports,
)
from tapledger.operators.transfers.loading import load_fare_tables
from tapledger.plans.skew import ROWS_PER_TASK
from tapledger.sinks import replacing
from tapledger.sources.tables import read_tables
from tests.support import (
    at,
    read_csv_rows,
    snapshot_file_states,
    corrupt_parquet_files,
    count_rows_read,
    run_job,
    settings,
    values,
)

REPORT_FILES_GLOB = "daily_transaction_report/report_date=*/oper_id=*/*.csv"


def auth(day: int, oper_id: int | None = 1, **columns) -> dict:
    keys = {
        "uuid": f"{day}/{oper_id}",
        "token": f"t{day}/{oper_id}",
        "vs": f"v{day}/{oper_id}",
    }
    return {
        **keys,
        "oper_id": oper_id,
        "amount": 1,
        "timestmp": at(f"02-{day:02d} 10:00"),
        **columns,
    }


def read_reports(output_dir: str) -> dict[str, list[dict]]:
    """Return the CSV rows of each report, keyed by its report_date/oper_id partition path."""
    return {
        "/".join(path.parts[-2:]): read_csv_rows(path)
        for path in Path(output_dir).glob("*/report_date=*/oper_id=*")
    }


def test_non_contiguous_corrections_rewrite_only_affected_reports_in_one_step(
    spark, source, out
):
    unchanged_auths = [auth(day, 2) for day in range(1, 29, 3)]
    initial_tables = source(
        auth_tx=[*unchanged_auths, *map(auth, (1, 4, 7, 10, 13, 15)), auth(19, None)]
    )
    daily_transaction_report(spark, initial_tables, out=out)
    unchanged_files = snapshot_file_states(
        out, REPORT_FILES_GLOB.replace("oper_id=*", "oper_id=2")
    )

    corrected_auths = [
        auth(1, amount=2),
        auth(4),
        auth(7),
        auth(10, resp_message=""),
        auth(19, None, rrn="007"),
    ]
    updated_tables = source(
        auth_tx=[*unchanged_auths, *corrected_auths, auth(13, timestmp=at("02-14"))],
        pay_window=[{"pwid": pwid, "vs": "v4/1"} for pwid in (1, 2)],
        card_token=[{"id": 1, "token": "T7/1"}],
    )
    result_df, run_info = run_job(
        restate_transaction_reports, spark, updated_tables, out=out
    )
    assert [
        (day.day, *rest) for day, *rest in values(result_df.filter("action != 'kept'"))
    ] == [
        (1, 1, 1, 1, 1, 1, "rewritten"),
        (4, 1, 1, 2, 1, 2, "rewritten"),
        (7, 1, 1, 1, 1, 1, "rewritten"),
        (10, 1, 1, 1, 0, 0, "rewritten"),
        (13, 1, 1, 0, 1, 0, "withdrawn"),
        (14, 1, 0, 1, 0, 1, "created"),
        (15, 1, 1, 0, 1, 0, "withdrawn"),
        (19, None, 1, 1, 0, 0, "rewritten"),
    ]
    assert set(values(result_df.filter("action = 'kept'").drop("report_date"))) == {
        (2, 1, 1, 0, 0, "kept")
    }
    assert (
        run_info["n_created"],
        len(run_info["rewritten"]),
        run_info["withdrawn"],
    ) == (1, 5, ["2025-02-13/1", "2025-02-15/1"])
    assert (
        len(unchanged_files) == len(unchanged_auths)
        and unchanged_files.items()
        <= snapshot_file_states(out, REPORT_FILES_GLOB).items()
    )
    assert len(list(Path(run_info["folder"], "_ledger").iterdir())) == 2

    rebuilt_df = daily_transaction_report(spark, updated_tables, out=f"{out}-fresh")
    assert read_reports(out) == read_reports(f"{out}-fresh")
    file_states = snapshot_file_states(out, "**/part-*")
    report_df, run_info = run_job(
        daily_transaction_report, spark, updated_tables, out=out
    )
    assert (
        values(report_df),
        run_info["n_days_written"],
        snapshot_file_states(out, "**/part-*"),
    ) == (values(rebuilt_df), 0, file_states)


def test_daily_run_detects_corrected_amount_and_late_arriving_window(
    spark, source, out
):
    daily_transaction_report(spark, source(auth_tx=[auth(1), auth(2)]), out=out)
    updated_tables = source(
        auth_tx=[auth(1, amount=2), auth(2)], pay_window=[{"pwid": 5, "vs": "v1/1"}]
    )
    report_df, run_info = run_job(
        daily_transaction_report, spark, updated_tables, out=out
    )
    assert values(report_df, "amount", "pwid") == [(1, None), (2, 5)]
    assert (run_info["n_days_written"], run_info["rewritten"]) == (1, ["2025-02-01/1"])


@pytest.mark.parametrize("amount_at_restart, action", [(2, "rewritten"), (1, "kept")])
def test_restatement_recovers_from_partial_write_even_if_source_reverts(
    spark, source, out, monkeypatch, amount_at_restart, action
):
    def make_tables(amount):
        return source(auth_tx=[auth(day, amount=amount) for day in (1, 2, 3)])

    def fail_move_on_second_day(session, path, new_path):
        if "_incoming" in path and "02-02" in path:
            raise InterruptedError
        original_move(session, path, new_path)

    daily_transaction_report(spark, make_tables(1), out=out)
    original_move = replacing.move
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replacing, "move", fail_move_on_second_day)
        restate_transaction_reports(spark, make_tables(2), out=out)
    assert len(read_reports(out)) == 2

    assert (
        values(
            restate_transaction_reports(spark, make_tables(amount_at_restart), out=out),
            "action",
        )
        == [action] * 3
    )
    assert [
        [line["amount"] for line in lines] for lines in read_reports(out).values()
    ] == [[str(amount_at_restart)]] * 3


def test_date_range_prunes_partitions_of_loaded_table(spark, source, out):
    tables = source(auth_tx=[auth(day) for day in (1, 2, 3)])
    loaded_dir = run_job(load_fare_tables, spark, tables, tables=["auth_tx"], out=out)[
        1
    ]["folder"]
    corrupt_parquet_files(loaded_dir, "*/stored_day=2025-02-03/*.parquet")
    report_df = daily_transaction_report(
        spark,
        [loaded_dir, tables],
        first_day=date.min,
        last_day=date(2025, 2, 2),
        out=out,
    )
    assert values(report_df, "uuid") == ["1/1", "2/1"]


def test_restatement_avoids_redundant_table_scans(spark, source, out):
    n_rows = 3000
    auths = [
        auth(1, uuid=f"u{number}", token=f"t{number}", vs=f"v{number}")
        for number in range(n_rows)
    ]
    cards = [{"id": number, "token": f"T{number}"} for number in range(n_rows)]
    windows = [{"pwid": number, "vs": f"v{number}"} for number in range(n_rows)]
    initial_tables = source(auth_tx=auths, card_token=cards[1:], pay_window=windows[1:])
    updated_tables = source(auth_tx=auths, card_token=cards, pay_window=windows)

    def count_scans(tables: str) -> int:
        return (
            count_rows_read(
                spark, lambda: restate_transaction_reports(spark, tables, out=out)
            )
            // n_rows
        )

    # Two scans of each of the three tables (summary, join) and two of the report lines (digests, file output).
    assert count_scans(initial_tables) == 8
    # Extra scans: the three tables and the lines to find candidate changes, the three tables to diff them, and two key lists.
    assert count_scans(updated_tables) == 15
    assert count_scans(updated_tables) == 3


@pytest.mark.parametrize("large", [False, True])
def test_restatement_preserves_null_keys_and_duplicate_rows(
    request, spark, source, out, large
):
    if large:
        request.getfixturevalue("as_if_large")
    auths = [
        auth(1),
        auth(1),
        auth(2, None),
        auth(3, token=None, vs=None),
        auth(4, timestmp=None),
    ]
    restate_transaction_reports(spark, source(auth_tx=auths), out=out)
    updated_tables = source(
        auth_tx=auths,
        card_token=[{"id": 1, "token": "T1/1"}, {"id": 1, "token": "T1/1"}, {"id": 2}],
        pay_window=[{"vs": "v2/None", "open_dttm": at("02-02")}, {"pwid": 1}],
    )
    assert [
        (day.day, *rest)
        for day, *rest in values(
            restate_transaction_reports(spark, updated_tables, out=out)
        )
    ] == [
        (1, 1, 2, 4, 2, 4, "rewritten"),
        (2, None, 1, 1, 0, 0, "rewritten"),
        (3, 1, 1, 1, 0, 0, "kept"),
    ]


def test_report_exceeding_rows_per_task_is_split_into_multiple_files(
    spark, source, out
):
    auths = [auth(1, uuid=f"{number:03d}") for number in range(100)]
    with settings(spark, {ROWS_PER_TASK: "12"}):
        daily_transaction_report(spark, source(auth_tx=[*auths, auth(2)]), out=out)
    assert (
        len(
            snapshot_file_states(
                out,
                REPORT_FILES_GLOB.replace("report_date=*", "report_date=2025-02-01"),
            )
        )
        > 1
    )
    assert [
        line["uuid"] for line in read_reports(out)["report_date=2025-02-01/oper_id=1"]
    ] == [row["uuid"] for row in auths]


def test_digest_ignores_row_order_and_detects_column_changes_and_duplicates(
    spark, awkward
):
    auths_df, *lookup_dfs = read_tables(
        spark, awkward, "auth_tx", "card_token", "pay_window", "operators"
    )
    lookups = TransactionLookups.of_tables(*lookup_dfs)
    lines_df = lookups.report(auths_df).checkpoint()
    digests = values(line_digests(lines_df))
    assert (
        digests
        == values(line_digests(lines_df.orderBy(F.desc("uuid"))))
        == values(lookups.digests(auths_df))
    )
    assert not set(digests) & set(values(line_digests(lines_df.union(lines_df))))
    for name in LINE_SCHEMA.names:
        assert (
            values(
                line_digests(
                    lines_df.withColumn(name, F.when(F.lit(False), F.col(name)))
                )
            )
            != digests
        ), name
    swapped_df = lines_df.withColumns({"brand": F.col("rrn"), "rrn": F.col("brand")})
    assert values(line_digests(lines_df.filter("brand IS NULL"))) != values(
        line_digests(swapped_df.filter("rrn IS NULL"))
    )
