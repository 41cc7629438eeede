"""Tests for lookup job options and result ordering."""

from datetime import date

from tapledger.operators.lookups.ad_hoc import run_sql
from tapledger.operators.lookups.clearing import clearing_days_like
from tapledger.operators.lookups.taps import oldest_pending_taps, taps_by_terminal_range
from tapledger.operators.lookups.transactions import (
    outbound_transactions,
    recent_declines,
    registration_counts,
)
from tapledger.operators.lookups.transit_operators import find_operators
from tests.support import at, make_df, collect_in_order, values


def test_ad_hoc_sql_exposes_database_tables_and_is_case_insensitive(spark, source):
    source_dir = source(
        operators=[{"oper_id": 1, "code": "A", "terminals": [{"id": "T1"}]}],
        card_token=[{"id": 1, "token": "AA", "masked_pan": "991"}],
        pay_window=[{"pwid": 1, "oper_id": 1, "token": "aa", "stage": "DebtFinal"}],
    )
    statement = """
        SELECT code, masked_pan, terminal.id
        FROM pay_window w JOIN token t ON t.token = w.token
        JOIN operator o ON o.oper_id = w.oper_id JOIN terminal ON terminal.oper_id = o.oper_id
        WHERE stage IN ('debtFinal', 'debt')"""
    assert values(run_sql(spark, source_dir, statement=statement)) == [
        ("A", "991", "T1")
    ]


def test_find_operators_ignores_omitted_search_criteria(spark):
    operators_df = make_df(
        spark, "operators", [{"oper_id": 1, "name": "Žlutá"}, {"oper_id": 2}]
    )
    assert values(
        find_operators(operators_df, name="ŽLUTÁ"), "matched_by", "oper_id"
    ) == [("name", 1)]


def test_terminal_taps_sort_in_both_directions_with_inclusive_midnight_cutoff(
    spark, source
):
    times = {"a": "03-10", "c": "03-01", "b": "03-01", "late": "03-10 00:00:01"}
    source_dir = source(
        tap=[
            {"tapid": key, "term_id": "T", "server_dttm": at(time)}
            for key, time in times.items()
        ]
        * 2
    )
    assert collect_in_order(
        taps_by_terminal_range(spark, source_dir, term_id="T"), "position", "tapid"
    ) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert collect_in_order(
        taps_by_terminal_range(spark, source_dir, term_id="T", oldest_first=True),
        "tapid",
    ) == ["b", "c", "a"]


def test_pending_taps_returns_ten_oldest_or_newest(spark, source):
    times = [None, *[at(f"03-{day:02d}") for day in range(1, 13)]]
    source_dir = source(
        tap_temp=[{"oper_id": 1, "server_dttm": time} for time in times]
    )
    assert [
        time
        for _, time in values(
            oldest_pending_taps(spark, source_dir), "position", "server_dttm"
        )
    ] == times[:10]
    newest_df = oldest_pending_taps(spark, source_dir, newest=True)
    assert [time for _, time in values(newest_df, "position", "server_dttm")] == times[
        ::-1
    ][:10]


def test_clearing_days_match_case_insensitively_and_sort_case_sensitively(
    spark, source
):
    source_dir = source(
        clearing_day=[
            {"cld_id": cld_id} for cld_id in ("1-Payment", "1-PAYMENT", "11-PAYMENT")
        ]
    )
    assert collect_in_order(
        clearing_days_like(spark, source_dir, pattern="_-pay%"), "cld_id"
    ) == ["1-PAYMENT", "1-Payment"]


def test_recent_declines_excludes_null_response_codes_and_other_operators(
    spark, source
):
    responses = [(1, 0), (1, 51), (1, None), (2, 5)]
    auths = [
        {
            "uuid": str(code),
            "oper_id": oper_id,
            "resp_code": code,
            "timestmp": at("02-01"),
        }
        for oper_id, code in responses
    ]
    assert values(
        recent_declines(spark, source(auth_tx=auths), oper_ids=[1], as_of=at("02-02")),
        "resp_code",
    ) == [51]


def test_outbound_transactions_keeps_stuck_rows_without_matching_operator(
    spark, source
):
    transactions = [
        {"token": str(n), "operator_id": n, "status": status}
        for n, status in enumerate(["UNKNOWN", "unknown", "sent"])
    ]
    source_dir = source(
        tx_to_send=transactions, operators=[{"oper_id": 1, "code": "A"}]
    )
    assert values(outbound_transactions(spark, source_dir), "token", "code") == [
        ("0", None),
        ("1", "A"),
    ]


def test_registration_counts_by_month_and_for_single_merchant(spark, source):
    times = ["02-01", "02-28 23:59:59.9", "03-01"]
    source_dir = source(
        registration=[
            {"reg_id": 1, "merchant_code": "M", "created": at(time)} for time in times
        ]
    )
    assert values(registration_counts(spark, source_dir)) == [
        ("M", date(2025, 2, 1), 2),
        ("M", date(2025, 3, 1), 1),
    ]
    assert values(
        registration_counts(spark, source_dir, merchant="M", start=at("02-02"))
    ) == [2]
    assert values(registration_counts(spark, source_dir, merchant="other")) == [0]
