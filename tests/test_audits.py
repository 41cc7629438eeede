"""Tests for audits and debt analyses against hand-computed results."""

from tapledger.operators.audits.coverage import clearing_coverage_audit
from tapledger.operators.audits.payment_references import (
    duplicate_reference_windows,
    reference_collision_groups,
)
from tapledger.operators.audits.publishing import publish_status_audit
from tapledger.operators.audits.settlement import unsettled_closed_tokens
from tapledger.operators.debts.accounts import card_account_groups
from tapledger.operators.debts.first_taps import first_tap_debts
from tests.support import at, collect_in_order, values


def test_duplicate_reference_in_period_includes_older_windows(spark, source):
    windows = [
        (1, "x", "02-02"),
        (1, "x", "02-03"),
        (1, "x", "01-01"),
        (1, "y", "02-02"),
        (2, "y", "02-02"),
    ]
    windows += [(1, None, "02-02")] * 2
    source_dir = source(
        pay_window=[
            {"pwid": n, "oper_id": o, "vs": vs, "open_dttm": at(day)}
            for n, (o, vs, day) in enumerate(windows)
        ]
    )
    assert collect_in_order(duplicate_reference_windows(spark, source_dir), "pwid") == [
        1,
        0,
        2,
    ]
    assert collect_in_order(
        duplicate_reference_windows(spark, source_dir, limit=1), "pwid"
    ) == [1]


def test_collisions_are_grouped_transitively_per_operator(spark, source):
    windows = [
        (1, "c", "x"),
        (1, "b", "x"),
        (1, "B", "y"),
        (1, "a", "y"),
        (1, "a", "y"),
        (1, "a", "own"),
        (1, "A", "own"),
        (2, "d", "x"),
    ]
    source_dir = source(
        pay_window=[
            {"pwid": n, "oper_id": o, "token": token, "vs": vs}
            for n, (o, token, vs) in enumerate(windows)
        ]
    )
    assert values(reference_collision_groups(spark, source_dir)) == [
        (1, token, "a", 3, 2, 5) for token in "abc"
    ]


def test_account_group_includes_debt_of_replaced_card(spark, source):
    source_dir = source(
        card_token=[
            {"id": 1, "token": "a", "par_reader": "P"},
            {"id": 2, "token": "d", "par_reader": ""},
        ],
        tap=[
            {"tapid": token + par, "token": token, "par": par}
            for token, par in [("B", "P"), ("b", "Q"), ("c", "Q"), ("e", "")]
        ],
        pay_window=[{"pwid": 1, "token": "C", "stage": "debt"}],
    )
    assert values(card_account_groups(spark, source_dir)) == [
        ("a", "a", 3, 0, 1),
        ("b", "a", 3, 0, 1),
        ("c", "a", 3, 1, 1),
        ("d", "d", 1, 0, 0),
        ("e", "e", 1, 0, 0),
    ]


def test_first_tap_debts_uses_only_first_tap_in_period(spark, source):
    rides = [
        ("a", "01-15", "Closed"),
        ("a", "02-02", "Debt"),
        ("b", "02-03", "Closed"),
        ("b", "02-04", "Debt"),
    ]
    source_dir = source(
        tap=[
            {"tapid": day, "oper_id": 1, "token": token, "server_dttm": at(day)}
            for token, day, _ in rides
        ],
        pay_window=[
            {
                "pwid": n,
                "oper_id": 1,
                "token": token,
                "open_tap": day,
                "open_dttm": at(day),
                "stage": stage,
                "vs": token,
            }
            for n, (token, day, stage) in enumerate(rides)
        ],
        auth_tx=[
            {
                "uuid": f"{vs} {operation}",
                "oper_id": 1,
                "vs": vs,
                "operation": operation,
                "timestmp": at("02-05"),
            }
            for vs in "ab"
            for operation in ("SALE", "PREAUTH", None)
        ],
    )
    assert values(first_tap_debts(spark, source_dir), "pwid", "uuid") == [(1, "a SALE")]
    assert first_tap_debts(spark, source_dir, oper_ids=[2]).isEmpty()


def test_coverage_audit_has_exclusive_cutoff_and_allows_one_item_per_run(spark, source):
    open_times = ["03-11", "03-10 23:59:59.999999", "03-01", "03-01"]
    items = [(1, "unknown run"), (2, "x"), (2, "y"), (3, "x"), (3, "x")]
    closed_fields = {"stage": "Closed", "amount_to_settle": 1}
    source_dir = source(
        pay_window=[
            {"pwid": n, "open_dttm": at(time), **closed_fields}
            for n, time in enumerate(open_times)
        ],
        clearing_day=[{"cld_id": "x"}, {"cld_id": "y"}],
        clearing_item=[
            {"cldi_id": str(n), "paywindow_id": pwid, "clearing_day_id": key}
            for n, (pwid, key) in enumerate(items)
        ],
    )
    findings = values(clearing_coverage_audit(spark, source_dir), "pwid", "finding")
    assert findings == [(1, "not_cleared"), (3, "twice_in_run")]


def test_unsettled_tokens_are_filtered_by_clearing_run(spark, source):
    unsettled_fields = {
        "oper_id": 1,
        "token": "A",
        "stage": "Closed",
        "amount_settled": 0,
        "open_dttm": at("02-02"),
    }
    source_dir = source(
        clearing_day=[{"cld_id": key, "oper_id": 1} for key in "xy"],
        clearing_item=[
            {"cldi_id": key, "clearing_day_id": key, "token": "a"} for key in "xy"
        ],
        pay_window=[{"pwid": n, **unsettled_fields} for n in (1, 2)],
    )
    assert values(unsettled_closed_tokens(spark, source_dir, cld_id="y")) == [
        ("y", "a", 1)
    ]


def test_publish_audit_reports_only_requested_cards(spark, source):
    published_fields = {"oper_id": 1, "token": "a", "kafka_send_status": 1}
    source_dir = source(
        operators=[{"oper_id": 1, "kafka_send_status": 1}],
        auth_tx=[
            {"uuid": "u", **published_fields},
            {"uuid": "v", **published_fields, "token": "not asked for"},
        ],
        pay_window=[{"pwid": 1, **published_fields}],
        card_token=[{"id": 1, **published_fields}],
        tap=[
            {"tapid": "t2", **published_fields},
            *[{"tapid": "t1", **published_fields, "kafka_send_status": None}] * 2,
        ],
        ticket_result=[{"tap_id": "t2", "kafka_send_status": 1}],
    )
    pairs_df = spark.createDataFrame(
        [(1, "A"), (1, "unseen")], "oper_id bigint, token string"
    )
    audit_df = publish_status_audit(spark, source_dir, pairs=pairs_df)
    assert values(
        audit_df,
        "token",
        "auth_ok",
        "all_ok",
        "n_unpublished",
        "checked_tapid",
        "ticket_ok",
    ) == [
        ("a", True, True, 1, "t1", False),
        ("unseen", False, False, 0, None, None),
    ]
