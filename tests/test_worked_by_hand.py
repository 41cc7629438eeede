"""Small test cases with expected results calculated by hand from each job's intended behaviour."""

from datetime import date

from tapledger.operators.audits.brands import (
    brand_limit_breaches,
    card_brand_check,
    overdue_open_windows,
)
from tapledger.operators.audits.coverage import tap_to_clearing_funnel
from tapledger.operators.audits.links import broken_link_audit
from tapledger.operators.audits.payment_references import reference_mismatch_audit
from tapledger.operators.audits.publishing import publish_gaps
from tapledger.operators.audits.settlement import (
    settlement_reconciliation,
    unsettled_closed_tokens,
)
from tapledger.operators.audits.terminals import terminal_clock_audit
from tapledger.operators.configuration.settings import compare_operators, config_drift
from tapledger.operators.denylist.history import (
    denylist_daily_size,
    denylist_reaction_times,
)
from tapledger.operators.lookups.cards import card_history
from tapledger.operators.lookups.clearing import (
    clearing_item_count,
    unclosed_clearing_days,
)
from tapledger.operators.lookups.taps import (
    clearing_item_lookup,
    oldest_pending_taps,
    tap_clearing_trace,
    taps_by_terminal,
)
from tapledger.operators.lookups.transit_operators import (
    operator_lookup,
    operator_terminal_lookup,
    terminal_last_call,
)
from tapledger.operators.monitors.clearing import count_open_items_in_closed_runs
from tapledger.operators.statistics.authorisations import auth_approval_rollup
from tapledger.operators.statistics.taps import heavy_cards_estimate
from tapledger.sources.tables import read_tables
from tests.support import at, get_physical_plan, values

MARCH_1 = date(2025, 3, 1)


def rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def make_property_rows(**properties: str) -> list[dict]:
    return rows("property_key value", *properties.items())


def test_overdue_windows_use_brand_limit_or_seven_day_default(spark, source):
    windows = [
        (1, "A", "open", "03-09"),
        (2, "A", "Open", "03-10"),
        (3, "B", "Open", "03-05"),
    ]
    windows += [(4, "B", "Open", "03-04"), (5, "A", "Debt", "02-01")]
    tables = source(
        operators=[{"oper_id": 1, "brand_params": [{"brand": "A", "max_days": 2}]}],
        pay_window=rows(
            "oper_id pwid brand_proc stage open_dttm",
            *[(1, *row, at(day)) for *row, day in windows],
        ),
    )
    assert values(
        overdue_open_windows(spark, tables), "pwid", "age_days", "max_days"
    ) == [(1, 3, 2), (4, 8, 7)]


def test_publish_gap_covers_time_range_of_unpublished_rows(spark, source):
    gap_start = at("03-01 08:00")
    gap_end = at("03-01 17:00")
    taps = [
        ("a", 1, gap_start, 0),
        ("a", 1, gap_start, 0),
        ("b", 1, gap_end, None),
        ("c", 1, at("03-01 23:00"), 1),
    ]
    tables = source(tap=rows("tapid oper_id server_dttm kafka_send_status", *taps))
    assert values(publish_gaps(spark, tables)) == [
        ("tap", 1, MARCH_1, 2, gap_start, gap_end)
    ]


def test_clock_audit_flags_fast_or_reset_clocks_but_not_late_uploads(spark, source):
    server_time = at("03-01 12:00")
    tap_times = [
        ("a", "T1", at("03-01 12:01:01")),
        ("b", "T1", server_time.replace(year=2000)),
    ]
    tap_times += [("c", "T2", at("03-01 12:01")), ("d", "T2", at("02-01"))]
    taps = rows(
        "tapid term_id term_dttm server_dttm oper_id",
        *[(*row, server_time, 1) for row in tap_times],
    )
    assert values(terminal_clock_audit(spark, source(tap=taps * 2))) == [
        (1, "T1", 1, 1, server_time, server_time)
    ]


def test_reaction_times_exclude_already_denylisted_cards(spark, source):
    additions = [
        ("hour", "03-01 13:00"),
        ("day", "03-02 12:00"),
        ("slow", "03-02 12:00:01"),
        ("denied", "02-01"),
    ]
    declines = [
        (token, token, 1, "SALE", 51, at("03-01 12:00"))
        for token in [*dict(additions), "never"]
    ]
    tables = source(
        auth_tx=rows("uuid token oper_id operation resp_code timestmp", *declines),
        stoplist_inc=rows(
            "oper_id type token dttm",
            *[(1, 1, token, at(time)) for token, time in additions],
        ),
    )
    assert values(denylist_reaction_times(spark, tables)) == [(1, 4, 1, 2, 1)]


def test_tap_trace_and_item_lookup_accept_inline_ids(spark, source):
    tables = source(
        ticket_result=rows(
            "tap_id clearing_id",
            ("a", "i"),
            ("a", "i"),
            ("a", None),
            ("b", "lost"),
            ("c", "i"),
        ),
        clearing_item=rows("cldi_id clearing_day_id", ("i", "run"), ("j", "other run")),
    )
    trace_df = tap_clearing_trace(spark, tables, tap_ids=["a", " b ", "C", "unknown"])
    expected = [("a", None, None), ("a", "i", "run"), ("b", "lost", None)]
    assert values(trace_df, "tap_id", "clearing_id", "clearing_day_id") == expected
    assert values(
        clearing_item_lookup(spark, tables, item_ids=["j"]), "clearing_day_id"
    ) == ["other run"]


def test_taps_by_terminal_matches_id_exactly_and_deduplicates(spark, source):
    tables = source(
        tap=rows(
            "tapid term_id token", ("a", "T", "Ab"), ("a", "T", "Ab"), ("b", "t", "cd")
        )
    )
    assert values(taps_by_terminal(spark, tables, term_id="T"), "tapid", "token") == [
        ("a", "Ab")
    ]


def test_counts_clearing_items_on_or_after_start_date(spark, source):
    days = [date(2025, 2, 28), MARCH_1, MARCH_1, date(2025, 3, 2), None]
    tables = source(clearing_item=[{"business_date": day} for day in days])
    assert values(clearing_item_count(spark, tables, since=MARCH_1)) == [(3, 2)]
    assert values(clearing_item_count(spark, tables, since=date(2026, 1, 1))) == [
        (0, 0)
    ]


def test_finds_unclosed_clearing_runs_in_previous_14_days(spark, source):
    runs = [
        ("02-25", "Open"),
        ("02-26", "odd"),
        ("03-11", "Failed"),
        ("03-12", "Open"),
        ("03-01", "CLOSED"),
    ]
    runs.append(("03-02", None))
    run_rows = rows(
        "cld_id business_date clearing_stage",
        *[(day, at(day).date(), stage) for day, stage in runs],
    )
    assert values(
        unclosed_clearing_days(spark, source(clearing_day=run_rows)), "cld_id"
    ) == ["02-26", "03-11"]


def test_looks_up_operators_and_terminals_by_id(spark, source):
    terminals = rows(
        "id last_call_dttm", ("T", at("03-01")), ("T", at("03-02")), ("idle", None)
    )
    tables = source(
        operators=rows(
            "oper_id code type terminals",
            (1, "A", 4, terminals),
            (2, "A", 4, [{"id": "U"}]),
        ),
        tap_temp=rows("oper_id", (1,), (2,)),
    )
    last_calls = terminal_last_call(spark, tables, term_ids=["T", "idle", "u"])
    assert values(last_calls, "term_id", "last_call_dttm") == [
        ("T", at("03-02")),
        ("idle", None),
    ]
    assert values(
        operator_terminal_lookup(spark, tables, code="A", term_id="T"), "last_call_dttm"
    ) == [at("03-02")]
    assert operator_terminal_lookup(spark, tables, oper_id=2, term_id="T").isEmpty()
    assert values(
        operator_lookup(spark, tables, oper_id=2), "matched_by", "oper_id"
    ) == [("id", 2)]
    assert values(oldest_pending_taps(spark, tables, oper_ids=[2]), "oper_id") == [2]


def test_card_history_is_ordered_by_timestamp_and_kind(spark, source):
    tables = source(
        tap=rows(
            "tapid token server_dttm",
            ("t", "AA", at("03-01")),
            ("u", "bb", at("03-01")),
        )
        * 2,
        pay_window=rows(
            "pwid token open_dttm amount_to_settle", (7, "aa", at("03-01"), 30)
        ),
        auth_tx=rows("uuid token amount", ("x", "aA", 30)),
        stoplist_inc=rows(
            "token dttm type", ("aa", at("02-01"), 2), ("aa", at("02-02"), 3)
        ),
    )
    assert values(
        card_history(spark, tables, tokens=["Aa"]),
        "position",
        "kind",
        "ref_id",
        "amount",
    ) == [
        (1, "released", None, None),
        (2, "tap", "t", None),
        (3, "window", "7", 30),
        (4, "auth", "x", 30),
    ]


def test_reconciles_settlements_against_approved_charges(spark, source):
    auths = [
        (1, "SALE", 0, 5),
        (1, "debt_recovery", 0, 5),
        (2, "SALE", 0, 4),
        (3, "SALE", 51, 9),
        (3, "REFUND", 0, 9),
    ]
    tables = source(
        pay_window=rows("pwid amount_settled", (1, 10), (2, None), (3, 9), (4, 6)),
        auth_tx=rows(
            "pay_window_id operation resp_code amount", *auths, (4, "SALE", 0, 6)
        ),
    )
    actual = values(
        settlement_reconciliation(spark, tables),
        "pwid",
        "amount_charged",
        "amount_settled",
        "finding",
    )
    assert actual == [
        (1, 10, 10, "charged_twice"),
        (2, 4, 0, "not_booked"),
        (3, 0, 9, "not_charged"),
    ]


def test_counts_funnel_drop_off_per_step_and_broken_links(spark, source):
    items = [("i", "lost", "Closed"), ("j", "run", "Open"), ("k", "run", "closed")]
    tables = source(
        tap=rows(
            "tapid oper_id server_dttm", *[(key, 1, at("03-01")) for key in "aabcde"]
        ),
        ticket_result=rows(
            "tap_id clearing_id",
            ("b", None),
            ("c", "i"),
            ("d", "j"),
            ("e", "j"),
            ("e", "k"),
        ),
        clearing_item=rows("cldi_id clearing_day_id clearing_stage", *items),
        clearing_day=rows("cld_id clearing_stage", ("run", "Closed")),
    )
    assert values(tap_to_clearing_funnel(spark, tables)) == [
        (1, MARCH_1, 5, 4, 3, 2, 1)
    ]
    counts_by_link = {
        link: tuple(counts)
        for link, *counts in values(broken_link_audit(spark, tables))
    }
    assert len(counts_by_link) == 9
    assert counts_by_link["tap.oper_id"] == (5, 0, 5, 1)
    assert counts_by_link["ticket_result.clearing_id"] == (5, 1, 0, 0)
    assert counts_by_link["clearing_item.clearing_day_id"] == (3, 0, 1, 1)
    assert counts_by_link["pay_window.token_id"] == (0, 0, 0, 0)


def test_reference_audit_reports_other_windows_with_same_reference(spark, source):
    windows = [
        (1, "r", 1, "aa"),
        (2, "r", 1, "bb"),
        (3, "r", None, "AA"),
        (4, "R", 1, "aa"),
    ]
    tables = source(
        pay_window=rows("pwid vs oper_id token", *windows),
        auth_tx=rows(
            "uuid pay_window_id vs oper_id token",
            ("x", 1, "r", 1, "aa"),
            ("y", None, "r", 1, "aa"),
        ),
    )
    actual = values(
        reference_mismatch_audit(spark, tables),
        "uuid",
        "wrong_pwid",
        "same_operator",
        "same_card",
    )
    assert actual == [("x", 2, True, False), ("x", 3, False, True)]


def test_brand_limit_breaches_use_lowest_configured_limits(spark, source):
    windows = [
        (1, "A", 11, None),
        (2, "A", 10, "late"),
        (3, "A", 10, "first"),
        (4, "a", 99, "late"),
    ]
    tables = source(
        operators=[
            {
                "oper_id": 1,
                "brand_params": rows(
                    "brand max_amount max_days", ("A", 10, None), ("A", 20, 1)
                ),
            }
        ],
        tap=rows(
            "tapid server_dttm", ("first", at("03-01 23:59")), ("late", at("03-03"))
        ),
        pay_window=rows(
            "pwid brand_proc amount_to_settle last_tap oper_id open_tap",
            *[(*row, 1, "first") for row in windows],
        ),
    )
    actual = values(
        brand_limit_breaches(spark, tables),
        "pwid",
        "span_days",
        "over_amount",
        "over_days",
    )
    assert actual == [(1, None, True, False), (2, 2, False, True)]


def test_expected_brand_uses_longest_prefix_match(spark, source):
    tables = source(
        operators=[
            {
                "oper_id": 1,
                "aid_bins": rows(
                    "aid_bin brand", ("99", "A"), ("991", "C"), ("991", "B")
                ),
            }
        ],
        card_token=rows(
            "id masked_pan", (1, "9912**"), (2, "9922**"), (3, "88**"), (4, None)
        ),
        pay_window=rows(
            "pwid token_id oper_id brand_proc", *[(i, i, 1, "A") for i in range(1, 5)]
        ),
    )
    actual = values(
        card_brand_check(spark, tables), "pwid", "aid_bin", "expected_brand", "finding"
    )
    assert actual == [(1, "991", "B", "wrong_brand"), (3, None, None, "no_prefix")]


def test_computes_end_of_day_denylist_size(spark, source):
    changes = [
        ("a", "01-01", 1),
        ("b", "01-23", 1),
        ("c", "01-23", 1),
        ("c", "01-23", 2),
        ("A", "01-24 23:59", 2),
    ]
    change_log = rows(
        "oper_id token dttm type",
        *[(1, token, at(time), kind) for token, time, kind in changes],
    )
    sizes = values(
        denylist_daily_size(
            spark, source(operators=[{"oper_id": 1}], stoplist_inc=change_log)
        )
    )
    assert [row[2:] for row in sizes] == [
        (1, 0, 0),
        (2, 1, 0),
        (1, 0, 1),
        *[(1, 0, 0)] * 46,
    ]


def test_compares_operator_settings_and_detects_drift_from_majority(spark, source):
    settings = [
        make_property_rows(x="1", y="1"),
        make_property_rows(x="1", y="2"),
        make_property_rows(y="2", z="1"),
    ]
    tables = source(
        operators=rows(
            "oper_id code type properties",
            *[(n, "A", 4, s) for n, s in enumerate(settings)],
        )
    )
    comparison_df = compare_operators(spark, tables, code_a="A", id_b=1)
    assert values(comparison_df) == [
        ("property:x", "1", "1", False),
        ("property:y", "1", "2", True),
    ]
    assert values(config_drift(spark, tables)) == [
        (0, "property:y", 4, "1", "2", 2),
        (2, "property:x", 4, None, "1", 2),
    ]


def test_auth_rollup_counts_each_response_in_one_category(spark, source):
    responses = [
        ("A", 0, "TEMP_FAIL"),
        ("A", 91, "temp_fail"),
        (None, 51, "DECLINED"),
        (None, None, None),
    ]
    tables = source(
        auth_tx=rows(
            "brand resp_code resp_type oper_id", *[(*row, 1) for row in responses]
        )
    )
    rollup = (
        auth_approval_rollup(spark, tables)
        .filter("level IN (0, 2)")
        .drop("oper_id", "day")
    )
    assert values(rollup) == [
        (0, None, 4, 1, 1, 1, 0.25),
        (2, None, 2, 0, 0, 1, 0.0),
        (2, "A", 2, 1, 1, 0, 0.5),
    ]


def test_heavy_cards_estimate_ignores_token_case_and_duplicate_taps(spark, source):
    taps = [(str(i), f"card {i}") for i in range(1996)]
    taps += [
        ("a", "AA"),
        ("b", "aa"),
        ("c", "aa"),
        ("d", "aa"),
        ("d", "aa"),
        ("e", None),
        *[taps[0]] * 9,
    ]
    assert values(
        heavy_cards_estimate(spark, source(tap=rows("tapid token", *taps)))
    ) == [("aa", 4, 2000)]


def test_previous_day_run_ids_are_pushed_down_to_clearing_item_scan(spark, source):
    tables = source(
        operators=rows("oper_id entity_type", (1, "operator")),
        clearing_day=rows(
            "cld_id oper_id business_date clearing_stage",
            *[(n, 1, MARCH_1, "Closed") for n in "ab"],
        ),
    )
    inputs = read_tables(spark, tables, "operators", "clearing_day", "clearing_item")
    assert "In(clearing_day_id, [a,b])" in get_physical_plan(
        count_open_items_in_closed_runs(*inputs, at("03-02"))
    )


def test_clearing_items_are_semi_joined_to_unsettled_cards_before_shuffle(
    spark, awkward
):
    pre_shuffle_plan = get_physical_plan(
        unsettled_closed_tokens(spark, awkward)
    ).rpartition("Exchange hashpartitioning")[2]
    assert pre_shuffle_plan.index("LeftSemi") < pre_shuffle_plan.index(
        "FileScan parquet [clearing_day_id"
    )
