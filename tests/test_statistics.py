"""Boundary tests for statistics and debt analyses, with hand-calculated expected values."""

from datetime import date, timedelta

from tapledger.operators.debts.ageing import debt_ageing
from tapledger.operators.debts.recovery import debt_recovery_cohorts
from tapledger.operators.statistics.authorisations import outage_incidents
from tapledger.operators.statistics.clearing import clearing_trouble_streaks
from tapledger.operators.statistics.taps import daily_tap_statistics
from tests.support import at, values


def test_outage_incidents_split_when_gap_exceeds_ten_minutes(spark, source):
    first_burst = [at("03-01 23:05") + timedelta(minutes=10 * n) for n in range(11)]
    second_burst = [first_burst[-1] + timedelta(minutes=10, microseconds=1)] * 11
    below_threshold = [at("03-05")] * 10
    failures = [
        {
            "uuid": str(n),
            "oper_id": 1,
            "resp_type": "TEMP_FAIL",
            "timestmp": time,
            "token": "aA"[n % 2],
        }
        for n, time in enumerate(first_burst + second_burst + below_threshold)
    ]
    assert values(outage_incidents(spark, source(auth_tx=failures))) == [
        (1, None, first_burst[0], first_burst[-1], 11, 1, 0),
        (1, None, second_burst[0], second_burst[0], 11, 1, 0),
    ]


def test_seven_day_recovery_cutoff_is_inclusive_with_microsecond_precision(
    spark, source
):
    attempts = [(pwid, "02-05", 51, "DECLINED") for pwid in (1, 2, 3)]
    attempts += [(1, "02-06", 91, "TEMP_FAIL"), (1, "02-12", 0, "OK")]
    attempts += [(2, "02-06", 5, None), (2, "02-12 00:00:00.000001", 0, "OK")]
    auths = [
        {
            "uuid": str(n),
            "pay_window_id": pwid,
            "timestmp": at(day),
            "resp_code": resp_code,
            "resp_type": resp_type,
        }
        for n, (pwid, day, resp_code, resp_type) in enumerate(attempts)
    ]
    [cohort] = values(
        debt_recovery_cohorts(
            spark, source(auth_tx=[{**auth, "operation": "SALE"} for auth in auths])
        )
    )
    assert cohort[:-1] == (None, date(2025, 2, 3), 51, 3, 2, 1, 2.5)
    assert round(cohort[-1], 6) == 168


def test_debt_age_band_boundaries(spark, source):
    open_times = [
        at("03-12 23:59") - timedelta(days=age) for age in (-1, 7, 8, 14, 15, 30, 31)
    ] + [None]
    debts = [
        {"pwid": n, "stage": "Debt", "amount_to_settle": 10, "open_dttm": time}
        for n, time in enumerate(open_times)
    ]
    assert dict(
        values(debt_ageing(spark, source(pay_window=debts)), "age_band", "share")
    ) == {
        "0-7": 0.25,
        "8-14": 0.25,
        "15-30": 0.25,
        "31+": 0.125,
        "unknown": 0.125,
    }


def test_any_unclosed_run_extends_streak_and_fully_closed_day_ends_it(spark, source):
    stages = [(2, "Closed"), (2, "Failed"), (3, "closed")]
    runs = [
        {
            "cld_id": str(n),
            "oper_id": 1,
            "business_date": date(2025, 3, day),
            "clearing_stage": stage,
        }
        for n, (day, stage) in enumerate(stages)
    ]
    tables = source(
        operators=[{"oper_id": 1, "entity_type": "operator"}], clearing_day=runs
    )
    streaks_df = clearing_trouble_streaks(
        spark, tables, first_day=date(2025, 3, 1), last_day=date(2025, 3, 4)
    )
    assert values(streaks_df, "kind", "n_days", "n_missing") == [
        ("clearing", 1, 1),
        ("clearing", 2, 1),
        ("payment", 4, 4),
    ]


def test_weekly_change_uses_calendar_days_and_ties_resolve_to_lowest_value(
    spark, source
):
    tap_events = [
        ("03-01 09:00", "B"),
        ("03-01 08:00", "A"),
        ("03-07 10:00", None),
        ("03-08 10:00", "C"),
    ]
    taps = [
        {"tapid": time, "oper_id": 1, "server_dttm": at(time), "term_id": terminal}
        for time, terminal in tap_events
    ]
    stats_df = daily_tap_statistics(spark, source(tap=taps + taps[:1]))
    assert [row[2:] for row in values(stats_df)] == [
        (2, 0, "A", 8, 2),
        (1, 0, None, 10, 1),
        (1, 0, "C", 10, -1),
    ]
