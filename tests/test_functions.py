"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tapledger.functions.log_lines import extract_level, extract_timestamp
from tapledger.functions.payments import WINDOW_STAGES, to_major_units
from tapledger.functions.text import trim_to_null, canonicalize_case
from tapledger.functions.times import (
    Period,
    timestamp_literal,
    week_start,
    seconds_between,
    slot_number,
)
from tests.support import at, collect_in_order


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="string"):
        return collect_in_order(
            spark.createDataFrame(
                [(value,) for value in inputs], f"x {data_type}"
            ).select(expression.alias("y"))
        )

    return evaluate_expression


def test_trim_to_null_strips_only_leading_and_trailing_unicode_whitespace(evaluate):
    assert evaluate(
        trim_to_null("x"), ["\u00a0a b\t\r", " \u3000", "a\u2028", "\u200ba", None]
    ) == [
        "a b",
        None,
        "a",
        "\u200ba",
        None,
    ]


def test_canonicalize_case_normalizes_known_stages(evaluate):
    assert evaluate(
        canonicalize_case("x", WINDOW_STAGES), ["debtFinal", "DEBT", "voided", None]
    ) == [
        "DebtFinal",
        "Debt",
        "voided",
        None,
    ]


def test_to_major_units_rounds_half_up_without_precision_loss(evaluate):
    amounts = [49, 50, 150, 250, 2**63 - 1]
    assert evaluate(to_major_units("x"), amounts, "bigint") == [
        0,
        1,
        2,
        3,
        92233720368547758,
    ]


def test_extract_timestamp_parses_only_valid_timestamps(evaluate):
    invalid_timestamps = [
        "2025-02-30 08:00:00",
        "2025-03-11 24:00:00",
        "2025-03-11 08:00:60",
        "2025-03-11T08:00:00",
        "2025-03-11",
        "",
    ]
    assert evaluate(
        extract_timestamp("x"), ["2025-03-09 02:30:00.999 INFO", *invalid_timestamps]
    ) == [at("03-09 02:30"), *[None] * 6]


def test_extract_level_returns_third_field(evaluate):
    assert evaluate(extract_level("x"), ["d t WARN a b", "d t  ERROR", "d t"]) == [
        "WARN",
        "",
        None,
    ]


def test_time_arithmetic_ignores_daylight_saving(evaluate):
    timestamps = [at("03-09 02:30"), at("03-09 03:30")]
    assert evaluate(
        seconds_between(timestamp_literal(at("03-09 01:30")), "x"),
        timestamps,
        "timestamp_ntz",
    ) == [3600, 7200]
    assert evaluate(
        week_start("x"), [at("03-09 23:59"), at("03-10")], "timestamp_ntz"
    ) == [
        date(2025, 3, 3),
        date(2025, 3, 10),
    ]


def test_slot_number_increments_exactly_at_slot_boundary(evaluate):
    timestamps = [at("03-11 10:00"), at("03-11 10:09:59.999999"), at("03-11 10:10")]
    start_slot, end_slot, next_slot = evaluate(
        slot_number("x", timedelta(minutes=10)), timestamps, "timestamp_ntz"
    )
    assert start_slot == end_slot == next_slot - 1


def test_month_period_ends_at_last_microsecond():
    assert Period.of_month(date(2024, 2, 10)) == Period(
        datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59, 999999)
    )


def test_rejects_reversed_periods_and_timezone_aware_timestamps():
    with pytest.raises(ValueError, match="after its end"):
        Period(at("03-02"), at("03-01"))
    with pytest.raises(ValueError, match="no zone"):
        timestamp_literal(datetime(2025, 3, 1, tzinfo=UTC))
