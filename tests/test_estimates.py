"""Tests that compare approximate aggregations with exact brute-force results."""

import math
from datetime import date

import pytest

from tapledger.operators.statistics.distinct_cards import (
    distinct_cards_between,
    distinct_cards_estimate,
)
from tapledger.operators.statistics.taps import upload_delay_quantiles
from tests.support import at, run_job, run_duckdb_query, values


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, data_dir):
    return (
        str(data_dir / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_distinct_card_estimates_are_within_five_percent(spark, tables):
    _, taps = run_duckdb_query(
        tables, "SELECT oper_id, server_dttm::DATE, lower(token) FROM tap"
    )
    daily_tokens = {}
    for oper_id, day, token in (tap for tap in taps if None not in tap):
        daily_tokens.setdefault((oper_id, day.toordinal()), set()).add(token)
    estimates = values(distinct_cards_estimate(spark, tables))
    assert [(oper_id, day.toordinal()) for oper_id, day, *_ in estimates] == sorted(
        daily_tokens
    )
    for oper_id, day, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts, strict=True):
            exact = len(
                set().union(
                    *[
                        daily_tokens.get((oper_id, day.toordinal() - lag), ())
                        for lag in range(window_days)
                    ]
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_incremental_daily_sketches_merge_over_date_range(spark, source, out):
    for day, tokens in [(1, range(20_000)), (2, range(10_000, 30_000))]:
        taps = [
            {
                "tapid": str(n),
                "oper_id": 1,
                "token": str(n),
                "server_dttm": at(f"03-0{day}"),
            }
            for n in tokens
        ]
        date_range = {"first_day": date(2025, 3, day), "last_day": date(2025, 3, day)}
        _, summary = run_job(
            distinct_cards_estimate, spark, source(tap=taps), **date_range, out=out
        )
    merged_df = distinct_cards_between(
        spark,
        summary["snapshot"],
        first_day=date(2025, 3, 1),
        last_day=date(2025, 3, 2),
    )
    assert values(merged_df, "n_cards") == [pytest.approx(30_000, rel=0.03)]
    sketches = values(
        spark.read.parquet(f"{summary['snapshot']}/card_sketch.parquet"), "sketch"
    )
    assert len(sketches) == 2 and max(map(len, sketches)) < 33_000


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tables):
    _, taps = run_duckdb_query(
        tables,
        "SELECT DISTINCT tapid, oper_id, (epoch_us(server_dttm) - epoch_us(term_dttm)) / 1e6 FROM tap",
    )
    delays_by_operator = {}
    for _, oper_id, delay in (tap for tap in taps if None not in tap):
        delays_by_operator.setdefault(oper_id, []).append(delay)
    result_rows = values(upload_delay_quantiles(spark, tables))
    assert [row[0] for row in result_rows] == sorted(delays_by_operator)
    for oper_id, n_taps, n_over_hour, *quantiles in result_rows:
        sorted_delays = sorted(delays_by_operator[oper_id])
        assert (n_taps, n_over_hour) == (
            len(sorted_delays),
            sum(delay > 3600 for delay in sorted_delays),
        )
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((prob - 0.005) * n_taps), 1)
            high = min(math.ceil((prob + 0.005) * n_taps), n_taps)
            assert sorted_delays[low - 1] <= estimate <= sorted_delays[high - 1]
