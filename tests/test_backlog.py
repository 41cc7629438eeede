"""Tests for the persisted backlog with batches that exceed the key pushdown limit. All tap IDs are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tapledger.functions.times import timestamp_literal
from tapledger.operators.monitors.tap_backlog import exceeds_any_age_limit
from tapledger.plans.key_lists import MAX_PUSHDOWN_KEYS
from tapledger.streaming.tap_backlog import Backlog
from tests.support import at, make_df, corrupt_parquet_files, settings, values


@pytest.fixture(autouse=True)
def short_key_lists(spark):
    with settings(spark, {MAX_PUSHDOWN_KEYS: "2"}):
        yield


def minute(number: int):
    return at("03-12") + timedelta(minutes=number)


def queued_before(number: int):
    return F.col("server_dttm") < timestamp_literal(minute(number))


def make_events_df(spark, number: int, queued="", registered=""):
    rows = [
        {"tapid": key, "oper_id": 1, "server_dttm": minute(number)} for key in queued
    ]
    return make_df(spark, "tap_temp", rows + [{"tapid": key} for key in registered])


def test_skips_old_segments_when_taps_register_on_time(spark, out):
    backlog, pending_ids = Backlog(spark, out), ""
    for batch_id, new_ids in enumerate(["abcd", "efgh", "ijkl"]):
        backlog.record(make_events_df(spark, batch_id, new_ids, pending_ids), batch_id)
        assert backlog.waiting(queued_before(batch_id)).isEmpty()
        corrupt_parquet_files(out, "journal/*/*.parquet")
        pending_ids = new_ids


def test_unverified_tap_is_looked_up_once_when_overdue(spark, out):
    backlog = Backlog(spark, out)
    backlog.record(make_events_df(spark, 0, registered="acx"), 0)
    assert backlog.waiting().isEmpty()
    for batch_id, queued in enumerate(["ab", "cd", "xyz"], 1):
        backlog.record(make_events_df(spark, batch_id, queued), batch_id)
    for cutoff, overdue in enumerate(["", "b", "bd", "bdyz"], 1):
        assert values(
            Backlog(spark, out).waiting(queued_before(cutoff)), "tapid"
        ) == list(overdue)
    corrupt_parquet_files(out, "journal/*/*.parquet")
    assert values(backlog.waiting(), "tapid") == list("bdyz")


def test_interleaved_batches_and_reads_match_reference_backlog(spark, out):
    rng = random.Random(3)
    backlog = Backlog(spark, out, merge_every=2)
    keys = [f"t{n}" for n in range(40)]
    first_queued, registered = {}, set()
    for batch_id in range(8):
        queued, newly_registered, time = (
            rng.sample(keys, rng.choice([1, 8])),
            rng.sample(keys, 3),
            rng.randrange(10),
        )
        backlog.record(make_events_df(spark, time, queued, newly_registered), batch_id)
        first_queued |= {key: min(time, first_queued.get(key, time)) for key in queued}
        registered |= set(newly_registered)
        for cutoff in rng.sample(range(11), rng.randrange(3)):
            expected = [
                (key, minute(n))
                for key, n in first_queued.items()
                if n < cutoff and key not in registered
            ]
            assert values(
                backlog.waiting(queued_before(cutoff)), "tapid", "server_dttm"
            ) == sorted(expected)
    assert values(backlog.waiting(), "tapid") == sorted(
        first_queued.keys() - registered
    )


@pytest.mark.parametrize(
    "limits, overdue",
    [([10, 5, None], [4]), ([-1], [4, 5, 10]), ([None], []), ([], [])],
)
def test_filters_taps_by_minimum_enabled_age_limit(spark, limits, overdue):
    sections = [
        {"section": f"s{limit}", "tap_enabled": "True", "tap_age_minutes": limit}
        for limit in limits
    ]
    config_df = make_df(
        spark, "monitor_config", [*sections, {"section": "off", "tap_age_minutes": 0}]
    )
    taps_df = make_df(
        spark,
        "tap_temp",
        [{"server_dttm": minute(offset)} for offset in (4, 5, 10, 11)],
    )
    assert values(
        taps_df.filter(exceeds_any_age_limit(config_df, minute(10))), "server_dttm"
    ) == list(map(minute, overdue))
