"""Tests that bucketed copies refresh incrementally without rebucketing historical data. All cards are synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapledger.operators.reports.transaction_lines import card_columns
from tapledger.sources.tables import TableFile
from tapledger.streaming.bucketed_copy import BucketedCopy, plan_layers
from tapledger.streaming.feeds import read_table_stream
from tapledger.streaming.transactions import (
    daily_transactions_stream,
    start_transactions_stream,
)
from tests.support import (
    NO_AUTOMATIC_BROADCAST,
    make_arrow_table,
    at,
    snapshot_file_states,
    make_df,
    get_physical_plan,
    settings,
    values,
)

HISTORY = {number: f"t{number}" for number in range(3000)}


def write_file_atomically(
    path: Path, table: str, rows: list[dict], without: tuple[str, ...] = ()
) -> Path:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows).drop_columns(list(without)),
        staging_path := path.with_name("_writing"),
    )
    return staging_path.replace(path)


@pytest.fixture
def put_cards(tmp_path):
    def write(name: str, tokens: dict[int, str | None], **options) -> Path:
        rows = [{"id": card_id, "token": token} for card_id, token in tokens.items()]
        return write_file_atomically(
            tmp_path / "card_token.parquet" / f"{name}.parquet",
            "card_token",
            rows,
            **options,
        )

    return write


@pytest.fixture
def put_auth(tmp_path):
    def write(uuid: str, token: str) -> None:
        rows = [{"uuid": uuid, "token": token, "timestmp": at("03-01")}]
        write_file_atomically(tmp_path / "auth_tx" / f"{uuid}.parquet", "auth_tx", rows)

    return write


@pytest.fixture
def new_copy(spark, tmp_path, out):
    return lambda columns=card_columns: BucketedCopy(
        spark, str(tmp_path), "card_token", columns, "token", out
    )


def look_up_tokens(spark, table, *tokens):
    batch_df = make_df(spark, "auth_tx", [{"token": token} for token in tokens]).select(
        "token"
    )
    return table.join_to(batch_df, batch_df)


def test_layer_count_and_write_amplification_grow_logarithmically():
    rng, files, layers, n_files_bucketed = random.Random(1), frozenset(), [], 0
    for n in range(1000):
        files |= {TableFile(f"file {n}", rng.randint(50, 100), 0)}
        previous_layers, layers = layers, plan_layers(layers, files)
        n_files_bucketed += sum(
            len(layer) for layer in layers if layer not in previous_layers
        )
        assert (
            sum(map(len, layers)) == len(files) and frozenset().union(*layers) == files
        )
        assert len(layers) <= math.log2(len(files)) + 2
    assert n_files_bucketed <= len(files) * math.log2(len(files))


def test_repeatedly_reloaded_file_gets_separate_layer():
    history = frozenset(TableFile(f"day {n}", 100, 0) for n in range(30))
    layers = plan_layers([], history | {TableFile("today", 1, 0)})
    for version in range(1, 100):
        today_files = frozenset({TableFile("today", version, version)})
        layers = plan_layers(layers, history | today_files)
        assert layers == [history, today_files]
    assert plan_layers(layers, frozenset()) == [frozenset()]


def test_adding_replacing_and_removing_files_does_not_rewrite_history(
    spark, put_cards, new_copy, out
):
    put_cards("history", HISTORY)
    new_copy().for_batch(0)
    history_snapshot = snapshot_file_states(
        out, "card_token/layers/*/buckets/*.parquet"
    )
    copy = new_copy()

    put_cards("today [1] {100%}", {5000: "T7", 5001: "new", 5002: None})
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = look_up_tokens(spark, copy.for_batch(1), "t7")
        plan = get_physical_plan(joined_df)
        assert values(joined_df, "card_id") == [7, 5000]
    assert (
        "SelectedBucketsCount: 1 out of" in plan
        and plan.count("Exchange hashpartitioning") == 1
    )

    today_path = put_cards("today [1] {100%}", {5003: "new"})
    assert values(
        look_up_tokens(spark, copy.for_batch(2), "t7", "new", None), "card_id"
    ) == [None, 7, 5003]
    today_path.unlink()
    assert values(look_up_tokens(spark, copy.for_batch(3), "t7", "new"), "card_id") == [
        None,
        7,
    ]
    assert (
        history_snapshot
        and snapshot_file_states(out, "card_token/layers/*/buckets/*.parquet")
        == history_snapshot
    )


def test_joins_hot_keys_in_either_or_both_layers(
    spark, put_cards, new_copy, out, as_if_large
):
    padding = [random.Random(seed).randbytes(500).hex() for seed in range(40)]
    old_cards = dict(enumerate([*["old", "both"] * 20, "young", "plain", *padding]))
    new_cards = dict(enumerate([*["young", "both"] * 20, "old", "plain"], 1000))
    copy = new_copy()
    tokens = ("old", "young", "both", "plain")
    put_cards("old", old_cards)
    copy.for_batch(0)
    put_cards("young", new_cards)
    card_ids = values(
        look_up_tokens(spark, copy.for_batch(1), *tokens, "unknown"), "card_id"
    )
    assert card_ids == [
        None,
        *[
            card_id
            for card_id, token in (old_cards | new_cards).items()
            if token in tokens
        ],
    ]
    assert len(list(Path(out).glob("card_token/layers/*/hot_rows"))) == 2


def test_supports_initially_empty_partitioned_table(
    spark, put_cards, new_copy, tmp_path
):
    make_df(spark, "card_token", []).write.partitionBy("oper_id").parquet(
        str(tmp_path / "card_token.parquet")
    )
    copy = new_copy(lambda cards_df: card_columns(cards_df, "oper_id"))
    assert values(look_up_tokens(spark, copy.for_batch(0), "a"), "card_id") == [None]
    put_cards("oper_id=7/first", {1: "a"}, without=("oper_id",))
    assert values(
        look_up_tokens(spark, copy.for_batch(1), "a"), "card_id", "oper_id"
    ) == [(1, 7)]


def test_running_stream_picks_up_new_card(
    spark, source, put_cards, put_auth, tmp_path, out
):
    source_dirs = [str(tmp_path), source()]
    put_cards("history", HISTORY)
    put_auth("first", "t7")
    auths_df = read_table_stream(spark, source_dirs, "auth_tx", str(tmp_path))
    stream = start_transactions_stream(
        auths_df, source_dirs, out, every=timedelta(seconds=0.2)
    )
    try:
        stream.query.processAllAvailable()
        put_cards("today", {5000: "new"})
        put_auth("second", "new")
        # The first call may return after a source poll that started before the file was written.
        for _ in range(2):
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert values(stream.read(), "uuid", "card_id") == [("first", 7), ("second", 5000)]


def test_batch_retry_is_idempotent_when_card_arrives_between_attempts(
    spark, source, put_cards, put_auth, tmp_path, out
):
    def run_report():
        return values(
            daily_transactions_stream(spark, source_dirs, feeds=str(tmp_path), out=out),
            "uuid",
            "card_id",
        )

    source_dirs = [str(tmp_path), source()]
    put_cards("history", {1: "other"})
    put_auth("first", "new")
    assert run_report() == [("first", None)]
    # Simulate a crash between writing the batch and committing the checkpoint.
    for commit in list(Path(out).glob("*/progress/commits/*")):
        commit.unlink()
    put_cards("today", {2: "new"})
    put_auth("second", "new")
    assert run_report() == [("first", None), ("second", 2)]
