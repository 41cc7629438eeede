"""Tests that joins to a bucketed table read only the buckets a batch needs. All keys are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapledger.plans import bucketed
from tapledger.plans.bucketed import BucketedTable, write_buckets
from tapledger.plans.key_lists import MAX_PUSHDOWN_KEYS, push_down_key_filter
from tapledger.plans.lineage import materialize, with_row_count_hint
from tapledger.plans.skew import ROWS_PER_TASK
from tests.support import (
    NO_AUTOMATIC_BROADCAST,
    make_df,
    corrupt_parquet_files,
    get_physical_plan,
    count_rows_read,
    settings,
    values,
)

MANY_KEYS_CONF = {
    ROWS_PER_TASK: "100",
    MAX_PUSHDOWN_KEYS: "3",
    **NO_AUTOMATIC_BROADCAST,
}


def with_key_column(df):
    return df.select(F.format_string("key %d", "id").alias("key"), "id")


@pytest.fixture
def stored(spark, out) -> str:
    with settings(spark, MANY_KEYS_CONF):
        write_buckets(
            with_key_column(spark.range(4000)).toDF("key", "partner"), "key", out
        )
    return out


def test_prunes_buckets_when_batch_exceeds_key_pushdown_limit(spark, stored):
    batch_df = with_key_column(spark.range(3990, 4002)).union(
        spark.sql("SELECT NULL, -1")
    )
    n_buckets = BucketedTable(spark, stored).n_buckets
    required_buckets = set(
        values(
            batch_df.dropna().select(F.pmod(F.hash("key"), n_buckets).alias("bucket"))
        )
    )
    assert n_buckets >= 40 and len(required_buckets) <= 12
    for path in Path(stored, "buckets").glob("*.parquet"):
        if int(path.name.split("_")[-1][:5]) not in required_buckets:
            corrupt_parquet_files(path.parent, path.name)
    with settings(spark, MANY_KEYS_CONF):
        joined_rows = values(
            BucketedTable(spark, stored).join_to(batch_df, batch_df), "id", "partner"
        )
    assert joined_rows == [
        (-1, None),
        *[(n, n if n < 4000 else None) for n in range(3990, 4002)],
    ]


@pytest.mark.parametrize("step", [200, 7, 1])
def test_bucketed_side_is_not_shuffled_for_any_batch_size(spark, stored, step):
    batch_df = with_key_column(spark.range(0, 4000, step))
    with settings(spark, MANY_KEYS_CONF):
        joined_df = BucketedTable(spark, stored).join_to(batch_df, batch_df)
        plan = get_physical_plan(joined_df)
        assert values(joined_df, "id", "partner") == [
            (n, n) for n in range(0, 4000, step)
        ]
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_write_buckets_scans_input_once_for_sizing_and_once_for_writing(spark, out):
    df = materialize(with_key_column(spark.range(4000)))
    assert count_rows_read(spark, lambda: write_buckets(df, "key", out)) == 2 * 4000


def test_planning_large_batch_does_not_read_buckets_or_collect_keys(
    spark, stored, monkeypatch
):
    corrupt_parquet_files(stored, "buckets/*.parquet")
    monkeypatch.setattr(
        bucketed, "spelled_out", lambda *_: pytest.fail("the keys were listed")
    )
    batch_df = with_row_count_hint(with_key_column(spark.range(90)), 90)
    with settings(spark, MANY_KEYS_CONF):
        assert "Bucketed: true" in get_physical_plan(
            BucketedTable(spark, stored).join_to(batch_df, batch_df)
        )


@pytest.mark.parametrize(
    "keys, n_matched",
    [([], 0), ([None] * 20, 0), (["key 1"] * 20 + [None, "other"], 20)],
)
def test_join_preserves_rows_for_empty_batch_and_null_or_duplicate_keys(
    spark, stored, keys, n_matched
):
    batch_df = make_df(spark, "tap", [{"tapid": key} for key in keys]).select(
        F.col("tapid").alias("key")
    )
    with settings(spark, MANY_KEYS_CONF):
        joined_values = values(
            BucketedTable(spark, stored).join_to(batch_df, batch_df), "partner"
        )
    assert joined_values == [None] * (len(keys) - n_matched) + [1] * n_matched


def test_joins_layer_without_row_count_metadata(spark, stored):
    metadata_path = Path(stored, "_buckets.json")
    metadata_path.write_text(
        json.dumps(
            {
                k: v
                for k, v in json.loads(metadata_path.read_text()).items()
                if k != "n_rows"
            }
        )
    )
    Path(stored, "._buckets.json.crc").unlink()
    batch_df = with_key_column(spark.range(50))
    with settings(spark, MANY_KEYS_CONF):
        assert values(
            BucketedTable(spark, stored).join_to(batch_df, batch_df), "partner"
        ) == list(range(50))


def test_key_pushdown_handles_special_characters(spark):
    special_keys = [
        "",
        " ",
        "it's",
        "back\\slash",
        "`tick`",
        "${var}",
        "') OR (true",
        "nul\x00",
        "žluť\U0001f600",
    ]
    df = make_df(
        spark, "tap", [{"tapid": key} for key in (*special_keys, "other", None)]
    )
    assert values(
        push_down_key_filter(df, df.filter("NOT tapid <=> 'other'"), "tapid"), "tapid"
    ) == sorted(special_keys)
    assert push_down_key_filter(df, df.limit(0), "tapid").isEmpty()
