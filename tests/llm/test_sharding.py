"""Tests that the two-pass shuffle is lossless, balanced, deterministic and uniform. All texts are synthetic."""

import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tapledger.llm import sharding
from tapledger.llm.queries import shard_listing
from tapledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, settings, values


def expected_shard_slots(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(len(range(shard, n_rows, n_shards)))
    ]


def collect_doc_order(shuffled_df) -> list[int]:
    return [row[2] for row in values(shuffled_df, "shard", "slot", "doc_id")]


@pytest.mark.parametrize(
    ("n_rows", "n_shards"), [(0, 3), (2, 5), (60, 1), (60, 6), (101, 7)]
)
def test_assigns_each_row_one_slot_in_balanced_shards(spark, n_rows, n_shards):
    rows = shuffle_into_shards(
        make_documents_df(spark, [f"text {n}" for n in range(n_rows)]), n_shards
    ).collect()
    assert sorted(row[:2] for row in rows) == [(n, f"text {n}") for n in range(n_rows)]
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_slots(
        n_rows, n_shards
    )


def test_order_matches_two_pass_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_BUCKETS", 1)
    docs_df = make_documents_df(spark, ["x" * 76] * 500)
    # Each record counts as 100 bytes, so 50,000 bytes require six buckets.
    sort_key = F.xxhash64(F.lit(5).cast("long"), "doc_id")
    hashed_rows = sorted(
        docs_df.select(
            sort_key, "doc_id", F.xxhash64(sort_key, F.lit(1).cast("long"))
        ).collect()
    )
    buckets = [
        [doc_id for _, doc_id, bucket_hash in hashed_rows if bucket_hash % 6 == bucket]
        for bucket in range(6)
    ]
    expected = [
        ids[index]
        for bucket, ids in enumerate(buckets)
        for index in fisher_yates(len(ids), 5, bucket)
    ]
    assert (
        collect_doc_order(shuffle_into_shards(docs_df, 4, seed=5, bucket_bytes=9000))
        == expected
    )


def test_order_depends_only_on_seed(spark):
    docs_df = make_documents_df(spark, [(n % 150, f"text {n}") for n in range(200)])
    baseline = values(shuffle_into_shards(docs_df, 4), "shard", "slot", "text")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            values(
                shuffle_into_shards(docs_df.orderBy(F.desc("text")), 4),
                "shard",
                "slot",
                "text",
            )
            == baseline
        )
    assert (
        len(
            set(
                values(
                    shuffle_into_shards(docs_df, 4, seed=-1), "shard", "slot", "text"
                )
            )
            & set(baseline)
        )
        < 10
    )


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(
        tuple(fisher_yates(4, seed, stream))
        for seed in range(60)
        for stream in range(200)
    )
    assert set(counts) == set(permutations(range(4)))
    # The 99.9th percentile of chi-squared with 23 degrees of freedom.
    assert sum((count - 500) ** 2 / 500 for count in counts.values()) < 49.7


def test_output_order_is_uncorrelated_with_input(spark):
    order = np.array(
        collect_doc_order(shuffle_into_shards(make_documents_df(spark, [""] * 5000), 5))
    )
    assert abs(np.corrcoef(order, np.arange(5000))[0, 1]) < 0.05
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.05


def test_duplicate_rows_are_distributed_across_all_shards(spark, as_if_large):
    rows = (
        [(7, "the same")] * 400
        + [(None, None)] * 400
        + [(n, "other") for n in range(100, 500)]
    )
    shuffled = shuffle_into_shards(make_documents_df(spark, rows), 4).collect()
    assert Counter(row[:2] for row in shuffled) == Counter(rows)
    assert sorted((row.shard, row.slot) for row in shuffled) == expected_shard_slots(
        1200, 4
    )
    per_shard = Counter((row.shard, row.text) for row in shuffled)
    assert len(per_shard) == 12 and all(
        65 < count < 135 for count in per_shard.values()
    )


def test_writes_complete_rows_in_slot_order(spark, out):
    texts = [None, "", generate_text(1, 400_000), *(f"text {n}" for n in range(200))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "shard", "draw", "record", "bucket", "meta.url"
    )
    shards_df = write_shards(
        docs_df.withColumn("tags", F.create_map(F.lit("a"), "doc_id")), out, 3
    )
    assert shards_df.columns == [
        *docs_df.drop("shard").columns,
        "tags",
        "shard",
        "slot",
    ]
    assert values(shards_df, "doc_id", "text", "record", "tags.a") == [
        (n, t, "mine", n) for n, t in enumerate(texts)
    ]
    files = sorted(Path(out).glob("shard=*/*.parquet"))
    assert len(files) > 3
    assert [
        key for file in files for key in pq.read_table(file)["doc_id"].to_pylist()
    ] == collect_doc_order(shards_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs_df, out, 3)
    assert write_shards(docs_df.limit(0), f"{out}-empty", 3).isEmpty()


def test_records_are_shuffled_once(spark):
    plan = get_physical_plan(
        shuffle_into_shards(make_documents_df(spark, ["a", "b"]), 2)
    )
    assert plan[: plan.index("Union")].count("Exchange") == 1 and "Join" not in plan


def test_shard_listing_matches_written_documents(spark, data_dir, out):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    listing_df = shard_listing(spark, str(data_dir / "sf0.01"), out=out)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        values(listing_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert values(listing_df, "shard", "slot") == expected_shard_slots(len(docs), 24)
