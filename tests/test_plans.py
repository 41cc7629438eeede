"""Tests that skew-aware plans match their naive equivalents and balance rows across partitions."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapledger.plans.components import connected_components, build_edges_by_shared_value
from tapledger.plans.joins import (
    BROADCAST_BYTES,
    MeasuredTable,
    many_to_many_join,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from tapledger.plans.ordered import with_position, with_running_aggregates
from tapledger.plans.skew import (
    ROWS_PER_TASK,
    detect_hot_keys,
    find_keys_above_fair_share,
)
from tests.support import settings, values

few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(spark):
    """Yield 60,000 rows, a third with key 0 and a third with a null key. AQE partition coalescing is disabled."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    large_data_conf = {
        ROWS_PER_TASK: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield spark.range(60_000).withColumn("key", key)


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def largest_task_share(df) -> float:
    partition_sizes = values(
        df.groupBy(F.spark_partition_id()).agg(
            F.count(F.xxhash64(*df.columns) % 2).alias("n")
        ),
        "n",
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_hot_keys_including_null(skewed):
    hot_keys = detect_hot_keys(skewed, ["key"])
    assert values(hot_keys.hot_rows(skewed).select("key").distinct()) == [None, 0]
    assert hot_keys.other_rows(skewed).count() == 20_000
    assert not detect_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, 40_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    assert (
        largest_task_share(joined_df)
        < 0.25
        < largest_task_share(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_distributes_fan_out_across_partitions(spark, skewed, how):
    left_df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "key bigint")
    joined_df = many_to_many_join(left_df, skewed, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(skewed, "key", how)
    )
    assert largest_task_share(joined_df) < 0.33


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, skewed
):
    duplicates_df = spark.range(0, 30_000, 1, 1).select(
        (F.col("id") / 30_000).cast("bigint").alias("key")
    )
    joined_df = lookup_join(
        duplicates_df, spark.range(10).toDF("key"), ["key"], "inner"
    )
    assert joined_df.count() == 30_000
    assert largest_task_share(joined_df) < 0.25


def test_many_to_many_join_handles_same_hot_key_on_both_sides(spark, as_if_large):
    key = F.when(F.col("id") < 40, 0).when(F.col("id") < 70, F.col("id")).alias("key")
    left_df = spark.range(90).select(key, "id")
    right_df = spark.range(60).select(key, F.col("id").alias("partner"))
    assert collect_multiset(
        many_to_many_join(left_df, right_df, ["key"])
    ) == collect_multiset(left_df.join(right_df, "key", "left"))


def test_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, ["key"], "full")
    with pytest.raises(ValueError):
        many_to_many_join(skewed, skewed, ["key"], "left_semi")


@pytest.mark.parametrize("limit, is_small", [("1000000", True), ("10", False)])
def test_measured_table_respects_broadcast_threshold(spark, skewed, limit, is_small):
    with settings(spark, {BROADCAST_BYTES: limit}):
        table = MeasuredTable(spark.range(5).toDF("key"))
    assert table.is_small == is_small
    assert table.join_to(skewed, ["key"], "left_semi").count() == 20_002


@pytest.mark.parametrize(
    "shape", ["text", "array(text, null)", "struct(key, array(text))", "map(key, text)"]
)
def test_broadcast_threshold_applies_to_uncompressed_size(spark, shape):
    def make_measured_table(n_chars):
        df = spark.range(200).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), n_chars).alias("text")
        )
        return MeasuredTable(df.selectExpr("key", f"{shape} AS value"))

    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert (
            make_measured_table(10).is_small
            and not make_measured_table(10_000).is_small
        )


def test_empty_measured_table_is_small(spark):
    assert MeasuredTable(spark.range(5).filter("false")).is_small


@pytest.mark.parametrize("limit, n_kept", [("1000000", 2), ("16", 60_000)])
def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(
    spark, skewed, limit, n_kept
):
    with settings(spark, {BROADCAST_BYTES: limit}):
        assert (
            prefilter_by_keys(skewed, spark.range(1, 6).toDF("key"), ["key"]).count()
            == n_kept
        )


def test_with_position_matches_row_number_and_balances_hot_keys(skewed):
    numbered_df = with_position(skewed, ["key"], [F.desc("id")])
    expected_position = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("id"))
    )
    assert collect_multiset(numbered_df) == collect_multiset(
        skewed.withColumn("position", expected_position)
    )
    assert largest_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("include_current", [True, False])
@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", None]),
            st.sampled_from([None] * 9 + [1, -4]),
        ),
        min_size=60,
    )
)
def test_running_aggregates_accumulate_across_range_partitions(
    spark, as_if_large, include_current, pairs
):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, key string, x int"
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["n"],
        sums={"total": F.col("x")},
        lasts={"last": F.col("x")},
        include_current=include_current,
    )
    expected = []
    for n, (key, _) in enumerate(pairs):
        frame_values = [
            x
            for row_key, x in pairs[: n + include_current]
            if row_key == key and x is not None
        ]
        expected.append(
            (n, sum(frame_values), frame_values[-1] if frame_values else None)
        )
    assert values(result_df, "n", "total", "last") == expected


def brute_force_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_handles_long_chains(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges = (
        [(n, n + 1) for n in range(300)]
        + list(zip(shuffled_nodes, shuffled_nodes[1:]))
        + [(5000, 5000)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert values(components_df) == brute_force_roots(edges)


def test_connected_components_handles_high_degree_nodes(spark, as_if_large):
    rng = random.Random(2)
    edges = [(50, n) for n in range(100)] + [
        (rng.randrange(90, 200), rng.randrange(90, 200)) for _ in range(50)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert values(components_df) == brute_force_roots(edges)


def test_shared_value_edges_form_star_graph_instead_of_clique(spark):
    nodes_df = spark.range(1000).select(
        F.col("id").alias("node"), F.lit("same").alias("par")
    )
    assert build_edges_by_shared_value(nodes_df, ["par"]).count() == 1000


def test_fair_share_salting_balances_skew_below_hot_key_threshold(spark, skewed):
    df = skewed.dropna().withColumn("meta.url", F.lit("mine"))
    lookup_df = spark.range(60_000).toDF("key")
    with settings(spark, {ROWS_PER_TASK: "500000"}):
        assert not detect_hot_keys(df, ["key"]) and not find_keys_above_fair_share(
            lookup_df, ["key"], 60_000
        )
        joined_df = salted_join(
            df,
            lookup_df,
            ["key"],
            "inner",
            find_keys_above_fair_share(df, ["key"], 40_000),
        )
    assert joined_df.count() == 40_000
    assert largest_task_share(joined_df.drop("meta.url")) < 0.25
