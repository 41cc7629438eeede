import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tapledger.llm import routing
from tapledger.llm.arrays import hash_strings, split_words
from tapledger.llm.blocks import (
    MAX_BLOCK_BYTES,
    TEXT_BYTES_PER_ROW,
    get_block_texts,
    partition_into_blocks,
)
from tapledger.llm.count_min import CountMin
from tapledger.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import LARGE_SCALE_CONF, settings, values


def brute_force_deduplicate(rows: list[tuple], window: int) -> Counter:
    seen, result = set(), Counter()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, deduplicated_text, len(words), len(removed_positions)] += 1
    return result


def collect_deduplicated(docs_df, *args, **kwargs) -> Counter:
    rows = remove_repeated_passages(docs_df, *args, **kwargs).collect()
    return Counter(
        (row.doc_id, " ".join(words_of(row.text)), row.n_words, row.n_removed)
        for row in rows
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 900), (5, 300), (7, 10**6)])
def test_matches_brute_force_for_any_partitioning(spark, window, block_bytes):
    rng = random.Random(window)
    words = ["a", "A", "é", "b c"]
    separators = [" ", " ", "\n", "\t\r", "\v", "\f "]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(40))
        )
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), 60), texts))
    assert collect_deduplicated(
        make_documents_df(spark, rows), window, block_bytes=block_bytes
    ) == brute_force_deduplicate(rows, window)


@pytest.mark.parametrize(("max_fan", "hops"), [(6, 2), (3, 3)])
def test_multi_hop_routing_matches_brute_force(spark, monkeypatch, max_fan, hops):
    monkeypatch.setattr(routing, "MAX_FAN", max_fan)
    rows = [
        (
            seed,
            f"{generate_text(seed % 9, 8)} {generate_text(100 + seed, 12)} {generate_text(seed % 4, 8)}",
        )
        for seed in range(60)
    ]
    docs_df = make_documents_df(spark, rows := [*rows, (70, ""), (None, rows[0][1])])
    assert routing.Route.among(partition_into_blocks(docs_df, 500).count).hops == hops
    assert collect_deduplicated(docs_df, 4, block_bytes=500) == brute_force_deduplicate(
        rows, 4
    )


@pytest.mark.parametrize("terabytes", [1, 100, 10_000])
def test_routing_keeps_shuffle_rows_large_at_any_corpus_size(terabytes):
    n_blocks = terabytes * 10**12 // MAX_BLOCK_BYTES
    route = routing.Route.among(n_blocks)
    assert MAX_BLOCK_BYTES / route.fan >= TEXT_BYTES_PER_ROW
    assert n_blocks <= route.fan**route.hops < 1.02 * n_blocks and route.hops <= 3


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, passage),
        (4, passage),
        (None, passage),
        (5, f"{long_text} {passage}"),
    ]
    rows += [
        (6, "x " * 50),
        (7, long_text[-500:]),
        *((doc_id, passage) for doc_id in range(10, 300)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "n_words")
    assert collect_deduplicated(
        docs_df, block_bytes=100_000
    ) == brute_force_deduplicate(rows, 20)


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF], ids=["numbered_in_one_task", "numbered_in_ranges"]
)
def test_skewed_doc_ids_are_split_across_blocks_in_order(spark, limits):
    passage = generate_text(0, 25)
    texts = [
        f"{generate_text(seed, 10)} {passage} {generate_text(1000 + seed % 7, 22)}"
        for seed in range(1, 101)
    ]
    rows = (
        [(None, text) for text in texts]
        + [(7, texts[50])] * 100
        + [(seed, generate_text(seed, 57)) for seed in range(100)]
    )
    docs_df = make_documents_df(spark, rows)
    with settings(spark, limits):
        assert (
            max(
                values(
                    partition_into_blocks(docs_df, 12_000)
                    .rows.groupBy("block")
                    .count(),
                    "count",
                )
            )
            < 50
        )
        assert collect_deduplicated(
            docs_df, block_bytes=12_000
        ) == brute_force_deduplicate(rows, 20)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, ["one two three", "  title\n\none  two\tthree\nthe end\n"]
    )
    assert (
        remove_repeated_passages(docs_df, 3).filter("doc_id = 1").first().text
        == "  title\n\nthe end\n"
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    assert collect_deduplicated(
        make_documents_df(spark, texts)
    ) == brute_force_deduplicate(list(enumerate(texts)), 20)


def test_texts_are_shuffled_once_for_all_three_passes(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [generate_text(seed, 50) for seed in range(9)]),
        block_bytes=500,
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


@pytest.mark.parametrize("max_fan", [routing.MAX_FAN, 2])
def test_merged_sketch_never_underestimates_and_is_exact_for_most_unique_keys(
    spark, monkeypatch, max_fan
):
    monkeypatch.setattr(routing, "MAX_FAN", max_fan)
    texts = [generate_text(seed, 200) for seed in range(30)]
    blocks = partition_into_blocks(make_documents_df(spark, texts), 5000)
    sketch = CountMin.sized_for(blocks, depth=2)

    def get_words(block: pa.Table) -> pa.Array:
        words = split_words(get_block_texts(block))
        return words.vocabulary.take(words.codes)

    def hash_words(block: pa.Table) -> np.ndarray:
        return hash_strings(get_words(block))[0]

    estimates = blocks.apply_with(
        sketch.totals(blocks, hash_words),
        lambda block, totals: pa.table(
            {
                "word": get_words(block),
                "estimate": sketch.estimates(hash_words(block), totals),
            }
        ),
        "word string, estimate int",
    ).collect()
    exact_counts = Counter(" ".join(texts).split())
    assert len(estimates) == exact_counts.total()
    assert all(estimate >= exact_counts[word] for word, estimate in estimates)
    assert (
        np.mean(
            [estimate == 1 for word, estimate in estimates if exact_counts[word] == 1]
        )
        > 0.95
    )
