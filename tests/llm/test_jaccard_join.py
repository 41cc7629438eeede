import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapledger.llm import jaccard_join
from tapledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tapledger.llm.shingle_sets import (
    symmetric_difference_lower_bound,
    build_shingle_sets,
)
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import LARGE_SCALE_CONF, settings, values


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_groups(texts: list) -> list[tuple]:
    shingle_sets, component_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= 80 * len(
            left_set | right_set
        ):
            merged_ids = component_ids[left_id], component_ids[right_id]
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicates(
    seed: int, n_families: int = 5, size: int = 18
) -> list[str]:
    """Generate texts through successive random edits, so that many pairs are close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(n_families):
        variants = [generate_words(rng, rng.randint(30, 110))]
        for _ in range(size):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(4)] = generate_words(
                    rng, rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_including_edge_cases(spark):
    numbered_words = [f"w{index}" for index in range(24)]
    long_text = generate_text(3, 60_000)
    at_threshold = " ".join(numbered_words[:20])
    below_threshold = " ".join(numbered_words[5:])
    edge_cases = [
        None,
        None,
        "",
        " \t",
        "Two words",
        "two\nWORDS",
        "two",
        "É x",
        "é x",
        long_text,
        f"new start {long_text}",
    ]
    texts = [
        *generate_near_duplicates(1),
        " ".join(numbered_words),
        at_threshold,
        below_threshold,
        *edge_cases,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "component_id", "token"
    )
    assert values(
        find_near_duplicate_groups(docs_df, block_bytes=100_000)
    ) == brute_force_groups(texts)


def test_groups_match_brute_force_with_extra_anchor_rounds_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MEETINGS_PER_ENTRY", 0)
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    texts = generate_near_duplicates(2, n_families=2, size=60)
    assert values(
        find_near_duplicate_groups(make_documents_df(spark, texts), block_bytes=9000)
    ) == brute_force_groups(texts)


def test_groups_match_brute_force_when_frequent_tokens_are_salted(spark):
    words = generate_text(5, 120).split()
    variants = [
        " ".join([*words[:position], f"edit{position}", *words[position + 1 :]])
        for position in range(0, 120, 3)
    ]
    texts = [*variants, generate_text(6, 120), None]
    with settings(spark, LARGE_SCALE_CONF):
        assert values(
            find_near_duplicate_groups(make_documents_df(spark, texts))
        ) == brute_force_groups(texts)


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.5, 2)])
def test_pairs_match_brute_force(spark, threshold, width):
    texts = generate_near_duplicates(4)
    sets = [shingles(text, width) for text in texts]
    representative_ids = [sets.index(shingle_set) for shingle_set in sets]
    pairs = combinations(sorted(set(representative_ids)), 2)
    scored_pairs = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in pairs
    ]
    result = find_similar_pairs(
        make_documents_df(spark, texts), threshold, width, block_bytes=9000
    )
    assert values(result.pairs) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]
    assert values(result.members, "doc_id", "representative_id") == list(
        enumerate(representative_ids)
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    words = generate_text(5, 300).split()
    texts = [
        " ".join([*words[: index % 300], f"edit{index}", *words[index % 300 + 1 :]])
        for index in range(1500)
    ]
    comparison_counts = []
    original_verified = jaccard_join._PrefixJoin.verified

    def verify_and_count(join, candidates_df):
        pairs_df = original_verified(join, candidates_df)
        comparison_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verified", verify_and_count)
    assert set(
        values(
            find_near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
        )
    ) == {0}
    assert sum(comparison_counts) < 2 * len(texts)


def test_deduplicates_shingle_sets_and_id_pairs(spark):
    text = generate_text(7, 104)
    docs_df = make_documents_df(
        spark,
        [(1, text), (2, f"{text} more"), (2, f"{text} and more"), (None, text)] * 30,
    )
    assert values(
        build_shingle_sets(docs_df, 5, Fraction(4, 5), None).dropna(subset=["tokens"]),
        "doc_id",
    ) == [1, 2, 2]
    assert values(find_similar_pairs(docs_df).pairs) == [(1, 2, 100 / 101)]


def test_handles_rows_with_same_id_exceeding_block_size(spark):
    text = generate_text(7, 104)
    other_text = generate_text(8, 104)
    docs_df = make_documents_df(
        spark,
        [(5, text), (None, text)] * 20
        + [(2, f"{text} more"), (9, text), (1, other_text)],
    )
    expected = (
        [(None, 100, None)] * 20
        + [(1, 100, 1), (2, 101, 2)]
        + [(5, 100, 2)] * 20
        + [(9, 100, 2)]
    )
    assert values(find_near_duplicate_groups(docs_df, block_bytes=5000)) == expected


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = generate_text(6, 80)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 3, 3, 4, 5]


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
def test_suffix_bound_never_exceeds_symmetric_difference(left, right, depth):
    bound = symmetric_difference_lower_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    )
    assert bound <= len(left ^ right)
    assert depth < 7 or bound == len(left ^ right)
