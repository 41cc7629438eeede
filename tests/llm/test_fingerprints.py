import base64
import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapledger.llm import fingerprints
from tapledger.llm.arrays import combine
from tapledger.llm.fingerprints import (
    BITS_PER_FEATURE,
    ENTROPY_LEVELS,
    FEATURES_PER_FILTER,
    FILTER_BITS,
    MIN_POPULARITY,
    WINDOW_BYTES,
    compare_digests,
    compute_entropy_levels,
    compute_entropy_ranks,
    likeness,
    with_fingerprints,
)
from tapledger.llm.queries import fingerprint_report
from tests.llm.support import (
    make_documents_df,
    generate_text,
    sha256,
    table,
    with_conflicting_columns,
)
from tests.support import collect_in_order


def digests(spark, rows) -> list[str]:
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    return collect_in_order(with_fingerprints(docs_df).orderBy("doc_id"), "fingerprint")


@given(st.text("abcd é", min_size=WINDOW_BYTES, max_size=150))
def test_rolling_entropy_matches_per_window_entropy(text):
    def compute_level(window):
        entropy = -sum(
            n / len(window) * math.log(n / len(window), WINDOW_BYTES)
            for n in Counter(window).values()
        )
        return entropy * ENTROPY_LEVELS

    data = text.encode()
    expected = [
        compute_level(data[start : start + WINDOW_BYTES])
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]
    assert compute_entropy_levels(
        np.frombuffer(data, np.uint8)
    ).tolist() == pytest.approx(expected, abs=1.01)


def test_selects_features_that_meet_min_popularity(monkeypatch):
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", 128)
    ranks = np.array(
        random.Random(1).sample(range(ENTROPY_LEVELS + 1), ENTROPY_LEVELS + 1), np.int32
    )
    data, valid_mask, offsets = fingerprints._concat_with_padding(
        pa.array([generate_text(1, 200), "", "short", generate_text(2, 90), "ab" * 99])
    )
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        windows = list(
            zip(ranks[compute_entropy_levels(data[start:end])], range(start, end))
        )
        neighbourhoods = (
            windows[max(stop - WINDOW_BYTES, 0) : stop]
            for stop in range(len(windows) + WINDOW_BYTES)
        )
        popularity = Counter(
            min(neighbours)[1] for neighbours in neighbourhoods if neighbours
        )
        expected += sorted(
            position
            for position, count in popularity.items()
            if count >= MIN_POPULARITY
        )
    assert (
        fingerprints._select_feature_positions(data, valid_mask, ranks).tolist()
        == expected
    )


def reference_filter_chain(text: str, ranks: list[int]) -> list[set[int]]:
    """Return the set bits of each Bloom filter, inserting distinct features in order, FEATURES_PER_FILTER to each."""
    data, valid_mask, _ = fingerprints._concat_with_padding(pa.array([text]))
    positions = fingerprints._select_feature_positions(
        data, valid_mask, np.array(ranks, np.int32)
    )
    chain = []
    for index, feature in enumerate(
        dict.fromkeys(
            data[start : start + WINDOW_BYTES].tobytes() for start in positions
        )
    ):
        feature_hash = int(
            reduce(
                combine, np.frombuffer(feature, "<u8")[:, None], np.ones(1, np.uint64)
            )[0]
        )
        if index % FEATURES_PER_FILTER == 0:
            chain.append(set())
        chain[-1] |= {
            feature_hash // FILTER_BITS**digit % FILTER_BITS
            for digit in range(BITS_PER_FEATURE)
        }
    return chain


def reference_similarity(left: list[set], right: list[set]) -> float:
    def score_filter_overlap(bits, other_bits):
        overlap = len(bits & other_bits)
        max_overlap = min(len(bits), len(other_bits))
        expected_overlap = len(bits) * len(other_bits) / FILTER_BITS
        stddev = math.sqrt(
            expected_overlap
            * (1 - len(bits) / FILTER_BITS)
            * (1 - len(other_bits) / FILTER_BITS)
        )
        is_significant = (
            overlap >= BITS_PER_FEATURE and overlap > expected_overlap + 5 * stddev
        )
        return (
            is_significant
            * max_overlap
            * (overlap - expected_overlap)
            / (max_overlap - expected_overlap)
        )

    def score_chain_overlap(chain, other_chain):
        return sum(
            min(
                sum(
                    score_filter_overlap(bits, other_bits) for other_bits in other_chain
                ),
                len(bits),
            )
            for bits in chain
        )

    return (score_chain_overlap(left, right) + score_chain_overlap(right, left)) / sum(
        map(len, left + right)
    )


def test_filter_chains_and_similarity_match_reference(spark):
    texts = [
        generate_text(1, 2500),
        f"{generate_text(2, 900)} {generate_text(1, 1500)} {generate_text(2, 900)}",
        generate_text(1, 40),
        generate_text(3, 300),
    ]
    ranks = compute_entropy_ranks(make_documents_df(spark, texts))
    actual_digests = digests(spark, texts)
    chains = [reference_filter_chain(text, ranks) for text in texts]
    for digest, chain in zip(actual_digests, chains):
        filters = np.unpackbits(
            np.frombuffer(base64.b64decode(digest), np.uint8)
        ).reshape(-1, FILTER_BITS)
        assert [set(np.flatnonzero(bits)) for bits in filters] == chain
        assert compare_digests(actual_digests[0], digest) == pytest.approx(
            reference_similarity(chains[0], chain)
        )
    assert len(chains[0]) > 2


def test_report_pairs_each_document_with_next_lower_id_and_wraps_around(spark):
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(300, -9, -3)} | {
        -20: None
    }
    rows_by_id = {
        row.doc_id: row
        for row in fingerprint_report(
            make_documents_df(spark, [*texts.items()]), F.concat
        ).collect()
    }
    assert len(rows_by_id) == len(texts)
    for doc_id, next_id in zip(texts, [*texts][1:] + [300]):
        row, text = rows_by_id[doc_id], texts[doc_id] or ""
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            sha256(text + (texts[next_id] or "")),
        )
        assert row.near_edited == compare_digests(
            row.fingerprint, row.edited_fingerprint
        )
        assert row.near_next == compare_digests(
            row.fingerprint, rows_by_id[next_id].fingerprint
        )


def test_common_entropies_rank_after_rare_ones(spark):
    texts = [generate_text(seed, 500) for seed in range(5)]
    counts = Counter(
        level
        for text in texts
        for level in compute_entropy_levels(np.frombuffer(text.encode(), np.uint8))
    )
    ranks = compute_entropy_ranks(make_documents_df(spark, texts))
    assert [counts[level] for level in sorted(counts, key=ranks.__getitem__)] == sorted(
        counts.values()
    )


@pytest.mark.parametrize("n_words", [400, 150_000])
def test_similarity_reflects_content_overlap(spark, n_words):
    text = generate_text(1, n_words)
    other_text = generate_text(2, n_words)
    midpoint = len(text) // 2
    variants = [
        text,
        f"A new opening. {text}",
        other_text[:midpoint] + text[midpoint:],
        other_text,
    ]
    variant_digests = digests(spark, variants)
    identical, shifted, half_overlap, unrelated = (
        compare_digests(variant_digests[0], digest) for digest in variant_digests
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.35 < half_overlap < 0.65
        and unrelated < 0.02
    )
    assert compare_digests(variant_digests[2], variant_digests[0]) == pytest.approx(
        half_overlap
    )


def test_fingerprint_is_independent_of_id_and_adjacent_rows(spark):
    text = generate_text(3, 60)
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, "é"),
        (4, text),
        (4, text),
        (5, "e"),
        (6, "é"),
        (7, " " * 99),
    ]
    first, null, empty, short, second, third, other_short, same_short, blank = digests(
        spark, rows
    )
    assert first == second == third
    assert null == empty == ""
    assert short == same_short != other_short
    assert blank and short


def test_similarity_of_null_and_empty_fingerprints(spark):
    (digest,) = digests(spark, ["some text"])
    rows = [(digest, digest), (digest, None), ("", digest), (None, "")]
    pairs_df = table(spark, rows, one=pa.string(), other=pa.string())
    assert collect_in_order(
        pairs_df.select(likeness("one", "other").alias("likeness"))
    ) == [1, 0, 0, 1]


def test_empty_table(spark):
    assert digests(spark, []) == []
