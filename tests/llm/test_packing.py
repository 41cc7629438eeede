import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapledger.llm.packing import assemble_sequences, place_pieces, shortest_pack_first
from tapledger.llm.queries import TOKENIZER
from tapledger.llm.tokenizing import Encoder, tokenize_into_pieces, get_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from([" ", "\n", " ", "\x1c", "'s", "12", "<|endoftext|>"])
    )
)
def test_encoder_matches_tokenizers_library(encoders, parts):
    encoder, tokenizer = encoders
    assert (
        encoder.encode("".join(parts)).tolist()
        == tokenizer.encode("".join(parts), add_special_tokens=False).ids
    )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packing_plan_assigns_each_rank_once_without_gaps(histogram):
    sequence_lengths = Counter()
    ranks = {length: [] for length in histogram}
    for length, first_rank, n_pieces, first_sequence, offset in shortest_pack_first(
        histogram, 30
    ):
        ranks[length] += range(first_rank, first_rank + n_pieces)
        for sequence_id in range(first_sequence, first_sequence + n_pieces):
            assert sequence_lengths[sequence_id] == offset <= 30 - length
            sequence_lengths[sequence_id] += length
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def reference_packing(histogram: dict[int, int], capacity: int) -> list[list[int]]:
    """Pack by worst-fit decreasing. If no sequence has room, open enough for the remaining pieces of that length."""
    sequences: list[list[int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        for remaining in range(count, 0, -1):
            if min(map(sum, sequences), default=capacity) + length > capacity:
                sequences += [[] for _ in range(0, remaining, capacity // length)]
            min(sequences, key=sum).append(length)
    return sequences


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_packing_plan_matches_reference(histogram):
    sequences = defaultdict(list)
    for step in shortest_pack_first(histogram, 30):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.n_pieces
        ):
            sequences[sequence_id].append(step.length)
    assert sequences == dict(enumerate(reference_packing(histogram, 30)))


def test_distinct_texts_with_same_doc_id_are_assembled_as_planned(spark):
    texts = [generate_text(seed, 5 + seed) for seed in range(20)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, [(1, text) for text in texts]),
        get_tokenizer_path(TOKENIZER),
        1,
        32,
    )
    placed_df = place_pieces(pieces_df.withColumn("meta.url", F.lit("mine")), 32)
    assert "meta.url" in placed_df.columns
    sequences = assemble_sequences(placed_df).orderBy("sequence_id").collect()
    assert [row.lengths for row in sequences] == reference_packing(
        Counter(row.length for row in pieces_df.collect()), 32
    )
    actual = [
        ids
        for row in sequences
        for ids in np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
    ]
    assert sorted(ids.tobytes() for ids in actual) == sorted(
        bytes(row.ids) for row in pieces_df.collect()
    )


def test_piece_is_assigned_to_shortest_sequence():
    assert list(shortest_pack_first({8: 1, 6: 1, 2: 1}, 10))[-1] == (2, 0, 1, 1, 6)


def test_packing_plan_stays_small_for_billions_of_equal_length_pieces():
    plan = list(shortest_pack_first({100: 20 * 10**9}, 2048))
    assert len(plan) == 20
    assert max(step.first_sequence + step.n_pieces for step in plan) == 10**9


def test_documents_round_trip_through_packing(spark):
    rng = random.Random(1)
    texts = [None, "", "a" + " a" * 62, generate_text(1, 30_000), " " * 150_000]
    texts += [generate_text(seed, rng.randrange(40)) for seed in range(300)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "ids")
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(TOKENIZER), 1, 64, "<u2"
    )
    sequences = assemble_sequences(place_pieces(pieces_df, 64)).collect()

    unpacked = {}
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == row.n_tokens <= 64
        unpacked |= dict(
            zip(zip(row.doc_ids, row.starts), np.split(ids, np.cumsum(row.lengths)))
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = [
        token
        for text in texts
        for token in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ]
    assert (
        np.concatenate([unpacked[piece_key] for piece_key in sorted(unpacked)]).tolist()
        == expected
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert len(sequences) < len(expected) / 64 + 10


def test_placement_handles_edge_case_pieces_and_skewed_lengths(spark, as_if_large):
    rows = [(doc_id, 0, 3) for doc_id in range(60)] + [
        (1, 0, 3),
        (None, None, 7),
        (70, 0, None),
        (71, 0, 0),
    ]
    pieces_df = table(
        spark, rows, doc_id=pa.int64(), start=pa.int64(), length=pa.int64()
    )
    placed = place_pieces(
        pieces_df.selectExpr(
            "*", "'mine' AS position", "'mine' AS rank", "-1 AS offset"
        ),
        10,
    ).collect()
    assert Counter(row[:5] for row in placed) == Counter(
        (*row, "mine", "mine") for row in rows[:-2]
    )
    sequence_lengths = Counter()
    for row in sorted(placed, key=lambda row: row.offset):
        assert sequence_lengths[row.sequence_id] == row.offset <= 10 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) == 21


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 1
    )
    assert assemble_sequences(place_pieces(pieces_df)).collect() == []


def test_invalid_settings_raise_value_error(spark):
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_into_pieces(
            make_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 1, id_type="u1"
        )
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        list(shortest_pack_first({11: 1}, 10))
