import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tapledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tapledger.plans.joins import BROADCAST_BYTES
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, settings, values


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> Counter:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    result = Counter()
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        result[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(matched_ids - {None})),
        ] += 1
    return result


def collect_contamination(docs_df, benchmark_df, ngram_size) -> Counter:
    def expand_spans(spans):
        return tuple(position for span in spans for position in range(*span))

    rows = find_contamination(docs_df, benchmark_df, ngram_size).collect()
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            expand_spans(row.spans),
            tuple(row.item_ids),
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES: "0"}], ids=["broadcast", "too_large_to_broadcast"]
)
def test_matches_brute_force(spark, limits):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b7", "É", "é", "😀"]) + rng.choice(" _\n-`{")
            for _ in range(n_words)
        )

    rows = [(doc_id, make_text(rng.randrange(60))) for doc_id in range(80)]
    items = [(item_id, make_text(rng.randint(2, 9))) for item_id in range(12)]
    with settings(spark, limits):
        assert collect_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), 4
        ) == brute_force_contamination(rows, items, 4)


def test_handles_nulls_duplicates_and_long_text(spark):
    item_text = generate_text(1, 25)
    items = [
        (1, item_text),
        (1, item_text),
        (2, None),
        (3, "?!"),
        (None, "nameless item"),
        (10, item_text.upper()),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (3, "clean"),
        (None, item_text),
        (4, "A nameless item."),
    ]
    rows.append((5, f"{generate_text(2, 200_000)} {item_text}"))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_hit", "item_id"
    )
    assert collect_contamination(
        docs_df, with_conflicting_columns(make_benchmark_df(spark, items)), 10
    ) == brute_force_contamination(rows, items, 10)


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF], ids=["broadcast", "salted"])
def test_heavily_duplicated_row_matching_many_benchmark_items(spark, limits):
    phrase = generate_text(1, 12)
    items = [
        (item_id, f"{phrase} {generate_text(100 + item_id, 5)}")
        for item_id in range(20)
    ]
    rows = [(1, f"Asked: {items[3][1]}")] * 60 + [
        (1, "clean"),
        (None, phrase),
        (None, None),
        (2, generate_text(2, 30)),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    with settings(spark, limits):
        assert collect_contamination(
            docs_df, benchmark_df, 10
        ) == brute_force_contamination(rows, items, 10)
        assert values(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
            None,
            1,
            2,
        ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some item")]), ([(1, "some text")], [])]
)
def test_empty_tables(spark, rows, items):
    assert collect_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), 10
    ) == brute_force_contamination(rows, items, 10)


def test_decontamination_preserves_clean_text_and_other_columns(spark):
    texts = [
        "- Quiz: What is two, plus two?\nFour. Again: what is TWO",
        "Clean,  text.",
        None,
        "what is two",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    benchmark_df = make_benchmark_df(spark, [(1, "What is two plus two")])
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, 3)
    filtered_df = drop_contaminated(docs_df, benchmark_df, 3)
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert values(cleaned_df, "doc_id", "text") == [
        (0, "- Quiz: Four. Again: "),
        (1, texts[1]),
        (2, None),
        (3, ""),
    ]
    assert values(filtered_df, "doc_id", "spans") == [(1, "mine"), (2, "mine")]
