import math
import random

import pytest
import xxhash

from tapledger.llm import toxicity
from tapledger.llm.toxicity import STEM_LETTERS, WINDOW_WORDS, train_toxicity
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_in_order, values

# Mild insults and polite words for synthetic examples.
INSULTS = ["nitwit", "Dolt!", "buffoon,", "oaf", "numbskull"]
POLITE_WORDS = ["please", "thanks"]


def example(number: int) -> str:
    """Generate a text seeded by ``number``. For multiples of four, about one word in fifty is an insult."""
    rng = random.Random(number)
    words = generate_words(rng, rng.randint(30, 400))
    for _ in range(max(3, len(words) // 50) if number % 4 == 0 else number % 2):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(POLITE_WORDS if number % 4 else INSULTS),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*map(example, range(400)), None])
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    return train_toxicity(
        docs_df,
        make_labels_df(
            spark, [*labels, labels[0], (400, 0), (1, None), (None, 1), (999, 1)]
        ),
    )


def test_classifies_unseen_documents(spark, model):
    holdout_df = make_documents_df(
        spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1300)]
    )
    is_correct = [
        (row.score >= 0.5) == (row.doc_id % 4 == 0)
        for row in model.score(holdout_df).collect()
    ]
    assert sum(is_correct) >= 294


def reference_score(model, text: str) -> float:
    """Score a text from its per-window compression gains, using a brute-force maximum subarray sum."""
    word_hashes = []
    for word in words_of(text):
        normalized = "".join(filter(str.isalnum, word.lower()))
        word_hash, stem_hash = (
            xxhash.xxh3_128_digest(term.encode())
            for term in (normalized, normalized[:STEM_LETTERS])
        )
        word_hashes.append(word_hash[:8] + stem_hash[8:])
    ordinary, toxic = map(
        toxicity._create_compressor, (model.ordinary_dictionary, model.toxic_dictionary)
    )
    net_gains = []
    for start in range(0, len(word_hashes), WINDOW_WORDS):
        window = bytes(24) + b"".join(word_hashes[start : start + WINDOW_WORDS]).ljust(
            16 * WINDOW_WORDS + 24, b"\0"
        )
        gain = len(ordinary.compress(window)) - len(toxic.compress(window))
        net_gains.append(gain * (abs(gain) > 2) - model.allowance)
    max_gain = max(
        sum(net_gains[start:end])
        for end in range(len(net_gains) + 1)
        for start in range(end + 1)
    )
    return 1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(max_gain)))


def test_scores_match_reference_implementation(spark, model):
    texts = [*map(example, range(2000, 2040)), ""]
    scores = collect_in_order(
        model.score(make_documents_df(spark, texts)).orderBy("doc_id"), "score"
    )
    assert scores == pytest.approx([reference_score(model, text) for text in texts])


def test_warns_when_dictionary_is_truncated(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    )
    with pytest.warns(UserWarning, match="cut to its best 3 terms"):
        truncated_model = train_toxicity(
            make_documents_df(spark, [*map(example, range(120))]),
            labels_df,
            max_terms=3,
        )
    assert len(truncated_model.toxic_dictionary) == 3 * 8


def test_each_dictionary_compresses_its_own_class_better(spark, model):
    windows = [
        f"{word} {generate_text(1, 31)}" for word in ("NITWIT?", "neutral", "thanks")
    ]
    toxic, neutral, ordinary = (
        make_documents_df(spark, [" ".join(windows)])
        .select(model.window_gains("text"))
        .first()[0]
    )
    assert toxic > neutral == 0 > ordinary


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, " "),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {example(1000)}"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    *benign_scores, toxic_score = collect_in_order(
        model.score(docs_df).orderBy("doc_id"), "score"
    )
    assert 0 <= min(benign_scores) <= max(benign_scores) < 0.5 < toxic_score <= 1
    assert values(model.drop_toxic(docs_df), "doc_id", "score") == [
        (doc_id, "mine") for doc_id, _ in rows[:-1]
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "known", [[], [(0, 1), (4, 1)]], ids=["no_labels", "one_class"]
)
def test_drops_nothing_unless_trained_on_both_classes(spark, known):
    docs_df = make_documents_df(spark, list(map(example, range(8))))
    assert (
        train_toxicity(docs_df, make_labels_df(spark, known))
        .drop_toxic(docs_df)
        .count()
        == 8
    )
