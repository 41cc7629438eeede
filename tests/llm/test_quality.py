import math
import random
import string
from collections import Counter

import pytest

from tapledger.llm.quality import (
    Condition,
    RuleEnsemble,
    train_quality,
    parse_tree_paths,
)
from tapledger.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_in_order, values


def example(number: int) -> str:
    """Generate clean text for an even ``number``, or text deliberately corrupted in one of four ways for an odd one."""
    rng = random.Random(number)
    words = generate_words(rng, rng.randint(40, 200))
    corrupted = {
        1: "!! ".join(words).upper(),
        3: " | ".join(words),
        5: "### ".join(words),
        7: " ".join(words[:4] * 30),
    }
    return corrupted.get(number % 8, " ".join(words))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*map(example, range(200)), None])
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    return train_quality(
        docs_df,
        make_labels_df(spark, [*labels, labels[0], (200, None), (None, 1), (999, 0)]),
    )


def test_small_rule_set_classifies_unseen_documents(spark, model):
    unseen_df = make_documents_df(
        spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1200)]
    )
    correct = [
        (row.score >= 0.5) == (row.doc_id % 2 == 0)
        for row in model.score(unseen_df).collect()
    ]
    assert sum(correct) >= 196
    assert 0 < len(model.weights) <= 40


def reference_statistics(text: str) -> dict[str, float]:
    words, punctuation = words_of(text), ".,;:?'\"()-"
    trigrams = list(zip(words, words[1:], words[2:]))
    word_level_counts = [
        sum(map(len, words)),
        sum(len(word) <= 3 for word in words),
        len(set(words)),
        max(Counter(words).values(), default=0),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        len(trigrams) - len(set(trigrams)),
    ]
    charsets = [
        string.ascii_uppercase,
        string.digits,
        punctuation,
        set(string.punctuation) - set(punctuation),
        "\n",
    ]
    ratios = [count / max(len(words), 1) for count in word_level_counts]
    ratios += [
        sum(char in charset for char in text) / max(len(text), 1)
        for charset in charsets
    ]
    return dict(zip(STATISTICS, [len(words), *ratios], strict=True))


def test_statistics_and_scores_match_reference(spark, model):
    texts = [*map(example, range(3000, 3060)), "", "one", "a a a a 12\nÉ (x)"]
    scored_df = model.score(make_documents_df(spark, texts)).withColumn(
        "statistics", text_statistics("text")
    )
    for row in scored_df.collect():
        expected = reference_statistics(row.text)
        matched_rules = [
            rule
            for rule in model.weights
            if all((expected[name] > bound) == above for name, above, bound in rule)
        ]
        log_odds = model.intercept + sum(model.weights[rule] for rule in matched_rules)
        assert row.statistics.asDict() == pytest.approx(expected)
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, generate_text(1, 150)),
        (4, generate_text(1, 150) + " ###" * 300_000),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scored_df = model.score(docs_df)
    *empty_scores, clean_score, corrupted_score = collect_in_order(
        scored_df.orderBy("doc_id"), "score"
    )
    assert scored_df.columns == docs_df.columns
    assert (
        len(empty_scores) == 4
        and len(set(empty_scores)) == 1
        and 0 <= empty_scores[0] <= 1
    )
    assert corrupted_score < 0.5 < clean_score
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("n_texts", "n_examples"), [(1, 1), (60, 8)], ids=["repeated_row", "repeated_id"]
)
def test_duplicate_doc_ids_do_not_inflate_training_sample(spark, n_texts, n_examples):
    docs_df = make_documents_df(spark, [(1, example(i % n_texts)) for i in range(60)])
    fitted_model = train_quality(
        docs_df, make_labels_df(spark, [(1, 1)]), max_examples=8
    )
    assert fitted_model.intercept == pytest.approx(math.log(n_examples + 1))


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 1), (1, 0)], 0.5)]
)
def test_uninformative_training_data_yields_base_rate_scores(spark, known, score):
    docs_df = make_documents_df(spark, ["same", "same"])
    assert values(
        train_quality(docs_df, make_labels_df(spark, known)).score(docs_df), "score"
    ) == pytest.approx([score] * 2)


def test_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(
        spark, [None, "la la la la\nÉcole #1, OK", "la la la"]
    ).coalesce(1)
    null_stats, stats, next_row_stats = (
        row[0].asDict() for row in docs_df.select(text_statistics("text")).collect()
    )
    assert set(null_stats.values()) == {0}
    assert next_row_stats["repeated_trigram_share"] == 0
    assert list(stats.values()) == pytest.approx(
        [
            7,
            18 / 7,
            6 / 7,
            4 / 7,
            4 / 7,
            3 / 7,
            1 / 7,
            2 / 24,
            1 / 24,
            1 / 24,
            1 / 24,
            1 / 24,
        ]
    )


def test_parse_tree_paths_yields_one_rule_per_non_root_node():
    debug_string = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 9.5)
   If (feature 1 <= 1.0E-4)
    Predict: 0.0
   Else (feature 1 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 1.0"""
    few, many = (Condition(STATISTICS[0], above, 9.5) for above in (False, True))
    short, long = (Condition(STATISTICS[1], above, 0.0001) for above in (False, True))
    assert list(map(set, parse_tree_paths(debug_string))) == [
        {few},
        {few, short},
        {few, long},
        {many},
    ]


def test_rule_ensemble_sums_weights_of_matching_rules(spark):
    rule = (Condition("n_words", True, 1), Condition("digit_share", False, 0))
    model = RuleEnsemble(0.0, {rule: math.log(3)})
    scored_df = model.score(make_documents_df(spark, ["one", "one two", "one 2"]))
    assert collect_in_order(scored_df.orderBy("doc_id"), "score") == pytest.approx(
        [0.5, 0.75, 0.5]
    )
    assert str(model) == "+0.000\n+1.099 if n_words > 1 and digit_share <= 0"
