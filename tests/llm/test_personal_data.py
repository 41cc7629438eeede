"""Test PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapledger.llm.personal_data import (
    PRIOR_SHARE,
    estimate_labeler_reliabilities,
    train_personal_data,
)
from tapledger.llm.personal_data_patterns import CERTAIN_KINDS, find_certain_spans
from tapledger.llm.queries import personal_data_report
from tests.llm.support import (
    make_documents_df,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import collect_in_order

MASKING_CASES = {
    "Write to jo.d@mail.example.com or +1 (555) 010-9999.": "Write to [EMAIL] or [PHONE].",
    "From 192.0.2.7 paid by 4111 1111 1111 1111.": "From [IP] paid by [CARD].",
    "41111111 11111111 192.0.2.7": "[CARD] [IP]",
    "My card is 3782 822463 10005, thanks.": "My card is [CARD_LIKE], thanks.",
    "Mail jo [at] example [dot] org today.": "Mail [MASKED_EMAIL] today.",
    "Call (212) 555-0147 at noon.": "Call [LOCAL_PHONE] at noon.",
    "SSN: 078-05-1120": "SSN: [NATIONAL_ID]",
    "Pay into DE89 3704 0044 0532 0130 00 soon.": "Pay into [IBAN] soon.",
    "They were born on 14.03.1985 at home.": "They were born on [BIRTH_DATE] at home.",
    "I live at 12 Larkspur Street, upstairs.": "I live at [ADDRESS], upstairs.",
    'api_token = "f3a9c27be01d4458a6c09e7712bd5a01"': 'api_token = "[SECRET]"',
    "Ask Dr. Quilla Vantreese or Maria Ostrander.": "Ask Dr. [NAME] or [NAME].",
}
NON_PII_TEXTS = [
    "The order number 1234567890123456 has shipped.",
    "Released on 2021-06-30 as version 999.1.2.3.",
    "See commit 9c8b45435718dcc700c184a7e303cdc64c6a8f7f for details.",
    "The George Mason University uses the General Public License.",
    "It cost 12 345 678 crowns, and 3 Blind Mice sang.",
    "Maria Maria Maria sang the choir.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data(
        with_conflicting_columns(
            make_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS, None, ""] * 20)
        )
    )


def reference_spans(text: str) -> list[tuple]:
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(get_digits(value)[::-1])
        )
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19 and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (😀0",
                "a@b.c",
                "1.",
                "2.255.3",
                "256",
                "0001",
                "4111",
                "1111 " * 3,
            ]
        )
    )
)
def test_certain_spans_match_reference_patterns(parts):
    assert find_certain_spans("".join(parts)) == reference_spans("".join(parts))


def test_redact_masks_pii_without_false_positives(spark, model):
    redacted_df = model.redact(
        make_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS])
    )
    assert collect_in_order(redacted_df.orderBy("doc_id"), "text") == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_model_generalizes_to_unseen_text(model):
    unseen = "Dear Orla Finchley, your password: x81kq0zzP4mv72Lq9ra55 and phone 030 555 0182 (invoice 030 555 0183)."
    expected = "Dear [NAME], your password: [SECRET] and phone [LOCAL_PHONE] (invoice 030 555 0183)."
    assert model.masked(unseen) == expected


def test_training_breaks_tie_between_labelers(spark):
    # The labelers conflict: the greeting indicates a name, while the gazetteer matches "North" as a place.
    ambiguous = "Dear Orla North, welcome."
    train_texts = [
        "Dear Maria Ostrander, jo@example.com",
        "My card is 3782 822463 10005, thanks.",
        *NON_PII_TEXTS,
    ]
    untrained, trained = (
        train_personal_data(make_documents_df(spark, texts))
        for texts in ([], train_texts * 100)
    )
    assert (
        trained.reliabilities["announced"] > trained.reliabilities["known_impersonal"]
    )
    assert (untrained.masked(ambiguous), trained.masked(ambiguous)) == (
        ambiguous,
        "Dear [NAME], welcome.",
    )


def extract_masked_spans(text: str) -> set[str]:
    """Return the expected ``kind:start:end`` spans, derived from the text's masked form in ``MASKING_CASES``."""
    parts = re.split(r"\[([A-Z_]+)\]", MASKING_CASES.get(text, text))
    offsets = re.fullmatch("(.+)".join(map(re.escape, parts[::2])), text).regs[1:]
    return {
        f"{kind.lower()}:{start}:{end}"
        for kind, (start, end) in zip(parts[1::2], offsets)
    }


def test_report_counts_and_hashes_base_spans_and_lists_all_spans(spark, tmp_path):
    # A card number adjacent to an IP address is only detected after the IP is masked, so the report omits its span.
    texts = [
        *(text for text in MASKING_CASES if MASKING_CASES[text] != "[CARD] [IP]"),
        *NON_PII_TEXTS,
        "",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts,
        personal_data_report(spark, str(tmp_path)).orderBy("doc_id").collect(),
        strict=True,
    ):
        base_spans = reference_spans(text)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in CERTAIN_KINDS
        )
        assert row.base_sha256 == sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in base_spans)
        )
        assert set(filter(None, row.spans.split(","))) == extract_masked_spans(text)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55, 0.9])
    y_true = np.where(rng.random((50_000, 1)) < PRIOR_SHARE, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < reliabilities, y_true, -y_true) * (
        rng.random((50_000, 5)) < 0.6
    )
    estimated = estimate_labeler_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_handles_edge_case_rows_and_long_character_runs(spark, model):
    long_text = f"😀{generate_text(1, 50_000)} {'a' * 200_000} {'7' * 200_000} 1.2.3.{'9' * 5000} {'1-' * 100_000} at"
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, f"{long_text} a@b.c"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    email = [("email", 0, 5)]
    trailing_email = [("email", len(long_text) + 1, len(long_text) + 6)]
    assert collect_in_order(model.find(docs_df).orderBy("doc_id"), "spans") == [
        email,
        [],
        [],
        email,
        email,
        trailing_email,
    ]
    redacted_df = model.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_in_order(redacted_df.orderBy("doc_id"), "text")[1:] == [
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
        f"{long_text} [EMAIL]",
    ]


def test_empty_training_set_falls_back_to_unweighted_vote(spark):
    untrained = train_personal_data(make_documents_df(spark, []))
    assert untrained.find(make_documents_df(spark, [])).collect() == []
    assert [untrained.masked(text) for text in [*MASKING_CASES, *NON_PII_TEXTS]] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]
