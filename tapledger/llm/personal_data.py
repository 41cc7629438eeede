"""Detect and redact personal data (PII) without labeled examples.

Well-formed email addresses, IP addresses, card numbers and phone numbers are always detected. Everything else is
classified using weak supervision (Ratner et al., "Data Programming", 2016):

1. Regex, gazetteer and context labelers vote on every candidate span in the corpus, and Spark counts the outcomes.
2. Expectation-maximization estimates each labeler's reliability from their agreement (Dawid and Skene, 1979).
3. The resulting soft labels train a span classifier, which also uses span shape and the preceding word as features.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrays import iter_text_batches
from tapledger.llm.logistic import fit_logistic, logit, sigmoid
from tapledger.llm.personal_data_labelers import (
    LABELERS,
    N_PRECEDING_WORDS,
    N_SHAPES,
    extract_surface_features,
    apply_labelers,
)
from tapledger.llm.personal_data_patterns import (
    CANDIDATE_KINDS,
    Span,
    find_candidate_spans,
    find_certain_spans,
)
from tapledger.plans.lineage import materialize

# Prior probability that a candidate is personal data, and the initial reliability of each labeler.
PRIOR_SHARE = 0.3
PRIOR_RELIABILITY = 0.85

_PRIOR_VOTES = 20
_EM_STEPS = 200
_N_FEATURES = len(LABELERS) + len(CANDIDATE_KINDS) + N_SHAPES + N_PRECEDING_WORDS
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class PersonalDataModel:
    """Labeler reliabilities keyed by name, and the weights of the span classifier.

    Both DataFrame methods classify each row from its full text alone, so null and duplicate ids have no effect.
    They preserve all other columns, and an empty input returns an empty result.
    """

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def spans_in(self, text: str) -> list[Span]:
        """Return the rule-based spans, followed by the accepted candidates that they do not fully cover."""
        certain_spans = find_certain_spans(text)
        accepted_spans = [
            span
            for span in find_candidate_spans(text)
            if _encode_features(*_compute_outcome(text, span)) @ self.weights >= 0
        ]
        if not (certain_spans and accepted_spans):
            return certain_spans + accepted_spans
        covered = np.zeros(len(text), bool)
        for span in certain_spans:
            covered[span.start : span.end] = True
        return certain_spans + [
            span for span in accepted_spans if not covered[span.start : span.end].all()
        ]

    def masked(self, text: str) -> str:
        """Return the text with each span replaced by ``[KIND]``."""
        spans = self.spans_in(text)
        # Masking a value can expose an adjacent match, such as when two numbers have no separator.
        while spans:
            text = _mask_spans(text, spans)
            spans = find_certain_spans(text)
        return text

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans``, an array column of ``(kind, start, end)``. A null text has no spans."""

        @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self.spans_in(text)
                    for _, chunk in iter_text_batches(texts)
                    for text in chunk.to_pylist()
                ],
                _SPANS_TYPE,
            )

        return docs.withColumn("spans", detect_spans("text"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Mask the detected spans in ``text``. Null texts and texts without spans are left unchanged."""

        @F.arrow_udf("string")
        def redact_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                (text.as_py() and self.masked(text.as_py()) for text in texts),
                pa.string(),
            )

        return docs.withColumn("text", redact_texts("text"))


def train_personal_data(
    docs: DataFrame, *, max_outcomes: int = 20_000
) -> PersonalDataModel:
    """Fit a model on the labeler votes from all texts.

    Reliabilities are estimated from all candidates, since there are at most 3^8 distinct vote patterns. The classifier
    is fitted on the ``max_outcomes`` most frequent combinations of kind, votes and surface features. With no
    candidates, as for an empty input, the model falls back to a vote among equally reliable labelers.
    """
    schema = "kind int, votes array<int>, shape int, preceding int, n long"
    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        _count_outcomes, schema
    )
    outcomes = materialize(
        partial_counts.groupBy("kind", "votes", "shape", "preceding").agg(
            F.sum("n").alias("n")
        )
    )

    vote_counts = sorted(outcomes.groupBy("votes").sum("n").collect())
    reliabilities = estimate_labeler_reliabilities(
        np.array([votes for votes, _ in vote_counts]).reshape(-1, len(LABELERS)),
        np.array([n for _, n in vote_counts]),
    )

    top_outcomes = (
        outcomes.orderBy(F.desc("n"), "kind", "votes", "shape", "preceding")
        .limit(max_outcomes)
        .collect()
    )
    features = np.array([_encode_features(*row[:-1]) for row in top_outcomes]).reshape(
        -1, _N_FEATURES
    )
    soft_labels = _posterior(features[:, : len(LABELERS)], reliabilities)
    # Halving the vote weights preserves the decision boundary and leaves residual signal for the surface features.
    vote_weights = np.concatenate(
        [logit(reliabilities), np.full(len(CANDIDATE_KINDS), logit(PRIOR_SHARE))]
    )
    prior = np.pad(vote_weights / 2, (0, N_SHAPES + N_PRECEDING_WORDS))
    weights = fit_logistic(
        features, soft_labels, np.array([row.n for row in top_outcomes]), prior
    )
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return PersonalDataModel(
        dict(zip(labeler_names, reliabilities.tolist())), tuple(weights.tolist())
    )


def estimate_labeler_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from rows of ``votes`` weighted by ``counts``.

    Assumes that labelers make independent errors and are no worse than chance. Rows with a single vote are
    ignored, because they carry no information about agreement between labelers.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        posterior = _posterior(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        reliabilities = np.clip(
            (n_correct + _PRIOR_VOTES * PRIOR_RELIABILITY) / n_votes, 0.5, 0.99
        )
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(logit(PRIOR_SHARE) + votes @ logit(reliabilities))


def _compute_outcome(text: str, span: Span) -> tuple:
    return (
        CANDIDATE_KINDS.index(span.kind),
        apply_labelers(text, span),
        *extract_surface_features(text, span),
    )


def _encode_features(
    kind: int, votes: tuple[int, ...], shape: int, preceding: int
) -> np.ndarray:
    """Concatenate the votes with one-hot encodings of the kind, shape and preceding word."""
    one_hot = np.zeros(_N_FEATURES - len(LABELERS))
    one_hot[
        [
            kind,
            len(CANDIDATE_KINDS) + shape,
            len(CANDIDATE_KINDS) + N_SHAPES + preceding,
        ]
    ] = 1
    return np.concatenate([votes, one_hot])


def _count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    field_types = {
        "kind": pa.int32(),
        "votes": pa.list_(pa.int32()),
        "shape": pa.int32(),
        "preceding": pa.int32(),
    }
    row_type = pa.struct(field_types | {"n": pa.int64()})
    for batch in batches:
        texts = (
            text
            for _, chunk in iter_text_batches(batch["text"])
            for text in chunk.to_pylist()
        )
        counts = Counter(
            _compute_outcome(text, span)
            for text in texts
            for span in find_candidate_spans(text)
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array([(*outcome, n) for outcome, n in counts.items()], row_type)
        )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with ``[KIND]``, merging overlapping spans into one mask with the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
