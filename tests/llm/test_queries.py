"""Test the report queries on the sample corpus."""

import zlib

import pytest

from tapledger.llm.corpus import read_corpus_table
from tapledger.llm.queries import (
    contamination_report,
    near_duplicate_report,
    packing_manifest,
    personal_data_report,
    quality_scores,
    repeated_passage_report,
    toxicity_scores,
)
from tapledger.plain_sql import read_job_sql
from tests.llm.test_personal_data import reference_spans
from tests.support import assert_matches_sql


@pytest.fixture
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "report", [repeated_passage_report, near_duplicate_report, contamination_report]
)
def test_report_matches_reference_sql(spark, corpus, report):
    assert assert_matches_sql(report(spark, corpus), corpus, read_job_sql(report))


def test_personal_data_report_lists_certain_spans_first(spark, corpus):
    texts = dict(
        read_corpus_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_report(spark, corpus).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = reference_spans(texts[row.doc_id])
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert row.spans.startswith(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected_spans)
        )
        assert not row.spans or any(char.isdigit() for char in texts[row.doc_id])


def test_sample_corpus_packs_with_under_one_percent_padding(spark, corpus):
    pieces = packing_manifest(spark, corpus).collect()
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert n_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})


@pytest.mark.parametrize(
    ("scores", "label", "fold"),
    [(quality_scores, "quality", (3, 1)), (toxicity_scores, "toxic", (5, 0))],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_dir, scores, label, fold):
    corpus_dir = str(data_dir / "sf0.1")
    rows = (
        scores(spark, corpus_dir)
        .join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    for target_class in (0, 1):
        correct = [
            row.predicted == target_class
            for row in rows
            if row.held_out and row[label] == target_class
        ]
        assert sum(correct) > 0.88 * len(correct)
