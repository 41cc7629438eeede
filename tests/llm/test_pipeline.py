"""Test the pipeline on a synthetic corpus with one injected case per stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tapledger.llm.queries import END_OF_DOCUMENT, TOKENIZER
from tapledger.llm.tokenizing import get_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import example
from tests.support import values

BENCHMARK_ITEM = generate_text(5000, 30)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows) -> str:
        docs_df = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        tables = {
            "documents": with_conflicting_columns(docs_df),
            "labels": make_labels_df(
                spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
            ).toDF("doc_id", "toxic"),
            "benchmark": table(
                spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, corpus):
    texts = {doc_id: example(doc_id) for doc_id in range(300)}
    clean = {doc_id: text for doc_id, text in texts.items() if doc_id % 4} | {
        401: "",
        402: generate_text(5001, 40_000),
    }
    injected = {
        500: example(1000),
        501: texts[1],
        502: f"{clean[402]} and a little more",
        503: f"{generate_text(5002, 90)} {BENCHMARK_ITEM}",
        504: "Write to jo@example.com please",
        505: None,
    }
    pieces = []
    for row in corpus_pipeline.run(
        spark, corpus(list((texts | clean | injected).items()))
    ).collect():
        pieces += zip(
            row.doc_ids,
            row.starts,
            np.split(np.frombuffer(row.ids, "<u2"), np.cumsum(row.lengths)),
        )

    token_ids_by_doc = {}
    for doc_id, _, piece_tokens in sorted(pieces, key=lambda piece: piece[:2]):
        token_ids_by_doc.setdefault(doc_id, []).extend(piece_tokens.tolist())
    assert {token_ids[-1] for token_ids in token_ids_by_doc.values()} == {
        END_OF_DOCUMENT
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == clean | {504: "Write to [EMAIL] please", 505: ""}


def test_filter_stages_preserve_schema_and_edge_case_rows(spark, corpus):
    corpus_dir = corpus(
        [
            (None, "no id"),
            (1, None),
            (2, ""),
            (3, "to jo@example.com"),
            (3, "to jo@example.com"),
        ]
    )
    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, corpus_dir)
        assert docs_df.dtypes == original_df.dtypes
    assert values(docs_df, "doc_id", "n_chars") == [
        (None, 5),
        (1, None),
        (2, 0),
        (3, 10),
        (3, 10),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_accepts_arbitrary_column_names_in_large_table_plans(
    spark, corpus, as_if_large, stage
):
    corpus_dir = corpus(
        [(1, generate_text(1, 20))] * 40
        + [(2, generate_text(1, 20)), (3, None), (4, BENCHMARK_ITEM)]
    )
    column_names = ("meta.url", "a`b", "_pieces", "_row_salt", "_hot_key", "n_chars")
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), *column_names
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, corpus_dir)
    if stage == "packing":
        assert sum(len(row.doc_ids) for row in result_df.collect()) == 43
    else:
        dropped_id = {"near_duplicates": 2, "decontamination": 4}.get(stage)
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(result_df.collect()) == Counter(
            row for row in docs_df.collect() if row.doc_id != dropped_id
        )


def test_empty_corpus_returns_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
