"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, source)``, where ``source`` is the corpus directory containing ``documents``,
``labels`` and ``benchmark``. Each stage's output is materialized as Parquet on shared storage and read by the next,
so losing an executor only recomputes work from one stage. All stages except the last preserve their input columns.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tapledger.llm.corpus import read_corpus_table
from tapledger.llm.decontamination import drop_contaminated
from tapledger.llm.jaccard_join import drop_near_duplicates
from tapledger.llm.packing import assemble_sequences, place_pieces
from tapledger.llm.personal_data import train_personal_data
from tapledger.llm.queries import END_OF_DOCUMENT, TOKENIZER, train_toxicity_model
from tapledger.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from tapledger.plans.lineage import materialize
from tapledger.session import build_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the corpus.

    Each row is scored on its full text regardless of ID, so duplicate rows get the same result. Null and empty texts
    are never flagged. Other columns are preserved, and empty input produces empty output.
    """
    return train_toxicity_model(spark, source).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate group.

    Similarity is computed on the full text. Rows with a null ID or no words are kept, and rows that share an ID are
    kept or dropped together. Other columns are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text.

    Each row's full text is checked, even if its ID is null or duplicated. Null and empty texts are kept, and an empty
    benchmark drops nothing. Other columns are preserved, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, source, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Redact PII and, if there is a numeric ``n_chars`` column, recompute it for non-null texts.

    No rows are dropped. Redaction covers the full text and is identical for duplicate rows. Null and empty texts are
    unchanged. Other columns are preserved, and empty input produces empty output.
    """
    redacted_df = train_personal_data(docs).redact(docs)
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def packed_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 2,048 token IDs, stored as little-endian uint16.

    Every row is packed, even if its ID is null or duplicated. Null and empty texts yield only the end-of-document
    token, and long texts are split into chunks. Other columns are ignored, and empty input produces no sequences.
    """
    chunks_df = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, id_type="<u2"
    )
    return assemble_sequences(place_pieces(chunks_df))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", with_personal_data_masked),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed sequences.

    Null and empty texts pass every filter and yield only the end-of-document token. Duplicate rows are kept or dropped
    together. Other columns are preserved until packing, and empty input produces no sequences.
    """
    docs = read_corpus_table(spark, source, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a corpus into packed training sequences."
    )
    parser.add_argument("source", help="the corpus folder")
    parser.add_argument("out", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source).write.parquet(arguments.out)
