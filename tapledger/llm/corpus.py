"""Corpus table helpers and column expressions shared across operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table_name}.parquet")


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``max_examples`` labelled ids, sampled deterministically by hash.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and conflicting
    labels resolve to 1. The sampled ids are broadcast to avoid shuffling the texts.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return docs.select("doc_id", null_as_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
