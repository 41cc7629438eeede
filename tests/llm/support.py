"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ne ki lo mu ra se ti vo zu ché ñor".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "label",
    "score",
    "spans",
    "start",
    "length",
    "size",
    "words",
    "row",
    "document",
    "position",
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words))


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to at most three partitions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples or plain texts, whose id is their zero-based index."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, pairs, doc_id=pa.int64(), text=pa.string())


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )
