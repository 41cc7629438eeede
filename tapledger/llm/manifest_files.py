"""Write a dataset's Merkle manifest and compare copies of the dataset against it.

Only the *commitment*, a root hash and a row count, needs tamper-proof storage. The stored manifest can be untrusted,
because each entry's proof is verified against the commitment. Texts are hashed during the scan and never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.folders import read_metadata, write_note
from tapledger.functions.text import named
from tapledger.llm.merkle import (
    DOCUMENT_FIELDS,
    compute_root_from_proof,
    leaf_hash,
    build_merkle_manifest,
)
from tapledger.plans.lineage import materialize_and_measure

_METADATA_FILE = "_manifest.json"
_HASH_CHARS = 64


class DatasetCommitment(NamedTuple):
    """The Merkle root and row count of a dataset. The root is ``None`` for an empty dataset."""

    root: str | None
    n_rows: int


class ManifestIntegrityError(ValueError):
    """Raised when a stored manifest does not match its commitment."""


def write_manifest(
    df: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    key: str = "doc_id",
    **options,
) -> DatasetCommitment:
    """Write each row's ``key``, ``leaf`` and ``proof`` to a new Parquet directory and return the commitment.

    See :func:`build_merkle_manifest` for ``options`` and the handling of nulls, duplicates and extra columns.
    """
    spark = df.sparkSession
    manifest = build_merkle_manifest(df, fields, key=key, **options)
    manifest = manifest.select(named(key).alias("key"), "leaf", "proof", "root")
    manifest.write.parquet(path)
    # Write the metadata file last, so that its absence indicates an incomplete manifest.
    write_note(spark, f"{path}/{_METADATA_FILE}", {"key": key, "fields": list(fields)})
    return DatasetCommitment(
        *spark.read.schema(manifest.schema)
        .parquet(path)
        .agg(F.max("root"), F.count("*"))
        .first()
    )


def compare_with_manifest(
    df: DataFrame, path: str, commitment: DatasetCommitment
) -> DataFrame:
    """Return ``(key, finding, n_missing, n_unknown)`` for each key whose rows differ from the manifest.

    ``n_missing`` counts rows found only in the manifest, and ``n_unknown`` counts rows found only in ``df``. The
    ``finding`` is ``missing`` or ``added`` if only one count is nonzero, and ``changed`` if both are. An empty result
    means an exact copy, regardless of row order or file layout. Null is a valid key, duplicate rows are counted
    individually, texts are compared in full, and columns that were not hashed are ignored. Either side may be empty.

    Raises :class:`ManifestIntegrityError` if a manifest entry was forged, dropped or duplicated.
    """
    spark = df.sparkSession
    metadata = read_metadata(spark, f"{path}/{_METADATA_FILE}")
    expected = _verify_manifest(spark.read.parquet(path), commitment).withColumn(
        "sign", F.lit(-1)
    )
    actual = df.select(
        named(metadata["key"]), leaf_hash(*map(named, metadata["fields"])), F.lit(1)
    )
    count_diff = F.col("surplus")
    counts = {
        "n_missing": F.greatest(-count_diff, F.lit(0)),
        "n_unknown": F.greatest(count_diff, F.lit(0)),
    }
    finding = (
        F.when(F.col("n_unknown") == 0, "missing")
        .when(F.col("n_missing") == 0, "added")
        .otherwise("changed")
    )
    return (
        expected.union(actual)
        .groupBy("key", "leaf")
        .agg(F.sum("sign").alias("surplus"))
        .filter(count_diff != 0)
        .groupBy("key")
        .agg(*[F.sum(count).alias(name) for name, count in counts.items()])
        .select("key", finding.alias("finding"), *counts)
    )


def _verify_manifest(manifest: DataFrame, commitment: DatasetCommitment) -> DataFrame:
    """Verify that the entries cover each leaf position of the committed tree exactly once and return ``(key, leaf)``.

    A proof encodes its leaf position as the number of left siblings at each level.
    """
    position = F.transform("proof", lambda step: F.length(step["left"]))
    is_aligned = (F.length("leaf") == _HASH_CHARS) & F.forall(
        position, lambda n_chars: n_chars % _HASH_CHARS == 0
    )
    is_valid = is_aligned & (
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.lit(commitment.root)
    )
    entries, metrics = materialize_and_measure(
        manifest.select(
            "key", "leaf", position.alias("place"), is_valid.alias("holds")
        ),
        n_entries=F.count("*"),
        n_proven=F.count_if("holds"),
    )
    n_positions = entries.filter("holds").select("place").distinct().count()
    if (
        not metrics["n_entries"]
        == metrics["n_proven"]
        == n_positions
        == commitment.n_rows
    ):
        raise ManifestIntegrityError(
            f"{metrics['n_entries']} entries prove {n_positions} of the {commitment.n_rows} sealed rows"
        )
    return entries.select("key", "leaf")
