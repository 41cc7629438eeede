"""Test the Merkle manifest against a reference tree built level by level, using synthetic documents and tampering."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapledger.llm.merkle import (
    DOCUMENT_FIELDS,
    butterfly_reduce,
    compute_root_from_proof,
    leaf_hash,
    build_merkle_manifest,
)
from tapledger.llm.queries import manifest_audit
from tests.llm.support import generate_text, sha256, table, with_conflicting_columns
from tests.support import get_physical_plan, values


def reference_leaf_hash(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof, which lists its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            sha256("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return the expected ``(doc_id, lang, leaf, subroot, root, proof)`` for each row of ``DOCUMENT_FIELDS``."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            reference_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (
            row[0],
            row[2],
            reference_leaf_hash(row),
            subroot,
            root,
            tuple(proof + subroot_proof),
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_corpus_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark,
        rows,
        doc_id=int_type,
        source=string_type,
        lang=string_type,
        n_chars=int_type,
        text=string_type,
    )


def generate_rows_by_language(counts_by_lang: dict) -> list[tuple]:
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    doc_ids = random.Random(1).sample(range(-20, 2000), len(langs))
    return [
        (doc_id, "web", lang, 9, f"text {doc_id}")
        for doc_id, lang in zip(doc_ids, langs)
    ]


def count_manifest_entries(manifest_df) -> Counter:
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in manifest_df.collect()
    )


def test_manifest_matches_hand_computed_hashes(spark):
    rows = [
        (2, None, "en", 1, "é"),
        (1, "", "en", None, None),
        (10, "s", "en", 0, ""),
        (5, "s", None, 0, ""),
    ]
    leaf1, leaf2, leaf10, leaf5 = map(
        sha256, ["1:10:2:en--", "1:2-2:en1:12:é", "2:101:s2:en1:00:", "1:51:s-1:00:"]
    )
    en_subroot = sha256(sha256(leaf1 + leaf2) + sha256(leaf10))
    entries = {
        row.doc_id: row
        for row in build_merkle_manifest(make_corpus_df(spark, rows)).collect()
    }
    assert entries[5][2:] == (
        leaf5,
        leaf5,
        sha256(leaf5 + en_subroot),
        [("", en_subroot)],
    )
    assert entries[10][2:] == (
        leaf10,
        en_subroot,
        entries[5].root,
        [("", ""), (sha256(leaf1 + leaf2), ""), (leaf5, "")],
    )


@pytest.mark.parametrize(
    ("fanout", "leaves_per_partition"), [(2, 1024), (2, 4), (2, 1), (3, 9), (16, 2)]
)
def test_manifest_matches_reference_for_any_partition_size(
    spark, fanout, leaves_per_partition
):
    rows = generate_rows_by_language(
        {"en": 131, "de": 32, "Z": 17, "é": 9, "": 4, None: 2, "fr": 1}
    )
    manifest_df = build_merkle_manifest(
        make_corpus_df(spark, rows),
        fanout=fanout,
        leaves_per_partition=leaves_per_partition,
    )
    assert count_manifest_entries(manifest_df) == Counter(
        reference_manifest(rows, fanout)
    )
    assert manifest_df.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark, as_if_large):
    rows = [
        (None,) * 5,
        (None, "a", "en", 0, ""),
        (1, "a", "en", 5, generate_text(1, 300_000)),
        (1, "b", "en", 5, "tie"),
    ]
    rows += [(2, "a", "en", 4, "same")] * 40 + [
        (3, None, "\U0001f600", None, "-"),
        (4, None, "￮", None, None),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "leaf", "rank", "group", "kept", "meta.url"
    )
    manifest_df = build_merkle_manifest(
        docs_df, keep=["meta.url", "rank", "leaf"], leaves_per_partition=8
    )
    assert values(
        manifest_df.select("`meta.url`", "rank").distinct().toDF("url", "rank")
    ) == [("mine", "mine")]
    assert count_manifest_entries(manifest_df.drop("meta.url", "rank")) == Counter(
        reference_manifest(rows)
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    row = (1, "web", "en", 2, "hi")
    assert values(build_merkle_manifest(make_corpus_df(spark, [row]))) == [
        (1, "en", *[reference_leaf_hash(row)] * 3, [])
    ]
    assert build_merkle_manifest(make_corpus_df(spark, [])).isEmpty()


def test_butterfly_reduce_shuffles_once_per_level_without_joins(spark):
    nodes = [sha256(str(rank)) for rank in range(11)]
    rows = [(0, rank, len(nodes), node) for rank, node in enumerate(nodes)]
    nodes_df = table(
        spark,
        rows,
        group=pa.int64(),
        rank=pa.int64(),
        size=pa.int64(),
        node=pa.string(),
    )
    reduced_df = butterfly_reduce(nodes_df, 2, 4)
    assert get_physical_plan(reduced_df).count(
        "Exchange"
    ) == 4 and "Join" not in get_physical_plan(reduced_df)
    root, proofs = reference_merkle_tree(nodes, 2)
    assert values(reduced_df, "rank", "node", "proof") == [
        (rank, root, proof) for rank, proof in enumerate(proofs)
    ]


def test_audit_rejects_exactly_the_tampered_rows(spark):
    rows = generate_rows_by_language({"en": 20, "de": 5})
    tampered_field_by_id = {
        rows[index][0]: name for index, name in enumerate(DOCUMENT_FIELDS)
    }
    fields = [
        F.when(F.col("doc_id") != doc_id, F.col(name))
        for doc_id, name in tampered_field_by_id.items()
    ]
    audit_df = manifest_audit(
        make_corpus_df(spark, rows).withColumn("presented_leaf", leaf_hash(*fields))
    )
    assert values(audit_df.filter("NOT verified"), "doc_id") == sorted(
        tampered_field_by_id
    )
    digests = [
        (row[0], sha256("".join(left + right for left, right in row[5])))
        for row in reference_manifest(rows)
    ]
    assert values(audit_df, "doc_id", "proof_sha256") == sorted(digests)
