"""Tests for verifying dataset copies against a stored manifest. All documents and corruptions are synthetic."""

import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapledger.llm.manifest_files import (
    ManifestIntegrityError,
    DatasetCommitment,
    compare_with_manifest,
    write_manifest,
)
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.llm.test_merkle import (
    make_corpus_df,
    generate_rows_by_language,
    reference_manifest,
)
from tests.support import values

DUPLICATE_ROW = (9000, "web", "en", 4, "same")
LONG_TEXT_ROW = (9001, "web", "en", 0, generate_text(1, 200_000))
ROWS = [
    *sorted(generate_rows_by_language({"en": 21, "de": 6, None: 2})),
    (None,) * 5,
    (9002, "", "", 0, ""),
    LONG_TEXT_ROW,
    *[DUPLICATE_ROW] * 16,
]


@pytest.fixture(scope="module")
def sealed(spark, tmp_path_factory) -> tuple[str, DatasetCommitment]:
    manifest_dir = str(tmp_path_factory.mktemp("sealed") / "manifest")
    return manifest_dir, write_manifest(
        make_corpus_df(spark, ROWS), manifest_dir, leaves_per_partition=8
    )


def test_comparison_ignores_row_order_and_extra_columns(spark, sealed):
    assert sealed[1] == (reference_manifest(ROWS)[0][4], len(ROWS))
    reordered_df = with_conflicting_columns(
        make_corpus_df(spark, ROWS[::-1]), "key", "leaf", "sign", "meta.url"
    )
    assert compare_with_manifest(reordered_df, *sealed).isEmpty()


def test_reports_all_missing_added_and_changed_rows(spark, sealed):
    unchanged_rows = [row for row in ROWS[1:-2] if row[0] not in (None, 9001, 9002)]
    changed_rows = [
        (None, None, None, None, ""),
        (*LONG_TEXT_ROW[:4], LONG_TEXT_ROW[4] + "."),
        (9002, "", "", 0, None),
    ]
    new_rows = [*changed_rows, ROWS[1], (9003, *DUPLICATE_ROW[1:])]
    assert values(
        compare_with_manifest(make_corpus_df(spark, unchanged_rows + new_rows), *sealed)
    ) == [
        (None, "changed", 1, 1),
        (ROWS[0][0], "missing", 1, 0),
        (ROWS[1][0], "added", 0, 1),
        (9000, "missing", 2, 0),
        (9001, "changed", 1, 1),
        (9002, "changed", 1, 1),
        (9003, "added", 0, 1),
    ]
    assert sum(
        values(compare_with_manifest(make_corpus_df(spark, []), *sealed), "n_missing")
    ) == len(ROWS)


CORRUPTIONS = {
    "dropped": lambda entries_df, target_df: entries_df.exceptAll(target_df),
    "doubled": lambda entries_df, target_df: entries_df.union(target_df),
    "doubled in place of another": lambda entries_df, target_df: entries_df.filter(
        "NOT key <=> 9002"
    ).union(target_df),
    "forged": lambda entries_df, target_df: entries_df.exceptAll(target_df).union(
        target_df.withColumn("leaf", F.sha2("leaf", 256))
    ),
    "without proof": lambda entries_df, target_df: entries_df.exceptAll(
        target_df
    ).union(target_df.withColumn("proof", F.lit(None))),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_rejects_corrupted_manifest(spark, sealed, out, damage):
    manifest_dir, commitment = sealed
    entries_df = spark.read.parquet(manifest_dir)
    CORRUPTIONS[damage](entries_df, entries_df.filter("key = 9001")).write.parquet(out)
    shutil.copy(f"{manifest_dir}/_manifest.json", out)
    with pytest.raises(ManifestIntegrityError):
        compare_with_manifest(make_corpus_df(spark, ROWS), out, commitment)


def test_supports_custom_fields_and_fanout_and_rejects_mismatched_root(
    spark, sealed, out
):
    pages_df = table(
        spark,
        [(f"u{n}", "host", n) for n in range(11)],
        url=pa.string(),
        host=pa.string(),
        n=pa.int64(),
    )
    commitment = write_manifest(
        pages_df, out, ["url", "n"], key="url", group_by="host", fanout=3
    )
    assert values(compare_with_manifest(pages_df.replace(4, 5), out, commitment)) == [
        ("u4", "changed", 1, 1)
    ]
    with pytest.raises(ManifestIntegrityError, match="prove 0 of the 11"):
        compare_with_manifest(pages_df, out, commitment._replace(root=sealed[1].root))


def test_empty_dataset_has_valid_commitment(spark, out):
    commitment = write_manifest(make_corpus_df(spark, []), out)
    assert commitment == (None, 0)
    assert values(
        compare_with_manifest(
            make_corpus_df(spark, [DUPLICATE_ROW] * 2), out, commitment
        )
    ) == [(9000, "added", 0, 2)]
