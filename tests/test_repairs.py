"""Tests for repair jobs: snapshots, change counts and idempotency."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapledger.examples import close_open_windows_example
from tapledger.operators.repairs.payment_references import (
    backfill_payment_references,
    generate_references,
)
from tapledger.operators.repairs.preview import (
    summarise_changes,
    compare_snapshots,
    token_list_check,
)
from tapledger.sources.tables import read_table
from tests.support import make_arrow_table, run_job, values


def test_snapshot_preserves_undeclared_columns_and_supports_comparison(
    spark, source, out
):
    tables = source(operators=[{"oper_id": 1, "code": "VELDRO"}])
    windows = make_arrow_table(
        "pay_window", [{"pwid": n, "oper_id": n, "stage": "Open"} for n in (1, 2)]
    )
    pq.write_table(
        windows.append_column("note", pa.array(["x", "y"])),
        f"{tables}/pay_window.parquet",
    )
    _, run_info = run_job(close_open_windows_example, spark, tables, out=out)
    assert values(
        read_table(spark, run_info["snapshot"], "pay_window"), "note", "stage"
    ) == [
        ("x", "Closed"),
        ("y", "Open"),
    ]
    summary_df = compare_snapshots(
        spark, tables, snapshot=run_info["snapshot"], table="pay_window", keys=["pwid"]
    )
    assert values(summary_df) == [(0, 0, 1, 1)]


def test_backfilled_references_are_new_unique_and_deterministic(spark, awkward, out):
    result_df, run_info = run_job(backfill_payment_references, spark, awkward, out=out)
    assignments = values(
        result_df.filter("changed").select("token", "new_vs").distinct()
    )
    assert (
        len(assignments)
        == len({token for token, _ in assignments})
        == len({vs for _, vs in assignments})
    )
    assert all(re.fullmatch("[0-9a-f]{10}", vs) for _, vs in assignments)
    assert result_df.filter("not changed and not old_vs <=> new_vs").isEmpty()
    assert values(backfill_payment_references(spark, awkward, out=out)) == values(
        result_df
    )

    items_df = read_table(spark, awkward, "clearing_item")
    original_df = items_df.filter(
        F.col("cldi_id").isin(values(result_df.filter("changed"), "cldi_id"))
    )
    assert values(read_table(spark, run_info["backup"], "clearing_item")) == values(
        original_df
    )


def test_card_with_two_items_in_selected_runs_is_backfilled_in_all_runs(spark, source):
    token_runs = [
        ("a", "chosen"),
        ("A", "chosen"),
        ("a", "other"),
        ("b", "chosen"),
        ("b", "other"),
    ]
    tables = source(
        clearing_day=[{"cld_id": "chosen"}, {"cld_id": "other"}],
        clearing_item=[
            {"cldi_id": str(n), "token": token, "clearing_day_id": key}
            for n, (token, key) in enumerate(token_runs)
        ],
    )
    repaired_df = backfill_payment_references(spark, tables, cld_ids=["chosen"])
    assert values(repaired_df.filter("changed"), "cldi_id") == ["0", "1", "2"]


def test_colliding_references_are_regenerated(spark):
    """Force collisions: two characters allow only 256 references, of which 100 exist and 80 more are needed."""
    existing = [f"{number:02X}" for number in range(100)]
    tokens_df = spark.range(80).select(F.col("id").cast("string").alias("token"))
    assignments = values(
        generate_references(
            tokens_df,
            spark.createDataFrame([(vs,) for vs in existing], "vs string"),
            length=2,
        )
    )
    assert len(assignments) == len({token for token, _ in assignments}) == 80
    assert len({vs.upper() for _, vs in assignments} - set(existing)) == 80


def test_snapshot_comparison_supports_composite_keys_and_is_null_safe(spark):
    schema = "a int, b string, value string"
    before_df = spark.createDataFrame(
        [(1, None, None), (1, "x", "v"), (2, "x", None), (3, "x", "v")], schema
    )
    after_df = spark.createDataFrame(
        [(1, None, None), (1, "x", "V"), (2, "x", "v"), (4, "x", "v")], schema
    )
    assert values(
        summarise_changes(before_df, after_df.select("value", "b", "a"), ["a", "b"])
    ) == [(1, 1, 2, 1)]
    with pytest.raises(ValueError, match="value"):
        summarise_changes(before_df, after_df.drop("value"), ["a"])


def test_token_files_are_validated_line_by_line(spark, source, tmp_path):
    valid = "a" * 66
    other_operator = "b" * 66
    unknown = "c" * 66
    (tmp_path / "oper_id=1").mkdir()
    (tmp_path / "oper_id=1" / "list.txt").write_text(
        "\n".join([valid, " ", valid[1:], valid.upper(), unknown, other_operator])
    )
    tables = source(
        card_token=[
            {"id": 1, "oper_id": 1, "token": valid},
            {"id": 2, "oper_id": 2, "token": other_operator},
        ]
    )
    verdicts = [
        verdict
        for _, verdict in values(
            token_list_check(spark, tables, lists=str(tmp_path)), "line_no", "verdict"
        )
    ]
    assert verdicts == [
        "ok",
        "blank",
        "malformed",
        "repeated",
        "unknown",
        "other_operator",
    ]
