"""Tests for operator configuration cloning and card prefix reloads."""

import random
from datetime import date
from pathlib import Path

import pytest

from tapledger.examples import card_prefix_reload_example
from tapledger.operators.configuration.card_prefixes import card_prefix_reload
from tapledger.operators.configuration.card_ranges import convert_ranges_to_prefixes
from tapledger.operators.configuration.cloning import clone_operator_config
from tapledger.sources.tables import read_table
from tests.support import run_job, values


@pytest.fixture
def operators(source):
    def make_properties(keys):
        return [{"property_key": key} for key in keys]

    return source(
        operators=[
            {
                "oper_id": 1,
                "code": "FROM",
                "properties": make_properties("bcc"),
                "terminals": [{"id": "theirs"}],
            },
            {
                "oper_id": 2,
                "code": "TO",
                "type": 4,
                "properties": make_properties("ab"),
                "aid_bins": [{}],
                "terminals": [{"id": "own"}],
            },
            {"oper_id": 3, "code": "TWICE"},
            {"oper_id": 4, "code": "TWICE"},
        ]
    )


def test_clone_replaces_config_and_preserves_terminals(spark, operators, out):
    _, summary = run_job(
        clone_operator_config, spark, operators, from_code="FROM", to_code="TO", out=out
    )
    target_df = read_table(spark, summary["snapshot"], "operators").filter(
        "oper_id = 2"
    )
    assert values(
        target_df, "type", "properties.property_key", "aid_bins", "terminals.id"
    ) == [(None, list("bcc"), None, ["own"])]
    assert summary["entries"] == {
        "properties": {"deleted": 2, "inserted": 3},
        "brand_params": {"deleted": 0, "inserted": 0},
        "aid_bins": {"deleted": 1, "inserted": 0},
    }


@pytest.mark.parametrize(
    "from_code, reason", [("TO", "itself"), ("NONE", "names 0"), ("TWICE", "names 2")]
)
def test_clone_rejects_invalid_source_operator(
    spark, operators, out, from_code, reason
):
    entries_df, summary = run_job(
        clone_operator_config,
        spark,
        operators,
        from_code=from_code,
        to_code="TO",
        out=out,
    )
    assert summary["status"] == 2 and reason in summary["refused"]
    assert values(entries_df.filter("oper_id = 2"), "entry_key") == [None, "a", "b"]
    assert not Path(out).exists()


def build_prefix_map(spark, ranges):
    rows = [(f"{low:04d}", f"{high:04d}", brand) for low, high, brand in ranges]
    return dict(
        values(
            convert_ranges_to_prefixes(
                spark.createDataFrame(
                    rows, "range_low string, range_high string, brand string"
                )
            )
        )
    )


def test_longest_prefix_match_returns_brand_of_narrowest_range(spark):
    rng = random.Random(3)
    bounds = sorted(rng.sample(range(10_000), 40))
    outer = [(low, high, f"outer{low}") for low, high in zip(bounds[::2], bounds[1::2])]
    inner = [
        (*sorted(rng.choices(range(low + 1, high + 1), k=2)), f"inner{low}")
        for low, high, _ in outer
    ]
    prefix_map = build_prefix_map(spark, outer + inner)
    for number in range(10_000):
        expected = next(
            (brand for low, high, brand in inner + outer if low <= number <= high), None
        )
        prefixes = [f"{number:04d}"[:length] for length in (4, 3, 2, 1)]
        assert (
            next(
                (prefix_map[prefix] for prefix in prefixes if prefix in prefix_map),
                None,
            )
            == expected
        )


def test_range_converts_to_minimal_prefix_set(spark):
    assert list(build_prefix_map(spark, [(899, 2019, "A")])) == [
        "0899",
        "09",
        "1",
        "200",
        "201",
    ]
    assert list(build_prefix_map(spark, [(0, 9999, "A")])) == list("0123456789")


def test_reload_reports_changes_and_rejects_truncated_delivery(
    spark, empty, tmp_path, out
):
    (ranges_dir := tmp_path / "ranges").mkdir()

    def reload(day, *lines, **options):
        if lines:
            (ranges_dir / f"aurix-2025-03-{day}.1.csv").write_text(
                "\n".join(["range_low,range_high,brand", *lines])
            )
        delivery_args = {"delivery_date": date(2025, 3, day), "ranges": str(ranges_dir)}
        return run_job(
            card_prefix_reload, spark, empty, **delivery_args, **options, out=out
        )

    assert reload(10, "100,399,A")[1]["status"] == 0
    invalid_lines = [
        "900,100,X",
        "1,22,X",
        "F00,F99,X",
        "500,600",
        "500,600,A1",
        "500,600,A,",
    ]
    changes_df, second_summary = reload(
        11, "100,199,A", " 200,2999,b\t", "", "400,499,C", *invalid_lines
    )
    assert values(changes_df) == [
        ("100000000000", "199999999999", "A", "A", "unchanged"),
        ("200000000000", "299999999999", "A", "B", "changed"),
        ("300000000000", "399999999999", "A", None, "removed"),
        ("400000000000", "499999999999", None, "C", "added"),
    ]
    problems = [
        "reversed",
        "wrong_length",
        "not_a_number",
        "incomplete",
        "not_a_brand",
        "extra_fields",
    ]
    assert values(
        spark.read.parquet(second_summary["set_aside"]), "line_no", "problem"
    ) == list(enumerate(problems, start=6))
    assert values(read_table(spark, second_summary["snapshot"], "card_prefix")) == [
        ("1", "A"),
        ("2", "B"),
        ("4", "C"),
    ]

    later_runs = [
        reload(11),
        reload(12, "100,199,A", max_removed_share=0.5),
        reload(13, *invalid_lines),
        reload(14),
    ]
    assert [
        second_summary["status"],
        *(summary["status"] for _, summary in later_runs),
    ] == [1, 1, 2, 2, 2]
    for changes_df, summary in later_runs:
        assert values(changes_df, "change") == ["unchanged"] * 3 and summary[
            "snapshot"
        ].endswith(second_summary["snapshot"])


def test_archived_delivery_resolves_overlaps_to_narrowest_range(spark, source):
    deliveries = {
        10: ["900,999,OLD"],
        11: ["range_low,range_high,brand", "000,999,A"],
        12: [
            "range_low,range_high,brand\r",
            "000,999,a\r",
            "100,300,C",
            "200,400,B",
            "350,360,A",
            "400;499;D",
        ],
    }
    rows = [
        {
            "file": f"{day}.csv",
            "line_no": line_no,
            "delivery_date": date(2025, 3, day),
            "line": line,
        }
        for day, lines in deliveries.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    changes_df, summary = run_job(
        card_prefix_reload_example, spark, source(range_lines=rows)
    )
    intervals = [
        f"{low[:3]}-{high[:3]} {brand}" for low, high, _, brand, _ in values(changes_df)
    ]
    assert intervals == [
        "000-099 A",
        "100-199 C",
        "200-349 B",
        "350-360 A",
        "361-400 B",
        "401-999 A",
    ]
    assert summary["n_set_aside"] == 1


def test_clone_disambiguates_duplicate_code_by_id_and_requires_target(spark, operators):
    entries_df, summary = run_job(
        clone_operator_config, spark, operators, from_code="FROM", to_id=4
    )
    assert (summary["status"], values(entries_df.filter("oper_id > 2"), "oper_id")) == (
        0,
        [4, 4, 4],
    )
    with pytest.raises(ValueError, match="name the operator"):
        clone_operator_config(spark, operators, from_code="FROM")
