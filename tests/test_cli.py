"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tapledger.catalog import JOBS
from tapledger.cli import build_parser, main
from tests.support import values


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_exit_code_matches_monitor_status(spark, source, out, capsys):
    source_dir = source(
        monitor_config=[
            {
                "section": "A",
                "operid": 1,
                "clearing_enabled": "True",
                "from_hour": 6,
                "to_hour": 22,
            }
        ]
    )
    assert (
        main(
            [
                "clearing_monitor",
                source_dir,
                "--as-of",
                "2025-03-12 05:00",
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "clearing_monitor",
                source_dir,
                "--as-of",
                "2025-03-12 12:00",
                "--save",
                out,
            ]
        )
        == 2
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "job": "clearing_monitor",
        "status": 2,
    }
    assert values(spark.read.parquet(out).filter("n_codes > 0"), "finding") == [
        "clearing_missing",
        "payment_missing",
    ]


def test_job_failure_exit_code_is_distinct_from_findings(spark, tmp_path):
    assert main(["clearing_monitor", str(tmp_path)]) == 3
    with pytest.raises(SystemExit, match="3"):
        main(["clearing_monitor", str(tmp_path), "--as-of", "noon"])
