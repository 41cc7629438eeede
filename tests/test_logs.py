"""Tests for worker log processing. All log lines are synthetic."""

import gzip
from datetime import date, time
from pathlib import Path

import pytest

from tapledger.operators.logs.records import log_auth_correlation, log_time_slice
from tapledger.operators.logs.templates import log_message_templates
from tests.support import at, run_job, values


@pytest.fixture
def logs(tmp_path):
    def write_logs(lines_by_file):
        (tmp_path / "logs").mkdir()
        for name, lines in lines_by_file.items():
            (tmp_path / "logs" / name).write_bytes(
                gzip.compress("".join(f"{line}\n" for line in lines).encode())
            )
        return str(tmp_path / "logs")

    return write_logs


def test_time_slice_preserves_stack_traces_and_line_order_when_name_is_reused(
    spark, empty, logs, out
):
    first_file_lines = [
        "2025-02-01 09:30:00 ERROR b",
        "\tat b",
        "",
        "2025-02-01 09:10:00 INFO a",
    ]
    second_file_lines = [
        "2025-02-01 10:00:00.999 INFO c",
        "2025-02-31 09:00:00 no such day",
    ]
    log_dir = logs(
        {
            "worker-2025-02-01.2.log.gz": [
                "\tat a record of another file",
                *second_file_lines,
            ],
            "worker-2025-02-01.1.log.gz": [
                "2025-02-01 08:59:59 ERROR early",
                "\tat early",
                *first_file_lines,
            ],
            "worker-2025-02-02.1.log.gz": [
                "2025-02-01 09:30:00 INFO in the next day's file"
            ],
        }
    )
    slice_args = {
        "day": date(2025, 2, 1),
        "start": time(9),
        "end": time(10),
        "name": "case-7",
    }
    log_time_slice(spark, empty, name="case-7", out=out)
    _, summary = run_job(
        log_time_slice, spark, empty, logs=log_dir, **slice_args, out=out
    )
    compressed_output = b"".join(
        path.read_bytes() for path in sorted(Path(summary["folder"]).glob("*.gz"))
    )
    assert Path(summary["folder"]).parent.name == "case-7"
    assert (
        gzip.decompress(compressed_output).decode().splitlines()
        == first_file_lines + second_file_lines
    )


def test_time_slice_rejects_path_traversal_in_name(spark, empty):
    with pytest.raises(ValueError, match="plain file name"):
        log_time_slice(spark, empty, name="../elsewhere")


def test_auth_correlation_links_errors_and_stack_traces_to_authorisations(
    spark, source, logs
):
    lines = [
        "2025-02-01 09:00:00 ERROR auth=u1 auth=u2",
        "b",
        "",
        "a",
        "2025-02-01 09:00:01 ERROR auth=u3",
        "2025-02-01 09:00:02 WARN auth=u1",
    ]
    errors_df = log_auth_correlation(
        spark, source(auth_tx=[{"uuid": "u1"}]), logs=logs({"worker.log.gz": lines})
    )
    assert values(errors_df, "line_no", "uuid", "trace", "found") == [
        (1, "u1", "b\n\na", True),
        (5, "u3", None, False),
    ]


def test_extracts_templates_and_flags_incident_anomalies(spark, empty, logs):
    def make_log_lines(hour, count, message):
        return [
            f"2025-02-01 {hour}:00:00.{n:03d} "
            + message.format(n=n, word="abcdefg"[n % 7] * 3)
            for n in range(count)
        ]

    login = "INFO [web-{n}] user {word} logged in after {n} ms"
    failure = "ERROR [auth-{n}] attempt failed auth=f{n}-ab"
    lines = [
        *make_log_lines("08", 200, login),
        *make_log_lines("08", 10, failure),
        *make_log_lines("08", 5, "INFO cache is warm"),
        *make_log_lines("10", 50, login),
        *make_log_lines("10", 40, failure),
        *make_log_lines("10", 2, "INFO cache is cold"),
        "\tat a trace, which is no record",
    ]
    templates_df = log_message_templates(
        spark,
        empty,
        logs=logs({"worker.log.gz": lines}),
        start=at("02-01 09:30"),
        end=at("02-01 10:30"),
    )
    assert values(templates_df, "template", "component", "n_records", "verdict") == [
        ("attempt failed auth=<*>", "auth", 50, "surge"),
        ("cache is cold", "", 2, "new"),
        ("cache is warm", "", 5, "absent"),
        ("user <*> logged in after <*> ms", "web", 250, "usual"),
    ]


def test_sample_logs_yield_few_templates_and_flag_outage_as_surge(
    spark, data_dir, empty
):
    templates_df = log_message_templates(spark, str(data_dir / "sf0.1"))
    assert templates_df.count() < 20
    surge_templates = values(templates_df.filter("verdict = 'surge'"), "template")
    assert surge_templates and all(
        template.startswith("attempt failed") for template in surge_templates
    )
    assert log_message_templates(spark, empty).isEmpty()
