"""Every job that has plain SQL beside it must return the same rows as that SQL."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from tapledger import examples
from tapledger.catalog import JOBS
from tapledger.plain_sql import read_job_sql, get_sql_path
from tapledger.plans.skew import ROWS_PER_TASK
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    settings,
    run_duckdb_query,
)

JOBS_WITH_SQL = [job for job in JOBS.values() if get_sql_path(job).exists()]
# Columns whose values are free, and which the tests of those jobs check instead.
UNCOMPARED_COLUMNS = {
    "backfill_payment_references": ["new_vs"],
    "republish_extract": ["value"],
    "resend_unpublished": ["value"],
}
NARROWING_JOBS = [
    "daily_debt_report",
    "debt_auth_report",
    "daily_transaction_report",
    "daily_refund_report",
    "first_tap_debts",
    "taps_while_denied",
    "log_auth_correlation",
    "token_list_check",
    "purge_registered_taps",
    "uncharged_windows_stream",
]
CASES = [
    *[
        (scenario, job)
        for scenario in ("sample", "awkward_as_if_large", "empty")
        for job in JOBS_WITH_SQL
    ],
    *[("narrowed", JOBS[name]) for name in NARROWING_JOBS],
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_dir, awkward, empty
) -> Callable[[str], dict[Callable, Future]]:
    """Runs a scenario's selected jobs several at a time: on tables this small, one job leaves most cores idle."""
    scenarios = {
        "sample": (str(data_dir / "sf0.01"), {}),
        "awkward_as_if_large": (awkward, LARGE_SCALE_CONF),
        "narrowed": (str(data_dir / "sf0.001"), {ROWS_PER_TASK: "40"}),
        "empty": (empty, {}),
    }
    selected = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]

    def compare(job: Callable, tables: str) -> None:
        rows = getattr(examples, f"{job.__name__}_example", job)(spark, tables)
        n_rows = assert_matches_sql(rows, tables, read_job_sql(job))
        assert n_rows > 0 or tables == empty
        stated_columns, _ = run_duckdb_query(empty, read_job_sql(job))
        assert rows.columns == stated_columns + UNCOMPARED_COLUMNS.get(job.__name__, [])

    @cache
    def of_scenario(scenario: str) -> dict[Callable, Future]:
        tables, session_settings = scenarios[scenario]
        jobs = [case["job"] for case in selected if case["scenario"] == scenario]
        with settings(spark, session_settings), ThreadPoolExecutor(4) as pool:
            return {job: pool.submit(compare, job, tables) for job in jobs}

    return of_scenario


@pytest.mark.parametrize("scenario, job", CASES)
def test_a_job_returns_what_its_sql_states(outcomes, scenario, job):
    outcomes(scenario)[job].result()
