"""Model tests covering out-of-time holdout accuracy, data leakage and insufficient training data."""

import random
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tapledger.models.classifier import score
from tapledger.models.debt_risk import build_debt_examples, debt_risk_model
from tapledger.models.retry_success import build_retry_examples, retry_success_model
from tapledger.models.tap_volume import forecast_volumes, tap_volume_forecast
from tapledger.sources.tables import read_table
from tests.support import at, make_df, run_job, run_duckdb_query, values

HOLDOUT_QUERIES = {
    debt_risk_model: """
        SELECT pwid, (lower(stage) <> 'closed')::INT FROM pay_window
        WHERE open_dttm >= '2025-02-24'
            AND lower(stage) IN ('closed', 'authdeclined', 'debt', 'debtfinal', 'debtmanual', 'debtsettled')""",
    retry_success_model: """
        SELECT uuid, (resp_code = 0)::INT FROM auth_tx
        WHERE timestmp >= '2025-02-24' AND lower(operation) = 'debt_recovery'
            AND pay_window_id IS NOT NULL AND resp_code IS NOT NULL""",
}


def area_under_roc(scored_pdf: pd.DataFrame) -> float:
    n_pos = scored_pdf.label.sum()
    n_neg = (1 - scored_pdf.label).sum()
    return (
        scored_pdf.score.rank()[scored_pdf.label == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


@pytest.mark.parametrize(
    "job, least_area, most_bias",
    [(debt_risk_model, 0.68, 0.03), (retry_success_model, 0.72, 0.05)],
)
def test_holdout_auc_and_bias_meet_thresholds(
    spark, data_dir, job, least_area, most_bias
):
    scored_df, summary = run_job(job, spark, str(data_dir / "sf0.1"))
    scored_pdf = scored_df.toPandas()
    assert area_under_roc(scored_pdf) >= least_area
    assert abs(scored_pdf.score.mean() - scored_pdf.label.mean()) <= most_bias
    assert summary["area_under_roc"] == pytest.approx(
        area_under_roc(scored_pdf), abs=0.005
    )


@pytest.mark.parametrize("job", HOLDOUT_QUERIES)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_scores_every_holdout_row(spark, request, as_if_large, job, tables):
    tables = request.getfixturevalue(tables)
    scored_rows = values(job(spark, tables))
    assert [row[:2] for row in scored_rows] == sorted(
        run_duckdb_query(tables, HOLDOUT_QUERIES[job])[1]
    )
    assert all(0 <= row[2] <= 1 for row in scored_rows)


def test_saved_model_reproduces_scores(spark, awkward, out):
    scored_df, summary = run_job(retry_success_model, spark, awkward, out=out)
    rescored_df = score(
        PipelineModel.load(summary["model"]),
        build_retry_examples(read_table(spark, awkward, "auth_tx")),
    )
    assert set(values(scored_df, "uuid", "score")) <= set(
        values(rescored_df, "uuid", "score")
    )


def test_debt_features_exclude_same_window_simultaneous_and_future_responses(spark):
    windows_df = make_df(
        spark,
        "pay_window",
        [{"pwid": 1, "token": "a", "stage": "Debt", "open_dttm": at("02-10")}],
    )
    cards_df = make_df(spark, "card_token", [])

    def build_features(*declines):
        decline_fields = {"token": "A", "operation": "SALE", "resp_code": 51}
        auths = [
            {"uuid": day, "pay_window_id": pwid, "timestmp": at(day), **decline_fields}
            for pwid, day in declines
        ]
        return values(
            build_debt_examples(windows_df, cards_df, make_df(spark, "auth_tx", auths))
        )

    assert (
        build_features()
        == build_features((1, "02-09"), (2, "02-10"), (2, "02-11"))
        != build_features((2, "02-09"))
    )


def test_retry_features_use_only_strictly_earlier_responses(spark):
    responses = [
        ("a", "SALE", 51, "02-01"),
        ("b", "DEBT_RECOVERY", 0, "02-02"),
        ("c", "DEBT_RECOVERY", 5, "02-02"),
    ]
    auths = [
        {
            "uuid": auth_id,
            "pay_window_id": 1,
            "operation": operation,
            "resp_code": code,
            "timestmp": at(day),
        }
        for auth_id, operation, code, day in responses
    ]
    examples_df = build_retry_examples(make_df(spark, "auth_tx", auths))
    assert values(examples_df, "uuid", "label", "last_code", "n_retries") == [
        ("b", 1, "51", 0),
        ("c", 0, "51", 0),
    ]


def test_forecast_error_is_within_tolerance_on_sample_week(spark, data_dir):
    forecast_df, summary = run_job(tap_volume_forecast, spark, str(data_dir / "sf0.1"))
    week_pdf = forecast_df.toPandas()
    assert len(week_pdf) == 48 * 7 and (week_pdf.forecast >= 0).all()
    assert summary["relative_error"] == pytest.approx(
        (week_pdf.forecast - week_pdf.actual).abs().sum() / week_pdf.actual.sum()
    )
    assert summary["relative_error"] <= 0.25


def test_forecast_captures_weekly_seasonality_and_ignores_taps_after_cutoff(spark):
    days = [date(2025, 2, 1) + timedelta(days=offset) for offset in range(24)]
    baseline = [10 if day.weekday() >= 5 else 100 for day in days]
    rows = [
        (1, day, count if offset < 17 else 0)
        for offset, (day, count) in enumerate(zip(days, baseline))
    ]
    rows += [(2, day, 0 if offset < 17 else 500) for offset, day in enumerate(days)]
    forecast_df = forecast_volumes(
        spark.createDataFrame(rows, "oper_id bigint, day date, actual bigint"), days[16]
    )
    assert [
        row[2] for row in values(forecast_df, "oper_id", "day", "forecast")
    ] == pytest.approx(baseline[17:] + [0] * 7)


def test_forecast_error_is_within_tolerance_on_high_volume_week(spark):
    rng = random.Random(1)
    days = [date(2025, 1, 22) + timedelta(days=offset) for offset in range(49)]
    rows = []
    for oper_id in range(1, 49):
        for day in days:
            mean_taps = (
                2500
                / oper_id
                * (0.4 + 0.05 * (oper_id % 5) if day.weekday() >= 5 else 1)
                * rng.gauss(1, 0.08)
            )
            rows.append(
                (oper_id, day, max(round(rng.gauss(mean_taps, mean_taps**0.5)), 0))
            )
    week_pdf = forecast_volumes(
        spark.createDataFrame(rows, "oper_id bigint, day date, actual bigint"), days[41]
    ).toPandas()
    assert week_pdf.actual.sum() >= 50_000
    assert (
        week_pdf.forecast - week_pdf.actual
    ).abs().sum() <= 0.15 * week_pdf.actual.sum()
