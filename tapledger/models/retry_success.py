"""Predict which debt recovery attempts will be approved. Each incurs a fee, so skipping likely declines saves money."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import (
    null_as_false,
    is_approved,
    is_charge,
    is_temp_fail,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.models.classifier import train_and_score
from tapledger.notify import Notify, log_figures
from tapledger.plans.ordered import with_running_aggregates
from tapledger.sources.tables import Source, read_table

FEATURES = ("last_code", "n_retries", "days_waited")


def build_retry_examples(auths: DataFrame) -> DataFrame:
    """Build one row per recovery attempt with a response: ``label``, and ``FEATURES`` from the window's prior charges.

    The last decline reason is the strongest predictor: insufficient funds are temporary, but an expired card is not.
    """
    responses = auths.dropna(
        subset=["pay_window_id", "timestmp", "resp_code"]
    ).withColumnRenamed("timestmp", "dttm")
    is_retry = isin_ignore_case("operation", "DEBT_RECOVERY")
    retries = responses.filter(is_retry).select(
        "pay_window_id", "dttm", "uuid", is_approved().cast("int").alias("label")
    )
    history = responses.filter(is_charge() & ~null_as_false(is_temp_fail())).select(
        "pay_window_id",
        "dttm",
        is_retry.cast("int").alias("was_retry"),
        F.struct("resp_code", "dttm").alias("answer"),
    )
    # On timestamp ties, the attempts to score (null ``answer``) sort first, so they use only strictly earlier charges.
    timeline = with_running_aggregates(
        retries.unionByName(history, allowMissingColumns=True),
        ["pay_window_id"],
        ["dttm", "answer"],
        sums={"n_retries": F.col("was_retry")},
        lasts={"last_answer": F.col("answer")},
    )
    return timeline.dropna(subset=["uuid"]).select(
        "uuid",
        "dttm",
        "label",
        F.col("last_answer.resp_code").cast("string").alias("last_code"),
        F.log1p("n_retries").alias("n_retries"),
        F.log1p(F.datediff(F.to_date("dttm"), F.to_date("last_answer.dttm"))).alias(
            "days_waited"
        ),
    )


def retry_success_model(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: datetime = defaults.TRAINING_CUTOFF,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Train and save the retry success model, and score the recovery attempts made at or after the cutoff."""
    examples = build_retry_examples(read_table(spark, source, "auth_tx"))
    model_dir = get_job_folder(spark, out, "retry_success_model")
    return train_and_score(examples, "uuid", FEATURES, learn_before, model_dir, notify)
