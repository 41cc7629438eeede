"""Logistic regression shared by both risk models: train, save, reload, score and evaluate."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.times import timestamp_literal
from tapledger.notify import Notify
from tapledger.plans.lineage import materialize, materialize_and_measure
from tapledger.sinks.versions import new_version

# Feature hashing bounds the model size regardless of issuer cardinality, and handles nulls and unseen values.
N_FEATURES = 1 << 14
REGULARISATION = 2e-4


def train(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a binary classifier for ``label``. String features are categorical; numeric features are used as is.

    Duplicate examples are first aggregated into one weighted row, so each solver iteration scans only the
    distinct feature combinations rather than the full history.
    """
    # Add one example with null features per label so the fit is defined even if the training data lacks a class.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("label")
    )
    weighted_examples = (
        examples.unionByName(prior, allowMissingColumns=True)
        .groupBy("label", *features)
        .count()
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=N_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, standardization=False, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of label 1."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )


def train_and_score(
    examples: DataFrame,
    key_column: str,
    features: Sequence[str],
    training_cutoff: datetime,
    model_dir: str,
    notify: Notify,
) -> DataFrame:
    """Train on the examples whose ``dttm`` is before the cutoff, and score the rest with the saved model."""
    examples = materialize(examples)
    is_training = F.col("dttm") < timestamp_literal(training_cutoff)
    with new_version(examples.sparkSession, model_dir, "model") as folder:
        model_path = f"{folder.path}/pipeline"
        train(examples.filter(is_training), features).save(model_path)

    scored = score(
        PipelineModel.load(model_path), examples.filter(~is_training)
    ).select(key_column, "label", "score")
    scored, metrics = materialize_and_measure(
        scored,
        n_scored=F.count("*"),
        mean_label=F.avg("label"),
        mean_score=F.avg("score"),
    )
    has_both_labels = 0 < (metrics["mean_label"] or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
        if has_both_labels
        else None
    )
    notify(**metrics, area_under_roc=auc, model=model_path)
    return scored
