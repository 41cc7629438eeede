"""An interpretable quality classifier built from a small set of weighted rules over text statistics.

Implements RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). Each path in a forest of
shallow trees is a candidate rule. L1 regularization selects a sparse subset, which compiles to one Spark expression.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.corpus import sample_labelled_documents, sigmoid
from tapledger.llm.text_statistics import STATISTICS, text_statistics
from tapledger.plans.lineage import materialize

_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold condition: ``statistic > bound`` if ``above``, otherwise ``statistic <= bound``."""

    statistic: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, statistics: Column) -> Column:
    """Return a boolean column that is true where the ``statistics`` struct meets every condition in ``rule``."""
    predicates = [
        statistics[name] > bound if above else statistics[name] <= bound
        for name, above, bound in rule
    ]
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def compile(self, statistics: Column) -> Column:
        """Build a column expression that maps the ``statistics`` struct to a score between 0 and 1."""
        terms = [
            F.when(holds(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return sigmoid(reduce(add, terms, F.lit(self.intercept)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column.

        Rows are scored independently on their full text, so duplicate rows and ids do not affect the scores. Null
        text is treated as an empty string, and empty input produces an empty DataFrame.
        """
        docs_with_stats = docs.withColumn("score", text_statistics("text"))
        return docs_with_stats.withColumn("score", self.compile(F.col("score")))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents with a ``label`` in ``labels`` (1 = good quality).

    Null labels and labels with no matching document are ignored, and rows are deduplicated. If either class is
    missing, the model has no rules and always predicts the smoothed positive rate.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    baseline_model = RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    if not (n_positive and n_negative):
        return baseline_model

    statistics = F.col("statistics")
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    trees = forest.fit(
        _with_features(examples, [statistics[name] for name in STATISTICS])
    ).trees
    rules = sorted(
        {rule for tree in trees for rule in parse_tree_paths(tree.toDebugString)}
    )
    if not rules:
        return baseline_model

    # Disable standardization so that rules with low support are penalized more heavily.
    regression = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = regression.fit(
        _with_features(
            examples, [holds(rule, statistics).cast("double") for rule in rules]
        )
    )
    weights = {
        rule: weight
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(model.intercept, weights)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return at most ``max_examples`` rows of ``(label, statistics)``, even if many texts share a labelled id."""
    sample = sample_labelled_documents(docs, labels, max_examples)
    doc_stats = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    ).distinct()
    examples = (
        doc_stats.orderBy(F.xxhash64("doc_id", "statistics"))
        .limit(max_examples)
        .drop("doc_id")
    )
    # Examples are only a dozen numbers each. One sorted partition makes the model independent of input partitioning.
    return materialize(
        examples.repartition(1).sortWithinPartitions("statistics", "label")
    )


def _with_features(examples: DataFrame, features: list[Column]) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse a Spark decision tree's ``toDebugString`` and yield the conditions on the path to each node."""
    path: list[Condition] = []
    for indent, feature, comparison, bound in _BRANCH_PATTERN.findall(debug_string):
        path[len(indent) :] = [
            Condition(STATISTICS[int(feature)], comparison == ">", float(bound))
        ]
        yield tuple(sorted(path))
