"""Mine message templates from the worker logs, and detect those associated with an incident.

Words containing a digit are treated as variables and masked first. Other variables are inferred: among messages
with the same level, component, word count and first word, high-cardinality positions are masked too. This is
the grouping used by Drain (He et al., ICWS 2017), implemented with aggregations to be independent of line order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.log_lines import (
    extract_level,
    extract_timestamp,
    extract_message,
)
from tapledger.functions.times import Period, timestamp_literal
from tapledger.plans.joins import lookup_join
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sources.tables import Source
from tapledger.sources.text_files import read_lines

WILDCARD = "<*>"

# Matches the optional [component-number] between the level and the message.
_THREAD_PATTERN = r"\A\[([^\]]*?)(?:-\d+)?\] ?"
# Matches a word containing a digit, or the part of it after an equals sign.
_VALUE_PATTERN = r"(?<![^\s=])[^\s=\d]*+\d[^\s=]*+"

_FAMILY_KEY = ["level", "component", "n_words", "first_word"]
_TEMPLATE_KEY = ["level", "component", "template"]


def count_masked_messages(lines: DataFrame, incident: Period) -> DataFrame:
    """Count each distinct masked message overall, before the incident and during it."""
    raw_message = F.coalesce(extract_message("line"), F.lit(""))
    message = F.regexp_replace(raw_message, _THREAD_PATTERN, "")
    return (
        lines.withColumn("stamp", extract_timestamp("line"))
        .dropna(subset=["stamp"])
        .groupBy(
            F.coalesce(extract_level("line"), F.lit("")).alias("level"),
            F.regexp_extract(raw_message, _THREAD_PATTERN, 1).alias("component"),
            F.regexp_replace(message, _VALUE_PATTERN, WILDCARD).alias("template"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("stamp") < timestamp_literal(incident.start)).alias(
                "n_before"
            ),
            F.count_if(incident.holds("stamp")).alias("n_during"),
            F.min("stamp").alias("first_dttm"),
            F.max("stamp").alias("last_dttm"),
        )
    )


def merge_into_templates(messages: DataFrame, min_variants: int) -> DataFrame:
    """Mask positions with at least ``min_variants`` distinct words in a message family, and sum counts per template."""
    words = F.split("template", " ")
    messages = messages.withColumns(
        {"words": words, "n_words": F.size(words), "first_word": words[0]}
    )
    variable_positions = (
        messages.select(*_FAMILY_KEY, F.posexplode("words").alias("place", "word"))
        .groupBy(*_FAMILY_KEY, "place")
        .agg(F.count_distinct("word").alias("n_variants"))
        .filter(F.col("n_variants") >= min_variants)
        .groupBy(*_FAMILY_KEY)
        .agg(F.collect_set("place").alias("places"))
    )
    masked_words = F.transform(
        "words",
        lambda word, index: F.when(
            F.array_contains("places", index), WILDCARD
        ).otherwise(word),
    )
    return (
        lookup_join(messages, variable_positions, _FAMILY_KEY)
        .withColumn("template", F.array_join(masked_words, " "))
        .groupBy(*_TEMPLATE_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_records", "n_before", "n_during")
            ],
            F.min("first_dttm").alias("first_dttm"),
            F.max("last_dttm").alias("last_dttm"),
        )
    )


def classify_incident_templates(
    lines: DataFrame, incident: Period, min_variants: int = 5, surge_factor: float = 2.0
) -> DataFrame:
    """Return one row per template, with a ``verdict`` classifying its frequency during an incident.

    ``n_expected`` is the count implied by the template's pre-incident share of all records. A template is ``new``
    if it first appears in the incident, and a ``surge`` if its count is at least ``surge_factor`` times the expected
    count and more than three standard deviations above it. Otherwise it is ``usual``, or ``absent`` if not logged.
    """
    messages, totals = materialize_and_measure(
        count_masked_messages(lines, incident),
        before=F.sum("n_before"),
        during=F.sum("n_during"),
    )
    volume_ratio = totals["during"] / totals["before"] if totals["before"] else 0.0
    observed = F.col("n_during")
    expected = F.col("n_before") * volume_ratio
    verdict = (
        F.when(observed == 0, "absent")
        .when(F.col("n_before") == 0, "new")
        .when(
            (observed >= surge_factor * expected)
            & (observed > expected + 3 * F.sqrt(expected + 1)),
            "surge",
        )
        .otherwise("usual")
    )
    return merge_into_templates(messages, min_variants).withColumns(
        {"n_expected": expected, "verdict": verdict}
    )


def log_message_templates(
    spark: SparkSession,
    source: Source,
    *,
    logs: str | None = None,
    start: datetime = datetime(2025, 3, 12, 10),
    end: datetime = datetime(2025, 3, 12, 12),
) -> DataFrame:
    """Mine message templates from the worker logs, and flag those that are new or surging during an incident."""
    return classify_incident_templates(
        read_lines(spark, source, "log", logs), Period(start, end)
    )
