"""Per-operator summary metrics for each version of the maintained copy."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.text import isin_ignore_case
from tapledger.operators.configuration.cloning import CONFIG_LIST_FIELDS
from tapledger.operators.denylist.changes import get_current_state
from tapledger.operators.repairs.maintained_copy import MaintainedCopy
from tapledger.plans.joins import MeasuredTable
from tapledger.sources.tables import locate_table, read_table

# A table name and a function that computes per-operator metrics from that table.
_MetricSpec = tuple[str, Callable[[DataFrame], DataFrame]]


def upkeep_summary(copy: MaintainedCopy, versions: Iterable[int]) -> DataFrame:
    """Count deny-list log rows, denied cards, and open and closed windows per version and operator."""
    stage_counts = [
        F.count_if(isin_ignore_case("stage", stage)).alias(f"n_{stage}")
        for stage in ("open", "closed")
    ]
    metric_specs = [
        (
            "stoplist_inc",
            lambda log: log.groupBy("oper_id").agg(F.count("*").alias("n_log_rows")),
        ),
        (
            "stoplist_inc",
            lambda log: get_current_state(log)
            .groupBy("oper_id")
            .agg(F.count_if("denied").alias("n_denied")),
        ),
        ("pay_window", lambda windows: windows.groupBy("oper_id").agg(*stage_counts)),
    ]
    return _compute_metrics_per_version(copy, versions, metric_specs)


def repair_summary(copy: MaintainedCopy, versions: Iterable[int]) -> DataFrame:
    """Return repair metrics per version and operator.

    Includes the operator type and counts of configuration entries, cards without a last approval, and missing and
    distinct payment references on clearing items.
    """
    n_entries = sum(
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in CONFIG_LIST_FIELDS
    )
    reference_counts = F.count_if(F.isnull("vs")).alias(
        "n_missing_vs"
    ), F.count_distinct("vs").alias("n_references")
    runs = read_table(copy.spark, copy.origin, "clearing_day")
    runs = MeasuredTable(
        runs.select(F.col("cld_id").alias("clearing_day_id"), "oper_id")
    )

    def count_references(items: DataFrame) -> DataFrame:
        items_with_operator = runs.join_to(
            items.select("clearing_day_id", "vs"), ["clearing_day_id"], "inner"
        )
        return items_with_operator.groupBy("oper_id").agg(*reference_counts)

    n_cleared = F.count_if(F.isnull("last_ok_auth")).alias("n_cleared")
    metric_specs = [
        (
            "operators",
            lambda operators: operators.select(
                "oper_id", "type", n_entries.alias("n_entries")
            ),
        ),
        ("card_token", lambda cards: cards.groupBy("oper_id").agg(n_cleared)),
        ("clearing_item", count_references),
    ]
    return _compute_metrics_per_version(copy, versions, metric_specs)


def _compute_metrics_per_version(
    copy: MaintainedCopy, versions: Iterable[int], metric_specs: Sequence[_MetricSpec]
) -> DataFrame:
    """Return one row per version and operator, with 0 for missing counts. A table shared by versions is read once."""
    sources = {version: copy.source(version) for version in versions}
    operators = read_table(copy.spark, copy.source(), "operators")
    summary = operators.select(
        F.explode(F.lit(list(sources))).alias("version"), "oper_id"
    )
    for table_name, compute_metrics in metric_specs:
        versions_by_location = defaultdict(list)
        for version, source in sources.items():
            versions_by_location[locate_table(copy.spark, source, table_name)].append(
                version
            )
        metric_dfs = [
            compute_metrics(
                read_table(copy.spark, sources[version_group[0]], table_name)
            ).withColumn("version", F.explode(F.lit(version_group)))
            for version_group in versions_by_location.values()
        ]
        summary = summary.join(
            reduce(DataFrame.unionByName, metric_dfs), ["version", "oper_id"], "left"
        )
    return summary.fillna(
        0, [name for name in summary.columns if name.startswith("n_")]
    )
