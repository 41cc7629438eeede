"""Audits of the payment reference ``vs``.

A reference should identify one pay window. When it is reused, money or report rows are attributed to the wrong card.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import normalized_card_token, null_as_false
from tapledger.functions.times import Period
from tapledger.plans.components import connected_components
from tapledger.plans.joins import MeasuredTable, many_to_many_join, lookup_join
from tapledger.plans.lineage import materialize
from tapledger.sources.tables import Source, read_table, read_tables

_REFERENCE_KEY = ["oper_id", "vs"]


def find_windows_with_reused_reference(
    windows: DataFrame, period: Period, limit: int
) -> DataFrame:
    """Return the latest windows, of any date, whose reference their operator used more than once in ``period``."""
    reused_references = (
        windows.filter(period.holds("open_dttm"))
        .dropna(subset=_REFERENCE_KEY)
        .groupBy(*_REFERENCE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select(*_REFERENCE_KEY)
    )
    columns = ["pwid", "open_dttm", "vs", "oper_id", "brand_proc", "stage"]
    affected_windows = MeasuredTable(reused_references).join_to(
        windows.select(*columns), _REFERENCE_KEY, "left_semi"
    )
    return (
        affected_windows.select(*columns)
        .orderBy(F.desc("open_dttm"), "vs", "pwid")
        .limit(limit)
    )


def find_misattached_authorisations(auths: DataFrame, windows: DataFrame) -> DataFrame:
    """Pair each authorisation with every window, other than its own, that has the same reference."""
    auths = auths.dropna(subset=["pay_window_id", "vs"]).select(
        "uuid", "pay_window_id", "vs", "amount", "oper_id", normalized_card_token()
    )
    candidate_windows = windows.select(
        "vs",
        F.col("pwid").alias("wrong_pwid"),
        F.col("oper_id").alias("their_oper_id"),
        normalized_card_token().alias("their_token"),
    )
    return (
        many_to_many_join(auths, candidate_windows, ["vs"], "inner")
        .filter(F.col("wrong_pwid") != F.col("pay_window_id"))
        .select(
            "uuid",
            "wrong_pwid",
            "pay_window_id",
            "vs",
            "amount",
            null_as_false(F.col("oper_id") == F.col("their_oper_id")).alias(
                "same_operator"
            ),
            null_as_false(F.col("token") == F.col("their_token")).alias("same_card"),
        )
    )


def group_cards_by_shared_reference(windows: DataFrame) -> DataFrame:
    """Group each operator's cards into connected components linked by shared references.

    Returns one row per card that shares a reference, with the group's lowest token and its counts of
    cards, shared references and windows that use those references.
    """
    usages = windows.select(*_REFERENCE_KEY, normalized_card_token()).dropna()
    # Few references are reused, and finding them by row count is cheaper than comparing tokens.
    reused_references = MeasuredTable(
        usages.groupBy(*_REFERENCE_KEY)
        .agg(F.count("*").alias("n_windows"))
        .filter("n_windows > 1")
    )
    reference_cards = materialize(
        reused_references.join_to(usages, _REFERENCE_KEY, "inner").distinct()
    )
    shared_references = (
        reference_cards.groupBy(*_REFERENCE_KEY)
        .agg(F.min("token").alias("first_token"), F.count("*").alias("n_users"))
        .filter(F.col("n_users") > 1)
    )
    edges = lookup_join(
        reference_cards, shared_references, _REFERENCE_KEY, "inner"
    ).select(
        F.struct("oper_id", "token").alias("node"),
        F.struct("oper_id", F.col("first_token").alias("token")).alias("other"),
        "n_windows",
    )
    # Count each reference only on its lowest token, so that it is counted once per group.
    is_lowest_token = F.col("node") == F.col("other")
    members = materialize(
        edges.groupBy("node")
        .agg(
            F.count_if(is_lowest_token).alias("n_references"),
            F.sum(F.when(is_lowest_token, F.col("n_windows"))).alias("n_windows"),
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "node.*",
            F.coalesce("root.token", "node.token").alias("group_token"),
            "n_references",
            "n_windows",
        )
    )
    group_totals = members.groupBy("oper_id", "group_token").agg(
        F.count("*").alias("n_tokens"),
        F.sum("n_references").alias("n_references"),
        F.sum("n_windows").alias("n_windows"),
    )
    grouped_cards = lookup_join(
        members.select("oper_id", "token", "group_token"),
        group_totals,
        ["oper_id", "group_token"],
        "inner",
    )
    return grouped_cards.select(
        "oper_id", "token", "group_token", "n_tokens", "n_references", "n_windows"
    )


def duplicate_reference_windows(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = datetime(2025, 2, 1),
    end: datetime = datetime(2025, 3, 11, 23, 59, 59),
    limit: int = 10_000,
) -> DataFrame:
    """List the latest pay windows whose payment reference an operator used more than once in a period."""
    return find_windows_with_reused_reference(
        read_table(spark, source, "pay_window"), Period(start, end), limit
    )


def reference_mismatch_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find authorisations that a join on payment reference would match to the wrong window."""
    return find_misattached_authorisations(
        *read_tables(spark, source, "auth_tx", "pay_window")
    )


def reference_collision_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the cards linked by reused payment references, so that each group can be repaired as a unit."""
    return group_cards_by_shared_reference(read_table(spark, source, "pay_window"))
