"""Debt per bank account.

A replacement card or a mobile wallet gets a new token but keeps the payment account reference (PAR), so a
token with no debt of its own may belong to an account that is in debt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import is_owing
from tapledger.plans.components import connected_components, build_edges_by_shared_value
from tapledger.plans.joins import lookup_join
from tapledger.plans.lineage import materialize
from tapledger.sources.tables import Source, read_tables


def group_tokens_by_account(cards: DataFrame, taps: DataFrame) -> DataFrame:
    """Map each ``token`` to ``group_token``, the lowest token connected to it through shared account references."""
    token_pars = cards.select("token", F.col("par_reader").alias("par")).unionByName(
        taps.select("token", "par")
    )
    node_pars = materialize(
        token_pars.dropna(subset=["token"])
        .select(F.lower("token").alias("node"), "par")
        .distinct()
    )
    components = connected_components(
        build_edges_by_shared_value(node_pars.filter(F.col("par") != ""), ["par"])
    )
    return (
        node_pars.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("token"),
            F.coalesce("root", "node").alias("group_token"),
        )
    )


def with_account_debts(token_groups: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each token's group size and the number of windows in debt, both for the token and for its group."""
    debt_counts = (
        windows.filter(is_owing())
        .groupBy(F.lower("token").alias("token"))
        .agg(F.count("*").alias("own_debts"))
    )
    members = materialize(
        token_groups.join(debt_counts, "token", "left").fillna({"own_debts": 0})
    )
    group_totals = members.groupBy("group_token").agg(
        F.count("*").alias("group_size"), F.sum("own_debts").alias("group_debts")
    )
    return lookup_join(members, group_totals, ["group_token"], "inner").select(
        "token", "group_token", "group_size", "own_debts", "group_debts"
    )


def card_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group card tokens by bank account to identify debt left on replaced cards."""
    cards, taps, windows = read_tables(spark, source, "card_token", "tap", "pay_window")
    return with_account_debts(group_tokens_by_account(cards, taps), windows)
