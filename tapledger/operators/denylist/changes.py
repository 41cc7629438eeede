"""Rules for deriving deny-list state from the change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.payments import ADDED, REMOVED, normalized_card_token

CARD_KEY = ["oper_id", "token"]


def filter_valid_changes(change_log: DataFrame) -> DataFrame:
    """Return additions and removals with no null fields, with tokens lower-cased. Accepts batch or streaming input."""
    return (
        change_log.select("oper_id", normalized_card_token(), "dttm", "type")
        .dropna()
        .filter(F.col("type").isin(ADDED, REMOVED))
    )


def is_latest_change_addition() -> Column:
    """Return an aggregate that is true if a group's latest change is an addition. Removals win timestamp ties."""
    last_removal_dttm = F.max(F.when(F.col("type") == REMOVED, F.col("dttm")))
    return ~last_removal_dttm.eqNullSafe(F.max("dttm"))


def get_current_state(change_log: DataFrame) -> DataFrame:
    """Return the current ``denied`` flag and ``last_change_dttm`` for each card with at least one change."""
    changes_by_card = filter_valid_changes(change_log).groupBy(*CARD_KEY)
    return changes_by_card.agg(
        is_latest_change_addition().alias("denied"),
        F.max("dttm").alias("last_change_dttm"),
    )
