"""Per-card event timelines for investigating rider complaints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import ADDED, REMOVED, normalized_card_token
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize
from tapledger.plans.ordered import with_position
from tapledger.sources.tables import Source, read_tables
from tapledger.sources.text_files import parse_tokens, read_keys


def _to_timeline_events(
    df: DataFrame,
    kind: Column | str,
    time_col: str,
    ref_id_col: str | None = None,
    amount_col: str | None = None,
) -> DataFrame:
    return df.select(
        normalized_card_token(),
        "oper_id",
        F.lit(kind).alias("kind"),
        F.col(time_col).alias("event_dttm"),
        (F.col(ref_id_col) if ref_id_col else F.lit(None))
        .cast("string")
        .alias("ref_id"),
        (F.col(amount_col) if amount_col else F.lit(None))
        .cast("bigint")
        .alias("amount"),
    )


def build_card_timelines(
    tokens: DataFrame,
    taps: DataFrame,
    pay_windows: DataFrame,
    auths: DataFrame,
    denylist_log: DataFrame,
) -> DataFrame:
    """Return the taps, pay windows, authorisations and denylist changes of the given tokens, numbered in time order.

    Events from all operators are included. Null timestamps sort last.
    """
    change_kind = F.when(F.col("type") == ADDED, "denied").otherwise("released")
    event_dfs = [
        _to_timeline_events(taps, "tap", "server_dttm", "tapid"),
        _to_timeline_events(
            pay_windows, "window", "open_dttm", "pwid", "amount_to_settle"
        ),
        _to_timeline_events(auths, "auth", "timestmp", "uuid", "amount"),
        _to_timeline_events(
            denylist_log.filter(F.col("type").isin(ADDED, REMOVED)), change_kind, "dttm"
        ),
    ]
    card_events = MeasuredTable(tokens).join_to(
        reduce(DataFrame.unionByName, event_dfs), ["token"], "left_semi"
    )
    sort_order = [
        F.asc_nulls_last(name) for name in ("event_dttm", "kind", "ref_id", "oper_id")
    ]
    return with_position(
        materialize(card_events.distinct()), ["token"], sort_order
    ).select("token", "position", "oper_id", "kind", "event_dttm", "ref_id", "amount")


def card_history(
    spark: SparkSession,
    source: Source,
    *,
    lists: str | None = None,
    tokens: Sequence[str] | None = None
) -> DataFrame:
    """Build a timeline of taps, pay windows, authorisations and denylist changes for each requested card."""
    requested_tokens = parse_tokens(
        read_keys(spark, source, "card_lookup", lists, tokens)
    )
    return build_card_timelines(
        requested_tokens,
        *read_tables(spark, source, "tap", "pay_window", "auth_tx", "stoplist_inc")
    )
