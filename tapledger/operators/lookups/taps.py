"""Tap lookups: by terminal, in the registration queue, and traced through to clearing.

They work on any source. On tables written by ``load_fare_tables``, they skip nearly all row groups.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.payments import operator_filter
from tapledger.functions.times import Period
from tapledger.plans.joins import MeasuredTable, lookup_join
from tapledger.plans.key_lists import push_down_key_filter
from tapledger.plans.lineage import materialize
from tapledger.plans.ordered import with_position
from tapledger.sources.tables import Source, read_table, read_tables
from tapledger.sources.text_files import parse_keys, read_keys


def get_terminal_taps(taps: DataFrame, term_id: str) -> DataFrame:
    """Return the deduplicated taps of one terminal, with all columns."""
    return taps.filter(F.col("term_id") == term_id).distinct()


def get_ordered_terminal_taps(
    taps: DataFrame, term_id: str, period: Period, oldest_first: bool = False
) -> DataFrame:
    """Return one terminal's taps that arrived in a period, sorted by arrival time and numbered in ``position``."""
    terminal_taps = materialize(
        get_terminal_taps(taps.filter(period.holds("server_dttm")), term_id)
    )
    arrival_order = F.asc("server_dttm") if oldest_first else F.desc("server_dttm")
    return with_position(terminal_taps, ["term_id"], [arrival_order, "tapid"]).orderBy(
        "position"
    )


def get_queue_head_or_tail(
    queue: DataFrame, count: int = 10, newest: bool = False
) -> DataFrame:
    """Return the arrival times of each operator's oldest or newest queued taps. Null timestamps count as oldest."""
    arrival_order = F.desc("server_dttm") if newest else F.asc("server_dttm")
    position = F.row_number().over(Window.partitionBy("oper_id").orderBy(arrival_order))
    # Spark also applies the limit before the shuffle, so each task emits at most `count` rows per operator.
    return (
        queue.filter(F.col("oper_id").isNotNull())
        .select("oper_id", position.alias("position"), "server_dttm")
        .filter(F.col("position") <= count)
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``ids``. Short id lists are pushed down to the scan; longer ones are broadcast if they fit."""
    id_table = MeasuredTable(ids)
    return id_table.join_to(
        push_down_key_filter(df, id_table.rows, key) if id_table.is_small else df,
        [key],
        "left_semi",
    )


def get_clearing_ids_for_taps(tickets: DataFrame, tap_ids: DataFrame) -> DataFrame:
    """Return the distinct ``clearing_id`` values, including null, in the ticket results for each ``tap_id``."""
    return _filter_by_ids(
        tickets.select("tap_id", "clearing_id"), tap_ids, "tap_id"
    ).distinct()


def get_clearing_items_by_id(items: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Return the run, pay window and payment reference of the items whose ``cldi_id`` is in ``item_ids``."""
    item_details = items.select(
        "cldi_id", "clearing_day_id", "business_date", "paywindow_id", "vs"
    )
    return _filter_by_ids(item_details, item_ids.distinct(), "cldi_id")


def trace_taps(tap_ids: DataFrame, tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Join taps to their clearing items via ticket results. With a short id list, neither table is shuffled."""
    clearing_ids = materialize(get_clearing_ids_for_taps(tickets, tap_ids))
    matched_items = get_clearing_items_by_id(
        items, clearing_ids.select(F.col("clearing_id").alias("cldi_id"))
    )
    joined = lookup_join(
        clearing_ids,
        matched_items.withColumn("clearing_id", F.col("cldi_id")),
        ["clearing_id"],
    )
    return joined.select("tap_id", "clearing_id", *matched_items.columns)


def taps_by_terminal(spark: SparkSession, source: Source, *, term_id: str) -> DataFrame:
    """List all taps of one terminal."""
    return get_terminal_taps(read_table(spark, source, "tap"), term_id)


def taps_by_terminal_range(
    spark: SparkSession,
    source: Source,
    *,
    term_id: str,
    start: datetime = datetime(2025, 2, 1),
    end: datetime = datetime(2025, 3, 10),
    oldest_first: bool = False,
) -> DataFrame:
    """List one terminal's taps within a time range, newest first by default."""
    period = Period(start, end)
    return get_ordered_terminal_taps(
        read_table(spark, source, "tap", period), term_id, period, oldest_first
    )


def oldest_pending_taps(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    count: int = 10,
    newest: bool = False,
) -> DataFrame:
    """Show the arrival times of each operator's oldest taps pending registration."""
    return get_queue_head_or_tail(
        read_table(spark, source, "tap_temp").filter(operator_filter(oper_ids)),
        count,
        newest,
    )


def tap_clearing_trace(
    spark: SparkSession,
    source: Source,
    *,
    lists: str | None = None,
    tap_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Trace the requested taps through their ticket results to their clearing items and runs."""
    requested_ids = parse_keys(
        read_keys(spark, source, "tap_lookup", lists, tap_ids), "tap_id"
    )
    return trace_taps(
        requested_ids, *read_tables(spark, source, "ticket_result", "clearing_item")
    )


def clearing_item_lookup(
    spark: SparkSession,
    source: Source,
    *,
    lists: str | None = None,
    item_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Show the run, pay window and payment reference of the requested clearing items."""
    requested_ids = parse_keys(
        read_keys(spark, source, "item_lookup", lists, item_ids), "cldi_id"
    )
    return get_clearing_items_by_id(
        read_table(spark, source, "clearing_item"), requested_ids
    )
