"""Republish records downstream as keyed messages, with one topic per record type."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.payments import PUBLISHED, is_published, operator_filter
from tapledger.functions.times import Period
from tapledger.notify import OK, WARNING, Notify, log_figures
from tapledger.sinks.append_once import create_empty_df, read_parquet_or_empty
from tapledger.sinks.messages import (
    KAFKA,
    to_messages,
    mark_delivered,
    send_to_kafka,
    find_undelivered_outbox,
    write_outbox,
)
from tapledger.sinks.snapshots import write_snapshot
from tapledger.sources.schemas import (
    KEY_COLUMNS,
    TABLES_WITH_DUPLICATES,
    TEXT,
    TIME_COLUMNS,
    record,
)
from tapledger.sources.tables import Source, read_tables

# The topic for each table that tracks the publish status of its rows.
TRACKED_TOPICS = {
    "card_token": "tokens",
    "tap": "taps",
    "pay_window": "paywindows",
    "auth_tx": "authtxs",
}
EXTRACT_TOPICS = (
    "operators",
    "terminals",
    *TRACKED_TOPICS.values(),
    "clearing-days",
    "clearing-items",
)
AUDIT_TOPIC = "audits"

_TABLES_BY_TOPIC = {
    "operators": ["operators"],
    "terminals": ["operators"],
    **{topic: [name] for name, topic in TRACKED_TOPICS.items()},
    "clearing-days": ["clearing_day"],
    "clearing-items": ["clearing_item", "clearing_day"],
    AUDIT_TOPIC: ["audit_record"],
}
_MESSAGE_SCHEMA = record(topic=TEXT, message_key=TEXT, value=TEXT)


def parse_operator_list(text: str) -> list[int] | list[str]:
    """The ids, or else the codes, of a comma-separated list. A gap or a mix of both is taken for a typo."""
    entries = [entry.strip() for entry in text.split(",")]
    if all(re.fullmatch(r"[0-9]{1,18}", entry) for entry in entries):
        return sorted({int(entry) for entry in entries})
    if all(re.fullmatch(r"[^\W\d][\w-]*", entry) for entry in entries):
        return sorted(set(entries))
    raise ValueError(
        f"{text!r} is not a comma-separated list of operator ids or of operator codes"
    )


def _deduplicate_if_needed(df: DataFrame, name: str) -> DataFrame:
    return df.distinct() if name in TABLES_WITH_DUPLICATES else df


def select_messages(
    tables: Mapping[str, DataFrame], topic: str, oper_ids: Sequence[int], period: Period
) -> DataFrame:
    """Build one topic's messages for the given operators. Facts are filtered to ``period``; master data is not."""
    name = _TABLES_BY_TOPIC[topic][0]
    matches_operator = operator_filter(oper_ids)
    df = tables[name]
    in_period = period.holds(F.col("business_date").cast("timestamp_ntz"))
    match topic:
        case "operators":
            array_columns = [
                column for column, dtype in df.dtypes if dtype.startswith("array<")
            ]
            return to_messages(
                df.filter(matches_operator).drop(*array_columns), topic, "oper_id"
            )
        case "terminals":
            return to_messages(
                df.filter(matches_operator).select("oper_id", F.inline("terminals")),
                topic,
                "id",
            )
        case "clearing-days":
            return to_messages(df.filter(matches_operator & in_period), topic, "cld_id")
        case "clearing-items":
            operator_lookup = (
                tables["clearing_day"]
                .filter(matches_operator)
                .select(F.col("cld_id").alias("clearing_day_id"), "oper_id")
            )
            return to_messages(
                df.filter(in_period).join(operator_lookup, "clearing_day_id"),
                topic,
                "cldi_id",
            )
        case "audits":
            return to_messages(
                df.filter(matches_operator & period.holds("dttm")).distinct(),
                topic,
                "audit_id",
            )
    row_filter = (
        matches_operator & period.holds(TIME_COLUMNS[name])
        if name in TIME_COLUMNS
        else matches_operator
    )
    return to_messages(
        _deduplicate_if_needed(df.filter(row_filter), name), topic, KEY_COLUMNS[name]
    )


def build_unpublished_messages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a message for every unpublished record in the tracked tables, including its ``old_status``."""
    message_dfs = [
        to_messages(
            _deduplicate_if_needed(df.filter(~is_published()), name),
            TRACKED_TOPICS[name],
            KEY_COLUMNS[name],
            old_status="kafka_send_status",
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, message_dfs)


def _resolve_operator_ids(
    operators: DataFrame, operator_list: str
) -> tuple[list[int], list]:
    """Return the ids of the listed operators and any entries that match no operator."""
    entries = parse_operator_list(operator_list)
    lookup_column: Column = F.col("oper_id" if isinstance(entries[0], int) else "code")
    matches = (
        operators.filter(lookup_column.isin(entries))
        .select("oper_id", lookup_column.alias("entry"))
        .collect()
    )
    return sorted(row.oper_id for row in matches), sorted(
        set(entries) - {row.entry for row in matches}
    )


def republish_extract(
    spark: SparkSession,
    source: Source,
    *,
    operators: str,
    start: datetime,
    end: datetime,
    entities: Sequence[str] = EXTRACT_TOPICS,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Write the records for the given operators (listed by id or code) and time range as messages.

    ``entities`` selects from the nine topics; ``audits`` is sent only if requested. Each request has its own outbox
    store, so rerunning it after an interruption or a data fix leaves one current message per record.
    """
    topics = sorted(set(entities))
    period = Period(start, end)
    if not topics or not set(topics) <= set(_TABLES_BY_TOPIC):
        raise ValueError(f"choose entities from {', '.join(_TABLES_BY_TOPIC)}")
    table_names = sorted(
        {"operators", *(name for topic in topics for name in _TABLES_BY_TOPIC[topic])}
    )
    tables = dict(
        zip(table_names, read_tables(spark, source, *table_names, during=period))
    )
    oper_ids, unknown_operators = _resolve_operator_ids(tables["operators"], operators)
    messages = reduce(
        DataFrame.unionByName,
        [select_messages(tables, topic, oper_ids, period) for topic in topics],
    )

    request_hash = hashlib.sha256(
        f"{oper_ids} {start} {end} {topics}".encode()
    ).hexdigest()[:16]
    store = f"{get_job_folder(spark, out, 'republish_extract')}/request-{request_hash}"
    outbox = write_outbox(messages, store)
    written_messages = read_parquet_or_empty(spark, outbox, messages.schema)
    counts = {oper_id: dict.fromkeys(topics, 0) for oper_id in oper_ids}
    for oper_id, topic, n_messages in (
        written_messages.groupBy("oper_id", "topic").count().collect()
    ):
        counts[oper_id][topic] = n_messages
    notify(
        status=WARNING if unknown_operators else OK,
        unknown_operators=unknown_operators,
        n_messages=counts,
        outbox=outbox,
        store=store,
    )
    return written_messages


def deliver_outbox(
    spark: SparkSession, source: str, *, servers: str, connector: str = KAFKA
) -> DataFrame:
    """Send the pending outbox in the ``source`` store to Kafka and return message counts per topic.

    The outbox is marked delivered once all messages are sent, so a rerun sends nothing. On failure it stays pending.
    """
    outbox = find_undelivered_outbox(spark, source)
    messages = (
        read_parquet_or_empty(spark, outbox, _MESSAGE_SCHEMA)
        if outbox
        else create_empty_df(spark, _MESSAGE_SCHEMA)
    )
    if outbox:
        send_to_kafka(messages, servers, connector)
        mark_delivered(spark, outbox)
    return messages.groupBy("topic").agg(F.count("*").alias("n_messages"))


def resend_unpublished(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Write a message for every unpublished record, then mark those records as published.

    Undelivered messages from the previous outbox carry over unless superseded by a newer message for the same record.
    The updated tables are written as one snapshot, and only after the outbox is complete. As a result, an interruption
    never loses messages, a restart never duplicates them, and delivered outboxes are never reread.
    """
    tables = dict(zip(TRACKED_TOPICS, read_tables(spark, source, *TRACKED_TOPICS)))
    folder = get_job_folder(spark, out, "resend_unpublished")
    store = f"{folder}/outboxes"
    messages = pending_messages = build_unpublished_messages(tables)
    if previous_outbox := find_undelivered_outbox(spark, store):
        retained_messages = read_parquet_or_empty(
            spark, previous_outbox, messages.schema
        ).join(messages, ["topic", "message_key"], "left_anti")
        pending_messages = messages.unionByName(retained_messages)
    outbox = write_outbox(pending_messages, store)
    updated_tables = {
        name: df.withColumn("kafka_send_status", F.lit(PUBLISHED))
        for name, df in tables.items()
    }
    notify(
        outbox=outbox,
        store=store,
        snapshot=write_snapshot(spark, folder, updated_tables),
    )
    return messages
