"""Audits of whether records reached the downstream consumers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import (
    normalized_card_token,
    null_as_false,
    is_published,
)
from tapledger.plans.joins import MeasuredTable, prefilter_by_keys
from tapledger.plans.lineage import materialize
from tapledger.sources.schemas import KEY_COLUMNS, TABLES_WITH_DUPLICATES, TIME_COLUMNS
from tapledger.sources.tables import Source, read_tables
from tapledger.sources.text_files import parse_tokens, read_text_lines

_CARD_KEY = ["oper_id", "token"]


def get_card_publish_status(
    auths: DataFrame,
    windows: DataFrame,
    cards: DataFrame,
    taps: DataFrame,
    operators: DataFrame,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Check whether each card has at least one published row in every table, and count its unpublished rows.

    Checks the given ``(oper_id, token)`` pairs, or by default every card that has an authorisation.
    ``checked_tapid`` is the lowest tap id of each card that passes.
    """
    taps = taps.select("tapid", "oper_id", normalized_card_token(), "kafka_send_status")
    tables = {"auth": auths, "window": windows, "token": cards}
    if pairs is not None:
        requested_cards = MeasuredTable(
            pairs.select("oper_id", normalized_card_token()).distinct()
        )
        taps = requested_cards.join_to(taps, _CARD_KEY, "left_semi")
    # min() on a string column forces a sort aggregate, so taps are aggregated separately. Only unpublished taps
    # are counted, so only those need deduplicating.
    tap_status = taps.groupBy(*_CARD_KEY).agg(
        F.bool_or(is_published()).alias("tap_ok"), F.min("tapid").alias("tapid")
    )
    tagged_dfs = [
        df.select(
            "oper_id",
            normalized_card_token(),
            F.lit(origin).alias("origin"),
            is_published().alias("published"),
        )
        for origin, df in {
            **tables,
            "tap": taps.filter(~is_published()).distinct(),
        }.items()
    ]
    records = reduce(DataFrame.unionByName, tagged_dfs)
    if pairs is not None:
        records = requested_cards.join_to(records, _CARD_KEY, "left_semi")
        records = records.unionByName(
            requested_cards.rows.withColumn("origin", F.lit("list")),
            allowMissingColumns=True,
        )

    flags = [f"{origin}_ok" for origin in [*tables, "tap", "operator"]]
    return (
        records.dropna(subset=_CARD_KEY)
        .groupBy(*_CARD_KEY)
        .agg(
            F.bool_or(F.col("origin") == ("auth" if pairs is None else "list")).alias(
                "wanted"
            ),
            *[
                F.bool_or((F.col("origin") == origin) & F.col("published")).alias(
                    f"{origin}_ok"
                )
                for origin in tables
            ],
            F.count_if(~F.col("published")).alias("n_unpublished"),
        )
        .filter("wanted")
        .join(tap_status, _CARD_KEY, "left")
        .join(
            operators.select("oper_id", is_published().alias("operator_ok")),
            "oper_id",
            "left",
        )
        .fillna({"tap_ok": False, "operator_ok": False})
        .withColumn("all_ok", F.least(*flags))
        .withColumn("checked_tapid", F.when(F.col("all_ok"), F.col("tapid")))
        .select(*_CARD_KEY, *flags, "all_ok", "n_unpublished", "checked_tapid")
    )


def with_ticket_status(status: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``ticket_ok``: whether ``checked_tapid`` has a published ticket result, or null if there is no tap."""
    ticketed_tap_ids = tickets.filter(is_published()).select("tap_id").distinct()
    # Use the token as the join key for cards with no tap to check, to avoid skew from null keys.
    joined = status.join(
        ticketed_tap_ids,
        F.coalesce("checked_tapid", "token") == F.col("tap_id"),
        "left",
    )
    has_ticket = null_as_false(F.col("tap_id") == F.col("checked_tapid"))
    return joined.select(
        *status.columns,
        F.when(F.col("checked_tapid").isNotNull(), has_ticket).alias("ticket_ok"),
    )


def count_unpublished_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count unpublished rows per fact table, operator and day, with their earliest and latest timestamps."""
    daily_counts = [
        df.filter(~is_published())
        .groupBy(
            F.lit(name).alias("table_name"),
            "oper_id",
            F.to_date(TIME_COLUMNS[name]).alias("day"),
        )
        .agg(
            (F.count_distinct if name in TABLES_WITH_DUPLICATES else F.count)(
                KEY_COLUMNS[name]
            ).alias("n_unpublished"),
            F.min(TIME_COLUMNS[name]).alias("first_dttm"),
            F.max(TIME_COLUMNS[name]).alias("last_dttm"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, daily_counts)


def publish_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report the operators and time ranges whose records were never published and need republishing."""
    table_names = ("tap", "pay_window", "auth_tx")
    return count_unpublished_by_day(
        dict(zip(table_names, read_tables(spark, source, *table_names)))
    )


def publish_status_audit(
    spark: SparkSession,
    source: Source,
    *,
    pairs: DataFrame | None = None,
    lists: str | None = None,
) -> DataFrame:
    """Check that each card's records were published from all five tables, then check its ticket result.

    Audits the cards in the token files under ``lists`` if given, otherwise the operator and token ``pairs``.
    Defaults to every card that has an authorisation.
    """
    if lists is not None:
        pairs = parse_tokens(read_text_lines(spark, lists), per_operator=True)
    table_names = (
        "auth_tx",
        "pay_window",
        "card_token",
        "tap",
        "operators",
        "ticket_result",
    )
    *tables, tickets = read_tables(spark, source, *table_names)
    status = get_card_publish_status(*tables, pairs)
    if pairs is not None:
        status = materialize(status)
        tickets = prefilter_by_keys(
            tickets, status.withColumnRenamed("checked_tapid", "tap_id"), ["tap_id"]
        )
    return with_ticket_status(status, tickets)
