"""Denylist history: when each card was denied, and its activity while denied."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.functions.payments import (
    ADDED,
    REMOVED,
    normalized_card_token,
    null_as_false,
    is_approved,
    is_temp_fail,
    operator_filter,
)
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import (
    Period,
    explode_date_range,
    timestamp_literal,
    seconds_between,
)
from tapledger.operators.denylist.changes import (
    CARD_KEY,
    is_latest_change_addition,
    filter_valid_changes,
)
from tapledger.plans.joins import prefilter_by_keys
from tapledger.plans.ordered import with_running_aggregates
from tapledger.sources.tables import Source, read_table, read_tables


def get_denied_periods(denylist_log: DataFrame) -> DataFrame:
    """Return the periods during which each card was denied; ``denied_until`` is null for open periods.

    A card's changes are sessionized into episodes, each closed by a removal. An episode with an addition is a period.
    """
    valid_changes = filter_valid_changes(denylist_log)
    changes = valid_changes.groupBy(*CARD_KEY, "dttm").agg(
        F.bool_or(F.col("type") == REMOVED).alias("removed")
    )
    removal_flags = {"episode": F.col("removed").cast("int")}
    return (
        with_running_aggregates(
            changes,
            CARD_KEY,
            ["dttm"],
            sums=removal_flags,
            include_current=False,
            like=valid_changes,
        )
        .groupBy(*CARD_KEY, "episode")
        .agg(
            F.min(F.when(~F.col("removed"), F.col("dttm"))).alias("denied_from"),
            F.max(F.when(F.col("removed"), F.col("dttm"))).alias("denied_until"),
        )
        .dropna(subset=["denied_from"])
        .drop("episode")
    )


def compute_daily_denylist_sizes(
    denylist_log: DataFrame, operators: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the end-of-day denylist size and the number of cards added and removed, per operator and day."""
    # Collapse all earlier history into one opening day, so the date range bounds the number of rows per card.
    day = F.greatest(F.to_date("dttm"), F.lit(first_day - timedelta(days=1)))
    was_denied = F.lag("denied", 1, False).over(
        Window.partitionBy(*CARD_KEY).orderBy("day")
    )
    daily_deltas = (
        filter_valid_changes(denylist_log)
        .withColumn("day", day)
        .filter(F.col("day") <= last_day)
        .groupBy(*CARD_KEY, "day")
        .agg(is_latest_change_addition().alias("denied"))
        .withColumn("step", F.col("denied").cast("int") - was_denied.cast("int"))
        .groupBy("oper_id", "day")
        .agg(
            F.count_if(F.col("step") > 0).alias("n_entered"),
            F.count_if(F.col("step") < 0).alias("n_left"),
        )
    )
    date_spine = operators.select(
        "oper_id",
        explode_date_range(first_day - timedelta(days=1), last_day).alias("day"),
    )
    running_size = F.sum(F.col("n_entered") - F.col("n_left")).over(
        Window.partitionBy("oper_id").orderBy("day")
    )
    return (
        date_spine.join(daily_deltas, ["oper_id", "day"], "left")
        .fillna(0)
        .select("oper_id", "day", running_size.alias("n_denied"), "n_entered", "n_left")
        .filter(F.col("day") >= first_day)
    )


def find_cards_added_not_removed(
    denylist_log: DataFrame, added_period: Period, released_after: datetime
) -> DataFrame:
    """Return the cards added in a period that have no removal after a cut-off. This is not the current denylist."""
    is_addition = (F.col("type") == ADDED) & added_period.holds("dttm")
    is_removal = (F.col("type") == REMOVED) & (
        F.col("dttm") > timestamp_literal(released_after)
    )
    return (
        filter_valid_changes(denylist_log)
        .filter(is_addition | is_removal)
        .groupBy(*CARD_KEY)
        .agg(F.bool_or(is_removal).alias("released"))
        .filter("not released")
        .select(*CARD_KEY)
    )


def find_denied_card_taps(taps: DataFrame, denylist_log: DataFrame) -> DataFrame:
    """Return the taps whose card was on the operator's denylist as of the terminal timestamp.

    The as-of join unions taps and changes into one timeline per card, so each tap matches at most one change.
    """
    taps = taps.select(
        "tapid",
        "oper_id",
        normalized_card_token(),
        "term_id",
        F.col("term_dttm").alias("dttm"),
    )
    changes = filter_valid_changes(denylist_log)
    taps = prefilter_by_keys(
        taps.dropna(subset=[*CARD_KEY, "dttm"]),
        changes.filter(F.col("type") == ADDED),
        CARD_KEY,
    )
    timeline = taps.unionByName(changes, allowMissingColumns=True)
    forward_fill_columns = {
        "last_type": F.col("type"),
        "added_dttm": F.when(F.col("type") == ADDED, F.col("dttm")),
    }
    # Tie-break equal timestamps: additions, then removals, then taps.
    return (
        with_running_aggregates(
            timeline,
            CARD_KEY,
            ["dttm", F.asc_nulls_last("type")],
            lasts=forward_fill_columns,
        )
        .filter(F.col("tapid").isNotNull() & (F.col("last_type") == ADDED))
        .select(
            "tapid",
            *CARD_KEY,
            "term_id",
            F.col("dttm").alias("term_dttm"),
            "added_dttm",
            F.floor(seconds_between("added_dttm", "dttm"))
            .cast("bigint")
            .alias("seconds_since"),
        )
        .distinct()
    )


def compute_denylist_latency(auths: DataFrame, denylist_log: DataFrame) -> DataFrame:
    """Return each declined sale of a card not denied at the time, with the ``seconds`` until its next addition."""
    declines = (
        auths.filter(
            isin_ignore_case("operation", "SALE")
            & ~is_approved()
            & ~null_as_false(is_temp_fail())
        )
        .select(
            "uuid", "oper_id", normalized_card_token(), F.col("timestmp").alias("dttm")
        )
        .dropna()
    )
    timeline = declines.unionByName(
        filter_valid_changes(denylist_log), allowMissingColumns=True
    )
    # Tie-break equal timestamps: declines, then additions, then removals. The second pass runs in reverse time order.
    forward_filled = with_running_aggregates(
        timeline, CARD_KEY, ["dttm", "type"], lasts={"last_type": F.col("type")}
    )
    next_addition = {"added_dttm": F.when(F.col("type") == ADDED, F.col("dttm"))}
    return (
        with_running_aggregates(
            forward_filled,
            CARD_KEY,
            [F.desc("dttm"), F.desc("type")],
            lasts=next_addition,
            like=timeline,
        )
        .filter(F.col("uuid").isNotNull() & ~F.col("last_type").eqNullSafe(ADDED))
        .select(
            "uuid", *CARD_KEY, seconds_between("dttm", "added_dttm").alias("seconds")
        )
    )


def denylist_reaction_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report how soon each operator denies a card after a declined sale. Until then, the card's rides go unpaid."""
    latencies = compute_denylist_latency(
        *read_tables(spark, source, "auth_tx", "stoplist_inc")
    )
    return latencies.groupBy("oper_id").agg(
        F.count("*").alias("n_declines"),
        F.count_if(F.col("seconds") <= 3600).alias("n_within_hour"),
        F.count_if(F.col("seconds") <= 24 * 3600).alias("n_within_day"),
        F.count_if(F.col("seconds").isNull()).alias("n_never"),
    )


def denylist_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the denylist change log into the periods during which each card was denied."""
    return get_denied_periods(read_table(spark, source, "stoplist_inc"))


def denylist_daily_size(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.FIRST_BUSINESS_DAY,
    last_day: date = defaults.LAST_BUSINESS_DAY,
) -> DataFrame:
    """Track how many cards are on each operator's denylist at the end of every day."""
    return compute_daily_denylist_sizes(
        *read_tables(spark, source, "stoplist_inc", "operators"), first_day, last_day
    )


def denied_not_released(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    start: datetime = datetime(2025, 1, 22),
    end: datetime = datetime(2025, 2, 28, 23, 59, 59),
    released_after: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """List the cards added to a denylist during a period and not removed after a cut-off."""
    denylist_log = read_table(
        spark, source, "stoplist_inc", Period.since(min(start, released_after))
    )
    return find_cards_added_not_removed(
        denylist_log.filter(operator_filter(oper_ids)),
        Period(start, end),
        released_after,
    )


def taps_while_denied(spark: SparkSession, source: Source) -> DataFrame:
    """Find taps made while the card was on that operator's denylist, a sign of terminals with a stale list."""
    return find_denied_card_taps(*read_tables(spark, source, "tap", "stoplist_inc"))
