"""Preview a bulk change by validating its token lists and counting the rows it would affect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.payments import normalized_card_token
from tapledger.functions.text import trim_to_null
from tapledger.plans.joins import lookup_join, prefilter_by_keys
from tapledger.plans.lineage import materialize
from tapledger.sources.tables import Source, read_table
from tapledger.sources.text_files import read_text_lines

# The archive folders that hold token lists for bulk changes.
TOKEN_LIST_FOLDERS = ("deny_add", "deny_remove", "close_windows", "reset_auth")
VALID_TOKEN_PATTERN = r"\A[0-9a-f]{66}\z"


def validate_token_lines(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Parse each line's ``token`` and set ``verdict`` to the first validation rule it fails, or ``ok``."""
    lines = materialize(
        lines.withColumn("token", F.lower(trim_to_null("line"))).drop("line")
    )
    first_occurrences = lines.groupBy("file", "token").agg(
        F.min("line_no").alias("first_line_no")
    )
    cards = prefilter_by_keys(
        cards.select("oper_id", normalized_card_token()), lines, ["token"]
    )
    operator_cards = cards.distinct().withColumn("own", F.lit(True))
    known_cards = cards.select("token").distinct().withColumn("known", F.lit(True))
    enriched_lines = lookup_join(lines, first_occurrences, ["file", "token"])
    enriched_lines = lookup_join(enriched_lines, known_cards, ["token"], like=lines)
    enriched_lines = lookup_join(
        enriched_lines, operator_cards, ["oper_id", "token"], like=lines
    )
    validation_result = (
        F.when(F.col("token").isNull(), "blank")
        .when(~F.col("token").rlike(VALID_TOKEN_PATTERN), "malformed")
        .when(F.col("line_no") > F.col("first_line_no"), "repeated")
        .when(F.col("known").isNull(), "unknown")
        .when(F.col("oper_id").isNotNull() & F.col("own").isNull(), "other_operator")
        .otherwise("ok")
    )
    return enriched_lines.select(*lines.columns, validation_result.alias("verdict"))


def summarise_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows inserted, deleted, updated and unchanged between two snapshots, grouped by the ``by`` columns.

    ``keys`` must uniquely identify a row within each snapshot. All columns are compared using exact, null-safe
    equality. A row whose ``by`` value changed is counted under the new value.
    """
    if set(before.columns) != set(after.columns):
        raise ValueError(
            f"the snapshots differ in the columns {sorted(set(before.columns) ^ set(after.columns))}"
        )

    row_struct = F.struct(*before.columns)
    old = F.col("old")
    new = F.col("new")
    return (
        before.select(row_struct.alias("old"))
        .join(
            after.select(row_struct.alias("new")),
            [old[key].eqNullSafe(new[key]) for key in keys],
            "full",
        )
        .groupBy(*[F.coalesce(new, old)[col_name].alias(col_name) for col_name in by])
        .agg(
            F.count_if(old.isNull()).alias("n_inserted"),
            F.count_if(new.isNull()).alias("n_deleted"),
            F.count_if(old != new).alias("n_updated"),
            F.count_if(old == new).alias("n_unchanged"),
        )
    )


def token_list_check(
    spark: SparkSession, source: Source, *, lists: str | None = None
) -> DataFrame:
    """Check token lists for blank, malformed, duplicate and unknown tokens before they are used in a bulk change."""
    if lists is None:
        lines = read_table(spark, source, "file_lines").filter(
            F.col("folder").isin(*TOKEN_LIST_FOLDERS)
        )
    else:
        lines = read_text_lines(spark, lists).withColumn("folder", F.lit(lists))
    lines = lines.select("file", "line_no", "folder", "oper_id", "line")
    return validate_token_lines(lines, read_table(spark, source, "card_token"))


def compare_snapshots(
    spark: SparkSession,
    source: Source,
    *,
    snapshot: str,
    table: str,
    keys: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows of a table that a snapshot inserts, deletes and updates, relative to the source."""
    return summarise_changes(
        read_table(spark, source, table), read_table(spark, snapshot, table), keys, by
    )
