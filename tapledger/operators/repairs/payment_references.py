"""Backfill payment references for clearing items that were issued without one."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.payments import normalized_card_token
from tapledger.functions.times import is_in_date_range
from tapledger.notify import Notify, log_figures
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sinks.snapshots import store_repair, write_snapshot
from tapledger.sources.tables import Source, read_tables

REFERENCE_LENGTH = 10
# Candidates tried per card in one pass over the references in use.
_CANDIDATES_PER_TOKEN = 4
_MAX_PASSES = 25


def find_cards_without_reference(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the tokens with more than one item missing a reference across the given runs."""
    return (
        items.filter(F.col("vs").isNull() & F.col("token").isNotNull())
        .join(
            runs.select("cld_id"),
            F.col("clearing_day_id") == F.col("cld_id"),
            "left_semi",
        )
        .groupBy(normalized_card_token())
        .count()
        .filter(F.col("count") > 1)
        .select("token")
    )


def _pick_candidate_references(
    tokens: DataFrame, used_refs: DataFrame, attempt: int, length: int
) -> DataFrame:
    """Return each token's lowest candidate that collides with no used reference or other candidate, or null."""
    salts = F.explode(
        F.sequence(
            F.lit(attempt * _CANDIDATES_PER_TOKEN),
            F.lit((attempt + 1) * _CANDIDATES_PER_TOKEN - 1),
        )
    )
    candidate = F.substring(F.sha2(F.concat_ws(":", "draw", "token"), 256), 1, length)
    candidates = tokens.select("token", salts.alias("draw")).select(
        "token", candidate.alias("vs")
    )
    ref_counts = candidates.select("vs").unionByName(used_refs).groupBy("vs").count()
    unique_ref = F.when(F.col("count") == 1, F.col("vs"))
    return (
        candidates.join(ref_counts, "vs")
        .groupBy("token")
        .agg(F.min(unique_ref).alias("vs"))
    )


def generate_references(
    tokens: DataFrame, existing_refs: DataFrame, length: int = REFERENCE_LENGTH
) -> DataFrame:
    """Generate a unique hexadecimal ``vs`` for each distinct ``token``, avoiding any ``vs`` already in use.

    References are deterministic hashes of the token, so task retries and job restarts produce the same values.
    Hashes this short do collide among millions of cards; affected tokens are retried with new salts.
    """
    used_refs = existing_refs.select(F.lower("vs").alias("vs")).filter(
        F.length("vs") == length
    )
    assigned_dfs = []
    for attempt in range(_MAX_PASSES):
        candidates = _pick_candidate_references(tokens, used_refs, attempt, length)
        candidates, metrics = materialize_and_measure(
            candidates, n_cards=F.count("*"), n_served=F.count("vs")
        )
        assigned_dfs.append(candidates.filter(F.col("vs").isNotNull()))
        if metrics["n_served"] == metrics["n_cards"]:
            return reduce(DataFrame.unionByName, assigned_dfs)
        tokens = candidates.filter(F.col("vs").isNull())
        used_refs = used_refs.unionByName(assigned_dfs[-1].select("vs"))
    raise RuntimeError(f"too few references of {length} characters are left")


def fill_references(items: DataFrame, references: DataFrame) -> DataFrame:
    """Fill null references with the new reference for the item's token, across all runs."""
    ref_lookup = MeasuredTable(
        references.select(F.col("token").alias("_card"), F.col("vs").alias("_new_vs"))
    )
    join_key = F.when(F.col("vs").isNull(), F.lower("token"))
    return (
        ref_lookup.join_to(items.withColumn("_card", join_key), ["_card"], "left")
        .withColumns({"old_vs": F.col("vs"), "changed": F.col("_new_vs").isNotNull()})
        .withColumn("vs", F.coalesce("vs", "_new_vs"))
        .select(*items.columns, "old_vs", "changed")
    )


def build_run_filter(
    first_day: date, last_day: date, cld_ids: Sequence[str] | None
) -> Column:
    """Return a predicate that selects runs by ``cld_ids`` if given, otherwise by business date range."""
    return (
        is_in_date_range("business_date", first_day, last_day)
        if cld_ids is None
        else F.col("cld_id").isin(list(cld_ids))
    )


def backfill_references(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return all items, assigning an unused reference to each card with multiple items missing one in ``runs``."""
    return fill_references(
        items, generate_references(find_cards_without_reference(items, runs), items)
    )


def backfill_payment_references(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2025, 2, 26),
    last_day: date = date(2025, 2, 28),
    cld_ids: Sequence[str] | None = None,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Assign a new payment reference to each card with multiple clearing items that lack one.

    Runs are selected by ``cld_ids`` if given, otherwise by business date range. The affected rows are
    backed up first; then the full table is written as a new snapshot.
    """
    items, runs = read_tables(spark, source, "clearing_item", "clearing_day")
    repaired = backfill_references(
        items, runs.filter(build_run_filter(first_day, last_day, cld_ids))
    )

    store_path = get_job_folder(spark, out, "backfill_payment_references")
    original_rows = (
        repaired.filter("changed")
        .withColumn("vs", F.col("old_vs"))
        .select(*items.columns)
    )
    notify(
        backup=write_snapshot(
            spark, f"{store_path}/backups", {"clearing_item": original_rows}
        )
    )
    store_repair(repaired, "clearing_item", items.columns, store_path, notify)
    return repaired.select(
        "cldi_id",
        normalized_card_token(),
        "old_vs",
        "changed",
        F.col("vs").alias("new_vs"),
    )
