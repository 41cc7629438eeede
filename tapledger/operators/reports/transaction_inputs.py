"""Change detection for transaction reports, without joining the full history.

Each run saves a *summary* of its inputs: a digest of each report's authorisations, of each operator, and of each
*bucket* of consecutive card or window ids (the ``stretch`` column). Digests are aggregated during the table scans.
A report can be stale only if its own digest or its operator's has changed, if its lines reference a card or window in a
changed bucket, or if one of its authorisations matches a row currently in such a bucket.

The same scans collect row counts, so downstream joins can be planned without rescanning the tables for their sizes.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.digests import content_digest
from tapledger.operators.reports.transaction_lines import (
    select_auth_columns,
    card_columns,
    window_columns,
)
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize_and_measure
from tapledger.sinks.report_ledger import REPORT_KEY, ReportLedger
from tapledger.sinks.versions import list_complete_versions, new_version

# New rows get ascending ids, so inserts affect few buckets. Sparse ids only make the summary larger.
IDS_PER_BUCKET = 1024


def _get_id_bucket(id_column: str) -> Column:
    """Return the id's bucket, wrapped in a struct so that null ids also form a bucket."""
    return F.struct(F.expr(f"{id_column} div {IDS_PER_BUCKET}").alias("number")).alias(
        "stretch"
    )


def _compute_digests(
    kind: str, df: DataFrame, *group_by: Column | str, counted: str = "*"
) -> DataFrame:
    aggregates = content_digest(*df.columns).alias("digest"), F.count(counted).alias(
        "n_rows"
    )
    return df.groupBy(*group_by).agg(*aggregates).withColumn("kind", F.lit(kind))


def _hash_key(key: str) -> Column:
    return F.when(F.isnotnull(key), F.xxhash64(key)).alias(key)


def _filter_by_any_key_list(
    df: DataFrame, key_lists: dict[str, MeasuredTable]
) -> list[DataFrame]:
    """Return DataFrames that together contain the rows where any given column has a value in its key list.

    Lists small enough to broadcast share one scan. Each larger list is joined separately to shuffle only its column.
    """
    large_lists = {name: keys for name, keys in key_lists.items() if not keys.is_small}
    matches = [
        keys.join_to(df.dropna(subset=[name]), [name], "left_semi")
        for name, keys in large_lists.items()
    ]
    if broadcast_filters := [
        F.col(name).isin(F.broadcast(keys.rows))
        for name, keys in key_lists.items()
        if keys.is_small
    ]:
        matches.append(df.filter(reduce(or_, broadcast_filters)))
    return matches


class ReportInputs:
    """Compares a run's inputs with the summary that the previous run saved alongside the ledger.

    That summary is valid only if no ledger step has followed it. After an interrupted run, or if there is no summary,
    every report is treated as potentially stale.
    """

    def __init__(
        self,
        ledger: ReportLedger,
        auths: DataFrame,
        cards: DataFrame,
        windows: DataFrame,
        operators: DataFrame,
        *,
        same_operator: bool = False,
    ) -> None:
        self._ledger = ledger
        self._store = f"{ledger.folder}/_inputs"
        self._auths = select_auth_columns(auths)
        # Maps each foreign key column of a report line to its lookup table and join key.
        self._partners = {
            "card_id": (card_columns(cards, "oper_id"), "token"),
            "pwid": (window_columns(windows, "oper_id"), "vs"),
        }
        digest_dfs = [
            _compute_digests(
                "report",
                self._auths.withColumn("same_operator", F.lit(same_operator)),
                *REPORT_KEY,
            ),
            _compute_digests(
                "operator", operators.select("oper_id", "code"), "oper_id"
            ),
            *[
                _compute_digests(kind, table, _get_id_bucket(kind), counted=key)
                for kind, (table, key) in self._partners.items()
            ],
        ]
        self._counted, totals = materialize_and_measure(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), digest_dfs
            ),
            **{
                kind: F.sum(F.when(F.col("kind") == kind, F.col("n_rows")))
                for kind in self._partners
            },
        )
        self.n_cards = totals["card_id"] or 0
        self.n_windows = totals["pwid"] or 0
        self._summary = self._counted.drop("n_rows")
        self._changes, self._changed_kinds = None, []
        for latest in list_complete_versions(ledger.spark, self._store)[-1:]:
            if latest.label == self._label():
                combined = self._summary.union(
                    ledger.spark.read.schema(self._summary.schema).parquet(latest.path)
                )
                symmetric_diff = (
                    combined.groupBy(*combined.columns).count().filter("count = 1")
                )
                self._changes, metrics = materialize_and_measure(
                    symmetric_diff, kinds=F.collect_set("kind")
                )
                self._changed_kinds = metrics["kinds"]

    def reports(self) -> DataFrame:
        """Return the keys of the reports that currently have authorisations."""
        return self._summary.filter("kind = 'report'").select(*REPORT_KEY)

    def report_sizes(self) -> DataFrame:
        """Return :meth:`reports` with their authorisation counts as ``n_auths``."""
        return self._counted.filter("kind = 'report'").select(
            *REPORT_KEY, F.col("n_rows").alias("n_auths")
        )

    def suspects(self, ledger_entries: DataFrame) -> DataFrame:
        """Return the report keys from ``ledger_entries`` and :meth:`reports` whose files may be stale or missing."""
        if self._changes is None:
            return ledger_entries.select(*REPORT_KEY).union(self.reports()).distinct()
        candidates = [
            ledger_entries.select(*REPORT_KEY).subtract(self.reports()),
            self._changed("report").select(*REPORT_KEY),
        ]
        if "operator" in self._changed_kinds:
            candidates.append(
                self.reports().join(self._changed("operator"), "oper_id", "left_semi")
            )
        if kinds := [kind for kind in self._partners if kind in self._changed_kinds]:
            candidates += self._near_changed_partners(
                kinds, self._ledger.lines(ledger_entries)
            )
        return reduce(
            DataFrame.union, [reports.select(*REPORT_KEY) for reports in candidates]
        ).distinct()

    def remember(self) -> None:
        """Save the input summary to record that :meth:`reports` are up to date."""
        latest = list_complete_versions(self._ledger.spark, self._store)[-1:]
        if self._changed_kinds or [version.label for version in latest] != [
            self._label()
        ]:
            with new_version(self._ledger.spark, self._store, self._label()) as folder:
                self._summary.write.parquet(folder.path)

    def _label(self) -> str:
        return f"step{self._ledger.last_step}"

    def _changed(self, kind: str) -> DataFrame:
        return self._changes.filter(F.col("kind") == kind)

    def _near_changed_partners(
        self, kinds: list[str], lines: DataFrame
    ) -> list[DataFrame]:
        """Return existing lines that reference a changed bucket, and authorisations that now match a row in one."""
        # Hash both buckets and join keys, since plain numeric values use the least memory when broadcast.
        bucket_hashes = {
            kind: F.xxhash64(_get_id_bucket(kind)).alias(kind) for kind in kinds
        }
        changed_buckets = {}
        changed_keys = {}
        for kind in kinds:
            table, key = self._partners[kind]
            changed_buckets[kind] = MeasuredTable(
                self._changed(kind).select(F.xxhash64("stretch").alias(kind)).distinct()
            )
            lookup_rows = changed_buckets[kind].join_to(
                table.select(key, bucket_hashes[kind]), [kind], "left_semi"
            )
            changed_keys[key] = MeasuredTable(
                lookup_rows.select(_hash_key(key)).dropna().distinct()
            )
        affected_lines = _filter_by_any_key_list(
            lines.select(*REPORT_KEY, *bucket_hashes.values()), changed_buckets
        )
        return affected_lines + _filter_by_any_key_list(
            self._auths.select(*REPORT_KEY, *map(_hash_key, changed_keys)), changed_keys
        )
