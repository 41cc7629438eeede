"""Generate daily transaction reports and keep them up to date with corrected or late-arriving records.

The ledger stores a digest of each written report. Each run scans the tables for reports that may have changed,
recomputes their digests and writes only those that differ, so callers do not need to specify what changed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.payments import operator_filter
from tapledger.functions.times import Period, is_in_date_range
from tapledger.notify import Notify, log_figures
from tapledger.operators.reports.transaction_inputs import ReportInputs
from tapledger.operators.reports.transaction_lines import (
    LINE_SCHEMA,
    TransactionLookups,
    line_digests,
)
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize_and_measure, with_row_count_hint
from tapledger.sinks.report_ledger import REPORT_KEY, ReportLedger, build_report_name
from tapledger.sources.tables import Source, read_table, read_tables

FIRST_REPORT_DAY = date(2025, 2, 1)
DAYS_PER_STEP = 21

# Lines that match on these columns are equivalent for an operator's accounting.
_LEDGER_COLUMNS = ("uuid", "card_id", "pwid", "amount")
# Actions that affect a report the operator may already have received.
_ITEMISED_ACTIONS = ("rewritten", "withdrawn")


@dataclass(frozen=True)
class _ReportScope:
    """The date range and operators covered by a run."""

    first_day: date
    last_day: date
    oper_ids: Sequence[int] | None

    def holds(self) -> Column:
        return is_in_date_range(
            "report_date", self.first_day, self.last_day
        ) & operator_filter(self.oper_ids)

    def auths(
        self, spark: SparkSession, source: Source, days: Sequence[date] = ()
    ) -> DataFrame:
        """Read authorisations for ``days`` (must be sorted; defaults to all in scope) and add ``report_date``."""
        period = (
            Period.of_days(days[0], days[-1])
            if days
            else Period.of_days(self.first_day, self.last_day)
        )
        auths = read_table(spark, source, "auth_tx", period, days or None)
        auths = auths.filter(period.holds("timestmp")).withColumn(
            "report_date", F.to_date("timestmp")
        )
        return auths.filter(
            operator_filter(self.oper_ids)
            & (F.col("report_date").isin(*days) if days else F.lit(True))
        )


def _ledger(spark: SparkSession, out: str | None) -> ReportLedger:
    sort_order = [F.desc("auth_dttm"), "uuid", "card_id", "pwid"]
    return ReportLedger(
        spark,
        get_job_folder(spark, out, "daily_transaction_report"),
        LINE_SCHEMA,
        sort_order,
        line_digests,
    )


def _diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per report in either input, with ``before`` and ``after`` structs and the resulting ``action``."""
    old_entries, new_entries = (
        entries.select(
            F.struct(*REPORT_KEY).alias("report"),
            F.struct(*entries.drop(*REPORT_KEY).columns).alias(side),
        )
        for side, entries in (("before", before), ("after", after))
    )
    action = (
        F.when(F.isnull("before"), "created")
        .when(F.isnull("after"), "withdrawn")
        .when(F.col("before.digest") == F.col("after.digest"), "kept")
        .otherwise("rewritten")
    )
    return old_entries.join(new_entries, "report", "full").select(
        "report.*", "before", "after", action.alias("action")
    )


def _collect_report_dates(df: DataFrame) -> list[date]:
    return sorted(day for (day,) in df.select("report_date").distinct().collect())


def _counted(auths: DataFrame, report_sizes: DataFrame) -> DataFrame:
    """Attach a row count hint to ``auths``, using the total from ``report_sizes``."""
    return with_row_count_hint(
        auths, report_sizes.agg(F.sum("n_auths")).first()[0] or 0
    )


def _find_pending_reports(
    ledger: ReportLedger,
    source: Source,
    inputs: ReportInputs,
    lookups: TransactionLookups,
    scope: _ReportScope,
    rewrite: bool,
) -> dict[date, Column]:
    """Map each pending day to a filter that selects the operators whose reports need writing."""
    spark, ledger_entries = ledger.spark, ledger.entries().filter(scope.holds())
    existing_days = _collect_report_dates(ledger_entries) if ledger else []
    pending = dict.fromkeys(
        set(_collect_report_dates(inputs.reports())) - set(existing_days), F.lit(True)
    )
    if rewrite or not existing_days:
        return pending | dict.fromkeys(existing_days, F.lit(True))
    candidate_reports = inputs.suspects(ledger_entries).filter(
        F.col("report_date").isin(existing_days)
    )
    candidates = MeasuredTable(
        candidate_reports.select("report_date", build_report_name())
    )
    if not (candidate_days := _collect_report_dates(candidates.rows)):
        return pending
    ledger_entries, auths, report_sizes = (
        candidates.join_to(
            df.withColumn("report", build_report_name()),
            candidates.rows.columns,
            "left_semi",
        ).drop("report")
        for df in (
            ledger_entries,
            scope.auths(spark, source, candidate_days),
            inputs.report_sizes(),
        )
    )
    stale_reports = _diff_reports(
        ledger_entries, lookups.digests(_counted(auths, report_sizes))
    ).filter("action != 'kept'")
    # Safe to collect: at most one id per report, and the driver has to move each report's folder anyway.
    operators_by_day = stale_reports.groupBy("report_date").agg(
        F.collect_list("oper_id"), F.bool_or(F.isnull("oper_id"))
    )
    for day, oper_ids, has_null_operator in operators_by_day.collect():
        pending[day] = operator_filter(oper_ids) | (
            F.isnull("oper_id") & F.lit(has_null_operator)
        )
    return pending


def _refresh_reports(
    ledger: ReportLedger,
    source: Source,
    scope: _ReportScope,
    same_operator: bool,
    rewrite: bool,
    days_per_step: int,
) -> int:
    """Write missing or stale reports and return the number of days written.

    The days in a step need not be consecutive, so scattered corrections share one scan of cards and pay windows.
    """
    ledger.complete_last_step()
    tables = read_tables(ledger.spark, source, "card_token", "pay_window", "operators")
    inputs = ReportInputs(
        ledger, scope.auths(ledger.spark, source), *tables, same_operator=same_operator
    )
    lookups = TransactionLookups.of_tables(
        *tables,
        same_operator=same_operator,
        n_cards=inputs.n_cards,
        n_windows=inputs.n_windows,
    )
    pending = _find_pending_reports(ledger, source, inputs, lookups, scope, rewrite)
    for offset in range(0, len(pending), days_per_step):
        days = sorted(pending)[offset : offset + days_per_step]
        report_filter = scope.holds() & reduce(
            or_, ((F.col("report_date") == day) & pending[day] for day in days)
        )
        auths = scope.auths(ledger.spark, source, days).filter(report_filter)
        ledger.replace(
            report_filter,
            lookups.report(
                _counted(auths, inputs.report_sizes().filter(report_filter))
            ),
        )
    inputs.remember()
    return len(pending)


def _changes(ledger: ReportLedger, scope: _ReportScope) -> tuple[DataFrame, dict]:
    """Compare current reports with the last completed run and return the diff and its notification metrics.

    Includes all reports in scope, plus any others changed by an interrupted run.
    """
    report_diff = _diff_reports(ledger.entries_at_last_finish(), ledger.entries())
    action = F.col("action")
    name_aggs = {
        kind: F.sort_array(F.collect_list(F.when(action == kind, build_report_name())))
        for kind in _ITEMISED_ACTIONS
    }
    return materialize_and_measure(
        report_diff.filter(scope.holds() | (action != "kept")),
        n_created=F.count_if(action == "created"),
        **name_aggs,
    )


def daily_transaction_report(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = defaults.LAST_BUSINESS_DAY,
    same_operator: bool = False,
    rewrite: bool = False,
    days_per_step: int = DAYS_PER_STEP,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report each day's authorisations with operator, card and business day, backfilling missed days.

    Writes one CSV report per day and operator, newest authorisation first, ``days_per_step`` days at a time. An
    existing report is rewritten only if any of its lines have changed or ``rewrite`` is set. The notification lists
    the ``rewritten`` and ``withdrawn`` reports. Returns the rows stored with the reports.
    """
    ledger = _ledger(spark, out)
    scope = _ReportScope(first_day, last_day, oper_ids)
    n_days_written = _refresh_reports(
        ledger, source, scope, same_operator, rewrite, days_per_step
    )
    report_diff, metrics = _changes(ledger, scope)
    notify(folder=ledger.folder, n_days_written=n_days_written, **metrics)
    ledger.finish_run()
    return ledger.lines(
        report_diff.filter(scope.holds()).select(*REPORT_KEY, "after.step")
    ).drop("oper_id")


def restate_transaction_reports(
    spark: SparkSession,
    source: Source,
    *,
    oper_ids: Sequence[int] | None = None,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = defaults.LAST_BUSINESS_DAY,
    same_operator: bool = False,
    days_per_step: int = DAYS_PER_STEP,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Refresh the transaction reports under ``out`` and identify those that must be resent.

    Returns one row per report with its line counts before and after, and the ``action``: created, rewritten, withdrawn
    or kept. A change in any column triggers a rewrite, but ``n_removed`` and ``n_added`` count only lines that differ in
    authorisation, card, window or amount. Changes made by an interrupted run are included in the next run's result.
    """
    ledger = _ledger(spark, out)
    scope = _ReportScope(first_day, last_day, oper_ids)
    n_days_written = _refresh_reports(
        ledger, source, scope, same_operator, False, days_per_step
    )
    report_diff, metrics = _changes(ledger, scope)

    old_lines, new_lines = (
        ledger.lines(
            report_diff.filter("action != 'kept'").select(*REPORT_KEY, f"{side}.step")
        ).withColumn("sign", F.lit(sign))
        for side, sign in (("before", -1), ("after", 1))
    )
    net_change = F.col("surplus")
    change_counts = (
        old_lines.unionByName(new_lines)
        .groupBy(build_report_name(), *_LEDGER_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("report")
        .agg(
            F.sum(F.greatest(-net_change, F.lit(0))).alias("n_removed"),
            F.sum(F.greatest(net_change, F.lit(0))).alias("n_added"),
        )
    )
    count_columns = ["n_before", "n_after", "n_removed", "n_added"]
    summary = (
        report_diff.withColumns(
            {f"n_{side}": F.col(side)["n_lines"] for side in ("before", "after")}
        )
        .withColumn("report", build_report_name())
        .join(change_counts, "report", "left")
        .select(*REPORT_KEY, *count_columns, "action")
        .fillna(0, count_columns)
    )
    notify(folder=ledger.folder, n_days_written=n_days_written, **metrics)
    ledger.finish_run()
    return summary
