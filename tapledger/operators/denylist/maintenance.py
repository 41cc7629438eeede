"""Denylist maintenance: reconciliation against debts, and bulk updates from token lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder, touch
from tapledger.functions.digests import content_digest
from tapledger.functions.payments import ADDED, REMOVED, normalized_card_token, is_owing
from tapledger.functions.times import timestamp_literal
from tapledger.notify import OK, WARNING, Notify, log_figures
from tapledger.operators.denylist.changes import CARD_KEY, get_current_state
from tapledger.operators.repairs.maintained_copy import MaintainedCopy
from tapledger.plans.lineage import materialize, materialize_and_measure
from tapledger.sinks.versions import new_version
from tapledger.sources.tables import Source, read_table, read_tables
from tapledger.sources.text_files import parse_tokens, read_lines

_LOG_COLUMNS = [*CARD_KEY, "dttm", "type"]


def get_required_actions(pay_windows: DataFrame, denylist_log: DataFrame) -> DataFrame:
    """Return ``add`` for each card in debt that is not denied, and ``remove`` for each denied card without debt."""
    debts = (
        pay_windows.filter(is_owing() & (F.col("amount_to_settle") > 0))
        .dropna(subset=CARD_KEY)
        .groupBy("oper_id", normalized_card_token())
        .agg(F.count("*").alias("n_debts"))
    )
    return (
        debts.join(get_current_state(denylist_log), CARD_KEY, "full")
        .fillna({"n_debts": 0, "denied": False})
        .filter((F.col("n_debts") > 0) != F.col("denied"))
        .select(
            *CARD_KEY,
            F.when(F.col("denied"), "remove").otherwise("add").alias("action"),
            "n_debts",
            "last_change_dttm",
        )
    )


def build_requested_changes(
    lines: DataFrame, operators: DataFrame, change_type: int, at: datetime
) -> DataFrame:
    """Build one change log row, with the operator code, per known operator and distinct token in the input."""
    return (
        parse_tokens(lines, per_operator=True)
        .join(operators.select("oper_id", F.col("code").alias("oper_code")), "oper_id")
        .withColumns({"dttm": timestamp_literal(at), "type": F.lit(change_type)})
    )


def find_rejected_files(lines: DataFrame, operators: DataFrame) -> list[str]:
    """Return the files with lines whose operator is missing or unknown. The input file count bounds the result."""
    rejected = (
        lines.select("file", "oper_id")
        .distinct()
        .join(operators.select("oper_id"), "oper_id", "left_anti")
    )
    return sorted({row.file for row in rejected.collect()})


def merge_log_changes(
    denylist_log: DataFrame, changes: DataFrame, at: datetime
) -> DataFrame:
    """Append the changes not yet in the log, flagged as ``changed``. They must be distinct and timestamped ``at``."""
    existing = (
        denylist_log.filter(F.col("dttm") == timestamp_literal(at))
        .select("oper_id", normalized_card_token(), "dttm", "type")
        .distinct()
    )
    new_changes = changes.select(*_LOG_COLUMNS).join(
        existing, _LOG_COLUMNS, "left_anti"
    )
    return denylist_log.unionByName(
        new_changes.withColumn("changed", F.lit(True)), allowMissingColumns=True
    )


def _apply_token_lists(
    lines: DataFrame,
    source: Source,
    change_type: int,
    at: datetime,
    out: str | None,
    notify: Notify,
) -> DataFrame:
    """Apply a bulk request to the maintained copy. Bulk requests are unnamed, so a content digest identifies them."""
    maintained_copy = MaintainedCopy.under(lines.sparkSession, source, out)
    operators = read_table(maintained_copy.spark, source, "operators")
    changes, metrics = materialize_and_measure(
        build_requested_changes(lines, operators, change_type, at),
        n_tokens=F.count("*"),
        cards=content_digest(*CARD_KEY),
    )
    request_name = f"bulk change of type {change_type} at {at} for {metrics['cards']}"
    result = maintained_copy.apply(
        request_name, {}, "stoplist_inc", lambda df: merge_log_changes(df, changes, at)
    )
    rejected_files = find_rejected_files(lines, operators)
    notify(
        status=WARNING if rejected_files else OK,
        n_tokens=metrics["n_tokens"],
        n_refused=len(rejected_files),
        refused_files=rejected_files,
        snapshot=result.path,
        source=maintained_copy.source(),
    )
    return changes


def denylist_bulk_add(
    spark: SparkSession,
    source: Source,
    *,
    lists: str | None = None,
    at: datetime,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Add the listed tokens to their operator's denylist and return the corresponding change log rows.

    The full log is written as a new version of the maintained copy under ``out``, so it builds on all earlier bulk
    jobs and maintenance requests. Rerunning a request with the same ``at`` is idempotent.
    """
    lines = read_lines(spark, source, "deny_add", lists)
    return _apply_token_lists(lines, source, ADDED, at, out, notify)


def denylist_bulk_remove(
    spark: SparkSession,
    source: Source,
    *,
    lists: str | None = None,
    at: datetime,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Remove the listed tokens from their operator's denylist and return the corresponding change log rows.

    The full log is written as a new version of the maintained copy under ``out``, so it builds on all earlier bulk
    jobs and maintenance requests. Rerunning a request with the same ``at`` is idempotent.
    """
    lines = read_lines(spark, source, "deny_remove", lists)
    return _apply_token_lists(lines, source, REMOVED, at, out, notify)


def debt_denylist_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Find debtors missing from the denylist and denied cards without debt, and write corrective token lists.

    The two folders of token files can be passed as ``lists`` to the bulk add and bulk remove jobs.
    """
    actions = materialize(
        get_required_actions(*read_tables(spark, source, "pay_window", "stoplist_inc"))
    )
    with new_version(
        spark, get_job_folder(spark, out, "debt_denylist_reconciliation"), "lists"
    ) as folder:
        token_lists = actions.select("action", *CARD_KEY).hint(
            "rebalance", "action", "oper_id"
        )
        token_lists.write.partitionBy("action", "oper_id").text(folder.path)
        output_paths = {
            f"{action}_lists": f"{folder.path}/action={action}"
            for action in ("add", "remove")
        }
        # Both folders must exist even if there is nothing to do.
        for path in output_paths.values():
            touch(spark, f"{path}/_SUCCESS")
    notify(**output_paths)
    return actions
