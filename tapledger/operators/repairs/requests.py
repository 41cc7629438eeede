"""Named maintenance requests for the maintained copy: deny-list changes, window closures and data repairs."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.digests import content_digest
from tapledger.functions.payments import (
    ADDED,
    REMOVED,
    resolve_code_or_id,
    matches_operator,
)
from tapledger.notify import CRITICAL, OK, WARNING, Notify, log_figures
from tapledger.operators.configuration.cloning import (
    CONFIG_LIST_FIELDS,
    InvalidCloneError,
    validate_clone,
    clone_configuration,
)
from tapledger.operators.denylist.maintenance import (
    find_rejected_files,
    build_requested_changes,
)
from tapledger.operators.repairs.cards import clear_last_approvals
from tapledger.operators.repairs.maintained_copy import (
    MaintainedCopy,
    RequestRejectedError,
)
from tapledger.operators.repairs.payment_references import (
    backfill_references,
    build_run_filter,
)
from tapledger.operators.repairs.summaries import repair_summary, upkeep_summary
from tapledger.operators.repairs.windows import (
    close_cards_windows,
    close_operators_windows,
)
from tapledger.sources.tables import Source, read_table
from tapledger.sources.text_files import parse_tokens, read_lines

_REQUIRED_ARG_DESCRIPTIONS = {
    "at": "the time of the change",
    "operator": "an operator",
    "original": "the operator to copy from",
}


@dataclass(frozen=True)
class Request:
    """A maintenance request, identified by ``name``. Operators are specified by code or id.

    - ``deny_add`` and ``deny_remove`` take token ``lists`` and ``at``, the timestamp to log for the change.
    - ``close_windows`` and ``reset_auth`` take ``lists``; these default to the lists archived under the action's name.
    - ``close_open`` closes the open windows of an ``operator``.
    - ``backfill`` repairs the runs in ``cld_ids``, from ``first_day`` to ``last_day``, or on ``first_day`` only.
    - ``clone`` copies the configuration of ``original`` to ``operator``.
    """

    name: str
    action: str
    lists: str | None = None
    at: datetime | None = None
    operator: str | int | None = None
    original: str | int | None = None
    first_day: date | None = None
    last_day: date | None = None
    cld_ids: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"the action is one of {', '.join(ACTIONS)}")
        provided = set(self.arguments()) - {"action"}
        signatures = ACTIONS[self.action].forms
        if missing := sorted(set.intersection(*signatures) - provided):
            raise ValueError(
                f"{self.action} needs {' and '.join(_REQUIRED_ARG_DESCRIPTIONS[name] for name in missing)}"
            )
        if provided not in signatures:
            accepted = " or ".join(
                f"({', '.join(sorted(signature))})" for signature in signatures
            )
            raise ValueError(
                f"{self.action} takes {accepted}, not ({', '.join(sorted(provided))})"
            )

    def arguments(self) -> dict:
        """Return the fields that are set, excluding ``name``."""
        return {
            key: value
            for key, value in asdict(self).items()
            if key != "name" and value is not None
        }


class _RequestHandler:
    """Executes one request. Each action method takes its target table and flags modified rows as ``changed``."""

    def __init__(self, request: Request, copy: MaintainedCopy) -> None:
        self.request = request
        self.copy = copy
        self.warnings = []

    def identity(self) -> dict:
        """Return the arguments for the idempotency check. Lists are compared by token digest, as paths can be reused."""
        arguments = self.request.arguments()
        if any(
            "lists" in signature for signature in ACTIONS[self.request.action].forms
        ):
            tokens = parse_tokens(self._lines, per_operator=True)
            arguments["lists"] = tokens.agg(content_digest(*tokens.columns)).first()[0]
        return arguments

    def log_change(self, denylist_log: DataFrame) -> DataFrame:
        change_type = ADDED if self.request.action == "deny_add" else REMOVED
        changes = build_requested_changes(
            self._lines, self._owners_of_lists(), change_type, self.request.at
        )
        return denylist_log.unionByName(
            changes.drop("oper_code").withColumn("changed", F.lit(True)),
            allowMissingColumns=True,
        )

    def close_windows(self, windows: DataFrame) -> DataFrame:
        cards = parse_tokens(self._lines, per_operator=True).join(
            self._owners_of_lists(), "oper_id", "left_semi"
        )
        return close_cards_windows(windows, cards)

    def close_open(self, windows: DataFrame) -> DataFrame | None:
        matched_operators = self._read("operators").filter(
            matches_operator(self.request.operator)
        )
        if matched_operators.isEmpty():
            self.warnings.append(f"unknown operator {self.request.operator}")
            return None
        return close_operators_windows(windows, matched_operators)

    def reset_auth(self, cards: DataFrame) -> DataFrame:
        return clear_last_approvals(cards, parse_tokens(self._lines))

    def backfill(self, items: DataFrame) -> DataFrame:
        request = self.request
        run_filter = build_run_filter(
            request.first_day, request.last_day or request.first_day, request.cld_ids
        )
        return backfill_references(items, self._read("clearing_day").filter(run_filter))

    def clone(self, operators: DataFrame) -> DataFrame:
        source_and_target = (self.request.original, self.request.operator)
        configuration = F.struct("type", *CONFIG_LIST_FIELDS)
        validate_clone(operators, *source_and_target)
        cloned = clone_configuration(
            operators.withColumn("_before", configuration), *source_and_target
        )
        return cloned.withColumn("changed", configuration != F.col("_before"))

    @cached_property
    def _lines(self) -> DataFrame:
        return read_lines(
            self.copy.spark, self.copy.origin, self.request.action, self.request.lists
        )

    def _owners_of_lists(self) -> DataFrame:
        operators = self._read("operators")
        self.warnings += [
            f"unknown operator in {file}"
            for file in find_rejected_files(self._lines, operators)
        ]
        return operators

    def _read(self, name: str) -> DataFrame:
        return read_table(self.copy.spark, self.copy.source(), name)


class _Action(NamedTuple):
    """An action's target table, transformation and accepted argument sets."""

    table: str
    change: Callable[[_RequestHandler, DataFrame], DataFrame | None]
    forms: tuple[set[str], ...]


ACTIONS = {
    "deny_add": _Action(
        "stoplist_inc", _RequestHandler.log_change, ({"at"}, {"at", "lists"})
    ),
    "deny_remove": _Action(
        "stoplist_inc", _RequestHandler.log_change, ({"at"}, {"at", "lists"})
    ),
    "close_windows": _Action(
        "pay_window", _RequestHandler.close_windows, (set(), {"lists"})
    ),
    "close_open": _Action("pay_window", _RequestHandler.close_open, ({"operator"},)),
    "reset_auth": _Action("card_token", _RequestHandler.reset_auth, (set(), {"lists"})),
    "backfill": _Action(
        "clearing_item",
        _RequestHandler.backfill,
        ({"first_day"}, {"first_day", "last_day"}, {"cld_ids"}),
    ),
    "clone": _Action("operators", _RequestHandler.clone, ({"original", "operator"},)),
}


def apply_requests_in_order(
    copy: MaintainedCopy, requests: Iterable[Request], notify: Notify
) -> list[int]:
    """Apply the requests in order and return the starting version followed by the version after each request.

    A rejected request changes nothing and does not block the others. For each request, ``notify`` receives the
    target table, changed row count and any warnings, or the rejection reason.
    """
    versions = []
    n_changed = {}
    tables = {}
    warnings = {}
    rejected = {}
    for request in requests:
        handler = _RequestHandler(request, copy)
        action = ACTIONS[request.action]
        try:
            result = copy.apply(
                request.name,
                handler.identity(),
                action.table,
                partial(action.change, handler),
            )
        except (RequestRejectedError, InvalidCloneError) as error:
            versions.append(None)
            rejected[request.name] = str(error)
            continue
        versions.append(result.version)
        n_changed[request.name], tables[request.name] = result.n_changed, action.table
        if handler.warnings:
            warnings[request.name] = handler.warnings

    current_version = copy.current_version()
    status = CRITICAL if rejected else WARNING if warnings else OK
    metrics = {
        "n_changed": n_changed,
        "tables": tables,
        "warnings": warnings,
        "refused": rejected,
    }
    notify(status=status, **metrics, version=current_version, source=copy.source())
    initial_version = next(
        (version - 1 for version in versions if version), current_version
    )
    return list(
        accumulate(
            versions,
            lambda previous, version: version or previous,
            initial=initial_version,
        )
    )


def apply_maintenance_requests(
    spark: SparkSession,
    source: Source,
    requests: Iterable[Request],
    *,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Apply requests in order to the copy under ``out`` and summarise deny lists and windows for every version."""
    copy = MaintainedCopy.under(spark, source, out)
    apply_requests_in_order(copy, requests, notify)
    return upkeep_summary(copy, range(copy.current_version() + 1))


def chained_repairs(
    spark: SparkSession,
    source: Source,
    requests: Iterable[Request],
    *,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Apply repairs cumulatively, in order, to the copy under ``out`` and summarise each step.

    Step 0 is the initial state. A rejected repair appears as a no-op step.
    """
    copy = MaintainedCopy.under(spark, source, out)
    versions = apply_requests_in_order(copy, requests, notify)
    summary = repair_summary(copy, sorted(set(versions)))
    steps = summary.select(F.posexplode(F.lit(versions)).alias("step", "made"), "*")
    return steps.filter("made = version").drop("made", "version")


def apply_maintenance_request(
    spark: SparkSession,
    source: Source,
    *,
    name: str,
    action: str,
    lists: str | None = None,
    at: datetime | None = None,
    code: str | None = None,
    oper_id: int | None = None,
    from_code: str | None = None,
    from_id: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    cld_ids: Sequence[str] | None = None,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Apply one named deny-list change or repair to the maintained copy and summarise its current version.

    The actions are deny_add, deny_remove, close_windows, close_open, reset_auth, backfill and clone. Changes to the
    same ``out`` are cumulative, including those from the bulk deny-list jobs. Rerunning a completed request is a no-op,
    and a different request with the same name is rejected. The job reports the ``source`` from which other jobs can
    read the current version.
    """
    operator, source_operator = (
        None if code_and_id == (None, None) else resolve_code_or_id(*code_and_id)
        for code_and_id in ((code, oper_id), (from_code, from_id))
    )
    copy = MaintainedCopy.under(spark, source, out)
    apply_requests_in_order(
        copy,
        [
            Request(
                name,
                action,
                lists,
                at,
                operator,
                source_operator,
                first_day,
                last_day,
                cld_ids,
            )
        ],
        notify,
    )
    summarise = (
        upkeep_summary
        if ACTIONS[action].table in ("stoplist_inc", "pay_window")
        else repair_summary
    )
    return summarise(copy, [copy.current_version()])
