"""Example invocations of jobs that require explicit arguments.

Each example takes ``(spark, source)`` and calls a job with operators, terminals and dates from the sample
data. The jobs themselves have no such defaults, so an omitted argument never modifies the wrong operator.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapledger.defaults import CLOCK
from tapledger.folders import create_scratch_folder
from tapledger.functions.payments import matches_operator
from tapledger.operators.configuration.card_prefixes import card_prefix_reload
from tapledger.operators.configuration.cloning import clone_operator_config
from tapledger.operators.configuration.settings import compare_operators
from tapledger.operators.denylist.maintenance import (
    denylist_bulk_add,
    denylist_bulk_remove,
)
from tapledger.operators.lookups.clearing import clearing_days_like
from tapledger.operators.lookups.taps import (
    tap_clearing_trace,
    taps_by_terminal,
    taps_by_terminal_range,
)
from tapledger.operators.lookups.transit_operators import (
    operator_lookup,
    operator_terminal_lookup,
)
from tapledger.operators.monitors.alerts import ten_minute_alerts
from tapledger.operators.repairs.change_sets import repair_change_set
from tapledger.operators.repairs.requests import (
    Request,
    apply_maintenance_requests,
    chained_repairs,
)
from tapledger.operators.repairs.tap_queue import purge_registered_taps
from tapledger.operators.repairs.windows import close_open_windows
from tapledger.operators.transfers.loading import load_fare_tables
from tapledger.operators.transfers.republishing import AUDIT_TOPIC, republish_extract
from tapledger.sources.tables import Source, get_source_folders, read_table
from tapledger.streaming.temp_failures import temp_fail_stream

FEBRUARY = {"start": datetime(2025, 2, 1), "end": datetime(2025, 2, 28, 18)}


def operator_lookup_example(spark: SparkSession, source: Source) -> DataFrame:
    """Look up operators using all four search criteria at once."""
    return operator_lookup(
        spark,
        source,
        oper_id=307,
        name="oskdro city lines",
        operator_type=4,
        entity_type="group",
    )


def operator_terminal_lookup_example(spark: SparkSession, source: Source) -> DataFrame:
    """Confirm that a terminal belongs to an operator."""
    return operator_terminal_lookup(spark, source, code="OSKDRO", term_id="OSKDRO-0007")


def taps_by_terminal_example(spark: SparkSession, source: Source) -> DataFrame:
    """Return all taps for one terminal."""
    return taps_by_terminal(spark, source, term_id="VELDRO-0001")


def taps_by_terminal_range_example(spark: SparkSession, source: Source) -> DataFrame:
    """Return several weeks of taps for one terminal, newest first."""
    return taps_by_terminal_range(spark, source, term_id="OSKDRO-0001")


def _load_tables(spark: SparkSession, source: Source, *tables: str) -> str:
    metrics: dict = {}
    load_fare_tables(spark, source, tables=tables, notify=metrics.update)
    return metrics["folder"]


def loaded_terminal_taps(spark: SparkSession, source: Source) -> DataFrame:
    """Load taps sorted by terminal within each day, then query one terminal using row group pruning."""
    return taps_by_terminal_range_example(spark, _load_tables(spark, source, "tap"))


def loaded_tap_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Load ticket results and clearing items, then trace the archived list of taps using their Bloom filters."""
    return tap_clearing_trace(
        spark,
        [
            _load_tables(spark, source, "ticket_result", "clearing_item"),
            *get_source_folders(source),
        ],
    )


def ten_minute_alerts_example(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate a day and a half of checks in two incremental runs and return the full alert history."""
    output_path = create_scratch_folder(spark, "alerts").path
    ten_minute_alerts(
        spark,
        source,
        first_check=datetime(2025, 3, 11),
        as_of=datetime(2025, 3, 12, 11, 5),
        out=output_path,
    )
    return ten_minute_alerts(
        spark, source, as_of=datetime(2025, 3, 12, 14), history=True, out=output_path
    )


def recent_temp_fail_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the last day's temporary failures over 45-minute windows that slide every 15 minutes."""
    window_options = {"window": timedelta(minutes=45), "slide": timedelta(minutes=15)}
    return temp_fail_stream(
        spark, source, **window_options, threshold=4, since=datetime(2025, 3, 12)
    )


def card_prefix_reload_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Load two consecutive daily deliveries and return the changes from the second."""
    output_path = create_scratch_folder(spark, "prefixes").path
    card_prefix_reload(
        spark, source, delivery_date=date(2025, 3, 11), out=output_path, **options
    )
    return card_prefix_reload(
        spark, source, delivery_date=date(2025, 3, 12), out=output_path, **options
    )


def clearing_days_like_example(spark: SparkSession, source: Source) -> DataFrame:
    """Return February's payment runs for operators 300 to 399."""
    return clearing_days_like(spark, source, pattern="03__-payment-202502%")


def compare_operators_example(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the settings of two operators."""
    return compare_operators(spark, source, code_a="VELDRO", code_b="OSKDRO")


def clone_operator_config_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Clone OSKDRO's configuration to DAXYLT."""
    return clone_operator_config(
        spark, source, from_code="OSKDRO", to_code="DAXYLT", **options
    )


def close_open_windows_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Close VELDRO's open windows."""
    return close_open_windows(spark, source, code="VELDRO", **options)


def denylist_bulk_add_example(spark: SparkSession, source: Source) -> DataFrame:
    """Add the cards in the archived lists to the denylist."""
    return denylist_bulk_add(spark, source, at=CLOCK)


def denylist_bulk_remove_example(spark: SparkSession, source: Source) -> DataFrame:
    """Remove the cards in the archived lists from the denylist."""
    return denylist_bulk_remove(spark, source, at=CLOCK)


def republish_extract_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Republish February's records for three operators."""
    return republish_extract(
        spark, source, operators="VELDRO,OSKDRO,QARDRO", **FEBRUARY, **options
    )


def republish_audits_example(spark: SparkSession, source: Source) -> DataFrame:
    """Republish only the audit records, each with its list of changes."""
    return republish_extract_example(spark, source, entities=[AUDIT_TOPIC])


def maintenance_requests_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Apply a batch of requests: denylist cards, write off debts, close an operator's windows and unblock cards."""
    requests = [
        Request("deny debtors", "deny_add", at=CLOCK),
        Request("write off debts", "close_windows"),
        Request("close VELDRO", "close_open", operator="VELDRO"),
        Request("release payers", "deny_remove", at=CLOCK + timedelta(minutes=10)),
    ]
    return apply_maintenance_requests(spark, source, requests, **options)


def chained_repairs_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Reset cards, backfill three days of references in two batches, and chain two configuration clones."""
    requests = [
        Request("reset cards", "reset_auth"),
        Request("backfill the first day", "backfill", first_day=date(2025, 2, 26)),
        Request(
            "backfill the rest",
            "backfill",
            first_day=date(2025, 2, 27),
            last_day=date(2025, 2, 28),
        ),
        Request("set up DAXYLT", "clone", original="OSKDRO", operator="DAXYLT"),
        Request("set up BREYLT", "clone", original="DAXYLT", operator="BREYLT"),
    ]
    return chained_repairs(spark, source, requests, **options)


def repair_change_set_example(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Run three repairs and return their change set. Skip closing windows if the operator is missing or ambiguous."""
    snapshots = []

    def record_snapshot(snapshot: str | None = None, **metrics: object) -> None:
        snapshots.extend(filter(None, [snapshot]))

    if (
        read_table(spark, source, "operators")
        .filter(matches_operator("VELDRO"))
        .count()
        == 1
    ):
        close_open_windows_example(spark, source, notify=record_snapshot)
    purge_registered_taps(spark, source, notify=record_snapshot)
    clone_operator_config_example(spark, source, notify=record_snapshot)
    tables = ["pay_window", "tap_temp", "properties", "brand_params", "aid_bins"]
    return repair_change_set(
        spark, source, snapshots=snapshots, tables=tables, **options
    )
