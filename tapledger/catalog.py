"""Registry of all jobs, keyed by name, for the CLI and schedulers."""

from tapledger.models.debt_risk import debt_risk_model
from tapledger.models.retry_success import retry_success_model
from tapledger.models.tap_volume import tap_volume_forecast
from tapledger.operators.audits.brands import (
    brand_limit_breaches,
    card_brand_check,
    overdue_open_windows,
)
from tapledger.operators.audits.coverage import (
    clearing_coverage_audit,
    tap_to_clearing_funnel,
)
from tapledger.operators.audits.links import broken_link_audit
from tapledger.operators.audits.payment_references import (
    duplicate_reference_windows,
    reference_collision_groups,
    reference_mismatch_audit,
)
from tapledger.operators.audits.publishing import publish_gaps, publish_status_audit
from tapledger.operators.audits.settlement import (
    settlement_reconciliation,
    unsettled_closed_tokens,
)
from tapledger.operators.audits.terminals import terminal_clock_audit
from tapledger.operators.configuration.card_prefixes import card_prefix_reload
from tapledger.operators.configuration.cloning import clone_operator_config
from tapledger.operators.configuration.settings import compare_operators, config_drift
from tapledger.operators.debts.accounts import card_account_groups
from tapledger.operators.debts.ageing import debt_ageing
from tapledger.operators.debts.first_taps import first_tap_debts
from tapledger.operators.debts.recovery import debt_recovery_cohorts
from tapledger.operators.denylist.history import (
    denied_not_released,
    denylist_daily_size,
    denylist_periods,
    denylist_reaction_times,
    taps_while_denied,
)
from tapledger.operators.denylist.maintenance import (
    debt_denylist_reconciliation,
    denylist_bulk_add,
    denylist_bulk_remove,
)
from tapledger.operators.logs.records import log_auth_correlation, log_time_slice
from tapledger.operators.logs.templates import log_message_templates
from tapledger.operators.lookups.ad_hoc import run_sql
from tapledger.operators.lookups.cards import card_history
from tapledger.operators.lookups.clearing import (
    clearing_days_like,
    clearing_item_count,
    unclosed_clearing_days,
)
from tapledger.operators.lookups.taps import (
    clearing_item_lookup,
    oldest_pending_taps,
    tap_clearing_trace,
    taps_by_terminal,
    taps_by_terminal_range,
)
from tapledger.operators.lookups.transactions import (
    outbound_transactions,
    recent_declines,
    registration_counts,
)
from tapledger.operators.lookups.transit_operators import (
    operator_lookup,
    operator_terminal_lookup,
    terminal_last_call,
)
from tapledger.operators.monitors.alerts import ten_minute_alerts
from tapledger.operators.monitors.clearing import (
    clearing_monitor,
    clearing_run_status,
    open_items_monitor,
    strict_clearing_monitor,
)
from tapledger.operators.monitors.health import health_check_runner
from tapledger.operators.monitors.tap_backlog import tap_backlog_monitor
from tapledger.operators.monitors.temp_failures import temp_fail_monitor
from tapledger.operators.repairs.cards import rebuild_last_ok_auth, reset_last_ok_auth
from tapledger.operators.repairs.change_sets import repair_change_set
from tapledger.operators.repairs.payment_references import backfill_payment_references
from tapledger.operators.repairs.preview import compare_snapshots, token_list_check
from tapledger.operators.repairs.requests import apply_maintenance_request
from tapledger.operators.repairs.tap_queue import purge_registered_taps
from tapledger.operators.repairs.windows import close_open_windows, close_token_windows
from tapledger.operators.reports.day_closing import day_closing_report
from tapledger.operators.reports.debts import daily_debt_report, debt_auth_report
from tapledger.operators.reports.monthly import (
    active_terminal_report,
    monthly_operator_report,
)
from tapledger.operators.reports.refunds import daily_refund_report
from tapledger.operators.reports.transactions import (
    daily_transaction_report,
    restate_transaction_reports,
)
from tapledger.operators.statistics.authorisations import (
    auth_approval_rollup,
    outage_incidents,
)
from tapledger.operators.statistics.clearing import clearing_trouble_streaks
from tapledger.operators.statistics.distinct_cards import (
    distinct_cards_between,
    distinct_cards_estimate,
)
from tapledger.operators.statistics.taps import (
    daily_tap_statistics,
    heavy_cards_estimate,
    upload_delay_quantiles,
)
from tapledger.operators.transfers.database import extract_tables, stage_repairs
from tapledger.operators.transfers.loading import load_fare_tables, merge_window_changes
from tapledger.operators.transfers.republishing import (
    deliver_outbox,
    republish_extract,
    resend_unpublished,
)
from tapledger.streaming.denylist import denylist_state_stream
from tapledger.streaming.log_errors import log_error_stream
from tapledger.streaming.tap_backlog import tap_backlog_stream
from tapledger.streaming.tap_ingest import tap_ingest_stream
from tapledger.streaming.temp_failures import temp_fail_stream
from tapledger.streaming.terminals import silent_terminals_stream
from tapledger.streaming.transactions import daily_transactions_stream
from tapledger.streaming.uncharged_windows import uncharged_windows_stream

_JOBS = (
    # Reports
    day_closing_report,
    daily_debt_report,
    debt_auth_report,
    monthly_operator_report,
    active_terminal_report,
    daily_transaction_report,
    restate_transaction_reports,
    daily_refund_report,
    # Monitors
    clearing_run_status,
    clearing_monitor,
    strict_clearing_monitor,
    open_items_monitor,
    health_check_runner,
    tap_backlog_monitor,
    temp_fail_monitor,
    ten_minute_alerts,
    # Lookups
    run_sql,
    card_history,
    clearing_item_count,
    unclosed_clearing_days,
    clearing_days_like,
    taps_by_terminal,
    taps_by_terminal_range,
    oldest_pending_taps,
    tap_clearing_trace,
    clearing_item_lookup,
    recent_declines,
    outbound_transactions,
    registration_counts,
    operator_lookup,
    operator_terminal_lookup,
    terminal_last_call,
    # Audits
    brand_limit_breaches,
    overdue_open_windows,
    card_brand_check,
    clearing_coverage_audit,
    tap_to_clearing_funnel,
    broken_link_audit,
    duplicate_reference_windows,
    reference_mismatch_audit,
    reference_collision_groups,
    publish_gaps,
    publish_status_audit,
    settlement_reconciliation,
    unsettled_closed_tokens,
    terminal_clock_audit,
    # Debts
    card_account_groups,
    debt_ageing,
    first_tap_debts,
    debt_recovery_cohorts,
    # Denylist
    denylist_reaction_times,
    denylist_periods,
    denylist_daily_size,
    denied_not_released,
    taps_while_denied,
    denylist_bulk_add,
    denylist_bulk_remove,
    debt_denylist_reconciliation,
    # Repairs
    reset_last_ok_auth,
    rebuild_last_ok_auth,
    backfill_payment_references,
    token_list_check,
    compare_snapshots,
    purge_registered_taps,
    close_open_windows,
    close_token_windows,
    apply_maintenance_request,
    repair_change_set,
    # Configuration
    card_prefix_reload,
    clone_operator_config,
    compare_operators,
    config_drift,
    # Transfers
    extract_tables,
    stage_repairs,
    load_fare_tables,
    merge_window_changes,
    republish_extract,
    deliver_outbox,
    resend_unpublished,
    # Logs
    log_time_slice,
    log_auth_correlation,
    log_message_templates,
    # Statistics
    auth_approval_rollup,
    outage_incidents,
    clearing_trouble_streaks,
    distinct_cards_estimate,
    distinct_cards_between,
    daily_tap_statistics,
    heavy_cards_estimate,
    upload_delay_quantiles,
    # Models
    debt_risk_model,
    retry_success_model,
    tap_volume_forecast,
    # Streaming
    denylist_state_stream,
    log_error_stream,
    tap_backlog_stream,
    tap_ingest_stream,
    temp_fail_stream,
    silent_terminals_stream,
    daily_transactions_stream,
    uncharged_windows_stream,
)

JOBS = {job.__name__: job for job in _JOBS}
