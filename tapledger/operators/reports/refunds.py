"""The daily refund report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import get_job_folder
from tapledger.functions.payments import is_approved, is_charge
from tapledger.functions.text import isin_ignore_case
from tapledger.functions.times import Period, is_in_date_range
from tapledger.notify import Notify, log_figures
from tapledger.plans.joins import prefilter_by_keys
from tapledger.plans.lineage import materialize
from tapledger.plans.ordered import with_running_aggregates
from tapledger.sinks.csv_reports import write_csv_reports
from tapledger.sources.tables import Source, read_table


def match_refunds_to_charges(auths: DataFrame, period: Period) -> DataFrame:
    """Match each refund in ``period`` to its pay window's latest approved charge at or before the refund time."""
    is_refund = isin_ignore_case("operation", "REFUND")
    is_approved_charge = (
        is_charge()
        & is_approved()
        & F.col("pay_window_id").isNotNull()
        & F.col("timestmp").isNotNull()
    )
    events = auths.filter(
        (is_refund & period.holds("timestmp")) | is_approved_charge
    ).select(
        "uuid",
        "oper_id",
        "pay_window_id",
        "resp_code",
        "amount",
        "timestmp",
        is_refund.alias("is_refund"),
    )
    events = prefilter_by_keys(events, events.filter("is_refund"), ["pay_window_id"])
    # Break timestamp ties by sorting charges before refunds, with the lowest uuid last so that it is selected.
    sort_order = ["timestmp", "is_refund", F.desc("uuid")]
    charge = F.when(~F.col("is_refund"), F.struct("uuid", "timestmp", "amount"))
    return (
        with_running_aggregates(
            events, ["pay_window_id"], sort_order, lasts={"charge": charge}
        )
        .filter("is_refund")
        .select(
            "uuid",
            F.to_date("timestmp").alias("report_date"),
            "oper_id",
            "pay_window_id",
            "resp_code",
            "amount",
            F.col("charge.uuid").alias("charge_uuid"),
            F.col("charge.timestmp").alias("charge_dttm"),
            F.col("charge.amount").alias("charge_amount"),
        )
    )


def daily_refund_report(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Report each day's refunds with their original charges.

    Writes one CSV report per day. A rerun overwrites the days it covers.
    """
    auths = read_table(spark, source, "auth_tx", Period.of_days(date.min, last_day))
    report = materialize(
        match_refunds_to_charges(auths, Period.of_days(first_day, last_day))
    )
    folder = get_job_folder(spark, out, "daily_refund_report")
    date_filter = is_in_date_range("report_date", first_day, last_day)
    write_csv_reports(
        report,
        folder,
        split_by=["report_date"],
        order=["oper_id", "uuid"],
        covers=date_filter,
    )
    notify(folder=folder)
    return report
