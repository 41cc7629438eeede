"""Daily reload of the table that maps card numbers to brands.

Card schemes deliver CSV files of number ranges, such as ``991200,991459,AURIX``, which may nest or overlap. They are
stored as non-overlapping ranges (``card_range``) and, for terminals, as a minimal set of prefixes (``card_prefix``).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import defaults
from tapledger.folders import get_job_folder
from tapledger.functions.times import is_in_date_range
from tapledger.notify import CRITICAL, OK, WARNING, Notify, log_figures
from tapledger.operators.configuration.card_ranges import (
    RANGE_DIGITS,
    convert_ranges_to_prefixes,
    diff_ranges,
    resolve_overlaps,
)
from tapledger.plans.lineage import materialize, materialize_and_measure
from tapledger.sinks.append_once import create_empty_df
from tapledger.sinks.snapshots import latest_snapshot, write_snapshot
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import Source, read_table, get_table_path
from tapledger.sources.text_files import read_text_lines

_HEADER = "range_low,range_high,brand"
_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a range, with any validation error in ``problem``. Skips headers and blank lines.

    Bounds are the leading digits of card numbers, so they are right-padded to twelve digits. Brands are upper-cased.
    """
    text = F.btrim("line", F.lit(" \t\r"))
    fields = F.split(text, ",")
    low, high, brand = (F.get(fields, index) for index in range(3))
    padded_bounds = {
        "range_low": F.rpad(low, RANGE_DIGITS, "0"),
        "range_high": F.rpad(high, RANGE_DIGITS, "9"),
    }
    validation_error = (
        F.when(F.size(fields) < 3, "incomplete")
        .when(F.size(fields) > 3, "extra_fields")
        .when(~text.rlike(r"\A[0-9]+,[0-9]+,"), "not_a_number")
        .when(
            ~F.length(low).between(3, RANGE_DIGITS)
            | ~F.length(high).between(3, RANGE_DIGITS),
            "wrong_length",
        )
        .when(~brand.rlike(r"\A[A-Za-z]+\z"), "not_a_brand")
        .when(padded_bounds["range_low"] > padded_bounds["range_high"], "reversed")
    )
    data_lines = lines.filter(~F.lower(text).isin("", _HEADER))
    return data_lines.withColumns(
        padded_bounds | {"brand": F.upper(brand), "problem": validation_error}
    )


def _read_range_files(
    spark: SparkSession, source: Source, ranges: str | None, day: date
) -> DataFrame:
    if ranges is None:
        return read_table(spark, source, "range_lines").filter(
            is_in_date_range("delivery_date", day, day)
        )
    return read_text_lines(spark, ranges, f"*-{day}.")


def card_prefix_reload(
    spark: SparkSession,
    source: Source,
    *,
    delivery_date: date = defaults.REPORT_DATE,
    ranges: str | None = None,
    max_removed_share: float = 1.0,
    out: str | None = None,
    notify: Notify = log_figures,
) -> DataFrame:
    """Reload the card-prefix table from a day's delivery, and return the ranges with their old and new brands.

    Reads the ``<scheme>-<date>.<number>.csv`` files in the ``ranges`` folder, or by default their archived lines in
    ``range_lines``. Invalid lines are quarantined with their file, line number and reason. A new snapshot is written
    only if the table changed. A truncated delivery would make terminals decline valid cards, so the old table is kept
    and the delivery rejected if it has no valid line or removes more than ``max_removed_share`` of the card numbers.
    """
    lines, line_counts = materialize_and_measure(
        parse_range_lines(
            _read_range_files(spark, source, ranges, delivery_date).select(
                "file", "line_no", "line"
            )
        ),
        n_valid=F.count_if(F.isnull("problem")),
        n_set_aside=F.count("problem"),
    )
    job_folder = get_job_folder(spark, out, "card_prefix_reload")
    quarantine_path = None
    if line_counts["n_set_aside"]:
        invalid_lines = lines.select("file", "line_no", "line", "problem").dropna(
            subset=["problem"]
        )
        quarantine_path = get_table_path(
            write_snapshot(
                spark,
                f"{job_folder}/set_aside/{delivery_date}",
                {"lines": invalid_lines},
            ),
            "lines",
        )

    snapshot = latest_snapshot(spark, job_folder)
    old_ranges = (
        read_table(spark, snapshot, "card_range")
        if snapshot
        else create_empty_df(spark, SCHEMAS["card_range"])
    )
    new_ranges = materialize(
        resolve_overlaps(
            materialize(lines.filter(F.isnull("problem")).select(*old_ranges.columns))
        )
    )
    range_size = F.expr("bigint(range_high) - bigint(range_low) + 1")
    changes, card_counts = materialize_and_measure(
        diff_ranges(old_ranges, new_ranges),
        **{
            change_type: F.coalesce(
                F.sum(F.when(F.col("change") == change_type, range_size)), F.lit(0)
            )
            for change_type in _CHANGE_TYPES
        },
    )

    rejection_reason = None
    if not line_counts["n_valid"]:
        rejection_reason = "the delivery has no valid line"
    elif card_counts["removed"] > max_removed_share * (
        sum(card_counts.values()) - card_counts["added"]
    ):
        rejection_reason = f"the delivery drops {card_counts['removed']} card numbers"
    elif sum(card_counts.values()) > card_counts["unchanged"]:
        snapshot = write_snapshot(
            spark,
            job_folder,
            {
                "card_range": new_ranges,
                "card_prefix": convert_ranges_to_prefixes(new_ranges),
            },
        )
    status = CRITICAL if rejection_reason else WARNING if quarantine_path else OK
    notify(
        status=status,
        refused=rejection_reason,
        **line_counts,
        set_aside=quarantine_path,
        snapshot=snapshot,
    )
    return diff_ranges(old_ranges, old_ranges) if rejection_reason else changes
