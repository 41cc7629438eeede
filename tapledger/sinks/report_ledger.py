"""CSV reports partitioned by date and operator, with a ledger that tracks their contents.

The ledger is a write-ahead log of *steps*. Each step commits its report lines and one metadata *entry* per report
before publishing them as CSV. If a run fails between commit and publish, the next run publishes the pending step, so
the files are eventually consistent with the ledger even if the source tables have since changed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.folders import exists, touch
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.skew import get_rows_per_task
from tapledger.sinks.append_once import create_empty_df
from tapledger.sinks.csv_reports import write_csv_reports
from tapledger.sinks.versions import Version, list_complete_versions, new_version
from tapledger.sources.schemas import DATE, INT, LONG, TEXT, record

REPORT_KEY = ["report_date", "oper_id"]

_ENTRY_SCHEMA = record(report_date=DATE, oper_id=LONG, n_lines=LONG, digest=TEXT)
_PUBLISHED_MARKER = "_PUBLISHED"
_RUN_FINISHED_MARKER = "_RUN_FINISHED"


def build_report_name() -> Column:
    """Build a non-null report name column: ``<date>/<operator>``, or just the date if the operator is null."""
    return F.concat_ws("/", *REPORT_KEY).alias("report")


class ReportLedger:
    """Track and publish the reports in ``folder``, whose lines follow ``schema`` and are sorted by ``order``.

    ``digests`` aggregates report lines into ``(report_date, oper_id, n_lines, digest)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        order: Sequence[Column | str],
        digests: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.order = order
        self.digests = digests
        self._store = f"{folder}/_ledger"
        self._steps = list_complete_versions(spark, self._store)

    def __bool__(self) -> bool:
        return bool(self._steps)

    @property
    def last_step(self) -> int:
        """The latest step number, or 0 if the ledger is empty."""
        return self._steps[-1].number if self._steps else 0

    def entries(self) -> DataFrame:
        """Return one entry per current report, with its ``n_lines``, ``digest`` and the ``step`` that wrote it."""
        return self._entries(self._steps)

    def entries_at_last_finish(self) -> DataFrame:
        """Return the entries as of the last completed run.

        Later steps from interrupted runs are excluded because they have not been reported to the caller yet.
        """
        steps = list(self._steps)
        while steps and not exists(
            self.spark, f"{steps[-1].path}/{_RUN_FINISHED_MARKER}"
        ):
            steps.pop()
        return self._entries(steps)

    def lines(self, entries_df: DataFrame) -> DataFrame:
        """Return the lines for the given current or historical entries, reading only the steps that wrote them."""
        entry_keys = MeasuredTable(entries_df.select(build_report_name(), "step"))
        step_numbers = {
            step for (step,) in entry_keys.rows.select("step").distinct().collect()
        }
        lines_df = self._read(
            [step for step in self._steps if step.number in step_numbers],
            "lines",
            self.schema,
        )
        matched_df = entry_keys.join_to(
            lines_df.select("*", build_report_name()), ["report", "step"], "left_semi"
        )
        return matched_df.select(*self.schema.names)

    def replace(self, condition: Column, lines: DataFrame) -> None:
        """Overwrite the reports matching ``condition`` with ``lines``, deleting any that are left with no lines."""
        self.complete_last_step()
        step_number = self.last_step + 1
        with new_version(self.spark, self._store, "step", step_number) as folder:
            step = Version(step_number, "step", folder.path)
            lines.withColumn("step", F.lit(step_number)).write.parquet(
                f"{step.path}/lines"
            )
            tombstones_df = (
                self.entries()
                .filter(condition)
                .select(*REPORT_KEY, F.lit(0).alias("n_lines"))
            )
            digests_df = self.digests(self._read([step], "lines", self.schema))
            by_report = digests_df.unionByName(
                tombstones_df, allowMissingColumns=True
            ).groupBy(*REPORT_KEY)
            entries_df = by_report.agg(
                F.max("n_lines").alias("n_lines"), F.max("digest").alias("digest")
            )
            entries_df.withColumn("step", F.lit(step_number)).write.parquet(
                f"{step.path}/entries"
            )
        self._steps.append(step)
        self.complete_last_step()

    def complete_last_step(self) -> None:
        """Publish the latest step if it is still pending. Files for other reports are left unchanged."""
        if not self._steps or exists(
            self.spark, marker_path := f"{self._steps[-1].path}/{_PUBLISHED_MARKER}"
        ):
            return
        entries_df = self._read(self._steps[-1:], "entries", _ENTRY_SCHEMA)
        if max_lines_by_day := dict(
            entries_df.groupBy("report_date").agg(F.max("n_lines")).collect()
        ):
            lines = self._read(self._steps[-1:], "lines", self.schema).drop("step")
            # Only days with a report too large for a single task need to be sampled for skew.
            skewed_days = [
                day
                for day, n_lines in max_lines_by_day.items()
                if n_lines > get_rows_per_task(self.spark)
            ]
            write_csv_reports(
                lines,
                self.folder,
                split_by=REPORT_KEY,
                order=self.order,
                covers=build_report_name().isin(entries_df.select(build_report_name())),
                near=f"report_date={{{','.join(map(str, max_lines_by_day))}}}",
                like=lines.filter(F.col("report_date").isin(skewed_days)),
            )
        touch(self.spark, marker_path)

    def finish_run(self) -> None:
        """Mark the run as complete, recording that all steps so far have been reported to the caller."""
        if self._steps:
            touch(self.spark, f"{self._steps[-1].path}/{_RUN_FINISHED_MARKER}")

    def _entries(self, steps: Sequence[Version]) -> DataFrame:
        latest_entry = F.max(F.struct("step", "n_lines", "digest")).alias("entry")
        entries_df = (
            self._read(steps, "entries", _ENTRY_SCHEMA)
            .groupBy(*REPORT_KEY)
            .agg(latest_entry)
        )
        return entries_df.select(*REPORT_KEY, "entry.*").filter("n_lines > 0")

    def _read(
        self, steps: Sequence[Version], subdir: str, schema: StructType
    ) -> DataFrame:
        schema = StructType([*schema, *record(step=INT)])
        if not steps:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{step.path}/{subdir}" for step in steps]
        )
