"""Time slots and sliding windows for timezone-naive timestamps."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import as_column
from tapledger.functions.times import EPOCH, timestamp_literal

MINUTE = timedelta(minutes=1)


def slot_start(slot: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp of a numbered time slot; the inverse of ``slot_number``."""
    return timestamp_literal(EPOCH) + (
        as_column(slot).cast("bigint") * int(duration.total_seconds())
    ).cast("interval second")


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive sliding windows of duration ``window``. Window k starts at ``EPOCH + k * slide``."""

    window: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if (
            self.window % MINUTE
            or self.slide % MINUTE
            or not MINUTE <= self.slide <= self.window
        ):
            raise ValueError(
                "the window and the slide are whole minutes, and the slide is at most the window"
            )

    def holding(self, epoch_minute: Column) -> tuple[Column, Column]:
        """Return the indices of the first and last windows that contain ``epoch_minute``."""
        window = self.window // MINUTE
        slide = self.slide // MINUTE
        return F.floor((epoch_minute - window) / slide) + 1, F.floor(
            epoch_minute / slide
        )

    def meeting(self, start: datetime, end: datetime) -> range:
        """Return the indices of the windows that overlap the inclusive range from ``start`` to ``end``."""
        return range(
            (start - EPOCH - self.window) // self.slide + 1,
            (end - EPOCH) // self.slide + 1,
        )
