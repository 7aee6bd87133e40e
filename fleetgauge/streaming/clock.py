"""Shifted event time for windowed streams.

Spark's initial watermark is the Unix epoch, so pre-1970 events are dropped as late even in the first
micro-batch. An agent with an unset clock reports such timestamps if its time zone is ahead of UTC.
The watermark is therefore defined on ``clock``, the event time plus 2,000 years. That is a whole
number of Gregorian calendar cycles, so Spark's progress reports show the correct day and time, with
the year 2025 appearing as 4025.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.instants import DAY, MINUTE, add_seconds

_DAYS_IN_400_YEARS = 146_097
_CLOCK_OFFSET_SECONDS = 5 * _DAYS_IN_400_YEARS * DAY


def with_clock(events: DataFrame, bound_seconds: int) -> DataFrame:
    """Add the ``clock`` column with a watermark delay of ``bound_seconds``.

    Call this on valid events of all types: invalid events must not advance the watermark, but
    events of unregistered types must. The watermark follows the maximum across all source
    partitions, so an idle partition does not stall it.
    """
    shifted_events = events.withColumn(
        "clock", add_seconds("event_ts", _CLOCK_OFFSET_SECONDS)
    )
    return shifted_events.withWatermark("clock", f"{bound_seconds} seconds")


def window(time_column: str, minutes: int, slide_minutes: int | None = None) -> Column:
    """Build epoch-aligned windows over ``clock`` or the window column of an upstream aggregation."""
    slide_minutes = slide_minutes or minutes
    offset = _CLOCK_OFFSET_SECONDS % (slide_minutes * MINUTE)
    return F.window(
        time_column,
        f"{minutes} minutes",
        f"{slide_minutes} minutes",
        f"{offset} seconds",
    )


def event_time(clock_time: Column | str) -> Column:
    """Convert a shifted ``clock`` timestamp, such as a window start, back to event time."""
    return add_seconds(clock_time, -_CLOCK_OFFSET_SECONDS)
