"""UTC timestamp arithmetic.

``date_trunc``, ``to_date`` and ``date_format`` depend on the session time zone. These functions use
epoch offsets instead, so a job produces the same result on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the period of ``seconds`` containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def time_label(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format ``timestamp`` as ``HH:MM`` local time in ``zone``, accounting for daylight saving."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.concat(
        _zero_pad(F.pmod(local_seconds, DAY) / HOUR, 2),
        F.lit(":"),
        _zero_pad(F.pmod(local_seconds, HOUR) / MINUTE, 2),
    )


def format_iso_millis(timestamp: Column | str) -> Column:
    """Format as ISO 8601 in UTC, truncated to milliseconds, e.g. ``2025-10-24T09:14:05.200Z``."""
    millis = F.unix_millis(timestamp)
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        time_label(timestamp),
        F.lit(":"),
        _zero_pad(F.pmod(millis, MINUTE * 1000) / 1000, 2),
        F.lit("."),
        _zero_pad(F.pmod(millis, 1000), 3),
        F.lit("Z"),
    )


def latest_occurrence(
    label: Column | str, not_after: Column | str, zone: str = "UTC"
) -> Column:
    """Resolve an ``HH:MM`` label in ``zone`` to its latest timestamp at or before ``not_after``."""
    hours = F.substring(label, 1, 2).cast("int")
    minutes = F.substring(label, 4, 2).cast("int")
    upper_bound = F.unix_seconds(not_after)
    seconds_since_label = upper_bound - hours * HOUR - minutes * MINUTE
    if zone == "UTC":
        return F.timestamp_seconds(upper_bound - F.pmod(seconds_since_label, DAY))

    def get_utc_offset(epoch_seconds: Column) -> Column:
        return (
            F.unix_seconds(
                F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
            )
            - epoch_seconds
        )

    # A DST transition can repeat or skip a local time, so try both UTC offsets on both days.
    candidates = []
    for offset in (get_utc_offset(upper_bound), get_utc_offset(upper_bound - 2 * DAY)):
        for days_back in (0, 1):
            candidate = (
                upper_bound
                - F.pmod(seconds_since_label + offset, DAY)
                - days_back * DAY
            )
            candidates.append(F.when(get_utc_offset(candidate) == offset, candidate))
    return F.timestamp_seconds(F.greatest(*candidates))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("int").cast("string"), width, "0")
