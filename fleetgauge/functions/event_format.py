"""Serialization and parsing of request events as single-line JSON.

    {"type_id": 41, "event_time": "2025-10-24T09:14:05.207Z",
     "latency_ms": 1630, "tool_calls_count": 2}

Nearly all messages match this standard layout exactly. They take a fast path that extracts fields
by position, at a fraction of the cost of JSON parsing. Other messages fall back to the strict parser
and the lenient type conversions below. Both paths give the same result for a standard message. The
last two keys come from the metric pair.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json
from fleetgauge.functions.byte_slices import text_at, text_until
from fleetgauge.functions.instants import format_iso_millis
from fleetgauge.schemas import LATENCY_AND_CALLS, MetricPair

_TIME_LENGTH = len("2025-10-24T09:14:05.207Z")
_STANDARD_INTEGER = r"-?(?:[1-9]\d{0,8}|0)"
_STANDARD_TIME = r"[12]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ"

_LENIENT_INTEGER = r"\A *[+-]?\d+ *\z"
_LENIENT_TIME = r"\A(?!0000)\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?\.\d{1,6}[Zz]\z"


def standard_fields(pair: MetricPair = LATENCY_AND_CALLS) -> dict[str, str]:
    """Map each event key to its JSON type, in standard field order."""
    return {"type_id": "number", "event_time": "string"} | dict.fromkeys(pair, "number")


@cache
def encode_event(pair: MetricPair) -> Column:
    """Serialize a request row as a standard message, without validation. Nulls become JSON null."""
    quote = F.lit('"')
    values = {key: F.col(key).cast("string") for key in standard_fields(pair)}
    values["event_time"] = F.concat(quote, format_iso_millis("event_ts"), quote)
    return strict_json.write_object(values)


def has_standard_layout(
    message: Column, pair: MetricPair = LATENCY_AND_CALLS
) -> Column:
    """Check whether a message has the standard layout, with integers of at most nine digits."""
    value_patterns = (
        _STANDARD_INTEGER,
        _STANDARD_TIME,
        _STANDARD_INTEGER,
        _STANDARD_INTEGER,
    )
    layout = "".join(
        prefix + pattern
        for prefix, pattern in zip(_field_prefixes(pair), value_patterns)
    )
    return message.rlike(rf"\A\{layout}\}}\z")


@cache
def cutting_steps(pair: MetricPair) -> tuple[dict[str, Column], ...]:
    """Return projections that parse ``msg_value`` into the ``cut`` struct (null if non-standard)."""
    message = F.col("msg_value")
    type_prefix_len, time_prefix_len, averaged_prefix_len, median_prefix_len = map(
        len, _field_prefixes(pair)
    )
    type_pos = 1 + type_prefix_len
    time_pos = F.octet_length("type_text") + (type_pos + time_prefix_len)
    averaged_pos = time_pos + (_TIME_LENGTH + averaged_prefix_len)
    median_pos = averaged_pos + F.octet_length("averaged_text") + median_prefix_len
    event = _event_struct(
        pair,
        F.col("type_text").cast("int"),
        text_at(message, time_pos, _TIME_LENGTH).try_cast("timestamp"),
        F.col("averaged_text").cast("int"),
        text_until(message, median_pos, "}").cast("int"),
    )
    return (
        {"type_text": text_until(message, type_pos, ",")},
        {"averaged_text": text_until(message, averaged_pos, ",")},
        {"cut": F.when(has_standard_layout(message, pair), event)},
    )


@cache
def parse(column: str, pair: MetricPair) -> Column:
    """Parse a message of any layout into an event struct. Unparseable fields are null."""

    def build_event(
        type_id: Column, event_time: Column, *metric_tokens: Column
    ) -> Column:
        values = map(_parse_lenient_integer, metric_tokens)
        return _event_struct(
            pair,
            _parse_lenient_integer(type_id),
            _parse_lenient_timestamp(event_time),
            *values,
        )

    return strict_json.parse_object(
        F.col(column), list(standard_fields(pair)), build_event
    )


def _field_prefixes(pair: MetricPair) -> tuple[str, ...]:
    """Return the literal prefix of each of the four values in a standard message."""
    return (
        '{"type_id": ',
        ', "event_time": "',
        f'", "{pair.averaged}": ',
        f', "{pair.median}": ',
    )


def _event_struct(
    pair: MetricPair, type_id: Column, event_ts: Column, *values: Column
) -> Column:
    return F.struct(
        type_id.cast("bigint").alias("type_id"),
        event_ts.alias("event_ts"),
        *(value.alias(name) for name, value in zip(pair, values)),
    )


def _parse_lenient_integer(token: Column) -> Column:
    """Coerce a number, boolean or digit string to a 32-bit integer; null on overflow.

    Fractions are truncated toward zero.
    """
    text = strict_json.as_string(token)
    number = (
        F.when(token == "true", 1.0)
        .when(token == "false", 0.0)
        .when(text.rlike(_LENIENT_INTEGER), text.cast("double"))
        .otherwise(strict_json.as_number(token))
    )
    return number.try_cast("int")


def _parse_lenient_timestamp(token: Column) -> Column:
    text = strict_json.as_string(token)
    timestamp = F.when(text.rlike(_LENIENT_TIME), F.upper(text).try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(timestamp))
