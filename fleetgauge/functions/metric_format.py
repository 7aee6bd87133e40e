"""Serialization and parsing of metric records as single-line JSON.

    {"time": "09:14", "type_name": "Stock counter",
     "avg_latency_ms": 1712.4, "median_tool_calls_count": 1.5}

As with events, messages in exactly this layout skip JSON parsing and have their fields extracted by
position, unless the type name contains an escape sequence.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json
from fleetgauge.functions.byte_slices import text_at, text_until
from fleetgauge.schemas import METRIC_COLUMNS, MetricPair

_KEYS = ("time", "type_name", *METRIC_COLUMNS)

# Literal prefixes of the four values in a standard message.
_LABEL_PREFIX = '{"time": "'
_NAME_PREFIX = '", "type_name": "'
_AVERAGE_PREFIX = '", "avg_latency_ms": '
_MEDIAN_PREFIX = ', "median_tool_calls_count": '

_LABEL = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LABEL_LENGTH = len("09:14")
_STANDARD_NAME = r'[^"\\\x00-\x1f]*'
_STANDARD_NUMBER = r"(?:[1-9]\d{0,14}|0)\.\d+"
_STANDARD_LAYOUT = (
    rf"\A\{_LABEL_PREFIX}{_LABEL}{_NAME_PREFIX}{_STANDARD_NAME}"
    rf"{_AVERAGE_PREFIX}{_STANDARD_NUMBER}{_MEDIAN_PREFIX}{_STANDARD_NUMBER}\}}\z"
)


@cache
def encode_metric(pair: MetricPair) -> Column:
    """Serialize ``time_label``, ``type_name`` and both metrics as a standard message."""
    return strict_json.write_object(
        {
            "time": strict_json.write_string("time_label"),
            "type_name": strict_json.write_string("type_name"),
            **{metric: F.col(metric).cast("string") for metric in pair.metrics},
        }
    )


@cache
def cutting_steps() -> tuple[dict[str, Column], ...]:
    """Return projections that parse ``msg_value`` into the ``cut`` struct (null if non-standard)."""
    message = F.col("msg_value")
    label_pos = 1 + len(_LABEL_PREFIX)
    name_pos = label_pos + _LABEL_LENGTH + len(_NAME_PREFIX)
    average_pos = F.octet_length("name_text") + (name_pos + len(_AVERAGE_PREFIX))
    median_pos = average_pos + F.octet_length("average_text") + len(_MEDIAN_PREFIX)
    record = _record(
        text_at(message, label_pos, _LABEL_LENGTH),
        F.col("name_text"),
        F.col("average_text").cast("double"),
        text_until(message, median_pos, "}").cast("double"),
    )
    return (
        {"name_text": text_until(message, name_pos, '"')},
        {"average_text": text_until(message, average_pos, ",")},
        {"cut": F.when(message.rlike(_STANDARD_LAYOUT), record)},
    )


@cache
def parse(column: str) -> Column:
    """Parse a message of any layout into a metric struct. Unparseable fields are null."""
    return strict_json.parse_object(F.col(column), _KEYS, _record_from_tokens)


def _record_from_tokens(
    time: Column, name: Column, average: Column, median: Column
) -> Column:
    label = strict_json.as_string(time)
    return _record(
        F.when(label.rlike(rf"\A{_LABEL}\z"), label),
        strict_json.as_string(name),
        strict_json.as_number(average),
        strict_json.as_number(median),
    )


def _record(label: Column, name: Column, average: Column, median: Column) -> Column:
    return F.struct(
        label.alias("time_label"),
        name.alias("type_name"),
        average.alias("avg_latency_ms"),
        median.alias("median_tool_calls_count"),
    )
