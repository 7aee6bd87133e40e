"""Deserialize messages from the event and metrics topics into typed rows."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import event_format, metric_format
from fleetgauge.schemas import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    LATENCY_AND_CALLS,
    METRIC_COLUMNS,
    MetricPair,
)


def with_event_fields(
    messages: DataFrame, pair: MetricPair = LATENCY_AND_CALLS
) -> DataFrame:
    """Add the four event columns to every message. Fields that fail to parse are null."""
    parse = partial(event_format.parse, pair=pair)
    return _decode(messages, event_format.cutting_steps(pair), parse)


def parse_well_formed_events(messages: DataFrame) -> DataFrame:
    """Return the messages whose four event fields all parse. Value ranges are not validated."""
    return with_event_fields(messages).dropna(subset=EVENT_COLUMNS)


def parse_metric_records(messages: DataFrame) -> DataFrame:
    """Parse metric messages, drop malformed ones and add the ``arrival`` sort key."""
    return (
        _decode(messages, metric_format.cutting_steps(), metric_format.parse)
        .dropna(subset=("time_label", "type_name", *METRIC_COLUMNS))
        .drop("msg_key", "msg_value")
        .withColumn("arrival", F.struct(*ARRIVAL_ORDER))
    )


def _decode(
    messages: DataFrame,
    fast_path_steps: Iterable[Mapping[str, Column]],
    fallback_parser: Callable[[str], Column],
) -> DataFrame:
    """Add decoded fields as columns, using the fast path for standard messages and the parser otherwise."""
    df = messages
    for step in fast_path_steps:
        df = df.withColumns(step)
    needs_fallback = F.isnull("cut")
    decoded = F.when(needs_fallback, fallback_parser("unusual_text")).otherwise(
        F.col("cut")
    )
    # Catalyst pushes a filter through a projection by copying the projected expression into it,
    # which would decode each message once per predicate. Using inline blocks this pushdown.
    return (
        df.withColumn("unusual_text", F.when(needs_fallback, F.col("msg_value")))
        .withColumn("decoded", decoded)
        .select(*messages.columns, F.inline(F.array("decoded")))
    )
