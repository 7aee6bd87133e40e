"""Event validation rules and rejection reasons."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.decoding import with_event_fields
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.schemas import EVENT_COLUMNS, LATENCY_AND_CALLS, MetricPair

# Rejection reasons in order of precedence. Only the first match is reported.
REJECTION_REASONS = ("malformed", "invalid_type", "invalid_latency", "unknown_type")


def filter_valid(events: DataFrame, pair: MetricPair = LATENCY_AND_CALLS) -> DataFrame:
    """Keep rows with all required fields and a positive ``type_id`` and ``pair.averaged`` value.

    Events have no id, so duplicates are kept and every copy is counted.
    """
    return events.dropna(subset=("event_ts", pair.median)).filter(
        (F.col("type_id") > 0) & (F.col(pair.averaged) > 0)
    )


def parse_valid_events(
    messages: DataFrame, pair: MetricPair = LATENCY_AND_CALLS
) -> DataFrame:
    """Parse event topic messages and return the valid events, including unregistered types."""
    return filter_valid(with_event_fields(messages, pair), pair)


def with_type_name(df: DataFrame, types: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``type_name``. Unknown ids are dropped, or get a null name with ``how="left"``."""
    return skew_safe_join(
        df, types.select(F.col("id").alias("type_id"), "type_name"), "type_id", how
    )


def filter_registered(df: DataFrame, types: DataFrame) -> DataFrame:
    """Keep rows whose ``type_id`` is in the dimension."""
    return skew_safe_join(
        df, types.select(F.col("id").alias("type_id")), "type_id", "left_semi"
    )


def filter_unregistered(df: DataFrame, types: DataFrame) -> DataFrame:
    """Keep rows whose ``type_id`` is missing from the dimension."""
    return skew_safe_join(
        df, types.select(F.col("id").alias("type_id")), "type_id", "left_anti"
    )


def is_malformed() -> Column:
    """Return a predicate that is true when any event field is missing or failed to parse."""
    return reduce(or_, map(F.isnull, EVENT_COLUMNS))


def validate_messages(messages: DataFrame, types: DataFrame) -> DataFrame:
    """Add the parsed fields, type name and rejection ``reason`` (null if valid) to each message."""
    reject_conditions = (
        is_malformed(),
        F.col("type_id") <= 0,
        F.col("latency_ms") <= 0,
        F.isnull("type_name"),
    )
    reason = F.coalesce(*map(F.when, reject_conditions, REJECTION_REASONS))
    return with_type_name(with_event_fields(messages), types, "left").withColumn(
        "reason", reason
    )
