"""Streams that route event topic messages to the archive, dead-letter and late-event outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.archive import EventArchive
from fleetgauge.operators.lateness import find_late_events_in_order
from fleetgauge.operators.validation import parse_valid_events
from fleetgauge.schemas import ARRIVAL_ORDER, WATERMARK_DELAY_SECONDS, EVENT_COLUMNS
from fleetgauge.sources.stored import AppendTable, Delivery
from fleetgauge.sources.workspace import staging_area
from fleetgauge.streaming.runner import Runner

_LATE_EVENT_SCHEMA = (
    "partition_no bigint, offset_no bigint, type_id bigint, event_ts timestamp, latency_ms int, "
    "tool_calls_count int, watermark_ts timestamp"
)


def late_event_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the side output table written by :func:`start_late_event_output`."""
    return AppendTable(spark, output, _LATE_EVENT_SCHEMA)


def start_event_archive(
    messages: DataFrame, types: DataFrame, output: str, runner: Runner
) -> StreamingQuery:
    """Archive every message exactly once, as either an event or a dead-letter record."""
    archive = EventArchive(messages.sparkSession, output)

    def archive_batch(batch_df: DataFrame, batch: Delivery) -> None:
        archive.add(batch_df, types, batch)

    return runner.into_table(messages, archive.table, archive_batch)


def start_late_event_output(
    messages: DataFrame,
    output: str,
    runner: Runner,
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Append events that arrive after their one-minute window closes to a side output.

    Each row includes the watermark at its arrival. Spark's watermark advances only between
    micro-batches, so which events it drops depends on timing. Here the watermark advances per event
    in arrival order, making the result independent of batch boundaries. The maximum event time so
    far is committed together with the late events.
    """
    table = late_event_table(messages.sparkSession, output)

    def append_late_events(batch_df: DataFrame, batch: Delivery) -> None:
        previous_max_ts = F.timestamp_micros(
            F.lit(table.notes().get("newest_event")).cast("bigint")
        )
        with staging_area(batch_df.sparkSession) as stage:
            events = stage(batch_df)
            max_event_micros = events.agg(
                F.unix_micros(F.greatest(F.max("event_ts"), previous_max_ts))
            ).first()[0]
            late_events = find_late_events_in_order(
                events, ARRIVAL_ORDER, bound_seconds, previous_max_ts, stage
            )
            table.append(
                late_events.drop("broker_ts"),
                batch,
                lambda: {"newest_event": max_event_micros},
            )

    events = parse_valid_events(messages).select(*ARRIVAL_ORDER, *EVENT_COLUMNS)
    return runner.into_table(events, table, append_late_events)
