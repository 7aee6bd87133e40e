"""Serialize typed rows into messages for publishing to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.event_format import encode_event
from fleetgauge.functions.instants import MINUTE, add_seconds, time_label
from fleetgauge.functions.metric_format import encode_metric
from fleetgauge.schemas import WATERMARK_DELAY_SECONDS, LATENCY_AND_CALLS, MetricPair


def encode_request_messages(
    requests: DataFrame, pair: MetricPair = LATENCY_AND_CALLS
) -> DataFrame:
    """Encode each collected request as an event message keyed by type id, without validation."""
    return requests.select(
        F.col("type_id").cast("string").alias("msg_key"),
        encode_event(pair).alias("msg_value"),
        F.col("received_ts").alias("broker_ts"),
    )


def with_metric_message(
    windows: DataFrame,
    time_zone: str = "UTC",
    close_offset_seconds: int = MINUTE + WATERMARK_DELAY_SECONDS,
    pair: MetricPair = LATENCY_AND_CALLS,
) -> DataFrame:
    """Add ``time_label`` in ``time_zone`` and an unkeyed message to each window. Requires ``type_name``.

    A file-based topic stores each message under the event time at which its window closed. This
    preserves window order even when a whole backlog is published at once.
    """
    return windows.withColumn(
        "time_label", time_label("window_start", time_zone)
    ).withColumns(
        {
            "msg_key": F.lit(None).cast("string"),
            "msg_value": encode_metric(pair),
            "broker_ts": add_seconds("window_start", close_offset_seconds),
        }
    )
