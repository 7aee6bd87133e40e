"""Average latency and median tool calls per agent type and window, computed in batch."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import jobs
from fleetgauge.operators.corrections import CorrectableMetrics
from fleetgauge.operators.encoding import with_metric_message
from fleetgauge.operators.metrics import (
    compute_multi_resolution_metrics,
    join_type_names,
    compute_window_metrics,
)
from fleetgauge.operators.validation import filter_valid
from fleetgauge.plans.inputs import NEW_DATA_FROM, Telemetry
from fleetgauge.schemas import METRIC_COLUMNS, WINDOW_KEY, MetricPair
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.sources.workspace import checkpointed, new_work_folder


def minute_metrics(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Compute average request latency and exact median tool calls per agent type and window."""
    telemetry = Telemetry(spark, data_dir)
    return join_type_names(
        compute_window_metrics(telemetry.valid_requests(), minutes), telemetry.types()
    )


def swapped_pair_metrics(
    spark: SparkSession,
    data_dir: str,
    averaged: str = "cost_milli",
    median: str = "output_tokens",
) -> DataFrame:
    """Compute minute metrics for other columns, by default average cost and median output tokens."""
    telemetry = Telemetry(spark, data_dir)
    pair = MetricPair(averaged, median)
    window_metrics = compute_window_metrics(
        filter_valid(telemetry.read("agent_requests"), pair), pair=pair
    )
    return join_type_names(window_metrics, telemetry.types())


def multi_resolution_metrics(
    spark: SparkSession, data_dir: str, resolutions: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Roll up both metrics to each resolution in minutes, per type and fleet-wide (null id)."""
    return compute_multi_resolution_metrics(
        Telemetry(spark, data_dir).requests(), resolutions
    )


def backfill_agent_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Backfill the full metrics history from the recorded event topic, including late events."""
    telemetry = Telemetry(spark, data_dir)
    output = output or new_work_folder(spark, "metrics-history")
    return jobs.backfill(telemetry.read("event_messages"), telemetry.types(), output)


def publish_local_time_metrics(
    spark: SparkSession, data_dir: str, output: str = "", zone: str = "Europe/Berlin"
) -> DataFrame:
    """Publish the minute metrics as JSON records with time labels in a local time zone."""
    records = with_metric_message(checkpointed(minute_metrics(spark, data_dir)), zone)
    FolderTopic(spark, output or new_work_folder(spark, "metrics-topic")).publish(
        records
    )
    return records.select(
        *WINDOW_KEY, "type_name", "time_label", *METRIC_COLUMNS, "msg_value"
    )


def merge_late_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    new_from: datetime = NEW_DATA_FROM,
) -> DataFrame:
    """Store metrics for requests received before ``new_from``, then upsert windows from the rest.

    Reruns with the same ``output`` are incremental and load only newly received requests.
    """
    telemetry = Telemetry(spark, data_dir)
    metrics = CorrectableMetrics(
        spark, output or new_work_folder(spark, "corrected-metrics")
    )
    is_new = F.col("received_ts") >= F.lit(new_from)
    for batch_filter in (~is_new, is_new):
        metrics.add_received(
            telemetry.valid_requests().filter(batch_filter), telemetry.types()
        )
    return metrics.read_with_status(new_from)
