"""Entry points that run the streaming jobs over recorded tables.

Each function processes all available input and returns the stored output. The output and checkpoint
are both stored under ``output``, so a second call with the same directory resumes the stream.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import jobs
from fleetgauge.operators.archive import EventArchive
from fleetgauge.operators.corrections import CorrectableMetrics
from fleetgauge.operators.metrics import with_window
from fleetgauge.operators.validation import filter_valid, parse_valid_events
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.schemas import HISTORY_SIZE, MESSAGE_KEY, METRIC_COLUMNS, WINDOW_KEY
from fleetgauge.settings import Settings
from fleetgauge.sources.dataset import with_file_position
from fleetgauge.sources.dimension import FileDimension
from fleetgauge.sources.stored import AppendTable
from fleetgauge.sources.workspace import new_work_folder
from fleetgauge.streaming import correcting, progress, routing, serving, windows
from fleetgauge.streaming.metrics_job import (
    metrics_table,
    snapshot_types,
    start_metrics_job,
)
from fleetgauge.streaming.runner import Runner

RESTART_AT = datetime(2025, 10, 25, tzinfo=UTC)
PARTITION_LAG_SECONDS = 360

_RECORD_COLUMNS = (*WINDOW_KEY, "type_name", "time_label", *METRIC_COLUMNS)


def stream_agent_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Run the metrics job: average latency and median tool calls per type and finalized minute."""
    return _run_metrics_job(
        spark, _build_folder_settings(spark, data_dir, output)
    ).select(*_RECORD_COLUMNS)


def stream_configured_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    window_minutes: int = 10,
    bound_seconds: int = 900,
    zone: str = "Asia/Kathmandu",
) -> DataFrame:
    """Run the metrics job with a custom window size, out-of-orderness bound and label time zone."""
    settings = _build_folder_settings(
        spark,
        data_dir,
        output,
        WINDOW_MINUTES=str(window_minutes),
        MAX_OUT_OF_ORDERNESS_SEC=str(bound_seconds),
        LABEL_ZONE=zone,
    )
    return _run_metrics_job(spark, settings).select(*_RECORD_COLUMNS)


def stream_metric_pair(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    averaged: str = "cost_milli",
    median: str = "output_tokens",
) -> DataFrame:
    """Run the publisher and metrics job on custom fields, by default cost and output tokens."""
    output_dir = output or new_work_folder(spark, "metric-pair")
    field_env = {"AVERAGED_FIELD": averaged, "MEDIAN_FIELD": median}
    settings = _build_folder_settings(
        spark, data_dir, output_dir, TOPIC_IN=f"{output_dir}/event_topic", **field_env
    )
    jobs.publish_new_requests(Telemetry(spark, data_dir), settings)
    return _run_metrics_job(spark, settings).select(
        *WINDOW_KEY, "type_name", *settings.pair.metrics
    )


def stream_live_idle_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    lag_seconds: int = PARTITION_LAG_SECONDS,
) -> DataFrame:
    """Run the metrics job on a topic with lagging or idle partitions.

    The watermark follows the fastest partition, so idle partitions do not stall it. Its delay is
    extended by ``lag_seconds``, so partitions lagging by up to that amount lose no events.
    """
    settings = _build_folder_settings(
        spark, data_dir, output, PARTITION_LAG_SEC=str(lag_seconds)
    )
    return _run_metrics_job(spark, settings).drop("delivery_no")


def replay_recorded_deliveries(
    spark: SparkSession, data_dir: str, lag_seconds: int = PARTITION_LAG_SECONDS
) -> DataFrame:
    """Evaluate a lag tolerance by replaying recorded batches through the metrics job one at a time.

    ``lost_events`` is the number of late events dropped from each finalized window.
    """
    output_dir = new_work_folder(spark, "replay")
    telemetry = Telemetry(spark, data_dir)
    replay_env = {
        "TOPIC_IN": f"{output_dir}/event_topic",
        "TRIGGER_SECONDS": "1",
        "ECHO_TO": "",
    }
    settings = _build_folder_settings(
        spark, data_dir, output_dir, PARTITION_LAG_SEC=str(lag_seconds), **replay_env
    )
    topic = AppendTable(spark, settings.topic_in)
    recorded_df = telemetry.read("event_deliveries")
    topic.append(recorded_df.limit(0))
    query = start_metrics_job(spark, settings)
    try:
        for (delivery_no,) in sorted(
            recorded_df.select("delivery_no").distinct().collect()
        ):
            topic.append(recorded_df.filter(F.col("delivery_no") == delivery_no))
            query.processAllAvailable()
    finally:
        query.stop()
    input_counts_df = (
        with_window(parse_valid_events(recorded_df)).groupBy(*WINDOW_KEY).count()
    )
    finalized_df = _run_metrics_job(spark, replace(settings, trigger_seconds=0)).join(
        input_counts_df, list(WINDOW_KEY)
    )
    lost_events = (F.col("count") - F.col("event_count")).alias("lost_events")
    return finalized_df.select(
        *WINDOW_KEY, "type_name", "event_count", *METRIC_COLUMNS, lost_events
    )


def stream_restart_metrics(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Simulate a mid-stream restart of the metrics job on a copy of the event topic.

    The job processes messages before ``restart_at`` and stops. It resumes from its checkpoint for
    the rest, then again with no new input. ``run_no`` identifies the run that finalized a window.
    """
    output_dir = new_work_folder(spark, "restart")
    settings = _build_folder_settings(
        spark, data_dir, output_dir, TOPIC_IN=f"{output_dir}/event_topic"
    )
    topic = AppendTable(spark, settings.topic_in)
    messages = Telemetry(spark, data_dir).read("event_messages")
    before_restart = F.col("broker_ts") < F.lit(restart_at)

    topic.append(messages.filter(before_restart))
    first_run_df = _run_metrics_job(spark, settings)
    last_delivery_no = first_run_df.agg(F.max("delivery_no")).first()[0]
    topic.append(messages.filter(~before_restart))
    start_metrics_job(spark, settings).awaitTermination()
    all_runs_df = _run_metrics_job(spark, settings)

    run_no = F.when(F.col("delivery_no") <= F.lit(last_delivery_no), 1).otherwise(2)
    return all_runs_df.select(
        *WINDOW_KEY, "type_name", run_no.alias("run_no"), "event_count", *METRIC_COLUMNS
    )


def end_to_end_latest_values(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert the dimension, publish events, compute the metrics and return their latest values."""
    output = output or new_work_folder(spark, "system")
    settings = _build_folder_settings(
        spark,
        data_dir,
        output,
        TOPIC_IN=f"{output}/event_topic",
        AGENT_TYPES=f"{output}/agent_types",
    )
    return jobs.run_pipeline(Telemetry(spark, data_dir), settings)


def stream_approx_median_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute windowed metrics with an approximate median, keeping state small at any cardinality."""
    run = _StreamRun(spark, data_dir, output)
    events = parse_valid_events(run.data.stream("event_messages"))
    run.finish(windows.start_approximate_metrics, events, run.types())
    return run.read(windows.APPROXIMATE_SCHEMA)


def stream_sliding_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute both metrics over five-minute windows sliding every minute, to smooth live charts."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(windows.start_sliding_metrics, run.requests(), run.types())
    return AppendTable(spark, run.table, windows.SLIDING_SCHEMA).read()


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Roll up finalized minute windows by hour, with each hour's busiest and slowest minute."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(windows.start_hourly_rollup, run.requests(), run.types())
    return run.read(windows.ROLLUP_SCHEMA)


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Sessionize each type's requests, splitting on more than one minute of inactivity."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(windows.start_activity_sessions, run.requests(), run.types())
    return run.read(windows.SESSION_SCHEMA)


def stream_slow_type_alerts(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Emit one alert each time a type stays slow for three consecutive minutes."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(windows.start_slow_type_alerts, run.requests(), run.types())
    return run.read(windows.ALERT_SCHEMA)


def stream_updating_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Emit per-minute metrics immediately and update them with late events for up to an hour."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(correcting.start_updating_metrics, run.requests(), run.types())
    return CorrectableMetrics(spark, run.table).read()


def stream_changing_dimension(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute per-minute metrics with a changing dimension, using type names as of event time."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(
        correcting.start_renaming_metrics,
        filter_valid(with_file_position(run.data.stream("agent_requests"))),
        lambda: filter_valid(with_file_position(run.data.read("agent_requests"))),
        run.data.stream("agent_type_updates"),
        run.data.types(),
    )
    return CorrectableMetrics(spark, run.table).read()


def stream_event_archive(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Archive the event topic as a typed table with type names, dead-lettering rejected messages."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(
        routing.start_event_archive, run.data.stream("event_messages"), run.types()
    )
    return EventArchive(spark, run.table).events()


def stream_late_event_output(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Route late events to a side output that is deterministic across replays."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(routing.start_late_event_output, run.data.stream("event_messages"))
    return routing.late_event_table(spark, run.table).read()


def stream_consumer_progress(
    spark: SparkSession, data_dir: str, output: str = "", group: str = "fleet-monitor"
) -> DataFrame:
    """Log a consumer group's offset and lag per topic partition after each batch."""
    output_dir = output or new_work_folder(spark, "progress")
    settings = _build_folder_settings(spark, data_dir, output_dir, CONSUMER_GROUP=group)
    runner = Runner.for_job(spark, settings, "progress", settings.consumer_group)
    messages = Telemetry(spark, data_dir).stream("event_deliveries")
    progress.start_progress_log(messages, output_dir, runner, group).awaitTermination()
    return progress.progress_log_table(spark, output_dir, group).read()


def stream_recent_history(
    spark: SparkSession, data_dir: str, output: str = "", size: int = HISTORY_SIZE
) -> DataFrame:
    """Consume the metrics topic and retain the latest records for the dashboard history."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(
        serving.start_recent_history, run.data.stream("metric_messages"), size=size
    )
    history = serving.history_table(spark, run.table).read()
    return history.select(
        *MESSAGE_KEY, "recency", "time_label", "type_name", *METRIC_COLUMNS
    )


def stream_current_values(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain the latest metrics per type name. Replays of older windows never overwrite them."""
    run = _StreamRun(spark, data_dir, output)
    run.finish(serving.start_current_values, run.data.stream("metric_messages"))
    return serving.current_values_table(spark, run.table).read().drop("arrival")


class _StreamRun:
    """Runs a streaming query over a dataset, with output table and checkpoint in one directory."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str):
        output_dir = output or new_work_folder(spark, "stream")
        self.data = Telemetry(spark, data_dir)
        self.table = f"{output_dir}/table"
        self._runner = Runner(f"{output_dir}/checkpoint")

    def requests(self) -> DataFrame:
        return filter_valid(self.data.stream("agent_requests"))

    def types(self) -> DataFrame:
        return snapshot_types(
            FileDimension(self.data.spark, self.data.path("agent_types"))
        )

    def finish(
        self, start_query: Callable[..., StreamingQuery], *inputs: object, **options
    ) -> None:
        start_query(*inputs, self.table, self._runner, **options).awaitTermination()

    def read(self, schema: str) -> DataFrame:
        return self.data.spark.read.schema(schema).parquet(self.table)


def _build_folder_settings(
    spark: SparkSession, data_dir: str, output: str, **variables: str
) -> Settings:
    """Build metrics job settings that read a dataset and write everything under ``output``."""
    telemetry = Telemetry(spark, data_dir)
    output_dir = output or new_work_folder(spark, "metrics-job")
    default_env = {
        "TOPIC_IN": telemetry.path("event_messages"),
        "AGENT_TYPES": telemetry.path("agent_types"),
        "TOPIC_OUT": f"{output_dir}/metrics_topic",
        "ECHO_TO": f"{output_dir}/echo_topic",
        "METRICS_TABLE": f"{output_dir}/table",
        "CHECKPOINT_DIR": f"{output_dir}/checkpoint",
        "TRIGGER_SECONDS": "0",
    }
    return Settings.from_env(default_env | variables)


def _run_metrics_job(spark: SparkSession, settings: Settings) -> DataFrame:
    start_metrics_job(spark, settings).awaitTermination()
    return metrics_table(spark, settings.metrics_table, settings.pair).read()
