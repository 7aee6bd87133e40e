"""The main job: aggregate the event topic into one metric record per agent type and closed window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.instants import MINUTE
from fleetgauge.operators.encoding import with_metric_message
from fleetgauge.operators.metrics import join_type_names
from fleetgauge.operators.type_changes import validate_dimension
from fleetgauge.operators.validation import parse_valid_events
from fleetgauge.schemas import LATENCY_AND_CALLS, WINDOW_KEY, MetricPair
from fleetgauge.settings import Settings
from fleetgauge.sources.dimension import Dimension
from fleetgauge.sources.stored import AppendTable, Delivery
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.sources.workspace import cached, staged
from fleetgauge.streaming.runner import Runner
from fleetgauge.streaming.windows import (
    build_closed_window_histograms,
    finalize_windows,
)

_TABLE_SCHEMA = (
    "window_start timestamp, type_id bigint, type_name string, time_label string, "
    "event_count bigint, {} double, {} double, delivery_no bigint"
)


def start_metrics_job(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start the job, or resume it with its checkpointed window state and watermark.

    Malformed, invalid and unregistered events are skipped. Each window is written exactly once to
    file sinks and at least once to Kafka and the console. An output directory written with a
    different checkpoint, window size, metric pair or consumer group is rejected.
    """
    topic_config = (settings.topic_in, settings.consumer_group, settings.topic_out)
    pair = settings.pair
    runner = Runner.for_job(
        spark, settings, "metrics", *topic_config, settings.window_minutes, *pair
    )
    writer = _MetricsWriter(spark, settings)
    events = parse_valid_events(settings.event_topic(spark).read_stream(), pair)
    histograms = build_closed_window_histograms(
        events, settings.window_minutes, settings.watermark_seconds, pair
    )
    return runner.for_each_delivery(histograms, writer.write, *writer.tables())


def snapshot_types(dimension: Dimension) -> DataFrame:
    """Snapshot and validate the dimension, so that Spark does not reread it for every micro-batch."""
    return validate_dimension(staged(dimension.read()))


def metrics_table(
    spark: SparkSession, path: str, pair: MetricPair = LATENCY_AND_CALLS
) -> AppendTable:
    """Return the typed closed-window table. Unlike published records, it keeps the date and type ID."""
    return AppendTable(spark, path, _TABLE_SCHEMA.format(*pair.metrics))


class _MetricsWriter:
    """Finalizes closed windows once and writes them to every configured sink, the console last."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._types = snapshot_types(settings.dimension(spark))
        self._pair = settings.pair
        self._sinks = settings.metric_sinks(spark)
        path = settings.metrics_table
        self._table = metrics_table(spark, path, self._pair) if path else None
        self._zone = settings.label_zone
        self._seconds_to_close = (
            settings.window_minutes * MINUTE + settings.watermark_seconds
        )

    def tables(self) -> list[AppendTable]:
        """Return the file-backed output tables."""
        topic_tables = [
            sink.table for sink in self._sinks if isinstance(sink, FolderTopic)
        ]
        return [*topic_tables, self._table] if self._table else topic_tables

    def write(self, histograms: DataFrame, batch: Delivery) -> None:
        """Compute and write metrics for the windows closed by this micro-batch."""
        finalize_windows(
            histograms,
            lambda window_metrics: self._send(window_metrics, batch),
            self._pair,
        )

    def _send(self, window_metrics: DataFrame, batch: Delivery) -> None:
        named_metrics = join_type_names(window_metrics, self._types)
        records = with_metric_message(
            named_metrics, self._zone, self._seconds_to_close, self._pair
        )
        with cached(records):
            if self._table:
                batch_number = F.lit(batch.number).cast("bigint").alias("delivery_no")
                columns = (
                    *WINDOW_KEY,
                    "type_name",
                    "time_label",
                    "event_count",
                    *self._pair.metrics,
                )
                self._table.append(records.select(*columns, batch_number), batch)
            for sink in self._sinks:
                sink.publish(records, batch)
