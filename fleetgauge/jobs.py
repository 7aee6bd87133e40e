"""Batch jobs that maintain stored tables, and the end-to-end pipeline."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.instants import time_label, utc_date
from fleetgauge.operators import dashboard, type_changes
from fleetgauge.operators.encoding import encode_request_messages
from fleetgauge.operators.metrics import join_type_names, compute_window_metrics
from fleetgauge.operators.validation import validate_messages, parse_valid_events
from fleetgauge.schemas import LATENCY_AND_CALLS, MESSAGE_KEY, WINDOW_KEY, MetricPair
from fleetgauge.settings import Settings
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.dimension import Dimension
from fleetgauge.sources.stored import SnapshotTable
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.sources.workspace import checkpointed
from fleetgauge.streaming.metrics_job import metrics_table, start_metrics_job
from fleetgauge.streaming.runner import Runner

log = logging.getLogger(__name__)


def backfill(
    messages: DataFrame,
    agent_types: DataFrame,
    output_path: str,
    minutes: int = 1,
    zone: str = "UTC",
    pair: MetricPair = LATENCY_AND_CALLS,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with metrics for all messages, partitioned by date."""
    metrics = join_type_names(
        compute_window_metrics(parse_valid_events(messages, pair), minutes, pair),
        agent_types,
    ).select(
        *WINDOW_KEY,
        "type_name",
        utc_date("window_start").alias("event_date"),
        time_label("window_start", zone).alias("time_label"),
        "event_count",
        *pair.metrics,
    )
    table = SnapshotTable(messages.sparkSession, output_path, partition_by="event_date")
    table.replace(metrics)
    return table.read()


def quarantine(
    messages: DataFrame, agent_types: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the rejected messages, partitioned by reason."""
    rejected = validate_messages(messages, agent_types).dropna(subset="reason")
    table = SnapshotTable(messages.sparkSession, output_path, partition_by="reason")
    table.replace(rejected.select(*MESSAGE_KEY, "msg_key", "msg_value", "reason"))
    return table.read()


def seed_dimension(dimension: Dimension, agent_types: DataFrame) -> None:
    """Upsert ids and names into the dimension. Any validation failure rejects the entire input."""
    dimension.upsert(type_changes.validate_dimension(agent_types))


def update_dimension(
    dimension: Dimension, updates: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Apply an update log, first seeding the dimension with ``initial`` if it does not exist.

    Invalid updates are skipped and returned, and their counts are logged by rejection reason.
    """
    if initial is not None and not dimension.exists():
        seed_dimension(dimension, initial)
    dimension.upsert(type_changes.get_latest_names(updates))
    rejected = type_changes.get_rejected_updates(updates)
    counts_by_reason = rejected.groupBy("reason").agg(F.count("*"), F.min("update_id"))
    for reason, count, first_id in sorted(counts_by_reason.collect()):
        log.warning(
            "rejected %d update(s) for %s, first update %d", count, reason, first_id
        )
    return rejected


def publish_new_requests(dataset: Dataset, settings: Settings) -> None:
    """Publish the dataset's request files that have not been published to the event topic yet."""
    topic = settings.event_topic(dataset.spark)
    job_params = dataset.path("agent_requests"), settings.topic_in, *settings.pair
    runner = Runner.for_job(
        dataset.spark, replace(settings, trigger_seconds=0), "publish", *job_params
    )
    sink_tables = [topic.table] if isinstance(topic, FolderTopic) else []
    messages = encode_request_messages(dataset.stream("agent_requests"), settings.pair)
    runner.for_each_delivery(messages, topic.publish, *sink_tables).awaitTermination()


def run_pipeline(dataset: Dataset, settings: Settings) -> DataFrame:
    """Update the dimension, publish the requests, compute their metrics and return the latest values.

    Reruns ingest only newly added request files and are otherwise idempotent.
    """
    if not settings.metrics_table:
        raise ValueError(
            "set METRICS_TABLE: the latest values are read from that table"
        )
    spark = dataset.spark
    updates = dataset.read("agent_type_updates")
    agent_types = dataset.read("agent_types")
    update_dimension(settings.dimension(spark), updates, initial=agent_types)
    publish_new_requests(dataset, settings)
    start_metrics_job(spark, replace(settings, trigger_seconds=0)).awaitTermination()

    stored_metrics = metrics_table(spark, settings.metrics_table, settings.pair).read()
    records = stored_metrics.withColumn("arrival", F.struct(*WINDOW_KEY))
    history = checkpointed(
        dashboard.get_latest_records(records, settings.dashboard_maxlen)
    )
    return dashboard.latest_values(
        dashboard.View().apply(history), settings.pair.metrics
    )
