"""Queries that publish to, consume from and audit the event topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import jobs
from fleetgauge.functions.instants import HOUR, period_index
from fleetgauge.operators import topic_health
from fleetgauge.operators.archive import TARGET_FILE_BYTES, EventArchive
from fleetgauge.operators.decoding import parse_well_formed_events
from fleetgauge.operators.encoding import encode_request_messages
from fleetgauge.operators.validation import with_type_name
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.schemas import (
    EVENT_COLUMNS,
    IDLE_SECONDS,
    MESSAGE_KEY,
    TOPIC_PARTITIONS,
)
from fleetgauge.sources.dimension import FileDimension
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.sources.workspace import checkpointed, new_work_folder

RETAINED_FROM = date(2025, 10, 24)


def publish_requests(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish every collected request as a keyed JSON message, and return the topic's messages."""
    topic = FolderTopic(
        spark, output or new_work_folder(spark, "event-topic"), partitions
    )
    topic.publish(
        encode_request_messages(Telemetry(spark, data_dir).read("agent_requests"))
    )
    payload = F.from_json(
        "msg_value", "event_time string, latency_ms int, tool_calls_count int"
    )
    return (
        topic.read()
        .withColumn("payload", payload)
        .select("msg_key", "msg_value", "payload.*")
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event fields leniently into typed rows, dropping a message if any field fails."""
    messages = Telemetry(spark, data_dir).read("event_messages")
    return parse_well_formed_events(messages).select(*MESSAGE_KEY, *EVENT_COLUMNS)


def quarantine_events(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Quarantine the messages that the metrics job rejects, by reason, for inspection and replay."""
    telemetry = Telemetry(spark, data_dir)
    output = output or new_work_folder(spark, "quarantine")
    return jobs.quarantine(telemetry.read("event_messages"), telemetry.types(), output)


def redrive_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, apply dimension updates, and redrive dead letters that are now valid."""
    telemetry = Telemetry(spark, data_dir)
    work_dir = new_work_folder(spark, "redrive")
    archive = EventArchive(spark, f"{work_dir}/archive")
    archive.add(telemetry.read("event_messages"), telemetry.types())
    dimension = FileDimension(spark, f"{work_dir}/agent_types")
    jobs.update_dimension(
        dimension, telemetry.read("agent_type_updates"), initial=telemetry.types()
    )
    archive.redrive(dimension.read())
    return archive.once_rejected()


def maintain_event_archive(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = RETAINED_FROM,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Archive the topic in hourly files, expire dates before ``cut_off`` and compact the rest."""
    telemetry = Telemetry(spark, data_dir)
    archive = EventArchive(spark, new_work_folder(spark, "archive"))
    archive.add(
        telemetry.read("event_messages"),
        telemetry.types(),
        lot=period_index("broker_ts", HOUR),
    )
    inventory_before = checkpointed(archive.inventory()).alias("before")
    archive.maintain(cut_off, target_bytes)
    return inventory_before.join(
        archive.inventory().alias("after"), "event_date", "left"
    ).select(
        "event_date",
        F.when(F.col("event_date") < F.lit(cut_off), "expired")
        .otherwise("kept")
        .alias("status"),
        F.col("before.rows").alias("rows_before"),
        F.zeroifnull("after.rows").alias("rows_after"),
        F.zeroifnull("after.latency_sum_ms").alias("latency_sum_ms"),
        F.col("before.files").alias("files_before"),
        F.zeroifnull("after.files").alias("files_after"),
    )


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid requests with ``type_name``, which is null for unregistered types."""
    telemetry = Telemetry(spark, data_dir)
    enriched = with_type_name(telemetry.valid_requests(), telemetry.types(), "left")
    return enriched.select(
        "type_id", "type_name", "event_ts", "latency_ms", "tool_calls_count"
    )


def hourly_ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, invalid, unknown-type and accepted messages per hour."""
    telemetry = Telemetry(spark, data_dir)
    return topic_health.compute_ingest_funnel(
        telemetry.read("event_messages"), telemetry.types()
    )


def unknown_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unregistered type ids that send events, and the windows lost as a result."""
    telemetry = Telemetry(spark, data_dir)
    return topic_health.summarize_unknown_types(telemetry.events(), telemetry.types())


def resent_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads. Events have no id, so every copy counts in the metrics."""
    return topic_health.find_duplicate_payloads(
        Telemetry(spark, data_dir).read("event_messages")
    )


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly message counts with approximate distinct counts to detect retry storms."""
    messages = Telemetry(spark, data_dir).read("event_messages")
    return topic_health.estimate_distinct_payloads(messages)


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, missing offsets and mismatched or null keys per event topic partition."""
    return topic_health.summarize_partition_health(
        Telemetry(spark, data_dir).read("event_messages")
    )


def missing_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the event topic and when they occurred, to trace lost messages."""
    return topic_health.find_offset_gaps(
        Telemetry(spark, data_dir).read("event_messages")
    )


def idle_partition_spells(
    spark: SparkSession, data_dir: str, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Report how often and for how long each event topic partition exceeds the idle timeout."""
    return topic_health.summarize_idle_periods(
        Telemetry(spark, data_dir).read("event_messages"), idle_seconds
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload fields by day and JSON type to detect schema drift between producers."""
    return topic_health.profile_payload_fields(
        Telemetry(spark, data_dir).read("event_messages")
    )
