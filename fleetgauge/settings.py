"""Job settings. Each is read from the environment variable of the same name in uppercase."""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import SparkSession

from fleetgauge.schemas import (
    CONSOLE_ROWS,
    WATERMARK_DELAY_SECONDS,
    HISTORY_SIZE,
    LATENCY_AND_CALLS,
    TOPIC_PARTITIONS,
    MetricPair,
)
from fleetgauge.sources.dimension import DatabaseDimension, Dimension, FileDimension
from fleetgauge.sources.topics import Console, FolderTopic, KafkaTopic, Sink, Topic

_MINIMUMS = {
    "topic_partitions": 1,
    "window_minutes": 1,
    "max_out_of_orderness_sec": 0,
    "partition_lag_sec": 0,
    "console_rows": 1,
    "dashboard_maxlen": 1,
    "trigger_seconds": 0,
    "parallelism": 0,
}


@dataclass(frozen=True)
class Settings:
    """Job configuration. Topic settings with a slash are directories; others are Kafka topics."""

    kafka_broker: str = "localhost:9092"
    # Additional Kafka client options as a JSON object. May contain credentials.
    kafka_options: str = field(default="{}", repr=False)
    # Consumer groups for TOPIC_IN and TOPIC_OUT respectively. Each tracks its own offsets.
    consumer_group: str = ""
    dashboard_group: str = ""
    topic_in: str = "agent_events"
    topic_out: str = "agent_metrics"
    topic_partitions: int = TOPIC_PARTITIONS
    # Secondary sink for the metrics job: "console", a topic, or empty to disable.
    echo_to: str = "console"
    console_rows: int = CONSOLE_ROWS
    # Directory where finalized windows are also written as typed rows; empty to disable.
    metrics_table: str = ""

    averaged_field: str = LATENCY_AND_CALLS.averaged
    median_field: str = LATENCY_AND_CALLS.median
    window_minutes: int = 1
    max_out_of_orderness_sec: int = WATERMARK_DELAY_SECONDS
    # How far a topic partition may lag behind the fastest one before its events are dropped.
    partition_lag_sec: int = 0
    label_zone: str = "UTC"
    dashboard_maxlen: int = HISTORY_SIZE

    # Dimension table location: a path, a JDBC URL, or empty to use the PostgreSQL settings below.
    agent_types: str = ""
    pg_host: str = "localhost"
    pg_port: int = 5432
    pg_db: str = "agentsdb"
    pg_user: str = ""
    pg_password: str = field(default="", repr=False)

    # Streaming checkpoint root, with one subdirectory per job; empty to use spark.checkpoint.dir.
    checkpoint_dir: str = ""
    # Micro-batch trigger interval. With 0, a stream processes all available input and stops.
    trigger_seconds: int = 5
    # Number of shuffle and state partitions for the CLI session; 0 keeps Spark's own setting.
    parallelism: int = 0

    def __post_init__(self) -> None:
        for name, minimum in _MINIMUMS.items():
            if getattr(self, name) < minimum:
                raise ValueError(f"{name.upper()} must be at least {minimum}")
        try:
            ZoneInfo(self.label_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(
                f"LABEL_ZONE {self.label_zone!r} is no time zone"
            ) from None
        field_names = {"type_id", "event_time", *self.pair}
        if len(field_names) < 4 or not all(
            re.fullmatch("[a-z][a-z0-9_]*", key) for key in field_names
        ):
            raise ValueError(
                "AVERAGED_FIELD and MEDIAN_FIELD must name two fields of their own"
            )
        self._client_options()

    @property
    def pair(self) -> MetricPair:
        return MetricPair(self.averaged_field, self.median_field)

    @property
    def watermark_seconds(self) -> int:
        """The watermark delay, relative to the maximum event time."""
        return self.max_out_of_orderness_sec + self.partition_lag_sec

    @classmethod
    def from_env(cls, environment: Mapping[str, str] = os.environ) -> "Settings":
        values = {}
        for setting in fields(cls):
            env_var = setting.name.upper()
            if env_var in environment:
                try:
                    values[setting.name] = setting.type(environment[env_var])
                except ValueError:
                    raise ValueError(f"{env_var} must be a whole number") from None
        return cls(**values)

    def topic(self, spark: SparkSession, name_or_path: str, group: str = "") -> Topic:
        """Return a file-backed or Kafka topic. A slash, illegal in topic names, indicates a path."""
        if "/" in name_or_path:
            return FolderTopic(spark, name_or_path, self.topic_partitions)
        return KafkaTopic(
            spark, self.kafka_broker, name_or_path, group, self._client_options()
        )

    def event_topic(self, spark: SparkSession) -> Topic:
        return self.topic(spark, self.topic_in, self.consumer_group)

    def metrics_topic(self, spark: SparkSession) -> Topic:
        return self.topic(spark, self.topic_out, self.dashboard_group)

    def console(self) -> Console:
        return Console(self.console_rows)

    def metric_sinks(self, spark: SparkSession) -> list[Sink]:
        """Return the metrics topic, followed by the secondary sink if one is configured."""
        sinks: list[Sink] = [self.metrics_topic(spark)]
        if self.echo_to == "console":
            sinks.append(self.console())
        elif self.echo_to:
            sinks.append(self.topic(spark, self.echo_to))
        return sinks

    def dimension(self, spark: SparkSession) -> Dimension:
        if self.agent_types and not self.agent_types.startswith("jdbc:"):
            return FileDimension(spark, self.agent_types)
        url = (
            self.agent_types
            or f"jdbc:postgresql://{self.pg_host}:{self.pg_port}/{self.pg_db}"
        )
        properties = {"user": self.pg_user, "password": self.pg_password}
        if url.startswith("jdbc:postgresql:"):
            properties["driver"] = "org.postgresql.Driver"
        non_empty_properties = {
            key: value for key, value in properties.items() if value
        }
        return DatabaseDimension(spark, url, non_empty_properties)

    def _client_options(self) -> dict[str, str]:
        try:
            return {
                key: str(value) for key, value in json.loads(self.kafka_options).items()
            }
        except (ValueError, AttributeError):
            raise ValueError("KAFKA_OPTIONS must be a JSON object") from None
