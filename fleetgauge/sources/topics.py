"""Message topics backed by a Kafka broker or a Parquet directory.

Both are read from the earliest message with ``schemas.MESSAGE_SCHEMA``. Both publish DataFrames
with ``msg_key``, ``msg_value`` and ``broker_ts`` columns.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgauge.schemas import CONSOLE_ROWS, MESSAGE_SCHEMA, TOPIC_PARTITIONS
from fleetgauge.sources.dataset import stream_parquet
from fleetgauge.sources.stored import AppendTable, Delivery

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used for recorded messages or in place of a broker."""

    spark: SparkSession
    path: str
    partitions: int = TOPIC_PARTITIONS

    @cached_property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path).drop("commit")

    def read_stream(self, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        # Declaring the commit column keeps the schema the same before and after the first commit.
        return stream_parquet(self.spark, self.path, f"{schema}, commit int").drop(
            "commit"
        )

    def publish(self, messages: DataFrame, batch: Delivery | None = None) -> None:
        """Append the messages exactly once per micro-batch, in a single Spark job.

        The topic partition is a column rather than a file, so all tasks can write a hot key without
        a shuffle. Offsets increase across writes but are not contiguous.
        """
        first_offset = self.table.notes().get("next_offset", 0)
        observation = Observation()
        records = messages.select(
            self._partition_no().alias("partition_no"),
            (F.monotonically_increasing_id() + first_offset).alias("offset_no"),
            "broker_ts",
            "msg_key",
            "msg_value",
        )
        next_offset = F.coalesce(F.max("offset_no") + 1, F.lit(first_offset)).alias(
            "next_offset"
        )
        self.table.append(
            records.observe(observation, next_offset), batch, lambda: observation.get
        )

    def _partition_no(self) -> Column:
        """Assign a partition by hashing the message key, or the payload if the key is null."""
        return F.pmod(F.xxhash64(F.coalesce("msg_key", "msg_value")), self.partitions)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``client_options`` are native Kafka client options, such as ``security.protocol``. If no consumer
    ``group`` is set, Spark generates one per query.
    """

    spark: SparkSession
    broker: str
    name: str
    group: str = ""
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        return {
            **self._client({"group.id": self.group} if self.group else {}),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # A hot key skews one topic partition; split its backlog across multiple tasks.
            "maxRecordsPerPartition": "1000000",
        }

    def sink_options(self) -> dict[str, str]:
        return {**self._client({"acks": "all"}), "topic": self.name}

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.format("kafka").load(**self.source_options()))

    def read_stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka").load(**self.source_options())
        )

    def publish(self, messages: DataFrame, batch: Delivery | None = None) -> None:
        """Publish the messages at least once: a micro-batch replayed after a crash is resent."""
        to_kafka(messages).write.format("kafka").save(**self.sink_options())

    def _client(self, defaults: Mapping[str, str]) -> dict[str, str]:
        options = {"bootstrap.servers": self.broker, **defaults, **self.client_options}
        return {f"kafka.{key}": value for key, value in options.items()}


@dataclass(frozen=True)
class Console:
    """A sink for monitoring a job. Prints up to ``max_rows`` payloads per batch, one per line."""

    max_rows: int = CONSOLE_ROWS

    def publish(self, messages: DataFrame, batch: Delivery | None = None) -> None:
        rows = messages.select("msg_value").take(self.max_rows + 1)
        for (payload,) in rows[: self.max_rows]:
            print(payload)
        if len(rows) > self.max_rows:
            log.warning(
                "only the first %d rows are shown; CONSOLE_ROWS sets that",
                self.max_rows,
            )


Topic = FolderTopic | KafkaTopic
Sink = Topic | Console


def with_topic_position(messages: DataFrame) -> DataFrame:
    """Add ``source`` and ``position`` columns holding each message's partition and offset."""
    partition = F.col("partition_no").cast("string")
    return messages.withColumns({"source": partition, "position": F.col("offset_no")})


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. The producer assigns partitions by key."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
