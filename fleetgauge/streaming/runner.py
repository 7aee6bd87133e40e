"""Start streaming queries with a checkpoint location, trigger and sink."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.settings import Settings
from fleetgauge.sources.files import HadoopFileSystem
from fleetgauge.sources.stored import AppendTable, Delivery, SnapshotTable
from fleetgauge.sources.workspace import is_local, session_defaults

BatchHandler = Callable[[DataFrame, Delivery], None]
Table = AppendTable | SnapshotTable


@dataclass(frozen=True)
class Runner:
    """Starts queries from ``checkpoint``. With no trigger interval, they process the backlog and stop."""

    checkpoint: str
    trigger_seconds: int = 0

    @classmethod
    def for_job(
        cls, spark: SparkSession, settings: Settings, job_name: str, *job_config: object
    ) -> "Runner":
        """Create a runner that reuses its checkpoint when restarted with the same ``job_config``.

        ``job_config`` holds the values that checkpointed state depends on, such as inputs, outputs
        and window size. Changing any of them starts a new checkpoint rather than resuming from
        incompatible state.
        """
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        root = settings.checkpoint_dir or (
            shared_dir and f"{shared_dir}/fleetgauge-streams"
        )
        if not root:
            raise ValueError(
                "set CHECKPOINT_DIR or spark.checkpoint.dir, or progress would be lost"
            )
        digest = hashlib.sha256(repr(job_config).encode()).hexdigest()[:12]
        return cls(f"{root}/{job_name}-{digest}", settings.trigger_seconds)

    def into_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics.

        A new checkpoint cannot reuse another query's output directory, because Spark would skip
        the batch IDs already committed there.
        """
        spark = stream.sparkSession
        is_new_checkpoint = not HadoopFileSystem(spark, self.checkpoint).exists(
            f"{self.checkpoint}/metadata"
        )
        if is_new_checkpoint and HadoopFileSystem(spark, path).last_name(
            f"{path}/_spark_metadata/[0-9]*"
        ):
            raise RuntimeError(f"{path} belongs to a stream with another checkpoint")
        return self._start(
            spark, stream.writeStream.format("parquet").option("path", path)
        )

    def for_each_delivery(
        self, stream: DataFrame, handler: BatchHandler, *output_tables: Table
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch. The last batch may be replayed after a crash.

        The query fails before writing if any of ``output_tables`` was written under a different
        checkpoint, because it would reprocess the input and write duplicates.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            for table in output_tables:
                table.require_only(query_id)
            handler(batch_df, Delivery(query_id, batch_id))

        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(process_batch)
        )

    def into_table(
        self,
        stream: DataFrame,
        table: Table,
        handler: BatchHandler,
        *other_tables: Table,
    ) -> StreamingQuery:
        """Run a stateless query whose handler stores its state in ``table`` and commits to it last.

        Micro-batches already committed to ``table`` are skipped.
        """

        def process_if_uncommitted(batch_df: DataFrame, batch: Delivery) -> None:
            if not table.has(batch):
                handler(batch_df, batch)

        return self.for_each_delivery(
            stream, process_if_uncommitted, table, *other_tables
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_seconds:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with session_defaults(spark, _stream_defaults(spark)):
            return writer.start(checkpointLocation=self.checkpoint)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset session config keys. A query copies them when it starts."""
    # Session windows are shuffled by type only. Merging them within each partition first avoids
    # sending all events of a hot type to a single task.
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
