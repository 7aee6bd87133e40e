"""Log a consumer group's offset and lag for each topic partition."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.instants import seconds_between
from fleetgauge.sources.stored import AppendTable, Delivery
from fleetgauge.sources.workspace import staging_area
from fleetgauge.streaming.runner import Runner

_LOG_SCHEMA = (
    "consumer_group string, delivery_no bigint, partition_no bigint, message_count bigint, "
    "consumed_count bigint, next_offset bigint, lag_seconds double"
)
_LOG_KEY = ("delivery_no", "partition_no")


def progress_log_table(
    spark: SparkSession, output: str, consumer_group: str
) -> AppendTable:
    """Return a consumer group's progress log table. Multiple groups can share one ``output``."""
    return AppendTable(
        spark, f"{output}/group-{quote(consumer_group, safe='')}", _LOG_SCHEMA
    )


def start_progress_log(
    messages: DataFrame, output: str, runner: Runner, consumer_group: str
) -> StreamingQuery:
    """Append one row per batch for every partition seen so far, including idle partitions.

    Recorded messages may carry their own ``delivery_no`` and ``delivered_ts``. The recorded batches
    must arrive complete and in order, though one micro-batch may contain any number of them.
    Without these columns, each micro-batch is logged as one batch.
    """
    log_table = progress_log_table(messages.sparkSession, output, consumer_group)

    def append_progress(batch_df: DataFrame, batch: Delivery) -> None:
        if "delivery_no" not in batch_df.columns:
            batch_number = F.lit(batch.number + 1).cast("bigint")
            batch_df = batch_df.withColumns(
                {"delivery_no": batch_number, "delivered_ts": F.now()}
            )
        with staging_area(batch_df.sparkSession) as stage:
            batch_counts = stage(_aggregate_batch_counts(batch_df))
            if not batch_counts.isEmpty():
                entries = _build_next_log_entries(
                    log_table.read_last_commit(), batch_counts
                )
                log_table.append(
                    entries.select(F.lit(consumer_group).alias("consumer_group"), "*"),
                    batch,
                )

    return runner.into_table(
        messages.drop("msg_key", "msg_value"), log_table, append_progress
    )


def _aggregate_batch_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*_LOG_KEY).agg(
        F.count("*").alias("message_count"),
        (F.max("offset_no") + 1).alias("next_offset"),
        F.max(seconds_between("broker_ts", "delivered_ts")).alias("lag_seconds"),
    )


def _build_next_log_entries(
    previous_entries: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Build the next log entries, continuing the running totals of ``previous_entries``.

    Each partition's previous totals are carried in as a row with a null ``delivery_no``.
    """
    previous_totals = previous_entries.groupBy("partition_no").agg(
        F.max("consumed_count").alias("message_count"),
        F.max("next_offset").alias("next_offset"),
    )
    combined_counts = batch_counts.unionByName(
        previous_totals, allowMissingColumns=True
    )
    partition_batch_grid = (
        combined_counts.select("partition_no")
        .distinct()
        .withColumn(
            "deliveries", batch_counts.agg(F.collect_set("delivery_no")).scalar()
        )
        .select("partition_no", F.explode("deliveries").alias("delivery_no"))
    )
    cumulative_window = Window.partitionBy("partition_no").orderBy(
        F.asc_nulls_first("delivery_no")
    )
    return (
        combined_counts.unionByName(partition_batch_grid, allowMissingColumns=True)
        .groupBy(*_LOG_KEY)
        .agg(
            F.zeroifnull(F.sum("message_count")).alias("message_count"),
            F.sum(F.sum("message_count"))
            .over(cumulative_window)
            .alias("consumed_count"),
            F.max(F.max("next_offset")).over(cumulative_window).alias("next_offset"),
            F.max("lag_seconds").alias("lag_seconds"),
        )
        .dropna(subset=["delivery_no", "consumed_count"])
    )
