"""Streams that update the dashboard's serving tables from the metrics topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.dashboard import last_per_group, get_latest_records
from fleetgauge.operators.dated_records import DATED_SCHEMA, parse_dated_records
from fleetgauge.operators.decoding import parse_metric_records
from fleetgauge.schemas import ARRIVAL_FIELD, HISTORY_SIZE, METRIC_COLUMNS
from fleetgauge.sources.stored import Delivery, SnapshotTable
from fleetgauge.streaming.runner import Runner

_HISTORY_SCHEMA = (
    "partition_no bigint, offset_no bigint, time_label string, type_name string, "
    f"avg_latency_ms double, median_tool_calls_count double, {ARRIVAL_FIELD}, recency int"
)


def history_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table of recent records, where ``recency`` is 1 for the latest arrival."""
    return SnapshotTable(spark, output, _HISTORY_SCHEMA)


def current_values_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table holding each type name's latest window metrics and total record count."""
    return SnapshotTable(spark, output, f"{DATED_SCHEMA}, records_seen bigint")


def start_recent_history(
    messages: DataFrame, output: str, runner: Runner, size: int = HISTORY_SIZE
) -> StreamingQuery:
    """Maintain the latest ``size`` records by arrival order."""
    table = history_table(messages.sparkSession, output)

    def update_history(batch_df: DataFrame, batch: Delivery) -> None:
        existing_df = table.read().drop("recency")
        history = get_latest_records(
            existing_df.union(batch_df.select(*existing_df.columns)), size
        )
        recency = F.row_number().over(Window.orderBy(F.desc("arrival")))
        table.replace(history.withColumn("recency", recency), batch)

    return runner.into_table(parse_metric_records(messages), table, update_history)


def start_current_values(
    messages: DataFrame, output: str, runner: Runner, zone: str = "UTC"
) -> StreamingQuery:
    """Maintain the latest window per type name. Replaying an older window does not overwrite it."""
    table = current_values_table(messages.sparkSession, output)

    def upsert_current_values(batch_df: DataFrame, batch: Delivery) -> None:
        existing_df = table.read()
        current_values = last_per_group(
            existing_df.union(
                batch_df.withColumn("records_seen", F.lit(1)).select(
                    *existing_df.columns
                )
            ),
            keys=["type_name"],
            columns=["window_start", *METRIC_COLUMNS, "arrival"],
            extra=[F.sum("records_seen").alias("records_seen")],
            order=F.struct("window_start", "arrival"),
        )
        table.replace(current_values, batch)

    return runner.into_table(
        parse_dated_records(messages, zone), table, upsert_current_values
    )
