"""Metric records with full window timestamps inferred from their ``HH:MM`` labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.instants import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    latest_occurrence,
    seconds_between,
    utc_date,
)
from fleetgauge.operators.dashboard import (
    filter_top_values,
    last_per_group,
    messages_per_minute,
)
from fleetgauge.operators.decoding import parse_metric_records
from fleetgauge.schemas import ARRIVAL_FIELD, METRIC_COLUMNS, RECENT_LABELS
from fleetgauge.sources.stored import SnapshotTable
from fleetgauge.sources.workspace import checkpointed, staging_area

DATED_KEY = ("window_start", "type_name")
DATED_SCHEMA = (
    "window_start timestamp, type_name string, avg_latency_ms double, "
    f"median_tool_calls_count double, {ARRIVAL_FIELD}"
)


def parse_dated_records(messages: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse well-formed records, dating each by its label's last occurrence in ``time_zone`` as of arrival."""
    window_start = latest_occurrence("time_label", "broker_ts", time_zone)
    return parse_metric_records(messages).withColumn("window_start", window_start)


def recent_windows(
    messages: DataFrame, num_windows: int = RECENT_LABELS, time_zone: str = "UTC"
) -> DataFrame:
    """The current values of the ``count`` latest windows, across midnight too.

    A window never starts after its record arrives. So if the topic's tail alone holds enough
    windows that start within it, no earlier message matters and none is decoded.
    """
    tail_minute = (
        messages_per_minute(messages, 4 * max(num_windows, 0))
        .agg(F.min("minute"))
        .first()[0]
    )
    if tail_minute is not None:
        tail_start = F.timestamp_seconds(F.lit(tail_minute * MINUTE))
        tail = parse_dated_records(
            messages.filter(F.col("broker_ts") >= tail_start), time_zone
        )
        latest = checkpointed(
            last_per_group(tail.filter(F.col("window_start") >= tail_start), DATED_KEY)
        )
        if latest.select("window_start").distinct().count() >= num_windows:
            return filter_top_values(latest, "window_start", num_windows)
    latest = checkpointed(
        last_per_group(parse_dated_records(messages, time_zone), DATED_KEY)
    )
    return filter_top_values(latest, "window_start", num_windows)


def find_conflicts(records: DataFrame) -> DataFrame:
    """Return each window and type name reported with more than one distinct pair of metric values."""
    return (
        records.groupBy(*DATED_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(*METRIC_COLUMNS).alias("version_count"),
            F.min("avg_latency_ms").alias("min_avg_latency_ms"),
            F.max("avg_latency_ms").alias("max_avg_latency_ms"),
        )
        .filter(F.col("version_count") > 1)
    )


def compute_publishing_delays(records: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Compute hourly statistics on the delay from window end to first record, and on republished records."""
    delay = seconds_between(
        add_seconds("window_start", window_minutes * MINUTE), "broker_ts"
    )
    return (
        records.groupBy(*DATED_KEY)
        .agg(
            F.min(delay).alias("first"),
            F.max(delay).alias("last"),
            F.count("*").alias("n"),
        )
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("window_count"),
            F.sum(F.col("n") - 1).alias("repeat_count"),
            F.avg("first").alias("mean_delay_seconds"),
            F.max("first").alias("max_delay_seconds"),
            F.max("last").alias("settled_after_seconds"),
        )
    )


class DatedMetricsTable:
    """A stored table with the current values of every window and name.

    A row remembers the arrival of its record and yields only to a later one. Loads can therefore be
    merged in any order and any number of times.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{DATED_SCHEMA}, created_ts timestamp, window_date date"
        self._table = SnapshotTable(spark, path, schema, partition_by="window_date")

    def merge(self, messages: DataFrame, time_zone: str = "UTC") -> None:
        """Upsert the messages in one batch per arrival date, committing each batch separately.

        All batches are decoded in one pass. Each batch rewrites only the date partitions it affects.
        """
        records = parse_dated_records(messages, time_zone).withColumns(
            {"created_ts": F.col("broker_ts"), "load_date": utc_date("broker_ts")}
        )
        with staging_area(messages.sparkSession) as stage:
            batches = stage(_get_latest_records(records, "load_date"))
            affected_partitions = (
                batches.groupBy("load_date").agg(F.collect_set("window_date")).collect()
            )
            for load_date, window_dates in sorted(affected_partitions):
                self._table.merge(
                    batches.filter(F.col("load_date") == F.lit(str(load_date))).drop(
                        "load_date"
                    ),
                    lambda existing, changes: _get_latest_records(
                        existing.unionByName(changes)
                    ),
                    partitions=window_dates,
                )

    def read(self) -> DataFrame:
        updated_ts = F.col("arrival.broker_ts").alias("updated_ts")
        return self._table.read().select(
            *DATED_KEY, *METRIC_COLUMNS, "created_ts", updated_ts
        )


def _get_latest_records(records: DataFrame, *extra_keys: str) -> DataFrame:
    created_ts = F.min("created_ts").alias("created_ts")
    latest = last_per_group(
        records, [*extra_keys, *DATED_KEY], [*METRIC_COLUMNS, "arrival"], [created_ts]
    )
    return latest.withColumn("window_date", utc_date("window_start"))
