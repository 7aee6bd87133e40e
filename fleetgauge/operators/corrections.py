"""A persisted table of window metrics that supports exact corrections from late-arriving events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.instants import utc_date
from fleetgauge.operators.metrics import (
    merge_histograms,
    aggregate_to_histogram,
    compute_histogram_metrics,
    with_window,
)
from fleetgauge.operators.validation import with_type_name
from fleetgauge.schemas import METRIC_COLUMNS, WINDOW_KEY
from fleetgauge.sources.stored import Delivery, SnapshotTable
from fleetgauge.sources.workspace import staging_area

_SCHEMA = (
    "window_start timestamp, type_id bigint, type_name string, event_count bigint, "
    "avg_latency_ms double, median_tool_calls_count double, "
    "cells array<struct<value: int, n: bigint, total: bigint>>, "
    "first_load bigint, last_load bigint, event_date date"
)
_PUBLIC_COLUMNS = (*WINDOW_KEY, "type_name", "event_count", *METRIC_COLUMNS)
_RECEIVED = "requests by receipt"


class CorrectableMetrics:
    """Window metrics stored with their histograms, so corrections need not reread earlier events."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = WINDOW_KEY
    ):
        self.table = SnapshotTable(spark, path, _SCHEMA, partition_by="event_date")
        self._keys = list(keys)

    def add(self, histogram: DataFrame, batch: Delivery) -> None:
        """Merge histogram bins with type names, once per batch, and recompute only the affected windows.

        Negative counts retract events; a window with no remaining events is deleted.
        """
        batch_number = F.lit(batch.number).cast("bigint")
        changes = histogram.withColumns(
            {
                "first_load": batch_number,
                "last_load": batch_number,
                "event_date": utc_date("window_start"),
            }
        )
        self.table.merge(changes, self._upsert, batch)

    def read(self) -> DataFrame:
        return self.table.read().select(*_PUBLIC_COLUMNS)

    def add_received(self, requests: DataFrame, types: DataFrame) -> None:
        """Load the valid requests received after the table's high-water mark as one batch.

        The batch number is its maximum ``received_ts`` in microseconds. Requests with equal timestamps
        arrive together, so that number identifies exactly which requests have been loaded.
        """
        if (high_water_mark := self.table.last_delivery(_RECEIVED)) is not None:
            requests = requests.filter(
                F.col("received_ts") > F.timestamp_micros(F.lit(high_water_mark))
            )
        max_received_micros = F.max(F.unix_micros("received_ts")).alias("last")
        with staging_area(requests.sparkSession) as stage:
            histogram = stage(
                aggregate_to_histogram(
                    with_window(requests), WINDOW_KEY, extra=[max_received_micros]
                )
            )
            if (batch_number := histogram.agg(F.max("last")).first()[0]) is not None:
                self.add(
                    with_type_name(histogram.drop("last"), types),
                    Delivery(_RECEIVED, batch_number),
                )

    def read_with_status(self, since: datetime) -> DataFrame:
        """Return each window with its change ``status`` for batches received at or after ``since``."""
        since_micros = F.unix_micros(F.lit(since))
        status = (
            F.when(F.col("last_load") < since_micros, "kept")
            .when(F.col("first_load") >= since_micros, "inserted")
            .otherwise("corrected")
        )
        return self.table.read().select(*_PUBLIC_COLUMNS, status.alias("status"))

    def _upsert(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self._keys)
        unchanged = existing.join(changed_keys, self._keys, "left_anti")
        existing_bins = existing.join(changed_keys, self._keys, "left_semi").select(
            "*", F.inline("cells")
        )

        metadata_aggs = [
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        if "type_name" not in self._keys:
            metadata_aggs.append(F.max_by("type_name", "last_load").alias("type_name"))
        # Both sides are already histogram bins, so merging and ranking can share one shuffle by window.
        all_bins = changes.union(existing_bins.select(*changes.columns)).repartition(
            *self._keys
        )
        histogram = merge_histograms(all_bins, self._keys, metadata_aggs)
        bins_agg = F.collect_list(F.struct("value", "n", "total")).alias("cells")
        recomputed = compute_histogram_metrics(
            histogram.filter("n > 0"), self._keys, extra=[bins_agg, *metadata_aggs]
        )
        return unchanged.unionByName(
            recomputed.withColumn("event_date", utc_date("window_start"))
        )
