"""Streams that emit per-minute metrics immediately and correct them as late data arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.instants import HOUR, MINUTE, add_seconds
from fleetgauge.operators.corrections import CorrectableMetrics
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.operators.metrics import aggregate_to_histogram, with_window
from fleetgauge.operators.type_changes import (
    get_accepted_updates,
    build_name_history,
    join_name_as_of_event,
)
from fleetgauge.operators.validation import with_type_name
from fleetgauge.schemas import EVENT_COLUMNS, TYPE_UPDATE_SCHEMA, WINDOW_KEY
from fleetgauge.sources.stored import Delivery, SnapshotTable
from fleetgauge.sources.workspace import staging_area
from fleetgauge.streaming.runner import Runner

NAMED_WINDOW_KEY = (*WINDOW_KEY, "type_name")

_INGEST_STATE_SCHEMA = (
    f"update struct<{TYPE_UPDATE_SCHEMA}>, source string, position bigint"
)


def start_updating_metrics(
    requests: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
    grace_seconds: int = HOUR,
) -> StreamingQuery:
    """Upsert the one-minute windows affected by each micro-batch of valid requests.

    A request is included if it was received within ``grace_seconds`` of its window's end. This
    depends only on the request, not on a watermark, so batch boundaries and order do not matter.
    """
    metrics = CorrectableMetrics(requests.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, batch: Delivery) -> None:
        metrics.add(
            with_type_name(aggregate_to_histogram(batch_df, WINDOW_KEY), types), batch
        )

    deadline = add_seconds("window_start", MINUTE + grace_seconds)
    accepted_requests = with_window(requests).filter(F.col("received_ts") < deadline)
    metric_inputs = accepted_requests.select(
        *WINDOW_KEY, "latency_ms", "tool_calls_count"
    )
    return runner.into_table(metric_inputs, metrics.table, upsert_batch)


def start_renaming_metrics(
    requests: DataFrame,
    reread: Callable[[], DataFrame],
    updates: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
) -> StreamingQuery:
    """Compute per-minute metrics using the type name as of each valid request's event time.

    ``updates`` is also a stream, and ``types`` holds the initial names. An update may arrive after
    the requests it applies to. These are then retracted from the old name and added to the new one,
    using ``reread`` to load the same requests as a batch DataFrame. Both the streaming and batch
    inputs need a ``source`` column and a ``position`` that increases within each source. Source
    retention must cover the oldest request that an update can affect.
    """
    job = _ChangingDimensionMetrics(
        requests.sparkSession, reread, types, output, runner.checkpoint
    )
    combined_stream = requests.select(*EVENT_COLUMNS, "source", "position").unionByName(
        get_accepted_updates(updates).select(F.struct("*").alias("update")),
        allowMissingColumns=True,
    )
    return runner.into_table(combined_stream, job.intake, job.take, job.metrics.table)


class _ChangingDimensionMetrics:
    """Maintains the metrics and their ingest state.

    The state (``intake``) is stored with the checkpoint and holds all dimension updates and the
    highest processed position of each source.
    """

    def __init__(
        self,
        spark: SparkSession,
        reread: Callable[[], DataFrame],
        types: DataFrame,
        output: str,
        state_dir: str,
    ):
        self.metrics = CorrectableMetrics(spark, output, NAMED_WINDOW_KEY)
        self.intake = SnapshotTable(spark, f"{state_dir}/intake", _INGEST_STATE_SCHEMA)
        self._reread = reread
        initial_names = SnapshotTable(spark, f"{state_dir}/initial_names")
        if not initial_names.exists():
            initial_names.replace(types)
        self._types = initial_names.read()

    def take(self, batch_df: DataFrame, batch: Delivery) -> None:
        """Process a micro-batch. The metrics must be committed before the ingest state."""
        with staging_area(batch_df.sparkSession) as stage:
            previous_state = self.intake.read()
            batch_state = stage(_aggregate_ingest_state(batch_df))
            name_history = stage(
                build_name_history(
                    self._types, _extract_updates(previous_state.union(batch_state))
                )
            )
            histograms = _build_named_histogram(batch_df, name_history)
            if self.intake.exists() and not _extract_updates(batch_state).isEmpty():
                affected_requests = self._counted_before(
                    previous_state, stage(_extract_updates(batch_state))
                )
                previous_history = stage(
                    build_name_history(self._types, _extract_updates(previous_state))
                )
                retractions = _build_named_histogram(
                    affected_requests, previous_history
                ).withColumns({"n": -F.col("n"), "total": -F.col("total")})
                histograms = histograms.union(retractions).union(
                    _build_named_histogram(affected_requests, name_history)
                )
            self.metrics.add(histograms, batch)
            self.intake.replace(
                _aggregate_ingest_state(previous_state.union(batch_state)), batch
            )

    def _counted_before(self, ingest_state: DataFrame, updates: DataFrame) -> DataFrame:
        """Return requests from previous micro-batches whose type name the updates may change."""
        min_applied_ts = F.timestamp_micros(
            F.lit(updates.agg(F.unix_micros(F.min("applied_ts"))).first()[0])
        )
        recent_requests = self._reread().filter(F.col("event_ts") >= min_applied_ts)
        affected_requests = skew_safe_join(
            recent_requests, updates.select("type_id"), "type_id", "left_semi"
        )
        processed_positions = ingest_state.select(
            "source", F.col("position").alias("reached")
        )
        return skew_safe_join(affected_requests, processed_positions, "source").filter(
            "position <= reached"
        )


def _aggregate_ingest_state(df: DataFrame) -> DataFrame:
    return df.groupBy("update", "source").agg(F.max("position").alias("position"))


def _extract_updates(ingest_state: DataFrame) -> DataFrame:
    return ingest_state.dropna(subset="update").select("update.*")


def _build_named_histogram(requests: DataFrame, name_history: DataFrame) -> DataFrame:
    return aggregate_to_histogram(
        with_window(join_name_as_of_event(requests, name_history)), NAMED_WINDOW_KEY
    )
