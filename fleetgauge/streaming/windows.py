"""Event-time windows over streams of valid events. Each window is appended once, when it closes.

Events are included while their window is open and dropped as late afterwards. Unregistered types
are filtered out after aggregation, because their events must also advance the watermark.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.instants import MINUTE, add_seconds
from fleetgauge.functions.numbers import exact_mean, round_tenths
from fleetgauge.operators.metrics import (
    merge_histograms,
    aggregate_to_histogram,
    compute_histogram_metrics,
    join_type_names,
)
from fleetgauge.operators.validation import filter_registered, with_type_name
from fleetgauge.schemas import (
    WATERMARK_DELAY_SECONDS,
    LATENCY_AND_CALLS,
    SLOW_THRESHOLD_MS,
    WINDOW_KEY,
    MetricPair,
)
from fleetgauge.sources.stored import AppendTable, Delivery
from fleetgauge.sources.workspace import cached
from fleetgauge.streaming import clock
from fleetgauge.streaming.runner import Runner

SLIDING_SCHEMA = (
    "window_start timestamp, type_id bigint, event_count bigint, "
    "avg_latency_ms double, median_tool_calls_count double"
)
APPROXIMATE_SCHEMA = (
    "window_start timestamp, type_id bigint, type_name string, event_count bigint, "
    "avg_latency_ms double, approx_median_tool_calls double"
)
ROLLUP_SCHEMA = (
    "hour_start timestamp, type_id bigint, event_count bigint, mean_latency_ms double, "
    "active_minutes int, peak_minute_count bigint, worst_minute_ms double"
)
ALERT_SCHEMA = (
    "type_id bigint, slow_since timestamp, alert_ts timestamp, type_name string, "
    "event_count bigint, mean_latency_ms double"
)
SESSION_SCHEMA = (
    "type_id bigint, session_start timestamp, session_end timestamp, event_count bigint, "
    "mean_latency_ms double, total_tool_calls bigint"
)

_BINS_PER_TASK = 50_000


def build_closed_window_histograms(
    events: DataFrame,
    minutes: int,
    bound_seconds: int,
    pair: MetricPair = LATENCY_AND_CALLS,
) -> DataFrame:
    """Build histograms over tumbling windows. All bins of a window are emitted in one micro-batch.

    State holds two counters per window, type and distinct value of the median column, regardless
    of event volume.
    """
    return _with_window_start(
        _build_watermarked_histograms(events, minutes, bound_seconds, pair)
    )


def finalize_windows(
    histograms: DataFrame,
    write_metrics: Callable[[DataFrame], None],
    pair: MetricPair = LATENCY_AND_CALLS,
) -> None:
    """Compute and write metrics from a micro-batch's closed-window histograms, if there are any.

    Adaptive query execution does not apply to stateful streams, so the number of partitions, and
    therefore output files, is derived from the bin count. Each type's windows are written in order
    because consumers treat its last record as the latest.
    """
    with cached(histograms):
        # Unlike isEmpty, count evaluates every partition, which the state store needs to commit.
        if num_partitions := math.ceil(histograms.count() / _BINS_PER_TASK):
            window_metrics = compute_histogram_metrics(
                histograms.repartition(num_partitions, *WINDOW_KEY), pair=pair
            )
            write_metrics(
                window_metrics.repartition(
                    num_partitions, "type_id"
                ).sortWithinPartitions(*WINDOW_KEY)
            )


def start_sliding_metrics(
    events: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
    minutes: int = 5,
) -> StreamingQuery:
    """Compute mean latency and median tool calls over windows of ``minutes``, sliding every minute.

    Overlapping windows are merged from closed one-minute histograms to avoid duplicating events.
    """
    table = AppendTable(events.sparkSession, output)
    group_keys = [clock.window("window", minutes, 1), "type_id"]
    histograms = merge_histograms(
        _build_watermarked_histograms(events, 1, bound_seconds), group_keys
    )

    def append_metrics(batch_df: DataFrame, batch: Delivery) -> None:
        finalize_windows(
            batch_df,
            lambda window_metrics: table.append(
                filter_registered(window_metrics, types), batch
            ),
        )

    return runner.for_each_delivery(
        _with_window_start(histograms), append_metrics, table
    )


def start_approximate_metrics(
    events: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
    minutes: int = 1,
    accuracy: int = 250,
) -> StreamingQuery:
    """Compute window metrics with an approximate median (relative rank error ``1 / accuracy``)."""
    approx_median = F.percentile_approx("tool_calls_count", 0.5, accuracy).cast(
        "double"
    )
    window_metrics = (
        clock.with_clock(events, bound_seconds)
        .groupBy(clock.window("clock", minutes), "type_id")
        .agg(
            F.count("*").alias("event_count"),
            round_tenths(exact_mean("latency_ms")).alias("avg_latency_ms"),
            approx_median.alias("approx_median_tool_calls"),
        )
    )
    return runner.into_parquet(
        join_type_names(_with_window_start(window_metrics), types), output
    )


def start_hourly_rollup(
    events: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Roll up closed one-minute windows by hour, with peak per-minute count and mean latency."""
    hourly_metrics = (
        _aggregate_minute_totals(events, bound_seconds)
        .groupBy(clock.window("window", 60), "type_id")
        .agg(
            F.sum("n").alias("event_count"),
            (F.sum("total") / F.sum("n")).alias("mean_latency_ms"),
            F.count("*").cast("int").alias("active_minutes"),
            F.max("n").alias("peak_minute_count"),
            F.max(F.col("total") / F.col("n")).alias("worst_minute_ms"),
        )
    )
    rollup = filter_registered(hourly_metrics, types).select(
        _window_start().alias("hour_start"), "*"
    )
    return runner.into_parquet(rollup.drop("window"), output)


def start_slow_type_alerts(
    events: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
    slow_ms: float = SLOW_THRESHOLD_MS,
    run_minutes: int = 3,
) -> StreamingQuery:
    """Emit one alert per run of consecutive slow minutes, once its first ``run_minutes`` have closed.

    A run starts exactly where a window of ``run_minutes + 1`` minutes is slow in every minute but
    the first. A sliding aggregation therefore detects each run once, without custom state.
    """
    slow_minutes = (
        _aggregate_minute_totals(events, bound_seconds)
        .filter(F.col("total") / F.col("n") > slow_ms)
        .withColumn("minute", _window_start())
    )
    run_starts = (
        slow_minutes.groupBy(clock.window("window", run_minutes + 1, 1), "type_id")
        .agg(
            F.count("*").alias("slow_minutes"),
            F.min("minute").alias("slow_since"),
            F.sum("n").alias("event_count"),
            (F.sum("total") / F.sum("n")).alias("mean_latency_ms"),
        )
        .filter(
            (F.col("slow_minutes") == run_minutes)
            & (F.col("slow_since") > _window_start())
        )
    )
    alerts = with_type_name(run_starts, types).select(
        "type_id",
        "slow_since",
        add_seconds("slow_since", run_minutes * MINUTE).alias("alert_ts"),
        "type_name",
        "event_count",
        "mean_latency_ms",
    )
    return runner.into_parquet(alerts, output)


def start_activity_sessions(
    events: DataFrame,
    types: DataFrame,
    output: str,
    runner: Runner,
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
    gap_seconds: int = 60,
) -> StreamingQuery:
    """Sessionize each type's events, splitting on more than ``gap_seconds`` of inactivity.

    The runner configures Spark to merge sessions within each partition before the shuffle.
    """
    sessions = (
        clock.with_clock(events, bound_seconds)
        .groupBy("type_id", F.session_window("clock", f"{gap_seconds} seconds"))
        .agg(
            F.count("*").alias("event_count"),
            exact_mean("latency_ms").alias("mean_latency_ms"),
            F.sum("tool_calls_count").alias("total_tool_calls"),
        )
    )
    registered_sessions = filter_registered(sessions, types).select(
        "type_id",
        clock.event_time("session_window.start").alias("session_start"),
        clock.event_time("session_window.end").alias("session_end"),
        "event_count",
        "mean_latency_ms",
        "total_tool_calls",
    )
    return runner.into_parquet(registered_sessions, output)


def _build_watermarked_histograms(
    events: DataFrame,
    minutes: int,
    bound_seconds: int,
    pair: MetricPair = LATENCY_AND_CALLS,
) -> DataFrame:
    watermarked_events = clock.with_clock(events, bound_seconds)
    return aggregate_to_histogram(
        watermarked_events, [clock.window("clock", minutes), "type_id"], pair
    )


def _aggregate_minute_totals(events: DataFrame, bound_seconds: int) -> DataFrame:
    return (
        clock.with_clock(events, bound_seconds)
        .groupBy(clock.window("clock", 1), "type_id")
        .agg(F.count("*").alias("n"), F.sum("latency_ms").alias("total"))
    )


def _window_start() -> Column:
    return clock.event_time("window.start")


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", _window_start()).drop("window")
