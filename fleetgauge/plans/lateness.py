"""Queries for dropped late data, window close delays and watermark tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import lateness
from fleetgauge.operators.metrics import join_type_names
from fleetgauge.operators.validation import filter_registered
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.schemas import WATERMARK_DELAY_SECONDS


def late_requests(
    spark: SparkSession, data_dir: str, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return requests that a streaming run drops for arriving after their minute window closed."""
    columns = ("type_id", "event_ts", "received_ts", "latency_ms", "tool_calls_count")
    requests = Telemetry(spark, data_dir).valid_requests().select(*columns)
    return lateness.find_late_requests(requests, bound_seconds)


def on_time_metrics(
    spark: SparkSession, data_dir: str, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Compute the metrics a streaming run would emit, excluding late requests and open windows."""
    telemetry = Telemetry(spark, data_dir)
    window_metrics = lateness.compute_on_time_metrics(
        telemetry.valid_requests(), bound_seconds
    )
    return join_type_names(window_metrics, telemetry.types())


def late_data_impact(
    spark: SparkSession, data_dir: str, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Compare streaming and complete metrics for every window that dropped late requests."""
    telemetry = Telemetry(spark, data_dir)
    affected_windows = lateness.compute_late_data_impact(
        telemetry.valid_requests(), bound_seconds
    )
    return filter_registered(affected_windows, telemetry.types())


def window_close_times(
    spark: SparkSession, data_dir: str, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Report when the watermark closed each minute window, and thus how long its results took."""
    return lateness.compute_window_close_delays(
        Telemetry(spark, data_dir).valid_requests(), bound_seconds
    )


def watermark_bound_sweep(
    spark: SparkSession,
    data_dir: str,
    bounds: Sequence[int] = (0, 3, 20, 60, 90, 300, 1800),
) -> DataFrame:
    """Report the requests and windows that would be lost under each candidate watermark delay."""
    return lateness.sweep_watermark_bounds(
        Telemetry(spark, data_dir).valid_requests(), bounds
    )


def fast_clock_damage(
    spark: SparkSession, data_dir: str, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Count requests per hour that were dropped only because clock skew advanced the watermark."""
    return lateness.count_clock_skew_drops(
        Telemetry(spark, data_dir).valid_requests(), bound_seconds
    )


def arrival_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type's requests in predefined buckets of delay from event time to arrival."""
    return lateness.count_by_delay_band(Telemetry(spark, data_dir).requests())
