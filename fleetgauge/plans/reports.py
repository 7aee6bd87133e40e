"""Diagnostic reports that supplement the two core metrics, on valid requests of registered types."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import concurrency, correlation, reports, series, summaries
from fleetgauge.operators.reports import DAY_KEY
from fleetgauge.operators.sampling import stratified_sample
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.schemas import SLOW_THRESHOLD_MS
from fleetgauge.sources.stored import SnapshotTable
from fleetgauge.sources.workspace import checkpointed, new_work_folder


def hourly_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per type and hour, which the average does not show."""
    return reports.compute_hourly_percentiles(Telemetry(spark, data_dir).requests())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per type and fleet-wide (rows with a null type id)."""
    return reports.estimate_daily_percentiles(Telemetry(spark, data_dir).requests())


def trailing_percentiles_from_summaries(
    spark: SparkSession, data_dir: str, output: str = "", hours: int = 24
) -> DataFrame:
    """Store hourly latency summaries per type and compute trailing percentiles from them."""
    table = SnapshotTable(spark, output or new_work_folder(spark, "latency-summaries"))
    table.replace(
        summaries.build_hourly_summaries(Telemetry(spark, data_dir).requests())
    )
    return summaries.compute_trailing_percentiles(
        table.read(), {"p50_ms": 50, "p95_ms": 95}, hours
    )


def tool_call_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request frequency and latency by type and tool call count."""
    return reports.compute_tool_call_distribution(Telemetry(spark, data_dir).requests())


def tool_call_latency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression per type to estimate the latency added by each tool call."""
    return reports.fit_tool_call_regression(Telemetry(spark, data_dir).requests())


def day_over_day_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each type's hourly traffic and latency with the same hour of the previous day."""
    return reports.compare_day_over_day(Telemetry(spark, data_dir).requests())


def slow_request_budget(
    spark: SparkSession,
    data_dir: str,
    slow_ms: int = SLOW_THRESHOLD_MS,
    allowed_share: float = 0.05,
) -> DataFrame:
    """Compute hourly and trailing 24-hour burn rates of each type's slow request budget."""
    return reports.compute_burn_rates(
        Telemetry(spark, data_dir).requests(), slow_ms, allowed_share
    )


def slowest_types_per_hour(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the slowest types per hour and compare them with the fleet-wide mean."""
    telemetry = Telemetry(spark, data_dir)
    return reports.rank_slowest_types(telemetry.requests(), telemetry.types(), count)


def slowest_requests_per_day(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the slowest requests per type and day."""
    return reports.rank_slowest_requests(Telemetry(spark, data_dir).requests(), count)


def daily_cost_and_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost and output tokens per type and day, with a running total of cost."""
    return reports.compute_daily_cost(Telemetry(spark, data_dir).requests())


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests per type and hour, for capacity planning."""
    return concurrency.hourly_peak_concurrency(Telemetry(spark, data_dir).requests())


def sample_requests_per_type(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample stratified by type and day, so rare types are equally represented."""
    requests = reports.with_date(Telemetry(spark, data_dir).requests())
    population_df = requests.select(
        *DAY_KEY, "event_ts", "latency_ms", "tool_calls_count"
    )
    return stratified_sample(population_df, DAY_KEY, size, seed)


def silent_type_gaps(
    spark: SparkSession, data_dir: str, min_minutes: int = 10
) -> DataFrame:
    """Find inactivity gaps per type, which the metrics omit because empty windows emit no rows."""
    return series.find_inactivity_gaps(_load_minute_means(spark, data_dir), min_minutes)


def gap_filled_latency_series(
    spark: SparkSession, data_dir: str, max_minutes: int = 10
) -> DataFrame:
    """Return each type's per-minute latency with short gaps filled, as shown in the charts."""
    return series.fill_gaps(_load_minute_means(spark, data_dir), max_minutes)


def smoothed_latency_series(
    spark: SparkSession, data_dir: str, alpha: float = 0.2
) -> DataFrame:
    """Return each type's per-minute latency with its exponentially weighted moving average."""
    return series.compute_ewma(_load_minute_means(spark, data_dir), alpha)


def latency_spike_windows(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Detect minutes in which a type's latency spikes above its recent baseline."""
    return series.detect_spikes(_load_minute_means(spark, data_dir), factor=factor)


def latency_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of each type's largest latency level shift, e.g. after a release."""
    return series.detect_level_shifts(_load_hourly_medians(spark, data_dir))


def type_latency_correlation(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Compute the correlation of hourly median latency for each pair of types."""
    return correlation.pairwise_correlations(
        checkpointed(_load_hourly_medians(spark, data_dir)), min_hours
    )


def shared_slowdown_groups(
    spark: SparkSession,
    data_dir: str,
    min_hours: int = 24,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Group types linked by correlated latency, directly or transitively, to find shared backends."""
    medians = checkpointed(_load_hourly_medians(spark, data_dir))
    return correlation.slowdown_groups(medians, min_hours, min_correlation)


def _load_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compute_minute_means(Telemetry(spark, data_dir).requests())


def _load_hourly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compute_hourly_medians(Telemetry(spark, data_dir).requests())
