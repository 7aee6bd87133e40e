"""Reports on valid requests of registered types.

Each report aggregates first, so its window functions process one row per type and hour, day or
tool-call count, regardless of the type's request volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.instants import DAY, HOUR, floor_time, utc_date
from fleetgauge.functions.numbers import exact_mean
from fleetgauge.operators.metrics import with_fleet_rows
from fleetgauge.operators.quantiles import compute_exact_quantiles
from fleetgauge.operators.validation import with_type_name

HOUR_KEY = ("hour_start", "type_id")
DAY_KEY = ("event_date", "type_id")
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def with_hour(requests: DataFrame, timestamp_col: str = "event_ts") -> DataFrame:
    """Add ``hour_start``, the timestamp truncated to the UTC hour."""
    return requests.withColumn("hour_start", floor_time(timestamp_col, HOUR))


def with_date(requests: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of the event time."""
    return requests.withColumn("event_date", utc_date("event_ts"))


def aggregate_traffic(requests: DataFrame, *keys: str) -> DataFrame:
    """Compute ``request_count`` and ``mean_latency_ms`` per group."""
    return requests.groupBy(*keys).agg(
        _request_count(), exact_mean("latency_ms").alias("mean_latency_ms")
    )


def build_type_profiles(requests: DataFrame, types: DataFrame) -> DataFrame:
    """Profile every registered type, including those with no requests.

    Each profile has the type's traffic, its value ranges and the number of IDs with its name.
    """
    type_stats = requests.groupBy("type_id").agg(
        _request_count(),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.min("tool_calls_count").alias("min_tool_calls"),
        F.max("tool_calls_count").alias("max_tool_calls"),
        F.max("event_ts").alias("last_event_ts"),
    )
    ids_per_name = F.count("*").over(Window.partitionBy("type_name"))
    type_names = types.select(
        F.col("id").alias("type_id"), "type_name", ids_per_name.alias("ids_with_name")
    )
    return type_names.join(type_stats, "type_id", "left").fillna(
        0, subset="request_count"
    )


def compute_hourly_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact p50, p95, p99 and maximum latency per type and hour."""
    fractions = {**PERCENTILES, "max_ms": 1.0}
    return (
        compute_exact_quantiles(with_hour(requests), HOUR_KEY, "latency_ms", fractions)
        .withColumnRenamed("row_count", "request_count")
        .withColumn("max_ms", F.col("max_ms").cast("int"))
    )


def estimate_daily_percentiles(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily latency percentiles per type and fleet-wide.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy)
    return (
        with_fleet_rows(with_date(requests))
        .groupBy(*DAY_KEY)
        .agg(_request_count(), estimates.cast("array<double>").alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def compute_tool_call_distribution(requests: DataFrame) -> DataFrame:
    """Compute request count, cumulative share and mean latency per type and tool-call count."""
    type_window = Window.partitionBy("type_id")
    cumulative_count = F.sum("request_count").over(
        type_window.orderBy("tool_calls_count")
    )
    return aggregate_traffic(requests, "type_id", "tool_calls_count").select(
        "type_id",
        "tool_calls_count",
        "request_count",
        (cumulative_count / F.sum("request_count").over(type_window)).alias(
            "cumulative_share"
        ),
        "mean_latency_ms",
    )


def fit_tool_call_regression(requests: DataFrame) -> DataFrame:
    """Fit a least-squares regression of latency on tool-call count for each type.

    The slope and intercept are null if the tool-call count is constant.
    """
    has_variance = F.min("tool_calls_count") < F.max("tool_calls_count")
    return requests.groupBy("type_id").agg(
        _request_count(),
        F.when(has_variance, F.regr_slope("latency_ms", "tool_calls_count")).alias(
            "ms_per_call"
        ),
        F.when(has_variance, F.regr_intercept("latency_ms", "tool_calls_count")).alias(
            "base_ms"
        ),
    )


def compare_day_over_day(requests: DataFrame) -> DataFrame:
    """Compare each type's hourly traffic and latency with the values exactly 24 hours earlier."""
    previous_day_window = _hourly_window_spec().rangeBetween(-DAY, -DAY)
    return (
        aggregate_traffic(with_hour(requests), *HOUR_KEY)
        .withColumns(
            {
                "previous_count": F.zeroifnull(
                    F.first("request_count").over(previous_day_window)
                ),
                "previous_mean_ms": F.first("mean_latency_ms").over(
                    previous_day_window
                ),
            }
        )
        .withColumn(
            "latency_ratio", F.col("mean_latency_ms") / F.col("previous_mean_ms")
        )
    )


def compute_burn_rates(
    requests: DataFrame, threshold_ms: int, error_budget: float
) -> DataFrame:
    """Compute each type's hourly and trailing 24-hour error budget burn rates.

    At a burn rate of 1, the fraction of requests slower than ``threshold_ms`` is ``error_budget``.
    """
    trailing_window = _hourly_window_spec().rangeBetween(HOUR - DAY, 0)
    slow_count = F.col("slow_count")
    request_count = F.col("request_count")
    trailing_slow_share = F.sum(slow_count).over(trailing_window) / F.sum(
        request_count
    ).over(trailing_window)
    return (
        with_hour(requests)
        .groupBy(*HOUR_KEY)
        .agg(
            _request_count(),
            F.count_if(F.col("latency_ms") > threshold_ms).alias("slow_count"),
        )
        .withColumn("hour_burn", slow_count / request_count / error_budget)
        .withColumn("day_burn", trailing_slow_share / error_budget)
    )


def rank_slowest_types(
    requests: DataFrame, types: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` types by mean latency for each hour, with the fleet-wide mean."""
    hour_window = Window.partitionBy("hour_start")
    total_latency = F.col("total")
    request_count = F.col("request_count")
    ranked = (
        with_hour(requests)
        .groupBy(*HOUR_KEY)
        .agg(_request_count(), F.sum("latency_ms").alias("total"))
        .withColumn("mean_latency_ms", total_latency / request_count)
        .withColumn(
            "fleet_mean_ms",
            F.sum(total_latency).over(hour_window)
            / F.sum(request_count).over(hour_window),
        )
        .withColumn(
            "rank_no",
            F.row_number().over(
                hour_window.orderBy(F.desc("mean_latency_ms"), "type_id")
            ),
        )
        .filter(F.col("rank_no") <= top_n)
    )
    return with_type_name(ranked, types).select(
        "hour_start",
        "rank_no",
        "type_id",
        "type_name",
        "request_count",
        "mean_latency_ms",
        "fleet_mean_ms",
    )


def rank_slowest_requests(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest requests per type and day.

    Spark also applies the ``row_number`` limit in each task before the shuffle, so a high-volume
    type shuffles at most ``top_n`` rows per task and day.
    """
    rank_window = Window.partitionBy(*DAY_KEY).orderBy(
        F.desc("latency_ms"), "event_ts", "tool_calls_count"
    )
    return (
        with_date(requests)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(*DAY_KEY, "rank_no", "event_ts", "latency_ms", "tool_calls_count")
    )


def compute_daily_cost(requests: DataFrame) -> DataFrame:
    """Compute cost, output tokens and cumulative cost per type and day."""
    cumulative_window = Window.partitionBy("type_id").orderBy("event_date")
    return (
        with_date(requests)
        .groupBy(*DAY_KEY)
        .agg(
            _request_count(),
            F.count_if(F.isnull("cost_milli")).alias("unpriced_count"),
            F.zeroifnull(F.sum("cost_milli")).alias("total_cost_milli"),
            F.zeroifnull(F.sum("output_tokens")).alias("total_output_tokens"),
        )
        .withColumn(
            "running_cost_milli", F.sum("total_cost_milli").over(cumulative_window)
        )
    )


def _request_count() -> Column:
    return F.count("*").alias("request_count")


def _hourly_window_spec() -> WindowSpec:
    return Window.partitionBy("type_id").orderBy(F.unix_seconds("hour_start"))
