"""Time series analysis of latency per agent type.

Requests are first aggregated to one row per type and minute or hour. Series length is therefore
bounded by the time range (at most 525,600 rows a year), regardless of a type's request volume.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.instants import MINUTE, add_seconds, period_index
from fleetgauge.functions.numbers import sorted_median
from fleetgauge.operators.metrics import with_window
from fleetgauge.operators.quantiles import compute_exact_quantiles
from fleetgauge.operators.reports import HOUR_KEY, aggregate_traffic, with_hour
from fleetgauge.schemas import WINDOW_KEY

# This weight is negligible at double precision, even when multiplied by the maximum latency.
_NEGLIGIBLE_WEIGHT = 1e-60


def compute_minute_means(requests: DataFrame) -> DataFrame:
    """Compute ``request_count`` and ``mean_latency_ms`` per type and non-empty minute."""
    return aggregate_traffic(with_window(requests), *WINDOW_KEY)


def compute_hourly_medians(requests: DataFrame) -> DataFrame:
    """Compute the exact median latency (``median_ms``) per type and non-empty hour."""
    medians = compute_exact_quantiles(
        with_hour(requests), HOUR_KEY, "latency_ms", {"median_ms": 0.5}
    )
    return medians.drop("row_count")


def find_inactivity_gaps(minute_means: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find gaps of at least ``min_minutes`` empty minutes between two active minutes of a type."""
    gaps = minute_means.select(
        "type_id",
        add_seconds("window_start", MINUTE).alias("gap_start"),
        F.lead("window_start").over(_type_window_spec()).alias("gap_end"),
    )
    gap_minutes = period_index("gap_end", MINUTE) - period_index("gap_start", MINUTE)
    return gaps.withColumn("silent_minutes", gap_minutes).filter(
        gap_minutes >= min_minutes
    )


def fill_gaps(minute_means: DataFrame, max_minutes: int = 10) -> DataFrame:
    """Fill gaps of at most ``max_minutes`` empty minutes by linear interpolation."""
    mean = F.col("mean_latency_ms")
    step = F.col("step")
    distance = F.col("distance")
    minute_index = period_index("window_start", MINUTE)
    minutes_to_fill = F.when(distance - 1 <= max_minutes, distance - 1).otherwise(0)
    return (
        minute_means.withColumns(
            {
                "distance": F.lead(minute_index).over(_type_window_spec())
                - minute_index,
                "rise": F.lead(mean).over(_type_window_spec()) - mean,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), minutes_to_fill)))
        .select(
            add_seconds("window_start", step * MINUTE).alias("window_start"),
            "type_id",
            F.when(step == 0, F.col("request_count"))
            .otherwise(0)
            .alias("request_count"),
            (mean + F.zeroifnull(F.col("rise") * step / distance)).alias(
                "mean_latency_ms"
            ),
        )
    )


def detect_spikes(
    minute_means: DataFrame,
    lookback: int = 30,
    min_periods: int = 10,
    factor: float = 3,
) -> DataFrame:
    """Find minutes whose mean exceeds ``factor`` times the median of the type's preceding means."""
    preceding_means = F.collect_list("mean_latency_ms").over(
        _type_window_spec().rowsBetween(-lookback, -1)
    )
    mean = F.col("mean_latency_ms")
    return (
        minute_means.withColumn("preceding", preceding_means)
        .filter(
            (F.size("preceding") >= min_periods)
            & (mean > F.array_min("preceding") * factor)
        )
        .withColumn("preceding", F.sort_array("preceding"))
        .withColumn("baseline_ms", sorted_median(F.col("preceding")))
        .filter(mean > F.col("baseline_ms") * factor)
        .drop("preceding")
    )


def compute_ewma(minute_means: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute the exponentially weighted moving average of each type's minute means.

    The recurrence ``s[i] = alpha * x[i] + (1 - alpha) * s[i - 1]``, with ``s[0] = x[0]``, is
    evaluated as a running sum of rescaled terms. Rescaling would overflow on a long series, so the
    sum restarts in blocks, each carrying over the previous block's last value. Blocks are long
    enough that anything older has negligible weight.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    block_length = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    row_index = F.col("row")
    offset = F.col("row") % block_length
    scale = F.pow(decay, offset)
    term = (
        F.when(row_index == 0, 1.0).otherwise(alpha) * F.col("mean_latency_ms") / scale
    )
    block_window = Window.partitionBy("type_id", row_index - offset).orderBy("row")
    block_end_value = F.when(offset == block_length - 1, F.col("own_share"))
    preceding_window = _type_window_spec().rowsBetween(Window.unboundedPreceding, -1)
    return (
        minute_means.withColumn("row", F.row_number().over(_type_window_spec()) - 1)
        .withColumn("own_share", F.sum(term).over(block_window) * scale)
        .withColumn(
            "inherited",
            F.last(block_end_value, ignorenulls=True).over(preceding_window),
        )
        .select(
            *WINDOW_KEY,
            "mean_latency_ms",
            (F.col("own_share") + F.zeroifnull("inherited") * decay * scale).alias(
                "smoothed_ms"
            ),
        )
    )


def detect_level_shifts(medians: DataFrame, min_segment_size: int = 6) -> DataFrame:
    """Find the change point in each type's hourly medians that minimizes squared error.

    The best split maximizes ``(n * left_sum - left_n * sum)^2 / (left_n * right_n)``. Medians are
    multiples of 0.5, so the sums are exact and equally good splits tie exactly.
    """
    hourly_window = _type_window_spec("hour_start")
    preceding_window = hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = hourly_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_n, left_sum, n, total = map(F.col, ("left_n", "left_sum", "n", "total"))
    imbalance = n * left_sum - left_n * total
    split = F.struct(
        (-imbalance * imbalance / (left_n * (n - left_n))).alias("error"),
        F.col("hour_start").alias("shift_hour"),
        (left_sum / left_n).alias("before_ms"),
        ((total - left_sum) / (n - left_n)).alias("after_ms"),
    )
    return (
        medians.withColumns(
            {
                "left_n": F.count("*").over(preceding_window),
                "left_sum": F.sum("median_ms").over(preceding_window),
                "n": F.count("*").over(full_window),
                "total": F.sum("median_ms").over(full_window),
            }
        )
        .filter(left_n.between(min_segment_size, n - min_segment_size))
        .groupBy("type_id")
        .agg(F.min(split).alias("best"))
        .select("type_id", "best.shift_hour", "best.before_ms", "best.after_ms")
    )


def _type_window_spec(order_col: str = "window_start") -> WindowSpec:
    return Window.partitionBy("type_id").orderBy(order_col)
