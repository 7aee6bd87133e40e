"""The fleet's two metrics: a rounded average and an exact median per agent type and window.

Events are aggregated into histograms, with one bin per window, type and value of the median column.
Each bin holds its event count (``n``) and the sum of the averaged column (``total``). Unlike
medians, histograms are mergeable, so they are also used as streaming state and stored in tables to
support later corrections.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.instants import MINUTE, floor_time
from fleetgauge.functions.numbers import round_tenths
from fleetgauge.operators.quantiles import quantile, with_cumulative_counts
from fleetgauge.operators.validation import with_type_name
from fleetgauge.schemas import LATENCY_AND_CALLS, WINDOW_KEY, MetricPair


def with_window(events: DataFrame, minutes: int = 1) -> DataFrame:
    """Add ``window_start`` for epoch-aligned tumbling event-time windows."""
    return events.withColumn("window_start", floor_time("event_ts", minutes * MINUTE))


def aggregate_to_histogram(
    events: DataFrame,
    keys: Sequence[Column | str],
    pair: MetricPair = LATENCY_AND_CALLS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events into a histogram per group."""
    return events.groupBy(*keys, F.col(pair.median).alias("value")).agg(
        F.count("*").alias("n"), F.sum(pair.averaged).alias("total"), *extra
    )


def merge_histograms(
    histograms: DataFrame, keys: Sequence[Column | str], extra: Sequence[Column] = ()
) -> DataFrame:
    """Sum the histogram bins that have the same grouping keys and value."""
    return histograms.groupBy(*keys, "value").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), *extra
    )


def compute_histogram_metrics(
    histogram: DataFrame,
    keys: Sequence[str] = WINDOW_KEY,
    pair: MetricPair = LATENCY_AND_CALLS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``event_count``, ``avg_<column>``, ``median_<column>`` and ``extra`` per group."""
    avg_col, median_col = pair.metrics
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("event_count"),
            round_tenths(F.sum("total") / F.sum("n")).alias(avg_col),
            quantile(0.5).alias(median_col),
            *extra,
        )
    )


def compute_window_metrics(
    events: DataFrame, minutes: int = 1, pair: MetricPair = LATENCY_AND_CALLS
) -> DataFrame:
    """Compute the average and median per ``window_start`` and ``type_id`` from valid events."""
    histogram = aggregate_to_histogram(with_window(events, minutes), WINDOW_KEY, pair)
    return compute_histogram_metrics(histogram, WINDOW_KEY, pair)


def join_type_names(windows: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``type_name`` after the key columns and drop unknown types.

    IDs that share a name remain separate. Joining after the aggregation keeps names out of its
    shuffle and out of streaming state.
    """
    value_cols = [column for column in windows.columns if column not in WINDOW_KEY]
    return with_type_name(windows, types).select(*WINDOW_KEY, "type_name", *value_cols)


def with_fleet_rows(df: DataFrame) -> DataFrame:
    """Duplicate each row with a null ``type_id`` for the fleet-wide rollup."""
    return df.withColumn("type_id", F.explode(F.array("type_id", F.lit(None))))


def compute_multi_resolution_metrics(
    events: DataFrame, resolutions: Sequence[int]
) -> DataFrame:
    """Compute per-type and fleet-wide metrics for several window sizes, given in minutes.

    Events are scanned once. Coarser windows merge the finest-grained histograms, so all results
    remain exact.
    """
    keys = ("window_minutes", *WINDOW_KEY)
    base_histogram = aggregate_to_histogram(
        with_window(events, gcd(*resolutions)), WINDOW_KEY
    )
    histograms = (
        with_fleet_rows(base_histogram)
        .withColumn("window_minutes", F.explode(F.lit(list(resolutions))))
        .withColumn(
            "window_start", floor_time("window_start", F.col("window_minutes") * MINUTE)
        )
    )
    return compute_histogram_metrics(merge_histograms(histograms, keys), keys)
