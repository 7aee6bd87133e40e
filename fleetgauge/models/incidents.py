"""Unsupervised anomaly detection for traffic, latency and tool use.

Requests are bucketed into time slots by arrival. Baselines use medians and quartiles, which are robust
to the incidents themselves. They cover latency and tool use per type, and traffic by time of day per
type and for the fleet. A slot's score is its deviation from the baseline, scaled by the baseline
variation plus its own sampling noise. Neighbouring high-scoring slots are merged into one incident.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import DAY, MINUTE, period_index
from fleetgauge.operators.metrics import with_fleet_rows
from fleetgauge.operators.validation import with_type_name
from fleetgauge.sources.workspace import checkpointed

_SLOT_SECONDS = 10 * MINUTE
_SLOTS_PER_DAY = DAY // _SLOT_SECONDS
# Interquartile range and two-sided 95% critical value of the standard normal distribution.
_NORMAL_IQR = 1.349
_NORMAL_Z_95 = 1.96
# All signals are on a log scale, so this floor means a 10% change is never anomalous.
_MIN_VARIATION = 0.1
# Overdispersion factor: bursty counts have about this many times the variance of independent arrivals.
_REQUESTS_PER_BURST = 10
# A type is affected by a fleet-wide incident if its traffic doubled or halved along with the fleet's.
_AFFECTED_TYPE_DEVIATION = math.log(2)
# With many slots some score high by chance, so a run's combined score must reach this multiple of
# the threshold.
_SIGNIFICANCE_FACTOR = 1.6
# Maximum number of consecutive normal slots allowed within one incident.
_MAX_GAP_SLOTS = 2


def detect_incidents(
    requests: DataFrame, types: DataFrame, min_score: float = 3.5
) -> DataFrame:
    """Return one row per incident with its time range, signal, direction, peak score and affected types."""
    moments = F.array(
        _moments("latency", F.log("latency_ms")),
        _moments("tool_calls", F.log1p(F.greatest("tool_calls_count", F.lit(0)))),
    )
    slots = checkpointed(
        requests.groupBy(
            "type_id", period_index("received_ts", _SLOT_SECONDS).alias("slot")
        ).agg(F.count("*").alias("n"), moments.alias("moments"))
    )
    deviations = _measure_deviations(slots).unionByName(_traffic_deviations(slots))
    return _merge_into_incidents(
        with_type_name(_find_anomalous_slots(deviations, min_score), types, "left")
    )


def _moments(signal: str, value: Column) -> Column:
    return F.struct(
        F.lit(signal).alias("signal"),
        F.avg(value).alias("mean"),
        F.var_samp(value).alias("variance"),
    )


def _measure_deviations(slots: DataFrame) -> DataFrame:
    """Compute each slot mean's deviation from the type's median, and its sampling variance.

    A single outlier, such as one from a faulty timer, raises the slot's variance along with its mean,
    so it is not flagged. For single-request slots, the smaller squared difference from the previous or
    next slot's mean is used as the variance, with the same effect.
    """
    series_window = Window.partitionBy("signal", "type_id")
    mean, variance = F.col("mean"), F.col("variance")
    diffs = (
        mean - shift(mean).over(series_window.orderBy("slot"))
        for shift in (F.lag, F.lead)
    )
    fallback_variance = F.least(*(diff * diff for diff in diffs))
    return (
        slots.select("type_id", "slot", "n", F.inline("moments"))
        .withColumn("variance", F.coalesce(variance, fallback_variance, F.lit(0.0)))
        .select(
            "signal",
            "type_id",
            "slot",
            (mean - F.median(mean).over(series_window)).alias("deviation"),
            (
                F.greatest(F.avg(variance).over(series_window), variance) / F.col("n")
            ).alias("noise"),
        )
    )


def _traffic_deviations(slots: DataFrame) -> DataFrame:
    """Compute the deviation of log traffic from its time-of-day median. Empty slots are zero-filled."""
    slot = F.col("slot")
    counts = (
        with_fleet_rows(slots).groupBy("type_id", "slot").agg(F.sum("n").alias("n"))
    )
    observed_range = slots.agg(
        F.struct(
            F.min(slot).alias("first"),
            F.max(slot).alias("last"),
            F.collect_set(slot - F.pmod(slot, _SLOTS_PER_DAY)).alias("days"),
        )
    )
    day = F.col("day")
    day_slots = F.sequence(
        F.greatest(day, "recording.first"),
        F.least(day + _SLOTS_PER_DAY - 1, "recording.last"),
    )
    zero_counts = (
        counts.select("type_id")
        .distinct()
        .withColumn("recording", observed_range.scalar())
        .withColumn("day", F.explode("recording.days"))
        .select("type_id", F.explode(day_slots).alias("slot"), F.lit(0).alias("n"))
    )
    time_of_day_window = Window.partitionBy("type_id", F.pmod(slot, _SLOTS_PER_DAY))
    baseline = F.col("usual")
    return (
        counts.union(zero_counts)
        .groupBy("type_id", "slot")
        .agg(F.sum("n").alias("n"))
        .withColumn("usual", F.median("n").over(time_of_day_window))
        .select(
            F.lit("traffic").alias("signal"),
            "type_id",
            "slot",
            (F.log1p("n") - F.log1p(baseline)).alias("deviation"),
            (_REQUESTS_PER_BURST / F.sqrt((F.col("n") + 1) * (baseline + 1))).alias(
                "noise"
            ),
        )
    )


def _score_deviations(deviations: DataFrame, min_score: float) -> DataFrame:
    """Add ``score``: the absolute deviation standardised by its noise, scaled down for volatile series.

    The first pass estimates scale from the IQR, which is robust while incidents cover under 25% of the
    time. Frequent large deviations indicate heavy tails rather than constant incidents, so a second
    pass may widen the scale using the slots that the first pass scored as normal.
    """
    series_window = Window.partitionBy("signal", "type_id")
    score, min_scale = F.col("score"), F.lit(1.0)
    iqr_scale = (F.col("quartiles")[1] - F.col("quartiles")[0]) / _NORMAL_IQR
    tail_scale = (
        F.percentile(F.when(score < min_score, score), 0.95).over(series_window)
        / _NORMAL_Z_95
    )
    return (
        deviations.withColumn(
            "score", F.col("deviation") / F.sqrt(F.col("noise") + _MIN_VARIATION**2)
        )
        .withColumn("quartiles", F.percentile(score, [0.25, 0.75]).over(series_window))
        .withColumn("score", F.abs(score) / F.greatest(iqr_scale, min_scale))
        .withColumn("score", score / F.greatest(tail_scale, min_scale))
    )


def _find_anomalous_slots(deviations: DataFrame, min_score: float) -> DataFrame:
    """Return slots in significant high-score runs, plus those of types affected by a fleet-wide anomaly."""
    abs_deviation = F.abs("deviation")
    score = F.col("score")
    is_high = F.col("is_high")
    series_window = Window.partitionBy("signal", "type_id").orderBy("slot")
    run_window = Window.partitionBy("signal", "type_id", "run_no", "direction")
    run_score = F.sqrt(
        F.sum(F.when(score >= min_score, score * score)).over(run_window)
    )
    slot_window = Window.partitionBy("signal", "direction", "slot")
    return (
        _score_deviations(deviations, min_score)
        .withColumn(
            "direction", F.when(F.col("deviation") > 0, "high").otherwise("low")
        )
        .withColumn("run_no", F.count_if(score < min_score).over(series_window))
        .withColumn(
            "is_high",
            (score >= min_score) & (run_score >= _SIGNIFICANCE_FACTOR * min_score),
        )
        .withColumn("run_end", F.max(F.when(is_high, F.col("slot"))).over(run_window))
        .filter(is_high | (abs_deviation >= _AFFECTED_TYPE_DEVIATION))
        .withColumn(
            "fleet_wide", F.bool_or(F.isnull("type_id") & is_high).over(slot_window)
        )
        .filter(is_high | F.col("fleet_wide"))
    )


def _merge_into_incidents(anomalous_slots: DataFrame) -> DataFrame:
    """Merge nearby slots with the same signal and direction into incidents.

    The collected arrays are bounded by the size of the type dimension. A run from a sparse type remains
    a single incident across slots in which that type has no requests.
    """
    group_keys = ("signal", "direction")
    affected_type = F.when(
        F.col("type_id").isNotNull(), F.struct("type_id", "type_name")
    )
    agg_exprs = [
        F.bool_or("fleet_wide").alias("fleet_wide"),
        F.max("score").alias("score"),
    ]
    signal_window = Window.partitionBy(*group_keys).orderBy("slot")
    max_end_slot = F.max(F.greatest("slot", "run_end"))
    preceding_window = signal_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_incident = (
        F.col("slot") - max_end_slot.over(preceding_window) > _MAX_GAP_SLOTS + 1
    )
    return (
        anomalous_slots.groupBy(*group_keys, "slot")
        .agg(
            *agg_exprs,
            F.max("run_end").alias("run_end"),
            F.collect_set(affected_type).alias("types"),
        )
        .withColumn("begins", is_new_incident)
        .withColumn("incident_no", F.count_if("begins").over(signal_window))
        .withColumn("type", F.explode_outer("types"))
        .groupBy(*group_keys, "incident_no")
        .agg(
            F.timestamp_seconds(F.min("slot") * _SLOT_SECONDS).alias("incident_start"),
            F.timestamp_seconds((F.max("slot") + 1) * _SLOT_SECONDS).alias(
                "incident_end"
            ),
            *agg_exprs,
            F.sort_array(F.collect_set("type")).alias("types"),
        )
        .select(
            "incident_start",
            "incident_end",
            *group_keys,
            "fleet_wide",
            F.col("score").alias("peak_score"),
            F.col("types.type_id").alias("type_ids"),
            F.col("types.type_name").alias("type_names"),
        )
    )
