"""Predict the probability that an agent type's next active minute will be slow.

The logistic regression uses features from the type's preceding minutes only: short-, medium- and
long-term rolling means of slowness, and the recency of the last active minute.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import MINUTE, period_index
from fleetgauge.schemas import SLOW_THRESHOLD_MS, WINDOW_KEY
from fleetgauge.sources.workspace import checkpointed

_LOOKBACKS = (1, 5, 20, 200)
_FRESH_MINUTES = 30


def slow_probabilities(
    minute_stats: DataFrame, is_training: Column, slow_ms: float = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Train on the per-minute means where ``is_training`` is true, and score the remaining rows."""
    labelled = minute_stats.withColumn("is_slow", F.col("mean_latency_ms") > slow_ms)
    examples = checkpointed(_with_history_features(labelled, slow_ms)).withColumns(
        {"features": array_to_vector("history"), "label": F.col("is_slow").cast("int")}
    )
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)

    total_count, slow_count = training.agg(F.count("*"), F.count_if("is_slow")).first()
    if 0 < slow_count < total_count:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
        holdout = model.transform(holdout)
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((slow_count + 1) / (total_count + 2))
    return holdout.select(*WINDOW_KEY, "is_slow", probability.alias("slow_probability"))


def _with_history_features(minute_stats: DataFrame, slow_ms: float) -> DataFrame:
    """Return each minute's key, label and ``history`` features (all zeros for a type's first minute)."""
    type_window = Window.partitionBy("type_id").orderBy("window_start")
    preceding_window = type_window.rowsBetween(Window.unboundedPreceding, -1)
    # Bound with tanh so that one outlier from a faulty timer cannot dominate the other minutes.
    excess = F.tanh(F.log(F.col("mean_latency_ms") / slow_ms) / 2)
    running_sums = {
        "excess_sum": F.sum(excess).over(preceding_window),
        "outcome_sum": F.sum(F.when(F.col("is_slow"), 1.0).otherwise(-1.0)).over(
            preceding_window
        ),
    }

    def rolling_mean(sum_col: str, lookback: int) -> Column:
        rolling_sum = F.col(sum_col) - F.zeroifnull(
            F.lag(sum_col, lookback).over(type_window)
        )
        return F.try_divide(rolling_sum, F.least("earlier_minutes", F.lit(lookback)))

    minute = period_index("window_start", MINUTE)
    recency = F.exp((F.lag(minute).over(type_window) - minute) / _FRESH_MINUTES)
    features = [
        rolling_mean(name, lookback) for name in running_sums for lookback in _LOOKBACKS
    ]
    features += [recency, recency * F.lag(excess).over(type_window)]
    return minute_stats.withColumns(
        {**running_sums, "earlier_minutes": F.count("*").over(preceding_window)}
    ).select(
        *WINDOW_KEY, "is_slow", F.array(*map(F.zeroifnull, features)).alias("history")
    )
