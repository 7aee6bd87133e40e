"""Split each type's latency into a fast and a slow mode, such as cache hits and regular responses.

Log latency is fitted with a two-component Gaussian mixture. Spark aggregates each type's requests into
at most 4,300 narrow bins, so expectation-maximization (EM) runs inside one small task per type
instead of rescanning the requests on every iteration.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DEVIATION = 0.05

_BIN_WIDTH = MIN_DEVIATION / 10
_MIN_SHARE = 1e-15
_MIN_ITERATIONS = 20
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-7
_PARAMETERS = ("fast_share", "fast_mean", "fast_sd", "slow_mean", "slow_sd")
_MODES_SCHEMA = "type_id bigint, request_count bigint, " + ", ".join(
    f"{p} double" for p in _PARAMETERS
)


def fit_modes(requests: DataFrame, min_distinct: int = 50) -> DataFrame:
    """Fit the fast and slow modes for each type with at least ``min_distinct`` distinct latencies."""

    def fit_type(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if bins["latencies"].sum() >= min_distinct:
            parameters = _fit_mixture(
                bins["centre"].to_numpy(), bins["n"].to_numpy(float)
            )
            rows.append((key[0], bins["n"].sum(), *parameters))
        return pd.DataFrame(rows, columns=["type_id", "request_count", *_PARAMETERS])

    log_latency = F.log("latency_ms")
    count = F.col("count")
    return (
        requests.groupBy("type_id", "latency_ms")
        .count()
        .groupBy("type_id", F.floor(log_latency / _BIN_WIDTH).alias("bin"))
        .agg(
            F.count("*").alias("latencies"),
            F.sum(count).alias("n"),
            (F.sum(log_latency * count) / F.sum(count)).alias("centre"),
        )
        .groupBy("type_id")
        .applyInPandas(fit_type, _MODES_SCHEMA)
    )


def _fit_mixture(values: np.ndarray, counts: np.ndarray) -> tuple[float, ...]:
    """Run EM from an initial split at the mean until the log-likelihood converges."""
    weights = counts / counts.sum()
    is_low = values <= weights @ values
    responsibilities = np.array([is_low, ~is_low], dtype=float)
    log_likelihood = -np.inf
    for iteration in range(_MAX_ITERATIONS):
        mass = np.maximum(responsibilities, _MIN_SHARE) * weights
        shares = mass.sum(axis=1)
        means = mass @ values / shares
        squared_diffs = (values - means[:, None]) ** 2
        stddevs = np.maximum(
            np.sqrt((mass * squared_diffs).sum(axis=1) / shares), MIN_DEVIATION
        )

        log_joint = np.log(shares / stddevs)[:, None] - squared_diffs / (
            2 * stddevs[:, None] ** 2
        )
        log_density = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_density)
        prev_log_likelihood = log_likelihood
        log_likelihood = weights @ log_density
        if (
            iteration >= _MIN_ITERATIONS
            and log_likelihood - prev_log_likelihood < _TOLERANCE
        ):
            break
    fast, slow = np.argsort(means)
    return (
        shares[fast] / shares.sum(),
        means[fast],
        stddevs[fast],
        means[slow],
        stddevs[slow],
    )
