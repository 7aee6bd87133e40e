"""Predict a request's latency from its type, tool calls and output size.

Each type gets a median regression of log latency on log tool calls and log output size. Unlike least
squares, this is robust to cache hits, timeouts and faulty timers. Spark aggregates the requests into
counts on a logarithmic grid, and each type's grid is then fitted in its own task. The mean of these
fits, weighted by request count, is the fallback for types not seen in training.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.operators.metrics import with_fleet_rows
from fleetgauge.sources.stored import SnapshotTable

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COEFFICIENTS = ("level", "calls_slope", "tokens_slope", "usual_calls", "usual_tokens")
_MODEL_SCHEMA = "type_id bigint, n bigint, " + ", ".join(
    f"{name} double" for name in _COEFFICIENTS
)

# Grid step sizes, in natural log units.
_FEATURE_STEP = 0.2
_LATENCY_STEP = 0.05
# Predictions are clamped to the valid latency range, that of a positive 32-bit integer.
_LOG_LATENCY_RANGE = (0.0, math.log(2**31))

_ITERATIONS = 25
_SLOPE_PENALTY = 5.0


def train(requests: DataFrame, path: str) -> None:
    """Fit and save the model: one row per type, plus a fleet-wide row with a null ``type_id``."""
    cells = (
        requests.withColumns(_features())
        .groupBy(
            "type_id",
            _round_to_step(F.col("calls"), _FEATURE_STEP).alias("calls"),
            _round_to_step(F.col("tokens"), _FEATURE_STEP).alias("tokens"),
            _round_to_step(F.log("latency_ms"), _LATENCY_STEP).alias("latency"),
        )
        .agg(F.count("*").alias("n"))
    )
    fits = cells.groupBy("type_id").applyInPandas(_fit_type, _MODEL_SCHEMA)
    weighted_means = (
        (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
        for name in _COEFFICIENTS
    )
    model = with_fleet_rows(fits).groupBy("type_id").agg(*weighted_means)
    SnapshotTable(requests.sparkSession, path).replace(model)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest model saved by :func:`train`."""
    return SnapshotTable(spark, path).read()


def predict(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_ms``, which is null only if the model had no training rows."""
    fits = model.select("type_id", F.struct(*_COEFFICIENTS).alias("fit"))
    fleet_fit = fits.where(F.isnull("type_id")).select("fit").scalar()
    fit = F.col("fit")
    log_latency = (
        fit["level"]
        + fit["calls_slope"] * (F.col("calls") - fit["usual_calls"])
        + fit["tokens_slope"] * F.zeroifnull(F.col("tokens") - fit["usual_tokens"])
    )
    predicted_ms = F.exp(_clamp(log_latency, *_LOG_LATENCY_RANGE))
    return (
        skew_safe_join(requests, fits, "type_id", "left")
        .withColumns({"fit": F.coalesce(fit, fleet_fit), **_features()})
        .select(*requests.columns, predicted_ms.alias("predicted_ms"))
    )


def _features() -> dict[str, Column]:
    def log_transform(column: str) -> Column:
        return F.when(F.col(column) < 0, 0.0).otherwise(F.log1p(column))

    return {
        "calls": log_transform("tool_calls_count"),
        "tokens": log_transform("output_tokens"),
    }


def _clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _round_to_step(value: Column, step: float) -> Column:
    return F.rint(value / step) * step


def _fit_type(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Fit a least absolute deviations regression by iteratively reweighted least squares.

    An L2 penalty on the slopes regularises small samples.
    """
    counts = cells["n"].to_numpy(float)
    target = cells["latency"].to_numpy()
    features = cells[["calls", "tokens"]].to_numpy(float)
    is_present = ~np.isnan(features)
    feature_means = (
        counts @ np.where(is_present, features, 0) / np.maximum(counts @ is_present, 1)
    )
    design = np.column_stack(
        [np.ones(len(cells)), np.where(is_present, features - feature_means, 0)]
    )
    penalty = np.diag([0, _SLOPE_PENALTY, _SLOPE_PENALTY])

    weights = counts
    for _ in range(_ITERATIONS):
        weighted_design = design.T * weights
        coefficients = np.linalg.solve(
            weighted_design @ design + penalty, weighted_design @ target
        )
        weights = counts / np.maximum(
            np.abs(target - design @ coefficients), _LATENCY_STEP
        )
    model_row = key[0], cells["n"].sum(), *coefficients, *feature_means
    return pd.DataFrame([model_row], columns=["type_id", "n", *_COEFFICIENTS])
