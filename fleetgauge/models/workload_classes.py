"""Cluster the hourly metrics of all agent types into workload classes by latency and tool use."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import exact_mean
from fleetgauge.operators.reports import HOUR_KEY, with_hour
from fleetgauge.sources.workspace import checkpointed

_MEASURES = ("log_latency", "mean_tool_calls")
_MAX_FIT_ATTEMPTS = 10


def cluster_hours(requests: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return one row per type and hour, with ``cluster_no`` numbered by ascending centroid latency.

    K-means runs to convergence on the standardized features. Fewer than ``num_clusters`` clusters
    are returned only if there are too few distinct points.
    """
    # Round off floating-point error from summation order, so identical hours get identical features.
    hourly_metrics = checkpointed(
        with_hour(requests)
        .groupBy(*HOUR_KEY)
        .agg(
            F.round(F.avg(F.log("latency_ms")), 12).alias("log_latency"),
            exact_mean("tool_calls_count").alias("mean_tool_calls"),
        )
    )
    num_clusters = len(hourly_metrics.select(*_MEASURES).distinct().take(num_clusters))
    if num_clusters < 2:
        return hourly_metrics.withColumn("cluster_no", F.lit(1))

    features_df = hourly_metrics.withColumn(
        "features", array_to_vector(F.array(*_standardize_measures(hourly_metrics)))
    )
    model = _fit_kmeans(features_df, num_clusters)
    centroids = model.clusterCenters()
    clusters_by_latency = sorted(
        range(num_clusters), key=lambda cluster: tuple(centroids[cluster])
    )
    cluster_no = F.array_position(F.lit(clusters_by_latency), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *hourly_metrics.columns, cluster_no.alias("cluster_no")
    )


def _standardize_measures(hourly_metrics: DataFrame) -> list[Column]:
    """Scale each measure to zero mean and unit variance. Constant measures become 0."""
    stat_exprs = (
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in _MEASURES
    )
    stats = hourly_metrics.agg(*stat_exprs).first()
    return [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(_MEASURES, stats)
    ]


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps if a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=500, tol=0.0
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"found no {num_clusters} non-empty clusters in {_MAX_FIT_ATTEMPTS} attempts"
    )
