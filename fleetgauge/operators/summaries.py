"""Compact, mergeable latency summaries.

A summary counts requests in buckets with geometrically increasing bounds, as in DDSketch (Masson et
al., 2019). Merging sums the counts, so it is lossless and order-independent. Any quantile is within
``RELATIVE_ERROR`` of the true value, and about 600 buckets cover all 32-bit latencies.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.instants import HOUR, add_seconds
from fleetgauge.operators.quantiles import with_cumulative_counts
from fleetgauge.operators.reports import HOUR_KEY, with_hour

RELATIVE_ERROR = 0.018
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_hourly_summaries(requests: DataFrame) -> DataFrame:
    """Build one summary per type and hour, where ``buckets`` maps bucket index to request count."""
    bucket = F.floor(F.log("latency_ms") / math.log(_BUCKET_GROWTH_FACTOR)).cast(
        "smallint"
    )
    return (
        with_hour(requests)
        .groupBy(*HOUR_KEY, bucket.alias("bucket"))
        .count()
        .groupBy(*HOUR_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias(
                "buckets"
            )
        )
    )


def compute_trailing_percentiles(
    summaries: DataFrame, percentiles: Mapping[str, int], hours: int = 24
) -> DataFrame:
    """Estimate percentiles over the trailing ``hours``, up to and including each summary's hour.

    ``percentiles`` maps output column names to percentiles on a 0-100 scale.
    """
    contributions = (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(hours - 1).cast("long")))
        )
        .withColumn("hour_start", add_seconds("hour_start", F.col("age") * HOUR))
        .repartition(*HOUR_KEY)
        .join(summaries.select(*HOUR_KEY), list(HOUR_KEY), "left_semi")
    )
    merged = (
        contributions.select(*HOUR_KEY, F.explode("buckets").alias("value", "n"))
        .groupBy(*HOUR_KEY, "value")
        .agg(F.sum("n").alias("n"))
    )
    return (
        with_cumulative_counts(merged, HOUR_KEY)
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("n").alias("request_count"),
            *(
                _percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )


def _percentile(percent: int) -> Column:
    reaches_percentile = F.col("n_so_far") * 100 >= F.col("n_in_group") * percent
    bucket = F.min(F.when(reaches_percentile, F.col("value")))
    return F.pow(_BUCKET_GROWTH_FACTOR, bucket) * (1 + RELATIVE_ERROR)
