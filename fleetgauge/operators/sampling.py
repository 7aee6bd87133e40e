"""Deterministic, uniform stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.joins import prefilter_by_keys
from fleetgauge.sources.workspace import staged

_BUCKETS = 2048


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum without replacement; add ``sample_no`` and ``weight``.

    Uses systematic sampling: each stratum is ordered by row hash and sampled at regular intervals
    from a random offset. Every row, including duplicates, has the same inclusion probability within
    its stratum, and the result is independent of file layout and row order. No global sort is
    needed: counts per hash bucket identify the (at most ``size``) buckets that contain sampled
    positions, and only rows in those buckets are shuffled.
    """
    bucket_key = [*strata, "bucket"]
    hashed = df.withColumn("hash", F.xxhash64(F.lit(seed), *df.columns))
    hashed = hashed.withColumn("bucket", F.pmod("hash", F.lit(_BUCKETS)))
    positions = staged(
        _compute_sample_positions(
            hashed.groupBy(*bucket_key).count(), strata, size, seed
        )
    )

    bucket_window = Window.partitionBy(*bucket_key).orderBy("hash", *df.columns)
    value_cols = [column for column in df.columns if column not in strata]
    return (
        prefilter_by_keys(hashed, positions.select(*bucket_key))
        .groupBy(*hashed.columns)
        .count()
        .withColumn("end", F.sum("count").over(bucket_window))
        .join(positions, bucket_key)
        .filter("place >= end - count AND place < end")
        .select(*strata, "sample_no", "weight", *value_cols)
    )


def _compute_sample_positions(
    bucket_counts: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Compute each sample's ``bucket`` and its offset within that bucket (``place``).

    When sampling ``k`` of ``n`` rows, sample ``i`` is the row at rank ``(start + i * n) div k``.
    """
    stratum_window = Window.partitionBy(*strata)
    n, k, start, first_rank = map(F.col, ("n", "k", "start", "first"))

    def count_samples_before(rank: Column) -> Column:
        return F.call_function("div", rank * k - start + n - 1, n)

    start_index = count_samples_before(first_rank)
    end_index = count_samples_before(first_rank + F.col("count"))
    return (
        bucket_counts.withColumn("n", F.sum("count").over(stratum_window))
        .withColumn(
            "first",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("k", F.least(n, F.lit(size)))
        .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), *strata), n))
        .filter(end_index > start_index)
        .withColumn("i", F.explode(F.sequence(start_index, end_index - 1)))
        .select(
            *strata,
            "bucket",
            F.expr("(start + i * n) div k - first").alias("place"),
            (F.col("i") + 1).cast("int").alias("sample_no"),
            (n / k).alias("weight"),
        )
    )
