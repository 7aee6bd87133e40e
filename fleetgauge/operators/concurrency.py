"""Compute the number of concurrent requests per agent type.

A plain sweep line would sort all of a type's requests in one task. Instead, each time interval is
summarized as a *span*: its start count, its net ``change`` in concurrency, and its ``peak`` relative
to its initial concurrency. Adjacent spans merge into a span with the same schema, so timestamps are
rolled up into ten-second spans and then into hours, with each step running in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import HOUR, floor_time
from fleetgauge.sources.workspace import get_shuffle_partitions

_SPAN_SECONDS = 10
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def hourly_peak_concurrency(requests: DataFrame) -> DataFrame:
    """Return peak concurrency at request start and when it first occurs, per type and hour with starts."""
    positive_delta = F.when(F.col("change") > 0, F.col("change"))
    spans = _merge_spans(
        _concurrency_deltas(requests),
        started=F.zeroifnull(positive_delta),
        peak=positive_delta,
    )
    hourly_spans = _merge_spans(
        _repartition_by_period(spans, HOUR),
        started=F.col("started"),
        peak=F.col("peak"),
    )
    peaks = hourly_spans.withColumn(
        "peak_in_flight", _concurrency_before("type_id") + F.col("peak")
    )
    return peaks.select(
        F.col("period").alias("hour_start"),
        "type_id",
        F.col("started").alias("started_count"),
        "peak_in_flight",
        F.col("instant").alias("peak_ts"),
    ).filter(F.col("started_count") > 0)


def _concurrency_deltas(requests: DataFrame) -> DataFrame:
    """Return each start and end as a ``change`` at an ``instant``, partitioned by type and ``period``.

    Each request stays a single row (end time and ``latency_ms``) through as many shuffles as possible.
    """
    request_ends = requests.select(
        "type_id", F.col("event_ts").alias("instant"), "latency_ms"
    )
    is_unsplit = F.col("latency_ms") > 0

    # Pre-aggregate equal timestamps so that one task does not sort a whole burst. At millisecond
    # precision, distinct requests collide as well as duplicates, so sum their starts and ends separately.
    can_defer_split = is_unsplit & (F.unix_micros("instant") % 1000 != 0)
    aggregated = (
        _split_into_endpoints(
            request_ends.withColumn("change", F.lit(-1)),
            where=~can_defer_split.eqNullSafe(True),
        )
        .groupBy("type_id", "instant", "latency_ms")
        .agg(F.sum("change").alias("change"))
    )
    crosses_period = floor_time(_start(), _SPAN_SECONDS) != floor_time(
        "instant", _SPAN_SECONDS
    )
    partitioned = _repartition_by_period(
        _split_into_endpoints(aggregated, where=is_unsplit & crosses_period),
        _SPAN_SECONDS,
    )
    return _split_into_endpoints(partitioned, where=is_unsplit)


def _start() -> Column:
    return F.timestamp_micros(
        F.unix_micros("instant") - F.col("latency_ms").cast("long") * 1000
    )


def _split_into_endpoints(df: DataFrame, where: Column) -> DataFrame:
    """Explode matching requests into a start row (``latency_ms`` 0) and an end row (``latency_ms`` null)."""
    fields = ("instant", "change", "latency_ms")
    request_count = -F.col("change")
    start = F.struct(
        _start().alias("instant"),
        request_count.alias("change"),
        F.lit(0).alias("latency_ms"),
    )
    end = F.struct("instant", "change", F.lit(None).alias("latency_ms"))
    endpoints = F.when(where, F.array(start, end)).otherwise(F.array(F.struct(*fields)))
    return df.select(*df.drop(*fields).columns, F.inline(endpoints))


def _repartition_by_period(spans: DataFrame, period_seconds: int) -> DataFrame:
    """Repartition by type and ``period``, adding that column afterwards to keep it out of the shuffle.

    The session's full partition count is set explicitly. Otherwise AQE would coalesce partitions by
    shuffle size, which underestimates the memory needed to sort them.
    """
    spark = spans.sparkSession
    period = floor_time("instant", period_seconds)
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or get_shuffle_partitions(spark)
    )
    return spans.repartition(num_partitions, "type_id", period).withColumn(
        "period", period
    )


def _merge_spans(spans: DataFrame, started: Column, peak: Column) -> DataFrame:
    """Merge spans per type and period. ``instant`` is the first peak, or the period start if nothing started."""
    level = F.col("level")
    peak_sort_key = F.when(level.isNotNull(), F.struct(-level, "instant"))
    return (
        spans.withColumn("level", _concurrency_before("type_id", "period") + peak)
        .groupBy("type_id", "period")
        .agg(
            F.coalesce(F.min_by("instant", peak_sort_key), "period").alias("instant"),
            F.sum(started).alias("started"),
            F.sum("change").alias("change"),
            F.max(level).alias("peak"),
        )
    )


def _concurrency_before(*keys: str) -> Column:
    """Sum the preceding deltas. Ends sort before starts because a request's end time is exclusive."""
    window_spec = Window.partitionBy(*keys).orderBy("instant", "change")
    return F.zeroifnull(
        F.sum("change").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    )
