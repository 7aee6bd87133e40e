"""Forecast a day's hourly request counts per agent type from the preceding days.

Traffic has daily seasonality, so each hour's forecast is an exponentially weighted mean of the same
hour on earlier days. Individual types are bursty, which makes per-type means noisy. They are therefore
blended with the fleet's daily profile, scaled to the type's share of total traffic.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import HOUR, period_index
from fleetgauge.sources.workspace import checkpointed

_HOURS_PER_DAY = 24
_DAILY_DECAY = 0.7
_OWN_SHAPE_WEIGHT = 0.25
_SPIKE_FACTOR = 2


def forecast_day(requests: DataFrame, day_start: datetime) -> DataFrame:
    """Return ``forecast_count`` and ``actual_count`` by arrival hour for the day starting at ``day_start``.

    The forecast uses only requests received before ``day_start``; types with no such requests are omitted.
    """
    first_hour = int(day_start.timestamp()) // HOUR
    hour_offset = period_index("received_ts", HOUR) - first_hour
    counts = checkpointed(
        requests.groupBy("type_id", hour_offset.alias("hour")).count()
    )

    type_window = Window.partitionBy("type_id")
    hour_window = Window.partitionBy("hour")
    hour = F.col("hour")
    rate = F.col("rate")
    level = F.col("level")
    fleet_profile = F.try_divide(
        F.sum(rate).over(hour_window), F.sum(level).over(hour_window)
    )
    blended_rate = (
        _OWN_SHAPE_WEIGHT * rate + (1 - _OWN_SHAPE_WEIGHT) * level * fleet_profile
    )
    return (
        _hourly_rates(_dampen_spikes(counts.filter(hour < 0)))
        .join(counts, ["type_id", "hour"], "left")
        .withColumn("level", F.avg(rate).over(type_window))
        .withColumn("rate", F.coalesce(rate, level))
        .select(
            F.timestamp_seconds((hour + first_hour) * HOUR).alias("hour_start"),
            "type_id",
            F.zeroifnull("count").alias("actual_count"),
            F.zeroifnull(blended_rate).alias("forecast_count"),
        )
    )


def _dampen_spikes(history: DataFrame) -> DataFrame:
    """Scale down counts for hours in which fleet traffic far exceeded its time-of-day median."""
    baseline = F.median("total").over(
        Window.partitionBy(F.pmod("hour", _HOURS_PER_DAY))
    )
    scale_factors = (
        history.groupBy("hour")
        .agg(F.sum("count").alias("total"))
        .withColumn(
            "factor", F.least(_SPIKE_FACTOR * baseline / F.col("total"), F.lit(1.0))
        )
    )
    return history.join(scale_factors, "hour").select(
        "type_id", "hour", (F.col("count") * F.col("factor")).alias("count")
    )


def _hourly_rates(history: DataFrame) -> DataFrame:
    """Compute the weighted mean ``rate`` per type and hour of day; null for hours not yet observed.

    Hours with no requests count as zero on every day since the start of the history.
    """
    history = checkpointed(history)
    hour = F.col("hour")
    days_back = F.floor((-hour - 1) / _HOURS_PER_DAY)
    weighted_counts = history.groupBy(
        "type_id", F.pmod(hour, _HOURS_PER_DAY).alias("hour")
    ).agg(F.sum(F.col("count") * F.pow(_DAILY_DECAY, days_back)).alias("weighted"))
    days_covered = F.floor((hour - history.agg(F.min(hour)).scalar()) / _HOURS_PER_DAY)
    total_weight = (1 - F.pow(_DAILY_DECAY, days_covered)) / (1 - _DAILY_DECAY)
    rate = F.try_divide(F.zeroifnull("weighted"), total_weight)
    return (
        history.select("type_id")
        .distinct()
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1).cast("bigint"))),
        )
        .join(weighted_counts, ["type_id", "hour"], "left")
        .select("type_id", "hour", rate.alias("rate"))
    )
