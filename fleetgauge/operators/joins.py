"""Skew-safe joins that avoid shuffling all rows of a hot key to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 * 1024 * 1024
_SALTS = 64


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key`` without shuffling a hot key to one task.

    The lookup is broadcast only if Spark's size estimate is at most ``BROADCAST_BYTES``. File sources
    report their file size, so stage a computed lookup first. A larger lookup uses a salted shuffle join,
    which spreads the rows of each key over many tasks. ``how`` must be an inner or left join type.
    """
    if _estimate_size_in_bytes(lookup_df) <= BROADCAST_BYTES:
        joined = df.join(F.broadcast(lookup_df), key, how)
    else:
        salted = df.withColumn("salt", F.spark_partition_id() % _SALTS)
        replicated = lookup_df.withColumn("salt", F.explode(_all_salts()))
        joined = salted.join(replicated, [key, "salt"], how).drop("salt")
    return joined.select(*df.columns, *joined.columns[len(df.columns) :])


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return ``df`` unchanged.

    This drops unneeded rows before a downstream shuffle. Filtering with a shuffle join would save
    nothing and would send a hot key to one task.
    """
    if _estimate_size_in_bytes(keys) > BROADCAST_BYTES:
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None
) -> DataFrame:
    """Add per-``key`` aggregates to each row, as a skew-safe alternative to a window function.

    Rows are salted by ``spread_by``, and each group's aggregates are replicated only to the salts it
    uses. Groups that fail ``having`` and rows with a null key are dropped.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(_SALTS)))
    salt_bitmask = F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    groups = salted.groupBy(key).agg(*aggregates, salt_bitmask)
    if having is not None:
        groups = groups.filter(having)
    used_salts = F.filter(_all_salts(), lambda salt: F.getbit("salts", salt) == 1)
    replicated = groups.withColumn("salt", F.explode(used_salts)).drop("salts")
    return salted.join(replicated, [key, "salt"]).drop("salt")


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.lit(_SALTS - 1))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
