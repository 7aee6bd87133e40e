"""Shared Hamming and vector search logic: pair query blocks with row shards and merge the top k.

Rows and queries have an ``id``, a ``value`` and a ``part``, the index partition they belong to or
probe. Each partition is hashed by id into shards and blocks of bounded size, regardless of skew.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm import arrays
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.sources.workspace import get_shuffle_partitions, staged

SHARD_ROWS = 1 << 16
MATCH_SCHEMA = "query_id bigint, id bigint, cost double"

# Shards are not split below this size just to increase parallelism.
_MIN_SHARD_ROWS = 256
_CELL_KEY = ("part", "shard", "block")


class Matches(NamedTuple):
    """Pairs of query id and row id. A lower cost is a better match."""

    query_id: np.ndarray
    id: np.ndarray
    cost: np.ndarray

    @classmethod
    def none(cls) -> "Matches":
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def joined(self, *others: "Matches") -> "Matches":
        return Matches(*map(np.concatenate, zip(self, *others)))

    def best(self, k: int) -> "Matches":
        """Return each query's top ``k`` matches, excluding self-matches. Ties go to the smaller id."""
        order = np.lexsort((self.id, self.cost, self.query_id))
        order = order[(self.id != self.query_id)[order]]
        order = order[arrays.positions_in_runs(self.query_id[order]) < k]
        return Matches(*(column[order] for column in self))

    def as_table(self) -> pa.Table:
        return pa.table(self._asdict())


def deduplicate_by_id(rows: DataFrame, length: Column) -> DataFrame:
    """Filter to rows with the most common ``length`` and keep the minimum ``value`` per ``id``."""
    length_counts = rows.groupBy(length.alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    valid_rows = rows.filter(length == (most_common["length"] if most_common else 0))
    return valid_rows.groupBy("id").agg(F.min("value").alias("value"))


def top_k_candidates(rows: DataFrame, k: int) -> DataFrame:
    """For each distinct value, keep only the ids that can appear in a query's top ``k``.

    Ties go to smaller ids, so these are its ``k + 1`` smallest, one of which may be the query itself.
    Results stay exact, and a heavily duplicated value costs no more to search than a few rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    duplicate_rank = F.row_number().over(Window.partitionBy("value").orderBy("id"))
    return (
        rows.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )


def shard_size(spark: SparkSession, num_rows: int, max_rows: int) -> int:
    """Return the row limit per shard: ``max_rows``, or fewer if that would leave tasks idle."""
    return min(
        max_rows, max(num_rows // get_shuffle_partitions(spark), _MIN_SHARD_ROWS)
    )


def map_shard_block_pairs(
    rows: DataFrame,
    queries: DataFrame,
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_rows: int,
) -> DataFrame:
    """Call ``compute(shard, block)`` for all pairs within an index partition.

    Each shard and block has at most about ``max_rows`` rows.
    """
    sides = rows.select("part", F.lit(True).alias("is_row")).union(
        queries.select("part", F.lit(False))
    )
    counts = {"shards": F.count_if("is_row"), "blocks": F.count_if(~F.col("is_row"))}
    grid = sides.groupBy("part").agg(
        *(F.ceil(n / max_rows).alias(name) for name, n in counts.items())
    )
    grid = staged(grid.filter("shards > 0 AND blocks > 0"))

    def group_by_cell(
        side: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        # Both sides may come from the same table. Fresh aliases avoid ambiguous column references.
        assigned = skew_safe_join(side, grid, "part").select(
            *(F.col(name).alias(name) for name in side.columns),
            F.pmod(F.xxhash64("id"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        return assigned.groupBy(*_CELL_KEY)

    def compute_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        return compute(shard, block) if len(shard) and len(block) else pa.table({})

    cogrouped = group_by_cell(rows, "shard", "block").cogroup(
        group_by_cell(queries, "block", "shard")
    )
    return cogrouped.applyInArrow(compute_cell, schema)


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``.

    ``matches`` follows ``MATCH_SCHEMA``. Each task shuffles only its local top ``k``.
    """
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "id"))
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)
