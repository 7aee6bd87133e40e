"""Assign blocks from several sources to shards, as if globally shuffled and split evenly.

Each tree node holds a range of shards and a block count per source. Its left child gets a
multivariate hypergeometric sample and its right child the remainder, so quotas are met exactly.
Sampling is seeded per node, so any task can compute a shard independently, starting from the root.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import arrays

# NumPy's hypergeometric sampler requires a population of under a billion.
MAX_BLOCKS = 10**9 - 1

# With the usual four rounds, permutations of only a few blocks are far from uniform.
_FEISTEL_ROUNDS = 8


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Return ``source_no``, ``block`` and ``shard`` for each block within its source's quota."""

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = shard_allocation(quotas, shards, shard, seed)
                sources = np.repeat(np.arange(len(quotas)), counts)
                keys = arrays.mix64((sources + (seed << 32)).view(np.uint64))
                blocks = feistel_permute(
                    arrays.concat_ranges(starts, counts), quotas[sources], keys
                )
                columns = [sources, blocks, np.full(len(blocks), shard)]
                yield pa.record_batch(columns, ["source_no", "block", "shard"])

    return spark.range(shards).mapInArrow(
        assign_blocks, "source_no bigint, block bigint, shard bigint"
    )


def shard_allocation(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks allocated to earlier shards and to ``shard`` itself."""
    total = int(quotas.sum())
    low = 0
    high = shards
    starts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        rng = np.random.default_rng((seed, low, high))
        left_counts = rng.multivariate_hypergeometric(counts, left_size)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def feistel_permute(
    indices: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(limit)``, without materialising it.

    Uses a Feistel network on the next even bit width, cycle-walking until the result is in range.
    Rounds use modular addition, because XOR would produce only even permutations.
    """
    values = indices.astype(np.uint64)
    limits = limits.astype(np.uint64)
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            round_hash = arrays.mix64(
                keys[pending]
                + (right * _FEISTEL_ROUNDS + round_no) * arrays.GOLDEN_GAMMA
            )
            left, right = right, (left + round_hash) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.view(np.int64)
