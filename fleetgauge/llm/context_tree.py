"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision has its own tree, in which a node at depth
d represents the preceding d bytes. Each node averages its Krichevsky-Trofimov (KT) estimate with the
product of its children's probabilities, giving a mixture over all tree shapes up to the maximum depth.

These probabilities depend only on counts, not on document order, so the model can be built from
(context, byte) n-gram counts. Subtrees are partitioned by three-byte context, which limits skew: even
the most frequent context has at most 256 ** (depth - 2) n-grams. Each task receives the parents of its
own subtrees. The top two levels have at most 65,535 nodes for any corpus and are shared by all tasks.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts
from fleetgauge.sources.workspace import staged

DEPTHS = range(3, 7)
# Sentinel byte that never occurs in UTF-8. Pads the initial context and is encoded as end-of-text.
BOUNDARY = 0xFF

_SUBTREE_DEPTH = 3
# A node's sufficient statistics: its bit counts and the sum of its children's log probabilities.
_SUM_COLUMNS = ("zeros", "ones", "log_children")
_NODE_SCHEMA = "node bigint, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
_LOG_HALF = math.log(0.5)


class _Level(NamedTuple):
    """Nodes at one depth. An id packs the byte's bit prefix, then the context, most recent first."""

    ids: np.ndarray
    # Counts of 0 and 1 bits observed at each node.
    counts: np.ndarray
    log_weighted: np.ndarray
    # Mixture weight: the fraction of a node's weighted probability that comes from its KT estimate.
    own_share: np.ndarray

    @classmethod
    def gather(
        cls, ids: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> tuple["_Level", np.ndarray]:
        """Aggregate rows by node id and return the level with each row's node index."""
        node_ids, node_idx = arrays.factorize(ids)
        totals = np.array([np.bincount(node_idx, row, len(node_ids)) for row in counts])
        log_kt = _log_kt(*totals)
        log_split = (
            log_kt
            if log_children is None
            else np.bincount(node_idx, log_children, len(node_ids))
        )
        log_weighted = np.logaddexp(log_kt, log_split) + _LOG_HALF
        kt_weight = (
            np.ones(len(node_ids))
            if log_children is None
            else np.exp(log_kt + _LOG_HALF - log_weighted)
        )
        return cls(node_ids, totals, log_weighted, kt_weight), node_idx

    @classmethod
    def read(cls, nodes: pa.Table | pa.RecordBatch) -> "_Level":
        ids, *counts, log_children = (
            nodes[name].to_numpy() for name in ("node", *_SUM_COLUMNS)
        )
        return cls.gather(ids, np.array(counts), log_children)[0]

    def share_of_parents(self) -> pa.Table:
        """Return partial sums by parent node. A parent may have more children in other partitions."""
        parent_ids, parent_idx = arrays.factorize(self.ids >> 8)
        sums = (
            np.bincount(parent_idx, row) for row in (*self.counts, self.log_weighted)
        )
        return pa.table([parent_ids, *sums], ["node", *_SUM_COLUMNS])

    def parents_in(self, level: "_Level") -> np.ndarray:
        return pc.index_in(self.ids >> 8, pa.array(level.ids)).to_numpy()

    def parents(self) -> tuple["_Level", np.ndarray]:
        return self.gather(self.ids >> 8, self.counts, self.log_weighted)

    def mix(
        self, node_idx: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with ``child_probs``."""
        estimates = (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)
        kt_weight = self.own_share[node_idx]
        return kt_weight * estimates[bits, node_idx] + (1 - kt_weight) * child_probs


def byte_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte or end-of-text marker and its ``depth`` preceding bytes into an integer key."""
    padded = np.insert(texts.data, np.repeat(texts.offsets, depth), BOUNDARY)
    windows = arrays.eight_byte_windows(padded)
    lengths = np.diff(texts.offsets) + 1
    starts = texts.offsets[:-1] + depth * np.arange(len(lengths))
    ngrams = np.concatenate(
        [windows[start : start + n] for start, n in zip(starts, lengths)]
    )
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return ngrams.view(np.int64), arrays.lengths_to_offsets(lengths)


def code_lengths(ngrams_df: DataFrame, depth: int, groups: int) -> DataFrame:
    """Compute the code length in ``bits`` of each n-gram's last byte.

    The input has a ``key`` and a training ``count`` per n-gram. N-grams with a count of 0 are scored
    too, but do not affect the model.
    """
    subtree_context = F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        0xFFFFFF
    )
    subtrees = ngrams_df.withColumn(
        "part", F.pmod(F.hash(subtree_context), F.lit(groups))
    ).groupBy("part")

    def aggregate_level2(ngrams: pa.Table) -> pa.Table:
        partials = pa.concat_tables(
            roots.share_of_parents() for roots, *_ in _iter_bit_decisions(ngrams, depth)
        )
        return partials.append_column(
            "part", pa.repeat(ngrams["part"][0], len(partials))
        )

    def aggregate_level1(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _Level.read(batch).share_of_parents().to_batches()

    node_window = Window.partitionBy("node")
    level2_df = staged(
        subtrees.applyInArrow(aggregate_level2, f"{_NODE_SCHEMA}, part int")
        .withColumns({name: F.sum(name).over(node_window) for name in _SUM_COLUMNS})
        .withColumn("is_copy", F.col("part") > F.min("part").over(node_window))
    )
    level1_groups = (
        level2_df.filter(~F.col("is_copy"))
        .mapInArrow(aggregate_level1, _NODE_SCHEMA)
        .groupBy("node")
    )
    level1 = _Level.read(
        level1_groups.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).toArrow()
    )
    root, root_idx = level1.parents()

    def compute_lengths(ngrams: pa.Table, level2_nodes: pa.Table) -> pa.Table:
        level2 = _Level.read(level2_nodes)
        total_bits = np.zeros(len(ngrams))
        level1_idx = level2.parents_in(level1)
        for roots, node_idx, bits, probs in _iter_bit_decisions(ngrams, depth):
            ancestors = (
                (level2, roots.parents_in(level2)),
                (level1, level1_idx),
                (root, root_idx),
            )
            for level, parent_idx in ancestors:
                node_idx = parent_idx[node_idx]
                probs = level.mix(node_idx, bits, probs)
            total_bits -= np.log2(probs)
        return pa.table({"key": ngrams["key"], "bits": total_bits})

    return subtrees.cogroup(level2_df.groupBy("part")).applyInArrow(
        compute_lengths, "key bigint, bits double"
    )


def _iter_bit_decisions(ngrams: pa.Table, depth: int) -> Iterator[tuple]:
    """Per bit position, yield the subtree roots and each n-gram's root index, bit and probability."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    # The leading 1 bit distinguishes prefixes of different lengths.
    symbols = keys >> 8 * depth | 0x100
    contexts = keys & ((1 << 8 * depth) - 1)
    for bit_pos in range(8):
        bits = symbols >> bit_pos & 1
        leaf_ids = symbols >> (bit_pos + 1) << 8 * depth | contexts
        level, node_idx = _Level.gather(
            leaf_ids, counts * np.array([1 - bits, bits]), None
        )
        probs = level.mix(node_idx, bits, 0.0)
        for _ in range(depth - _SUBTREE_DEPTH):
            level, parent_idx = level.parents()
            node_idx = parent_idx[node_idx]
            probs = level.mix(node_idx, bits, probs)
        yield level, node_idx, bits, probs


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse_idx = arrays.factorize(values)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[inverse_idx]
