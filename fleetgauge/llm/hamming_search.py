"""Exact k-NN search over binary codes by incremental multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments of about log2(rows) bits, with one hash table per segment. Round r
probes the values that differ from the query's segments in exactly r bits and verifies the full codes.
By the pigeonhole principle, any code not yet seen differs in at least m * (r + 1) bits. A query is
therefore complete, including ties, as soon as its kth verified distance is below that bound.

The tables are partitioned by the prefix bits of their values. A query probes only the partitions
within its radius, so its cost grows sublinearly with the number of rows.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm import arrays, search_grid
from fleetgauge.llm.search_grid import MATCH_SCHEMA, SHARD_ROWS, Matches
from fleetgauge.sources.workspace import staged

_SHORTEST_SEGMENT, _LONGEST_SEGMENT = 4, 48
_PAIRS_PER_BATCH = 1 << 20


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to one bit per component: 1 if positive, else 0 (including null and NaN)."""

    def encode_hex_byte(byte_idx: Column) -> Column:
        bits = (
            F.when(
                F.nanvl(F.get(vector, byte_idx * 8 + bit), F.lit(0)) > 0, 128 >> bit
            ).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    byte_indices = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indices, encode_hex_byte), "")),
    )


def find_nearest_codes(
    codes: DataFrame,
    query_ids: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours by Hamming distance for each key in ``query_ids``.

    Returns ``query_id``, a 1-based ``rank``, the key and ``distance``, excluding self-matches. Ties
    go to the smaller key, and a query with fewer than ``k`` candidates returns them all. Rows are
    dropped if the key or binary code is null or empty, or the code is not of the most common length.
    Rows are deduplicated by key, keeping the smallest code. Other columns are ignored, and empty
    input returns no rows.
    """
    codes_df = codes.select(
        F.col(key).cast("bigint").alias("id"), F.col(code).alias("value")
    )
    valid_df = staged(codes_df).filter(
        F.col("id").isNotNull() & (F.length("value") > 0)
    )
    codes_df = staged(search_grid.deduplicate_by_id(valid_df, F.length("value")))
    queries_df = codes_df.join(
        query_ids.select(F.col(key).alias("id")), "id", "left_semi"
    )
    matches_df = reduce(
        DataFrame.union, _search_rounds(codes_df, queries_df, k, shard_rows)
    )
    distance = F.col("cost").cast("int").alias("distance")
    return matches_df.select("query_id", "rank", F.col("id").alias(key), distance)


class _Tables(NamedTuple):
    """Multi-index layout: segment bit boundaries and the number of low bits that vary per partition."""

    edges: tuple[int, ...]
    low_bits: int

    @classmethod
    def for_codes(
        cls, df: DataFrame, num_rows: int, bits: int, shard_rows: int
    ) -> "_Tables":
        segment_bits = max(math.log2(num_rows + 1), _SHORTEST_SEGMENT)
        num_segments = max(
            round(bits / segment_bits), math.ceil(bits / _LONGEST_SEGMENT)
        )
        partition_rows = search_grid.shard_size(
            df.sparkSession, num_rows * num_segments, shard_rows
        )
        boundaries = tuple(
            bits * segment // num_segments for segment in range(num_segments + 1)
        )
        return cls(
            boundaries, min(partition_rows.bit_length() - 1, bits // num_segments)
        )

    @property
    def segments(self) -> int:
        return len(self.edges) - 1

    def cut(self, df: DataFrame) -> DataFrame:
        """Split each binary ``value`` into an array of integer segments."""

        def extract_segment(start: int, end: int) -> Column:
            hex_digits = F.substring(
                F.hex("value"), start // 4 + 1, math.ceil(end / 4) - start // 4
            )
            shifted = F.shiftright(F.conv(hex_digits, 16, 10).cast("bigint"), -end % 4)
            return shifted.bitwiseAND((1 << (end - start)) - 1)

        return df.withColumn(
            "value", F.array(*(extract_segment(*span) for span in pairwise(self.edges)))
        )

    def in_parts(self, df: DataFrame, radius: int = 0) -> DataFrame:
        """Replicate each row to every table partition (``part``) within ``radius`` of its prefix."""
        prefix_widths = [
            end - start - self.low_bits for start, end in pairwise(self.edges)
        ]
        exploded_df = df.select(
            "*", F.posexplode("value").alias("segment", "lead")
        ).withColumns(
            {
                "lead": F.shiftright("lead", self.low_bits),
                "below": F.lit(prefix_widths)[F.col("segment")],
            }
        )
        # Each step flips a lower bit than the previous step; -1 means no further flips.
        for _ in range(min(radius, max(prefix_widths))):
            flipped = F.expr("if(bit < 0, lead, lead ^ shiftleft(1L, bit))")
            exploded_df = exploded_df.withColumn(
                "bit", F.explode(F.sequence(F.lit(-1), F.col("below") - 1))
            )
            exploded_df = exploded_df.withColumns(
                {"lead": flipped, "below": F.greatest("bit", F.lit(0))}
            )
        partition_id = F.col("lead") * self.segments + F.col("segment")
        return exploded_df.select(*df.columns, "segment", partition_id.alias("part"))

    def search(self, shard: pa.Table, block: pa.Table, radius: int, k: int) -> pa.Table:
        """Return each query's top-k matches within ``bound`` first found by this table and round."""
        prefix, segment = divmod(shard["part"][0].as_py(), self.segments)
        codes, queries = (
            arrays.lists_to_matrix(side["value"]) for side in (shard, block)
        )
        ids, query_ids, bounds = (
            col.to_numpy() for col in (shard["id"], block["id"], block["bound"])
        )
        table = _SegmentTable(codes[:, segment], self.low_bits)
        top_k = Matches.none()
        radii = radius - np.bitwise_count(
            queries[:, segment] >> self.low_bits ^ prefix
        ).astype(int)
        for query_idx, row_idx in table.probe(queries[:, segment], radii):
            segment_distances = np.bitwise_count(queries[query_idx] ^ codes[row_idx])
            distances = segment_distances.sum(axis=1, dtype=float)
            mask = (segment_distances.argmin(axis=1) == segment) & (
                distances <= bounds[query_idx]
            )
            top_k = top_k.joined(
                Matches(query_ids[query_idx[mask]], ids[row_idx[mask]], distances[mask])
            ).best(k)
        return top_k.as_table()


class _SegmentTable:
    """Hash table of a shard's rows, bucketed by the low ``bits`` of one segment."""

    def __init__(self, values: np.ndarray, bits: int):
        self._buckets = 1 << bits
        self._rows = np.argsort(values % self._buckets)
        self._sizes = np.bincount(values % self._buckets, minlength=self._buckets)
        self._starts = arrays.lengths_to_offsets(self._sizes)

    def probe(
        self, values: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query index, row index) pairs whose low bits differ by exactly the query's radius."""
        popcounts = np.bitwise_count(np.arange(self._buckets))
        for radius in np.unique(radii):
            xor_masks = np.flatnonzero(popcounts == radius)
            query_idx = np.flatnonzero(radii == radius)
            for batch in arrays.batch_slices(
                np.full(len(query_idx), len(xor_masks)), _PAIRS_PER_BATCH
            ):
                buckets = values[query_idx[batch], None] % self._buckets ^ xor_masks
                yield from self._members(query_idx[batch], buckets)

    def _members(
        self, query_idx: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        sizes = self._sizes[buckets]
        for batch in arrays.batch_slices(sizes.sum(axis=1), _PAIRS_PER_BATCH):
            non_empty = np.nonzero(sizes[batch])
            counts = sizes[batch][non_empty]
            row_idx = self._rows[
                arrays.concat_ranges(self._starts[buckets[batch][non_empty]], counts)
            ]
            yield np.repeat(query_idx[batch][non_empty[0]], counts), row_idx


def _search_rounds(
    codes_df: DataFrame, queries_df: DataFrame, k: int, shard_rows: int
) -> Iterator[DataFrame]:
    """Yield the ranked matches of the queries completed in each round.

    Between rounds, each query is stored as a rank-0 self-match that holds its ``value``.
    """
    num_rows, bits = codes_df.agg(
        F.count("*"), F.coalesce(F.max(F.bit_length("value")), F.lit(8))
    ).first()
    tables = _Tables.for_codes(codes_df, num_rows, bits, shard_rows)
    index_df = tables.in_parts(
        staged(tables.cut(search_grid.top_k_candidates(codes_df, k)))
    )
    self_match = {
        "query_id": F.col("id"),
        "cost": F.lit(-1.0),
        "rank": F.lit(0),
        "bound": F.lit(bits),
    }
    pending_df = tables.cut(queries_df).withColumns(self_match)
    kth_distance = F.max(F.when(F.col("rank") == min(k, num_rows - 1), F.col("cost")))
    bound = F.coalesce(kth_distance.over(Window.partitionBy("query_id")), F.lit(bits))

    for radius in range(bits // tables.segments + 1):
        probes_df = tables.in_parts(
            pending_df.filter("rank = 0").select("id", "value", "bound"), radius
        )
        # Prune probes: a code first found by table s exceeds the radius in all s earlier segments.
        probes_df = probes_df.filter(
            F.col("bound") >= radius * tables.segments + F.col("segment")
        )
        search = partial(tables.search, radius=radius, k=k)
        matches_df = search_grid.map_shard_block_pairs(
            index_df, probes_df, search, MATCH_SCHEMA, shard_rows
        )
        top_k_df = search_grid.rank_top_k(
            pending_df.unionByName(matches_df, allowMissingColumns=True), k + 1
        )
        top_k_df = staged(
            top_k_df.withColumn("rank", F.col("rank") - 1).withColumn("bound", bound)
        )
        is_complete = F.col("bound") < (radius + 1) * tables.segments
        yield top_k_df.filter(is_complete & (F.col("rank") > 0))
        pending_df = top_k_df.filter(~is_complete)
        if pending_df.isEmpty():
            return
