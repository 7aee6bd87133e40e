"""Approximate nearest neighbour search using learned partitions (Dong et al., 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small router network learns
which partitions contain a vector's neighbours. Each row is assigned to its most probable partition.
Large tables are partitioned recursively, one task per partition, so partition size stays stable as
the table grows.

A query probes several of its most probable partitions, whose rows are reranked by exact cosine
similarity. The number of probes depends on the data, so it is tuned by measuring recall against
brute-force search.
"""

import math
import pickle
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm import arrays, learning, search_grid
from fleetgauge.llm.graph_partition import balanced_partition, build_knn_graph
from fleetgauge.llm.search_grid import MATCH_SCHEMA, SHARD_ROWS, Matches
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.sources.workspace import staged

_GRAPH_DEGREE = 10
_MIN_PARTITION_SIZE = 32
_SCORES_PER_BATCH = 1 << 21
# Well above the rounding error of a matrix product, so the shortlist always contains the true top k.
_SHORTLIST_MARGIN = 1e-12


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index of stored ``id``, ``value`` and ``part`` rows, with one router table per tree level."""

    rows: DataFrame
    levels: Sequence[DataFrame]
    fanout: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        parts: int = 64,
        part_rows: int = 4096,
        max_sample: int = 8192,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ) -> "PartitionIndex":
        """Index ``vectors`` into partitions of at most roughly ``part_rows`` rows.

        Each router selects among up to ``parts`` partitions and is fitted on up to ``max_sample`` rows.
        """
        row_count = vectors.count()
        n_leaves = max(math.ceil(row_count / part_rows), parts)
        depth = math.ceil(math.log(n_leaves, parts))
        fanout = math.ceil(n_leaves ** (1 / depth))
        shard_rows = search_grid.shard_size(vectors.sparkSession, row_count, shard_rows)
        rows, levels = _assign_to_root(vectors), []
        for _ in range(depth):
            levels.append(staged(_fit_routers(rows, fanout, max_sample, seed)))
            rows = staged(_route_to_children(rows, levels[-1], fanout, 1, shard_rows))
        return cls(rows.drop("chance"), levels, fanout, shard_rows)

    @property
    def parts(self) -> int:
        return self.fanout ** len(self.levels)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``id`` and ``score`` from each query's top ``probes`` partitions."""
        return self._rerank(
            self.rows, staged(self._visits(queries, probes)).join(queries, "id"), k
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a blockwise brute-force search, with the same output schema as :meth:`search`."""
        return self._rerank(_assign_to_root(self.rows), _assign_to_root(queries), k)

    def probes_for(
        self, recall: float, sample_queries: DataFrame, k: int
    ) -> tuple[int, float]:
        """Return the fewest probes that reach ``recall`` on a small query sample, and the measured recall."""
        ground_truth = self.search_exactly(sample_queries, k).join(
            self.rows.select("id", "part"), "id"
        )
        ground_truth = staged(
            ground_truth.select(F.col("query_id").alias("id"), "part")
        )
        beam_width = self.fanout
        while True:
            joined = ground_truth.join(
                self._visits(sample_queries, beam_width), ["id", "part"], "left"
            )
            probe_ranks = np.sort(
                joined.toArrow()["choice"].fill_null(self.parts).to_numpy()
            )
            if not len(probe_ranks):
                return self.parts, 1.0
            probes = int(np.quantile(probe_ranks, recall, method="inverted_cdf"))
            if probes <= beam_width:
                return probes, float(np.mean(probe_ranks <= probes))
            beam_width *= 4

    def _visits(self, queries: DataFrame, probes: int) -> DataFrame:
        """Find each query's most probable partitions by beam search; ``choice`` is the 1-based rank."""
        probe_rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("chance"), "part")
        )
        beam = _assign_to_root(queries)
        for routers in self.levels[:-1]:
            beam = _route_to_children(
                beam, routers, self.fanout, self.fanout, self.shard_rows
            )
            in_beam = F.col("choice") <= max(probes, self.fanout)
            beam = staged(
                beam.withColumn("choice", probe_rank).filter(in_beam).drop("choice")
            )
        leaves = _route_to_children(
            beam, self.levels[-1], self.fanout, probes, self.shard_rows
        )
        return leaves.select("id", "part", probe_rank.alias("choice")).filter(
            F.col("choice") <= probes
        )

    def _rerank(self, rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        inputs = (df.select("id", "value", "part") for df in (rows, queries))
        matches = search_grid.map_shard_block_pairs(
            *inputs, partial(_top_k_by_cosine, k=k), MATCH_SCHEMA, self.shard_rows
        )
        score = (-F.col("cost")).alias("score")
        return search_grid.rank_top_k(matches, k).select(
            "query_id", "rank", "id", score
        )


def select_valid_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``value`` for the valid, deduplicated rows used by :func:`find_nearest_vectors`."""
    rows = table.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("value")
    )
    is_finite = F.forall("value", lambda x: F.abs(x.cast("double")) < float("inf"))
    is_valid = F.col("id").isNotNull() & is_finite & F.exists("value", lambda x: x != 0)
    return search_grid.deduplicate_by_id(rows.filter(is_valid), F.size("value"))


def find_nearest_vectors(
    table: DataFrame,
    query_ids: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.98,
    trial_queries: int = 256,
    **index_settings: int,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row in ``query_ids``, excluding itself.

    Returns ``query_id``, ``rank`` (1-based), the key and ``score``, the cosine similarity in double
    precision; ties go to the smaller key. ``probes`` is the minimum number of partitions at which
    ``trial_queries`` random rows reach the target ``recall``, and ``trial_recall`` is their measured
    recall. A query with fewer than ``k`` candidates falls back to searching all partitions.

    Rows with a null key are dropped, as are vectors that are null, all zero, not of the most common
    dimension, or contain a null or non-finite component. Rows are deduplicated by key, keeping the
    vector that sorts first. Other columns are ignored, and an empty table yields no rows.
    """
    vectors = staged(select_valid_vectors(table, key, vector))
    candidates = staged(search_grid.top_k_candidates(vectors, k))
    index = PartitionIndex.build(candidates, **index_settings)
    sample_queries = staged(
        _sample_per_partition(_assign_to_root(candidates), trial_queries, seed=-1)
    )
    probes, trial_recall = index.probes_for(recall, sample_queries, k)

    queries = staged(
        vectors.join(query_ids.select(F.col(key).alias("id")), "id", "left_semi")
    )
    matches = staged(index.search(queries, k, probes))
    complete_ids = matches.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
    if probes < index.parts and not incomplete_queries.isEmpty():
        matches = matches.join(complete_ids, "query_id").union(
            index.search(incomplete_queries, k, index.parts)
        )
    tuning_cols = {"probes": F.lit(probes), "trial_recall": F.lit(trial_recall)}
    return matches.withColumnRenamed("id", key).withColumns(tuning_cols)


def _assign_to_root(vectors: DataFrame) -> DataFrame:
    # Always partition 0. Spark would constant-fold a literal, leaving joins on it without a join key.
    root = (F.col("id") % 1).alias("part")
    return vectors.select("id", "value", root, F.lit(1.0).alias("chance"))


def _sample_per_partition(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows per ``part``. Pre-filtering by rate avoids shuffling many more."""
    rand = learning.uniform("id", seed=seed)
    with_counts = skew_safe_join(rows, staged(rows.groupBy("part").count()), "part")
    row_num = F.row_number().over(Window.partitionBy("part").orderBy(rand))
    sampled = with_counts.filter(
        rand * F.col("count") < 2 * limit + _MIN_PARTITION_SIZE
    ).withColumn("place", row_num)
    return sampled.filter(F.col("place") <= limit).select(*rows.columns)


def _fit_routers(rows: DataFrame, fanout: int, max_sample: int, seed: int) -> DataFrame:
    """Fit one network per ``part`` to predict which child partitions contain a vector's neighbours."""

    def fit_router(sample: pa.Table) -> pa.Table:
        n_children = min(fanout, len(sample) // _MIN_PARTITION_SIZE)
        weights = None
        if n_children > 1:
            unit_vectors = _normalise_rows(
                _to_scaled_matrix(sample.sort_by("id")["value"])
            ).astype(np.float32)
            neighbours = build_knn_graph(unit_vectors, _GRAPH_DEGREE)
            one_hot = np.eye(n_children, dtype=np.float32)[
                balanced_partition(neighbours, n_children, seed)
            ]
            targets = sum((one_hot[column] for column in neighbours.T), one_hot) / (
                _GRAPH_DEGREE + 1
            )
            router = learning.Network.fit(
                unit_vectors, targets, hidden=128, steps=600, decay=1e-3, seed=seed
            )
            weights = pickle.dumps(astuple(router))
        return pa.table(
            {"part": sample["part"][:1], "weights": pa.array([weights], pa.binary())}
        )

    samples = _sample_per_partition(rows, max_sample, seed).groupBy("part")
    return samples.applyInArrow(fit_router, "part bigint, weights binary").withColumn(
        "id", F.col("part")
    )


def _route_to_children(
    rows: DataFrame, routers: DataFrame, fanout: int, top_n: int, shard_rows: int
) -> DataFrame:
    """Route each row to its ``top_n`` most probable child partitions, with the probability in ``chance``."""

    def route_block(router: pa.Table, block: pa.Table) -> pa.Table:
        probs = block["chance"].to_numpy()[:, None]
        if weights := router["weights"][0].as_py():
            logits = learning.Network(*pickle.loads(weights)).logits(
                _normalise_rows(_to_scaled_matrix(block["value"]))
            )
            probs = probs * learning.softmax(logits)
        top_children = np.argsort(-probs, axis=1, kind="stable")[:, :top_n]
        routes = router["part"][0].as_py() * fanout + top_children, np.take_along_axis(
            probs, top_children, 1
        )
        columns = [block["id"], block["value"], *map(arrays.matrix_to_lists, routes)]
        return pa.table(columns, ["id", "value", "part", "chance"])

    schema = f"{rows.schema[:2].toDDL()}, part array<bigint>, chance array<double>"
    routed = search_grid.map_shard_block_pairs(
        routers, rows, route_block, schema, shard_rows
    )
    return routed.select("id", "value", F.inline(F.arrays_zip("part", "chance")))


def _top_k_by_cosine(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Shortlist candidates with a matrix product, then rescore each pair so identical pairs tie exactly."""
    rows = _to_scaled_matrix(shard["value"])
    queries = _to_scaled_matrix(block["value"])
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    row_norms = np.linalg.norm(rows, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    # Keep k + 1 candidates, since a query may match itself.
    cutoff, matches = max(len(rows) - k - 1, 0), []
    for batch in arrays.batch_slices(
        np.full(len(queries), len(rows)), _SCORES_PER_BATCH
    ):
        approx_scores = queries[batch] / query_norms[batch, None] @ rows.T / row_norms
        is_candidate = (
            approx_scores
            >= np.partition(approx_scores, cutoff, axis=1)[:, [cutoff]]
            - _SHORTLIST_MARGIN
        )
        for sub_batch in arrays.batch_slices(
            is_candidate.sum(axis=1) * rows.shape[1], _SCORES_PER_BATCH
        ):
            query_indices, row_indices = np.nonzero(is_candidate[sub_batch])
            query_indices += batch.start + sub_batch.start
            dot_products = (queries[query_indices] * rows[row_indices]).sum(axis=1)
            cosines = dot_products / (
                query_norms[query_indices] * row_norms[row_indices]
            )
            matches.append(
                Matches(query_ids[query_indices], ids[row_indices], -cosines).best(k)
            )
    return Matches.none().joined(*matches).as_table()


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64. Power-of-two scaling avoids overflow and preserves cosine similarity."""
    matrix = arrays.lists_to_matrix(column).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
