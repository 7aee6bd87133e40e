import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.graph_partition import balanced_partition, build_knn_graph
from fleetgauge.llm.hamming_search import find_nearest_codes, binary_quantize
from fleetgauge.llm.vector_search import (
    PartitionIndex,
    find_nearest_vectors,
    select_valid_vectors,
)
from fleetgauge.sources.workspace import staged
from tests.llm.corpus import make_conflicting_columns, read_rows
from tests.support import session_settings


@pytest.fixture(autouse=True)
def no_cross_joins(spark):
    with session_settings(spark, {"spark.sql.crossJoin.enabled": "false"}):
        yield


def table(spark, rows, column, arrow_type):
    columns = {
        "vec_id": pa.array([key for key, _ in rows], pa.int64()),
        column: pa.array([value for _, value in rows], arrow_type),
    }
    return spark.createDataFrame(
        pa.table(columns | make_conflicting_columns(len(rows)))
    )


def codes_table(spark, rows):
    return table(spark, rows, "code", pa.binary())


def vectors_table(spark, rows):
    return table(spark, rows, "embedding", pa.list_(pa.float64()))


def collect_ranked_results(result_df) -> dict[int, list[tuple]]:
    """Return each query's (id, distance or similarity) pairs in rank order."""
    results_by_query = defaultdict(list)
    for query_id, rank, key, score, *_ in sorted(result_df.collect()):
        results_by_query[query_id].append((key, score))
        assert rank == len(results_by_query[query_id])
    return results_by_query


def brute_force_top_k(
    values: dict, query_ids, k: int, metric, sort_sign: int
) -> dict[int, list[tuple]]:
    def find_nearest(query_id):
        pairs = [
            (key, metric(values[query_id], value))
            for key, value in values.items()
            if key != query_id
        ]
        return sorted(pairs, key=lambda pair: (sort_sign * pair[1], pair[0]))[:k]

    return {query_id: find_nearest(query_id) for query_id in query_ids}


def hamming(one: bytes, other: bytes) -> int:
    return (int.from_bytes(one) ^ int.from_bytes(other)).bit_count()


def cosine(one, other) -> float:
    return float(np.dot(one, other)) / (math.hypot(*one) * math.hypot(*other))


def validate_and_compute_recall(result_df, vectors: dict, query_ids) -> float:
    actual = collect_ranked_results(result_df)
    expected = brute_force_top_k(vectors, query_ids, 5, cosine, -1)
    assert actual.keys() == expected.keys()
    for query_id, pairs in actual.items():
        assert len(pairs) == 5 and pairs == sorted(
            pairs, key=lambda pair: (-pair[1], pair[0])
        )
        exact_scores = [cosine(vectors[query_id], vectors[key]) for key, _ in pairs]
        assert [score for _, score in pairs] == pytest.approx(exact_scores, abs=1e-14)
    return np.mean(
        [
            key in dict(actual[query_id])
            for query_id in expected
            for key, _ in expected[query_id]
        ]
    )


def test_sign_code_search_matches_brute_force(spark, recording):
    rows = read_rows(recording, "embeddings")
    codes = {
        row["vec_id"]: np.packbits(np.array(row["embedding"]) > 0).tobytes()
        for row in rows
    }
    expected = brute_force_top_k(
        codes, [key for key in codes if key % 50 == 0], 10, hamming, 1
    )
    assert (
        collect_ranked_results(queries.nearest_sign_codes(spark, recording)) == expected
    )


@pytest.mark.parametrize("width, shard_rows", [(1, 1000), (5, 37), (16, 1000)])
def test_hamming_search_handles_duplicates_and_ties_across_shard_sizes(
    spark, width, shard_rows
):
    rng = np.random.default_rng(width)
    codes = {
        key: rng.bytes(width) if key % 3 else bytes(width) for key in range(-20, 280)
    }
    codes_df = codes_table(spark, list(codes.items()))
    result_df = find_nearest_codes(
        codes_df, codes_df.filter("vec_id % 4 = 0"), k=7, shard_rows=shard_rows
    )
    assert collect_ranked_results(result_df) == brute_force_top_k(
        codes, range(-20, 280, 4), 7, hamming, 1
    )


def test_hamming_search_skips_invalid_codes_and_handles_fewer_than_k_candidates(spark):
    edge_case_rows = [
        (3, None),
        (4, b""),
        (5, b"\x00"),
        (None, b"\x00\x00"),
        (1, b"\x00\x00"),
        (1, b"zz"),
    ]
    codes_df = codes_table(spark, [(1, b"\x00\x00"), (2, b"\xff\xff"), *edge_case_rows])
    assert collect_ranked_results(find_nearest_codes(codes_df, codes_df)) == {
        1: [(2, 16)],
        2: [(1, 16)],
    }
    assert find_nearest_codes(codes_df.limit(0), codes_df).collect() == []


def test_binary_quantize_handles_null_empty_and_non_finite_vectors(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, 0.0, None, math.nan, math.inf, -math.inf, 2.0, 3.0],
    ]
    codes_df = vectors_table(spark, list(enumerate(vectors))).select(
        binary_quantize(F.col("embedding"))
    )
    assert [code for (code,) in codes_df.collect()] == [
        None,
        None,
        bytes([0b10000101, 0b10000000]),
    ]


def test_embedding_search_meets_recall_target(spark, recording):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(recording, "embeddings")
    }
    query_ids = [key for key in vectors if key % 50 == 0]
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, recording), vectors, query_ids
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(32, 16))[np.arange(3000) % 32] + rng.normal(
        0, 0.1, (3000, 16)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = vectors_table(spark, list(vectors.items()))
    result_df = find_nearest_vectors(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        parts=16,
        max_sample=1000,
        shard_rows=300,
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3000, 50)) >= 0.95
    assert result_df.first().probes <= 3


def test_large_table_builds_multilevel_index_and_probes_few_partitions(spark):
    points = np.random.default_rng(3).normal(size=(6000, 3))
    vectors_df = vectors_table(spark, list(enumerate(points.tolist())))
    valid_df = staged(select_valid_vectors(vectors_df))
    index = PartitionIndex.build(valid_df, parts=4, part_rows=100, max_sample=600)
    partition_sizes = [
        row["count"] for row in index.rows.groupBy("part").count().collect()
    ]
    assert (
        len(index.levels) == 3
        and sum(partition_sizes) == 6000
        and max(partition_sizes) < 250
    )

    probes, _ = index.probes_for(0.98, valid_df.filter("id % 50 = 1"), 5)
    result_df = index.search(valid_df.filter("id % 100 = 0"), 5, probes)
    assert probes <= 6
    assert (
        validate_and_compute_recall(
            result_df, dict(enumerate(points)), range(0, 6000, 100)
        )
        >= 0.95
    )


def test_query_with_too_few_candidates_falls_back_to_all_partitions(spark):
    points = np.random.default_rng(1).normal(size=(128, 4))
    vectors_df = vectors_table(spark, list(enumerate(points.tolist())))
    results = collect_ranked_results(
        find_nearest_vectors(
            vectors_df, vectors_df.filter("vec_id < 3"), k=100, recall=0.01
        )
    )
    assert [len(pairs) for pairs in results.values()] == [100] * 3


def test_vector_search_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [0.0, 2.0]),
    ]
    vectors_df = vectors_table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)]
    )
    expected = {1: [(2, 0), (3, 0)], 2: [(3, 1), (1, 0)], 3: [(2, 1), (1, 0)]}
    assert (
        collect_ranked_results(find_nearest_vectors(vectors_df, vectors_df)) == expected
    )
    assert find_nearest_vectors(vectors_df.limit(0), vectors_df).collect() == []


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = np.random.default_rng(2).normal(size=(1000, 3))
    neighbours = build_knn_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True), 10
    )
    partition_ids = balanced_partition(neighbours, 5)
    assert np.bincount(partition_ids).tolist() == [200] * 5
    assert np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.15
