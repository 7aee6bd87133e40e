from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import arrays, queries
from fleetgauge.llm.mixing import mix_sources, allocate_source_targets
from fleetgauge.llm.splitting_tree import (
    assign_blocks_to_shards,
    feistel_permute,
    shard_allocation,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
    split_words,
)


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute source targets by capping and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def assert_meets_targets(rows, texts):
    sizes, sampled_words = Counter(), Counter()
    for row, text in zip(rows, texts, strict=True):
        assert row.size == len(split_words(text)) and 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_reference_targets(
        sizes, dict(zip(sources, [5, 2, 1] * len(sources)))
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def test_corpus_mix_meets_source_targets(spark, recording):
    rows_by_id = collect_by_id(queries.source_mix(spark, recording))
    docs = read_rows(recording, "documents")
    assert_meets_targets(
        [rows_by_id[doc["doc_id"]] for doc in docs], [doc["text"] for doc in docs]
    )


def test_handles_edge_case_texts_and_skewed_or_capped_sources(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(seed, 20) for seed in range(60)),
    ]
    sources = ["empty"] * 3 + [None, "Z", "é", "😀", "￿"] + ["hot"] * 61
    mix = mix_sources(
        documents(spark, texts, source=sources), queries.rotating_weights, cut_last=True
    )
    assert_meets_targets(sorted(mix.usage().collect()), texts)


@pytest.mark.parametrize("cut_last", [True, False])
def test_output_word_counts_match_reported_usage(spark, cut_last):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(seed, 20) for seed in range(60)),
    ]
    docs_df = documents(spark, texts, source=[None] * 8 + ["long"] + ["short"] * 60)
    mix = mix_sources(
        docs_df, {None: 1, "long": 5000, "short": 77}, share=0.7, cut_last=cut_last
    )
    word_counts = Counter()
    for row in mix.rows().collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter({row.id: row.taken for row in mix.usage().collect()})


def test_truncates_only_text_column_of_last_copy(spark):
    text = " Ünï\t漢字\u00a0😀 \r\nthree four\n"
    docs_df = documents(spark, [text], source=["s"], words=["extra"]).withColumnRenamed(
        "text", "body"
    )
    mixed_df = mix_sources(
        docs_df, {"s": 1}, text="body", share=2.5, cut_last=True
    ).rows()
    assert mixed_df.dtypes == docs_df.dtypes
    assert sorted(row.body for row in mixed_df.collect()) == [
        " Ünï\t漢字\u00a0😀",
        text,
        text,
    ]
    assert mixed_df.drop("body").collect() == docs_df.drop("body").collect() * 3


def test_shards_mix_whole_documents_regardless_of_input_partitioning(spark):
    texts = [generate_text(seed, 5 + seed % 11) for seed in range(900)]
    docs_df = documents(spark, texts, source=["a", "b", "unweighted"] * 300)
    mix, repartitioned_mix = (
        mix_sources(df, {"a": 3, "b": 1}, block_words=16, shard_words=1500)
        for df in (docs_df, docs_df.repartition(7))
    )
    placements = sorted(
        mix.placements.collect(), key=lambda row: (row.shard, row.position)
    )
    assert sorted(repartitioned_mix.placements.collect()) == sorted(placements)
    assert len({(row.id, row.repeat_no) for row in placements}) == len(placements)

    total_words = sum(len(text.split()) for text in texts)
    for source, share in enumerate((0.75, 0.25, 0)):
        assert (
            abs(
                sum(r.words for r in placements if r.id % 3 == source)
                - share * total_words
            )
            <= 8
        )
    output_ids = [row.doc_id for row in mix.rows().collect()]
    assert mix.rows().columns == docs_df.columns and len(output_ids) == len(placements)
    for shard in range(6):
        ids = [row.id for row in placements if row.shard == shard]
        assert 120 < len(ids) < 180 and 0.6 < np.mean(np.array(ids) % 3 == 0) < 0.9
        assert any(
            output_ids[start : start + len(ids)] == ids
            for start in range(len(output_ids))
        )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs_df = documents(
        spark, ["a b", "a b", "c d e", "f"], ids=[1, 1, 1, None], source=["s"] * 4
    )
    mix = mix_sources(docs_df, {"s": 1}, share=2)
    (usage,), rows = mix.usage().collect(), mix.rows().collect()
    assert usage.copies == len(rows) == 2
    assert usage.taken == sum(len(row.text.split()) for row in rows)
    empty_mix = mix_sources(docs_df.limit(0), queries.rotating_weights)
    assert empty_mix.usage().collect() == empty_mix.rows().collect() == []


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert allocate_source_targets([1, 20, 79, 0], [5, 2, 1, 5], 100, 3) == [
        3,
        60,
        37,
        0,
    ]
    assert allocate_source_targets([1, 2], [1, 1], 100, 3) == [3, 6]


def test_assigns_each_block_once_to_balanced_shards(spark):
    quotas = np.array([700, 0, 1, 299])
    assignments = assign_blocks_to_shards(spark, quotas, shards=7, seed=3).collect()
    expected = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected
    assert set(Counter(row.shard for row in assignments).values()) == {142, 143}


def test_shard_allocation_is_hypergeometric():
    block_counts = [
        shard_allocation(np.array([300, 700]), 5, 3, seed)[1][0] for seed in range(3000)
    ]
    assert np.mean(block_counts) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(block_counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("limit", [1, 2, 3, 16, 17, 1000])
def test_feistel_permutation_is_bijective(limit):
    indices = np.arange(limit)
    permuted = feistel_permute(
        indices, np.full(limit, limit), np.full(limit, 5, np.uint64)
    )
    assert sorted(permuted) == indices.tolist()
    assert limit < 16 or np.mean(permuted == indices) < 0.3


def test_small_permutations_are_approximately_uniform():
    keys = np.repeat(arrays.mix64(np.arange(60_000, dtype=np.uint64)), 5)
    permutations = feistel_permute(
        np.tile(np.arange(5), 60_000), np.full(len(keys), 5), keys
    ).reshape(-1, 5)
    assert list(Counter(map(bytes, permutations)).values()) == pytest.approx(
        [500] * 120, abs=100
    )


def test_selects_planned_row_among_duplicates_regardless_of_input_order(spark):
    def collect_mixed_rows(step: int) -> list:
        columns = {"source": ["b", "a", "a"][::step], "note": ["x", "y", "z"][::step]}
        docs_df = documents(spark, ["same text"] * 3, [1] * 3, **columns)
        return (
            mix_sources(docs_df.selectExpr("*", "map(1, 2) AS tags"), {"a": 1})
            .rows()
            .collect()
        )

    forward_rows = collect_mixed_rows(1)
    assert [row.source for row in forward_rows] == ["a"]
    assert collect_mixed_rows(-1) == forward_rows
