from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import arrays, near_duplicates, queries, superminhash
from fleetgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetgauge.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(texts_by_id: dict, width: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 0 < 80 * max(len(left), len(right)) <= 100 * min(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                low, high = sorted((group_ids[left_id], group_ids[right_id]))
                group_ids = {
                    doc_id: low if group == high else group
                    for doc_id, group in group_ids.items()
                }
    return sorted(
        (key, len(shingle_sets[key]), group_ids[key], group_ids[key] == key)
        for key in shingle_sets
    )


def test_corpus_groups_match_brute_force(spark, recording):
    texts_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_rows(recording, "documents")
    }
    groups_df = queries.near_duplicate_documents(spark, recording)
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts_by_id, 2)


@pytest.mark.parametrize("chunk_shingles", [100, 2000])
def test_groups_exceeding_chunk_size_stay_connected(spark, chunk_shingles):
    cluster = [
        replace_random_words(generate_text(1, 100), seed, seed % 9)
        for seed in range(120)
    ]
    chain = [generate_text(2, 100)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], seed, 5))
    near_misses = [
        replace_random_words(generate_text(3, 100), seed, 6) for seed in range(30)
    ]
    near_miss_variants = [
        replace_random_words(text, seed, 4)
        for seed, text in enumerate(near_misses, 100)
    ]
    texts = (
        cluster
        + chain
        + near_misses
        + near_miss_variants
        + [generate_text(4, 50)] * 100
    )
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    groups_df = near_duplicate_groups(
        documents(spark, texts, ids), shingle_words=2, chunk_shingles=chunk_shingles
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(
        dict(zip(ids, texts)), 2
    )


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Record the number of shingle sets passed to each verification step."""

    def verify_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_verify(assignments_df, *args)

    counts = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return counts


def test_groups_sharing_buckets_are_compared_in_few_chunks(spark, seated):
    base_texts = generate_text(1, 200), replace_random_words(
        generate_text(1, 200), 0, 6
    )
    texts = [f"{base_texts[index % 2]} end{index}" for index in range(200)]
    groups_df = near_duplicate_groups(documents(spark, texts), chunk_shingles=20_000)
    assert groups_df.filter("kept").count() == 2
    # One group fills two chunks. The other spans three, because none of its members was
    # replicated across chunks to connect it.
    assert 0 < seated[1] <= 4 * len(texts)


def test_templated_pages_avoid_all_pairs_comparison(spark, seated):
    pages = [
        f"{generate_text(1, 100)} {replace_random_words('x ' * 20, seed, 20)}"
        for seed in range(400)
    ]
    groups_df = near_duplicate_groups(documents(spark, pages), chunk_shingles=1000)
    assert groups_df.filter("kept").count() == len(pages)
    assert len(seated) == 2 and sum(seated) <= 2 * len(pages)


def test_handles_edge_case_texts_long_texts_and_threshold_boundary(spark):
    long_text = generate_text(5, 120_000)
    at_threshold = ["a b c d e f g h i", "a b c d e f g h"]
    under_threshold = ["k l m n o p q r", "k l m n o p q"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *under_threshold,
        long_text,
        replace_random_words(long_text, 0, 900),
    ]
    rows = sorted(near_duplicate_groups(documents(spark, texts)).collect())
    assert rows == brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert [row.kept for row in rows[-6:]] == [True, False, True, True, True, False]


def test_deduplication_keeps_one_full_row_per_group(spark):
    texts = ["one", "one", "two", "one", "two", "no id", None, None]
    docs_df = documents(spark, texts, ids=[1, 1, 2, 3, 3, None, 4, 5])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, "one", "extra"),
        (4, None, "extra"),
        (5, None, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \n\x00\x1c", max_size=40), min_size=1), st.integers(1, 5))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes, offsets = superminhash.shingle_sets(
        Texts.of([text.encode() for text in texts]), width
    )
    expected_sets = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    assert len(set(hashes)) == len(set().union(*expected_sets))


def test_early_stopping_matches_full_permutation_signatures():
    sizes, signature_length = [1, 3, 40, 900], 32
    elements = np.random.default_rng(0).integers(
        2**63, size=sum(sizes), dtype=np.uint64
    )
    offsets = arrays.lengths_to_offsets(sizes)
    element_signatures = superminhash.compute_signatures(
        elements, np.arange(len(elements) + 1), signature_length
    )
    assert (np.sort(element_signatures >> 32) == np.arange(signature_length)).all()
    expected = np.minimum.reduceat(element_signatures, offsets[:-1])
    assert np.array_equal(
        superminhash.compute_signatures(elements, offsets, signature_length), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, signature_length = 2000, 64
    elements = np.random.default_rng(1).integers(
        2**63, size=(num_pairs, 40), dtype=np.uint64
    )
    left, right = (
        superminhash.compute_signatures(
            subset.ravel(), np.arange(num_pairs + 1) * 30, signature_length
        )
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / signature_length


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.95, 1.0])
def test_banding_meets_target_false_negative_rate(similarity):
    bands, rows = superminhash.Banding.for_threshold(similarity, 1e-5)
    assert (1 - similarity**rows) ** bands <= 1e-5
