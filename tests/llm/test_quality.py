import numpy as np
import pytest

from fleetgauge.llm import learning, queries
from fleetgauge.llm.quality import learn_word_vectors, train_quality_classifier
from fleetgauge.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int, words: int) -> str:
    # Synthetic test data, intentionally corrupted.
    return generate_text(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(seed, 60) if seed % 2 else generate_low_quality_text(seed, 60)
        for seed in range(80)
    ]
    label_rows = [(seed, seed % 2) for seed in range(80)]
    edge_case_labels = [(0, 1), (1, 1), (3, None), (5, 7), (None, 1), (999, 0), (80, 0)]
    labels_df = spark.createDataFrame(label_rows + edge_case_labels, LABEL_SCHEMA)
    return train_quality_classifier(
        documents(spark, texts + EDGE_CASE_TEXTS), labels_df
    )


def test_predicts_held_out_labels(spark, recording):
    predictions = collect_by_id(queries.document_quality(spark, recording))
    assert len(predictions) == len(read_rows(recording, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    labeled = [
        (label["quality"], predictions[label["doc_id"]])
        for label in read_rows(recording, "labels")
    ]
    positives, negatives = (
        [r for label, r in labeled if r.held_out and label == target]
        for target in (1, 0)
    )
    assert np.mean([row.predicted for row in positives]) > 0.97
    assert np.mean([row.predicted for row in negatives]) < 0.3
    assert (
        np.mean([pos.score > neg.score for pos in positives for neg in negatives])
        > 0.98
    )


def test_words_in_same_context_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "sell shares today"] * 3
    vectors = learn_word_vectors(documents(spark, texts))
    cat, dog, shares = vectors.pool(Texts.of([b"cat", b"dog", b"shares"]))
    assert cat @ dog > cat @ shares + 0.5
    repartitioned_vectors = learn_word_vectors(documents(spark, texts).repartition(2))
    assert np.array_equal(vectors.table, repartitioned_vectors.table)


def test_pooling_covers_every_word_of_a_long_text(model):
    ka, lo, combined = model.vectors.pool(
        Texts.of([b"ka", b"lo", b"ka " * 4096 + b"lo " * 12_288])
    )
    half = len(combined) // 2
    assert combined[:half] == pytest.approx((ka + 3 * lo)[:half] / 4, abs=1e-4)
    assert combined[half:] == pytest.approx(abs(ka - lo)[:half] / 16_383**0.5, abs=1e-6)


def test_scores_edge_case_long_and_duplicate_documents(spark, model):
    corrupted_text = generate_text(1, 500) + " " + generate_low_quality_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 100_000),
        corrupted_text,
        corrupted_text,
    ]
    rows = model.score(documents(spark, texts, ids=[None] * len(texts))).collect()
    scores = [row.score for row in rows]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[-3] > 0.8 and scores[-2] == scores[-1] < 0.2


def test_handles_empty_corpus_and_unmatched_labels(spark):
    labels_df = spark.createDataFrame([(5, 1)], LABEL_SCHEMA)
    empty_df = documents(spark, [])
    unlabeled_df = documents(spark, ["word"])
    assert train_quality_classifier(empty_df, labels_df).score(empty_df).collect() == []
    assert train_quality_classifier(unlabeled_df, labels_df).score(
        unlabeled_df
    ).collect() == [(0, 0.5)]


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(600, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = learning.Network.fit(
        inputs[:400], np.eye(2)[labels[:400]], hidden=16, steps=400, decay=1e-4, seed=0
    )
    assert np.mean(network.logits(inputs[400:]).argmax(axis=1) == labels[400:]) > 0.93
