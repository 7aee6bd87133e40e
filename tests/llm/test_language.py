from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import learning, queries
from fleetgauge.llm.language import Ftrl, count_ngrams, train_language_identifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
)

LANGUAGES = ["aa", "bb", "cc"] * 20
TEXTS = [generate_text(seed, 30, language) for seed, language in enumerate(LANGUAGES)]


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark, [*TEXTS, None, "", "unlabelled"], lang=[*LANGUAGES, "aa", "zz", None]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_identifier(training)


def test_held_out_predictions_are_accurate_and_calibrated(spark, recording):
    rows_by_id = collect_by_id(queries.document_languages(spark, recording))
    docs = read_rows(recording, "documents")
    assert len(rows_by_id) == len(docs)
    held_out = [
        (doc, rows_by_id[doc["doc_id"]])
        for doc in docs
        if rows_by_id[doc["doc_id"]].held_out
    ]
    accuracy = np.mean([doc["lang"] == row.lang_pred for doc, row in held_out])
    assert 0.15 < len(held_out) / len(docs) < 0.25
    assert accuracy > 0.98
    assert np.mean([row.score for _, row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_batched_ngram_counts_match_per_text_counts():
    texts = ["Abab", "", "é😀é", "b"]
    features, counts, offsets = count_ngrams(texts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f" {text.lower()} "
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts[start:end]) == sorted(ngrams.values())
        assert features[start:end].tolist() == count_ngrams([text]).features.tolist()


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    for doc_id, row in collect_by_id(
        model.predict(documents(spark, EDGE_CASE_TEXTS))
    ).items():
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_prediction_uses_full_text_is_deterministic_and_avoids_shuffle(spark, model):
    text = generate_text(1, 3000, "aa") + " " + generate_text(2, 200_000, "bb")
    predictions_df = model.predict(documents(spark, [text, text], ids=[7, 7]))
    first, second = predictions_df.collect()
    assert first == second and first.lang_pred == "bb"
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_l1_penalty_produces_sparse_weights(training, model):
    sparse_model = train_language_identifier(training, optimiser=Ftrl(l1=0.1))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) / 1.5
    )


def test_idf_uses_all_rows_regardless_of_sample_size(training, model):
    sampled_model = train_language_identifier(training.repartition(5), max_examples=12)
    assert np.array_equal(sampled_model.idf, model.idf)
    assert not np.array_equal(sampled_model.weights, model.weights)


def test_handles_empty_and_single_language_training_sets(spark):
    empty_df = documents(spark, [], lang=[])
    single_row_df = documents(spark, ["word"], lang=["aa"])
    empty_model = train_language_identifier(empty_df)
    assert empty_model.predict(empty_df).collect() == []
    assert empty_model.predict(single_row_df).collect() == [(0, "und", 0.0)]
    assert train_language_identifier(single_row_df).predict(
        single_row_df
    ).collect() == [(0, "aa", 1.0)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert learning.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
