import hashlib
import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from fleetgauge.llm.bpe import BpeCodec
from fleetgauge.llm.tree_concatenation import (
    EncodedSegment,
    concatenate,
    split_into_leaves,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
)

VOCABULARIES = ["word_bpe_49k", "byte_bpe_50k"]
FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "\n",
    "'s",
    "!",
    "7",
    "É",
    "́",
    "̣",
    "각",
    "<|endoftext|>",
]


def tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    token_ids = library(name).encode(text or "", add_special_tokens=False).ids
    return token_ids, library(name).decode(token_ids, skip_special_tokens=False)


def encode_by_tree(name: str, text: str, leaf_chars: int) -> tuple[list[int], int]:
    """Encode by tree concatenation and return the token IDs and the total characters encoded."""
    encoded_lengths = []

    def encode(segment: str) -> np.ndarray:
        encoded_lengths.append(len(segment))
        return np.array(
            library(name).encode(segment, add_special_tokens=False).ids, np.int32
        )

    leaves = [
        EncodedSegment(leaf, encode(leaf))
        for leaf in split_into_leaves(text, leaf_chars)
    ]
    return concatenate(leaves, encode).ids.tolist(), sum(encoded_lengths)


def test_corpus_digests_match_reference_tokenizer(spark, recording):
    rows_by_id = collect_by_id(queries.document_token_digests(spark, recording))
    for doc in read_rows(recording, "documents"):
        ids, decoded = reference_round_trip("word_bpe_49k", doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        assert rows_by_id.pop(doc["doc_id"]) == (doc["doc_id"], len(ids), *digests)
    assert not rows_by_id


@pytest.mark.parametrize("name", VOCABULARIES)
def test_round_trips_edge_case_long_unspaced_and_duplicate_texts(spark, name):
    unspaced = generate_text(1, 3000).replace(" ", "")
    combining_marks = "e" + "̴" * 900 + "́ end"
    long_texts = [
        unspaced,
        unspaced,
        "a" * 5001,
        " " * 4000,
        combining_marks,
        generate_text(2, 30_000),
        "<|endoftext|>" * 99,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts]
    ids = [index // 2 or None for index in range(len(texts))]
    codec = BpeCodec(tokenizer_path(name), leaf_size=500)
    docs_df = documents(spark, texts, ids)
    expected = sorted(
        (doc_id or 0, *reference_round_trip(name, text))
        for doc_id, text in zip(ids, texts)
    )
    assert (
        sorted((row[0] or 0, *row[1:]) for row in codec.round_trip(docs_df).collect())
        == expected
    )
    decoded = [row.decoded for row in codec.decode(codec.encode(docs_df)).collect()]
    assert sorted(decoded) == sorted(text for _, _, text in expected)
    if name == "byte_bpe_50k":
        assert sorted(decoded) == sorted(text or "" for text in texts)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=150, database=None)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 2, 3, 70, 201]))
    ),
    leaf_chars=st.integers(5, 400),
)
def test_tree_concatenation_matches_reference_for_any_leaf_size(name, runs, leaf_chars):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert (
        encode_by_tree(name, text, leaf_chars)[0] == reference_round_trip(name, text)[0]
    )


def test_reencoding_overhead_is_low_for_unspaced_text():
    text = generate_text(3, 20_000).replace(" ", "")
    assert encode_by_tree("word_bpe_49k", text, 8192)[1] < 1.1 * len(text)


def test_handles_invalid_token_ids_and_empty_input(spark):
    codec = BpeCodec()
    rows = [(0, None), (1, []), (2, [320, None, -1, 10**6, 49407])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert [row.decoded for row in codec.decode(encoded_df).collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]
    assert codec.round_trip(documents(spark, [])).collect() == []
