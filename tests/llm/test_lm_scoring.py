import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.context_tree import code_lengths
from fleetgauge.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    split_words,
)


def iter_bit_contexts(text: str | None, depth: int):
    """Yield ``(prefix, context, bit)`` for each bit of the text and its end marker.

    ``prefix`` holds the earlier bits of the current byte. ``context`` holds the preceding
    ``depth`` bytes, most recent first.
    """
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


class ReferenceContextTree:
    """Reference implementation of context-tree weighting using exact fractions."""

    def __init__(self, texts, depth: int):
        self.depth = depth
        self.seen = defaultdict(list)
        self.children = defaultdict(set)
        for text in texts:
            for prefix, context, bit in iter_bit_contexts(text, depth):
                for length in range(depth + 1):
                    self.seen[prefix, context[:length]].append(bit)
                    self.children[prefix, context[:length]].add(context[: length + 1])
        self.weighted = cache(self._weighted)

    def _weighted(self, prefix, node, context=None, bit=None) -> Fraction:
        """Return the weighted probability of a node's bits, plus ``bit`` if ``context`` matches the node."""
        if context is not None and not context.startswith(node):
            return self.weighted(prefix, node)
        kt_estimate, counts = Fraction(1), [0, 0]
        for observed_bit in self.seen[prefix, node] + (
            [] if context is None else [bit]
        ):
            kt_estimate *= Fraction(2 * counts[observed_bit] + 1, 2 * sum(counts) + 2)
            counts[observed_bit] += 1
        if len(node) == self.depth:
            return kt_estimate
        children = self.children[prefix, node] | (
            {context[: len(node) + 1]} if context else set()
        )
        return (
            kt_estimate
            + math.prod(
                self.weighted(prefix, child, context, bit) for child in children
            )
        ) / 2

    def log10(self, text) -> float:
        return sum(
            math.log10(
                self.weighted(prefix, b"", context, bit) / self.weighted(prefix, b"")
            )
            for prefix, context, bit in iter_bit_contexts(text, self.depth)
        )


def assert_baseline(rows, texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == smoothed_total - 0.5 * (len(counts) + 1)
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )


@pytest.mark.parametrize("depth", [3, 5])
def test_scores_match_reference_implementation(spark, depth):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 8) for seed in range(7))]
    rows_by_id = collect_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") % 3 != 2, depth=depth)
    )
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 != 2]
    rows = [rows_by_id[doc_id] for doc_id in range(len(texts))]
    tree = ReferenceContextTree(training_texts, depth)
    assert [row.score for row in rows] == pytest.approx(
        list(map(tree.log10, texts)), rel=1e-9
    )
    assert_baseline(rows, texts, training_texts)


def test_byte_probabilities_sum_to_one_per_context(spark):
    counts = {b"abca": 40, b"abcb": 3, b"xbca": 9, b"xyzz": 10**12}
    ngrams = [
        context + bytes([byte])
        for context in (b"abc", b"xbc", b"xyz", b"new")
        for byte in range(256)
    ]
    rows = [(int.from_bytes(ngram, "little"), counts.get(ngram, 0)) for ngram in ngrams]
    counts_df = spark.createDataFrame(rows, "key bigint, count bigint")
    totals = Counter()
    for key, bits in code_lengths(counts_df, depth=3, groups=3).collect():
        totals[key & 0xFFFFFF] += 2**-bits
    assert list(totals.values()) == pytest.approx([1] * 4)


def test_scores_corpus_with_low_held_out_bits_per_byte(spark, recording):
    scores_df = queries.document_likelihoods(spark, recording)
    rows_by_id = collect_by_id(scores_df)
    docs = read_rows(recording, "documents")
    rows = [rows_by_id[doc["doc_id"]] for doc in docs]
    texts = [doc["text"] for doc in docs]
    assert_baseline(
        rows, texts, [text for row, text in zip(rows, texts) if not row.held_out]
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        sum(r.bits_per_byte * r.n_bytes for r in held_out)
        / sum(r.n_bytes for r in held_out)
        < 2.2
    )
    assert "ReusedExchange" in get_executed_plan(scores_df)


def test_scores_of_long_and_duplicate_rows_are_independent_of_block_size(spark):
    texts = [generate_text(1, 150_000), "x" * 700_000, "twice", "twice", None]
    docs_df = documents(spark, texts, ids=[0, 1, 2, 2, 3])
    large_block_rows, small_block_rows = (
        sorted(score_documents(docs_df, F.lit(True), block_bytes=size).collect())
        for size in (1 << 24, 1 << 12)
    )
    assert_baseline(small_block_rows, texts, texts)
    assert [row.score for row in small_block_rows] == pytest.approx(
        [row.score for row in large_block_rows]
    )


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
    (row,) = score_documents(
        documents(spark, ["ab c"], ids=[None]), F.col("doc_id") > 0
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
