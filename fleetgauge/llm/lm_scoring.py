"""Score documents with a context-tree-weighting byte model and a unigram word baseline."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.context_tree import DEPTHS, byte_ngrams, code_lengths
from fleetgauge.llm.key_tables import (
    BLOCK_BYTES,
    Layout,
    Lookup,
    count_keys,
    sum_by_document,
)
from fleetgauge.llm.texts import Texts
from fleetgauge.sources.workspace import staged

# Lookup key of the end-of-document token.
_END = 0


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    keep: Sequence[Column | str] = ("doc_id",),
    text: str = "text",
    depth: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows where ``train_filter`` is true, then score the full text of every document.

    Both models lower-case ASCII letters and are not updated during scoring. The output has the
    ``keep`` columns, followed by:

    - ``n_tokens``: the word count plus one end token; ``n_known``: how many were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the unigram log10 probability, with additive smoothing of 0.5;
    - ``score``: the log10 probability of the bytes and end marker, with ``depth`` bytes of context;
    - ``n_bytes`` and ``bits_per_byte``: the byte count with the end marker, and the mean code length.

    A null text is treated as empty, so only its end marker is scored. Duplicate rows are counted and
    scored once per occurrence, and other columns are ignored. Without training rows the code length
    is eight bits per byte.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    layout = Layout.of(docs, text, block_bytes)
    extract_ngrams = partial(_extract_ngrams, depth=depth)
    token_counts_df = staged(
        count_keys(docs, text, train_filter, _tokens, layout).filter("count > 0")
    )
    ngram_counts_df = staged(
        count_keys(docs, text, train_filter, extract_ngrams, layout)
    )
    total_tokens, vocab_size = token_counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    smoothed_total = total_tokens + 0.5 * (vocab_size + 1)

    token_metrics = {
        "n_tokens": np.ones_like,
        "n_known": np.sign,
        "base_score": lambda counts: np.log10((counts + 0.5) / smoothed_total),
    }
    code_lengths_df = staged(code_lengths(ngram_counts_df, depth, layout.shards))
    lookups = [
        Lookup(_tokens, token_counts_df.toDF("key", "value"), token_metrics),
        Lookup(
            extract_ngrams, code_lengths_df.toDF("key", "value"), {"bits": np.asarray}
        ),
    ]
    n_bytes = (F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1).alias(
        "n_bytes"
    )
    doc_totals_df = sum_by_document(
        docs, [F.struct(*keep).alias("own"), n_bytes], text, lookups, layout
    )
    return doc_totals_df.select(
        "own.*",
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = texts.lower_ascii().word_hashes()
    return np.insert(hashes.view(np.int64), offsets[1:], _END), offsets + np.arange(
        len(offsets)
    )


def _extract_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    return byte_ngrams(texts.lower_ascii(), depth)
