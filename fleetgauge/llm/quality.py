"""A quality classifier on random-indexing word vectors (Kanerva et al., 2000).

Every word has a sparse random index vector. Its context vector is the sum of its neighbours' index
vectors over the whole corpus. Word vectors are pooled per document, and a two-layer network, fitted
on a bounded sample of labelled documents, maps the result to a probability calibrated by
temperature scaling.

Words are hashed into a fixed-size table, so the model does not grow with the vocabulary. Case is
preserved and runs of punctuation count as words, as both help separate prose from low-quality text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import arrays, learning
from fleetgauge.llm.texts import Texts, map_texts, iter_text_batches, to_utf8

_SLOTS = 1 << 15
_DIMENSIONS = 64
# The non-zero entries of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)
_POOLING_BATCH_SIZE = 4096
# Character class per byte value: 0 for whitespace, 1 for alphanumeric or non-ASCII, 2 otherwise.
_BYTE_KINDS = np.array(
    [
        0 if byte.isspace() else 1 if byte.isalnum() else 2
        for byte in map(int.to_bytes, range(128))
    ]
    + [1] * 128,
    np.uint8,
)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one vector per hash slot. Takes 8 MB regardless of corpus size."""

    table: np.ndarray

    def pool(self, texts: Texts) -> np.ndarray:
        """Return each document's mean word vector and the RMS difference of consecutive vectors.

        The mean captures which words are used, the RMS how much they vary. Both are 0 without words.
        """
        slots, offsets = _word_slots(texts)
        sums, squared_diffs = np.zeros((2, len(offsets) - 1, _DIMENSIONS))
        for doc, (first, end) in enumerate(pairwise(offsets.tolist())):
            for start in range(first, end, _POOLING_BATCH_SIZE):
                vectors = self.table.take(
                    slots[start : min(start + _POOLING_BATCH_SIZE + 1, end)], 0
                )
                sums[doc] += vectors[:_POOLING_BATCH_SIZE].sum(axis=0)
                diffs = vectors[1:] - vectors[:-1]
                squared_diffs[doc] += np.einsum("ij,ij->j", diffs, diffs)
        word_counts = np.diff(offsets)[:, None]
        pooled = (
            sums / np.maximum(word_counts, 1),
            np.sqrt(squared_diffs / np.maximum(word_counts - 1, 1)),
        )
        return np.hstack(pooled).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. ``network`` is None if there were no labelled training documents."""

    vectors: WordVectors
    network: learning.Network | None = None
    temperature: float = 1.0

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[Column | str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of label 1, without a shuffle.

        Every row is scored, including duplicates, and other columns are ignored. Null and empty
        texts are scored as the zero vector. Without a network every score is 0.5.
        """
        return map_texts(
            docs, keep, text, lambda texts: [self._chances(texts)], "score double"
        )

    def _chances(self, texts: Texts) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts.offsets) - 1, 0.5)
        logits = self.network.logits(self.vectors.pool(texts))
        # Round for determinism: a matrix product's low-order bits depend on the batch's other rows.
        return learning.softmax(logits / self.temperature)[:, 1].round(9)


def learn_word_vectors(
    docs: DataFrame, text: str = "text", seed: int = 0
) -> WordVectors:
    """Learn each word's vector from ``docs`` as the sum of its normalised context and index vectors."""
    rng = np.random.default_rng(seed)
    nonzero_dims = rng.random((_SLOTS, _DIMENSIONS)).argsort(axis=1)[
        :, : len(_INDEX_SIGNS)
    ]
    nonzero_dims = np.ascontiguousarray(nonzero_dims.T, np.uint8)
    dim_columns = [f"d{dimension}" for dimension in range(_DIMENSIONS)]

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_SLOTS, _DIMENSIONS), np.int64)
        for _, texts in iter_text_batches(batches):
            words, neighbours = _adjacent_word_pairs(texts)
            for dims, sign in zip(nonzero_dims, _INDEX_SIGNS):
                np.add.at(
                    sums.ravel(), words * _DIMENSIONS + dims.take(neighbours), sign
                )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *np.ascontiguousarray(sums[nonzero_slots].T)],
            ["slot", *dim_columns],
        )

    schema = ", ".join(f"{name} bigint" for name in ("slot", *dim_columns))
    partial_sums = docs.select(to_utf8(text)).mapInArrow(sum_contexts, schema)
    context = F.array(*map(F.sum, dim_columns)).cast("array<float>").alias("context")
    totals = partial_sums.groupBy("slot").agg(context).toArrow()
    context_vectors, index_vectors = np.zeros((2, _SLOTS, _DIMENSIONS), np.float32)
    sums, _ = arrays.from_lists(totals["context"])
    context_vectors[totals["slot"].to_numpy()] = sums.reshape(-1, _DIMENSIONS)
    index_vectors[np.arange(_SLOTS), nonzero_dims] = np.array(_INDEX_SIGNS)[:, None]
    return WordVectors(
        _normalise_rows(context_vectors) + _normalise_rows(index_vectors)
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all of ``docs``, and fit the network on at most ``max_examples``.

    ``labels`` has the ``key`` and ``label`` columns. Labels other than 0 and 1, and those without a
    matching document, are ignored. If a document has conflicting labels, the lower one is used.
    """
    vectors = learn_word_vectors(docs, text, seed)
    keyed_docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    keyed_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    examples = keyed_docs.join(
        F.broadcast(_sample_labels(keyed_docs, keyed_labels, max_examples, seed)), "key"
    )

    def pool(texts: Texts) -> list[pa.Array]:
        return [arrays.matrix_to_lists(vectors.pool(texts))]

    def fit(sample: pa.Table) -> tuple[tuple, float]:
        inputs = arrays.lists_to_matrix(sample["pooled"])
        classes = sample["label"].to_numpy()
        held_out = learning.calibration_mask(classes)
        network = learning.Network.fit(
            inputs[~held_out],
            np.eye(2)[classes[~held_out]],
            hidden=64,
            steps=1000,
            decay=1e-3,
            seed=seed,
        )
        return astuple(network), learning.fit_temperature(
            network.logits(inputs[held_out]), classes[held_out]
        )

    pooled = map_texts(examples, ["draw", "label"], "text", pool, "pooled array<float>")
    if not (fitted := learning.fit_on_sample(pooled, max_examples, fit)):
        return QualityClassifier(vectors)
    weights, temperature = fitted
    return QualityClassifier(vectors, learning.Network(*weights), temperature)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` labels of ``docs``. Uniform sampling preserves class proportions."""
    return (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(docs.select("key"), "key", "left_semi")
        .withColumn("draw", learning.uniform("key", seed=seed))
        .orderBy("draw")
        .limit(limit)
    )


def _word_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = texts.word_hashes(_BYTE_KINDS)
    return (hashes & (_SLOTS - 1)).view(np.int64), offsets


def _adjacent_word_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of all adjacent word pairs within a document, in both directions."""
    slots, offsets = _word_slots(texts)
    in_same_doc = ~arrays.run_start_mask(
        arrays.offsets_to_row_indices(offsets, np.int32)
    )[1:]
    left = slots[:-1][in_same_doc]
    right = slots[1:][in_same_doc]
    return np.concatenate((left, right)), np.concatenate((right, left))


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
