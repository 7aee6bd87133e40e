"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams of the whole text. Document frequencies
are counted over every labelled document. The weights are fitted on a bounded sample by
FTRL-Proximal with L1 and L2 penalties (McMahan et al., 2013), and the probabilities are calibrated
by temperature scaling on a held-out fifth of that sample.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import arrays, learning
from fleetgauge.llm.texts import Texts, map_texts, iter_text_batches, to_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A document-feature matrix in CSR format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic-net penalties."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Train on the rows at ``train_indices``, in order, and return class-by-feature weights."""
        unique_features, feature_codes = arrays.factorize(rows.features)
        z = np.zeros((len(unique_features), num_classes), np.float32)
        grad_sq_sum = np.zeros_like(z)
        for row_idx in np.tile(train_indices, self.epochs):
            row_slice = slice(*rows.offsets[row_idx : row_idx + 2])
            active = feature_codes[row_slice]
            values = rows.values[row_slice]
            active_z = z.take(active, axis=0)
            active_sq_sum = grad_sq_sum.take(active, axis=0)
            weights = self._leader(active_z, active_sq_sum)
            error = learning.softmax(values @ weights)
            error[labels[row_idx]] -= 1
            gradient = np.outer(values, error)
            grad_sq_sum[active] = updated_sq_sum = active_sq_sum + gradient**2
            sigma = (np.sqrt(updated_sq_sum) - np.sqrt(active_sq_sum)) / self.rate
            z[active] = active_z + gradient - sigma * weights
        weights = np.zeros((num_classes, _FEATURES), np.float32)
        weights[:, unique_features] = self._leader(z, grad_sq_sum).T
        return weights

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss.

        ``z`` is the FTRL linear accumulator. A weight is exactly 0 where ``abs(z) <= l1``.
        """
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier with a fixed size of one megabyte per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(
        self,
        docs: DataFrame,
        keep: Sequence[Column | str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Return the ``keep`` columns, ``lang_pred`` and its probability ``score``, without a shuffle.

        Every row gets a prediction, including duplicates, and other columns are ignored. A text that
        is null or has no letters gets ``und`` with score 0, as does every text if the model is
        untrained. Ties go to the language that sorts first.
        """
        return map_texts(
            docs, keep, text, self._classify, "lang_pred string, score double"
        )

    def _classify(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        strings = texts.as_strings()
        if not self.languages:
            return pa.array([UNDETERMINED] * len(strings)), np.zeros(len(strings))
        logits = _logits(_tf_idf(count_ngrams(strings), self.idf), self.weights)
        probabilities = learning.softmax(logits / self.temperature)
        has_letter = np.array([any(map(str.isalpha, string)) for string in strings])
        predictions = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        class_names = pa.array([*self.languages, UNDETERMINED])
        return class_names.take(predictions), probabilities.max(axis=1) * has_letter


_UNTRAINED_MODEL = LanguageIdentifier((), np.zeros(0), np.zeros((0, 0)))


def train_language_identifier(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    max_examples: int = 4000,
    optimiser: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model on the rows of ``docs`` that have a label and a non-null, non-empty text.

    The weights are fitted on at most ``max_examples`` rows, sampled by hashing ``key`` with an equal
    quota per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = docs.select(
        learning.uniform(key, seed=seed).alias("draw"),
        F.col(label).cast("string").alias("label"),
        F.col(text).alias("text"),
    ).filter(F.col("label").isNotNull() & (F.col("text") != ""))
    label_counts = dict(
        labelled_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    if not label_counts:
        return _UNTRAINED_MODEL

    languages = tuple(sorted(label_counts))
    inverse_frequency = (1 + sum(label_counts.values())) / (
        1 + _document_frequencies(labelled_df)
    )
    idf = (1 + np.log(inverse_frequency)).astype(np.float32)

    def fit(sample: pa.Table) -> tuple[np.ndarray, float]:
        rows = SparseRows(
            arrays.from_lists(sample["features"])[0],
            *arrays.from_lists(sample["values"]),
        )
        labels = np.array(
            [languages.index(name) for name in sample["label"].to_pylist()]
        )
        is_holdout = learning.calibration_mask(labels)
        weights = optimiser.fit(
            rows, labels, np.flatnonzero(~is_holdout), len(languages)
        )
        return weights, learning.fit_temperature(
            _logits(rows, weights)[is_holdout], labels[is_holdout]
        )

    params = learning.fit_on_sample(
        _sample_training_examples(labelled_df, label_counts, max_examples, idf),
        max_examples,
        fit,
    )
    return LanguageIdentifier(languages, idf, *params) if params else _UNTRAINED_MODEL


def count_ngrams(strings: Sequence[str]) -> SparseRows:
    """Count the hashed n-grams in each text, lower-cased and padded with a space at both ends.

    The row index and feature index are packed into 32 bits, which limits a call to 16,384 texts.
    """
    padded = [f" {string.lower()} " for string in strings]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = arrays.lengths_to_offsets([len(string) for string in padded])
    row_prefixes = arrays.offsets_to_row_indices(offsets, np.uint32) << _FEATURE_BITS
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[shift:]
        ) * _NGRAM_HASH_MULTIPLIER
        is_same_row = row_prefixes[shift:] == row_prefixes[: len(hashes)]
        keys.append(
            (row_prefixes[shift:] | (hashes >> (32 - _FEATURE_BITS)))[is_same_row]
        )
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    unique_keys = keys[run_starts]
    return SparseRows(
        (unique_keys & (_FEATURES - 1)).view(np.int32),
        np.diff(run_starts, append=len(keys)).astype(np.float32),
        np.searchsorted(
            unique_keys >> _FEATURE_BITS, np.arange(len(strings) + 1, dtype=np.uint32)
        ),
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequency, L2-normalised per document."""
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(arrays.row_sums(values**2, counts.offsets)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    products = (
        coefficients.take(rows.features) * rows.values for coefficients in weights
    )
    return np.column_stack(
        [arrays.row_sums(product, rows.offsets) for product in products]
    )


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the documents containing each feature, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES, np.int64)
        for _, texts in iter_text_batches(batches):
            counts += np.bincount(
                count_ngrams(texts.as_strings()).features, minlength=_FEATURES
            )
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen_features, "docs": counts[seen_features]})

    partial_df = docs.select(to_utf8("text")).mapInArrow(
        count_partition, "feature bigint, docs bigint"
    )
    totals = partial_df.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["docs"].to_numpy(), _FEATURES
    )


def _sample_training_examples(
    labelled_df: DataFrame,
    label_counts: dict[str, int],
    sample_size: int,
    idf: np.ndarray,
) -> DataFrame:
    """Return features and labels for about ``sample_size`` documents, with an equal quota per language."""

    def extract_features(texts: Texts) -> list[pa.Array]:
        *columns, offsets = _tf_idf(count_ngrams(texts.as_strings()), idf)
        return [arrays.to_lists(column, offsets) for column in columns]

    sampling_rates = [
        sample_size / len(label_counts) / count for count in label_counts.values()
    ]
    rate = F.map_from_arrays(F.lit(list(label_counts)), F.lit(sampling_rates))[
        F.col("label")
    ]
    # Rescale the sampled draws to [0, 1) so that languages are evenly interleaved in training order.
    sample_df = labelled_df.withColumn(
        "draw", F.col("draw") / F.least(rate, F.lit(1.0))
    ).filter("draw < 1")
    return map_texts(
        sample_df,
        ["draw", "label"],
        "text",
        extract_features,
        "features array<int>, values array<float>",
    )
