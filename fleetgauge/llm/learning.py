"""Shared classifier utilities: bounded sampling, a two-layer network and temperature scaling."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CALIBRATION_STRIDE = 5
_BATCH_ROWS = 256


def uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns and the seed to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def fit_on_sample(
    df: DataFrame, limit: int, fit_fn: Callable[[pa.Table], tuple]
) -> tuple | None:
    """Run ``fit_fn`` in one task on the ``limit`` rows with the lowest ``draw``; return None if empty.

    Only its result, plain numbers and arrays, is collected to the driver. Callers should first filter
    ``draw`` by their sampling rate to keep the shuffle small.
    """

    def fit_and_serialise(sample: pa.Table) -> pa.Table:
        return pa.table({"fitted": [pickle.dumps(fit_fn(sample.sort_by("draw")))]})

    results = (
        df.orderBy("draw")
        .limit(limit)
        .groupBy()
        .applyInArrow(fit_and_serialise, "fitted binary")
        .collect()
    )
    return pickle.loads(results[0].fitted) if results else None


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Mark every fifth example of each class as held out. Smaller classes are only used for training."""
    mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        mask[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return mask


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Label smoothing adds a pseudocount of one error, so that a model with perfect held-out accuracy
    does not predict a probability of 1.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0 or num_classes < 2:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    targets = np.where(
        labels[:, None] == np.arange(num_classes),
        1 - smoothing,
        smoothing / (num_classes - 1),
    )
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a linear output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward((inputs - self.centre) / self.scale)[1]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, inputs: np.ndarray, targets: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        hidden_weights, _, output_weights, _ = self.layers
        hidden, logits = self._forward(inputs)
        output_error = (softmax(logits) - targets) / len(inputs)
        hidden_error = output_error @ output_weights.T * (hidden > 0)
        return [
            inputs.T @ hidden_error + decay * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + decay * output_weights,
            output_error.sum(axis=0),
        ]

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        targets: np.ndarray,
        *,
        hidden: int,
        steps: int,
        decay: float,
        seed: int,
    ) -> "Network":
        """Minimise cross-entropy against ``targets``, one distribution per row, with Adam."""
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        num_classes = targets.shape[1]
        params = (
            rng.normal(0, num_features**-0.5, (num_features, hidden)),
            np.zeros(hidden),
            rng.normal(0, hidden**-0.5, (hidden, num_classes)),
            np.zeros(num_classes),
        )
        std = inputs.std(axis=0, dtype=np.float64)
        network = cls(inputs.mean(axis=0), np.where(std > 1e-6, std, 1), params)
        inputs = (inputs - network.centre) / network.scale
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(
                len(inputs), size=min(_BATCH_ROWS, len(inputs))
            )
            gradients = network._gradients(
                inputs[batch_indices], targets[batch_indices], decay
            )
            learning_rate = (
                0.01
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network
