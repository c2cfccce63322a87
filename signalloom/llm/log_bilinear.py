"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the two preceding symbols' embeddings, each multiplied by a position
matrix. A symbol's probability is proportional to its unigram probability times ``exp(score)``, where the
score is the dot product of the prediction with the symbol's target embedding, plus its bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# End-of-text symbol, which also serves as the start context for the next text.
END_SYMBOL = 0
NOISE_SAMPLES = 16
# Number of tokens that share noise samples, so the noise can be scored with a matrix multiplication.
GROUP = 64
MAX_GROUPS_PER_STEP = 64
MIN_STEPS = 256
# Reduces the update size for symbols with few examples in a batch.
DAMPING = 8
# Maximum update norm per vector at learning rate 1. Without clipping, training diverges on highly predictable text.
MAX_STEP = 0.5
TOKENS_PER_PRODUCT = 1 << 14


@dataclass(frozen=True)
class LogBilinear:
    """A model with ``unigram`` probabilities (also the noise distribution) and a flat vector of learned ``weights``."""

    unigram: np.ndarray
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray, dimensions: int) -> LogBilinear:
        """Initialise a model that predicts the unigram distribution."""
        n_weights = len(unigram) * (2 * dimensions + 1) + 2 * dimensions**2
        model = cls(unigram, dimensions, np.zeros(n_weights, np.float32))
        contexts, positions, _, _ = model.parts()
        contexts[:] = np.random.default_rng(0).normal(
            0, dimensions**-0.5, contexts.shape
        )
        positions[:] = np.tile(np.eye(dimensions), (2, 1)) / 2
        return model

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the context embeddings, two stacked position matrices, target embeddings and biases."""
        n, d = len(self.unigram), self.dimensions
        contexts, positions, targets, biases = np.split(
            self.weights, np.cumsum([n * d, 2 * d * d, n * d])
        )
        return (
            contexts.reshape(n, d),
            positions.reshape(2 * d, d),
            targets.reshape(n, d),
            biases,
        )

    def trained(self, symbols: np.ndarray, rate: float, seed: int) -> LogBilinear:
        """Return a copy of the model trained for one shuffled epoch on the concatenated texts."""
        model = LogBilinear(self.unigram, self.dimensions, self.weights.copy())
        rng = np.random.default_rng(seed)
        histories = build_histories(symbols)
        groups = np.resize(
            rng.permutation(len(symbols)), (math.ceil(len(symbols) / GROUP), GROUP)
        )
        noise = rng.choice(
            len(self.unigram), (len(groups), NOISE_SAMPLES), p=self.unigram
        )
        step = min(MAX_GROUPS_PER_STEP, math.ceil(len(groups) / MIN_STEPS))
        for start in range(0, len(groups), step):
            batch = groups[start : start + step].ravel()
            model._learn(
                histories[batch].astype(int),
                symbols[batch].astype(int),
                noise[start : start + step],
                rate,
            )
        return model

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log normalising constant for every history.

        ``exp(score)`` factorises over the two history symbols, so one matrix multiplication computes all the sums.
        """
        contexts, positions, targets, biases = self.parts()
        lag2, lag1 = (
            contexts.astype(float) @ matrix @ targets.T
            for matrix in np.split(positions, 2)
        )
        lag1 += biases + np.log(self.unigram)
        lag2_max = lag2.max(axis=1, keepdims=True)
        lag1_max = lag1.max(axis=1, keepdims=True)
        sums = np.exp(lag2 - lag2_max, out=lag2) @ np.exp(lag1 - lag1_max, out=lag1).T
        return (np.log(sums, out=sums) + lag2_max + lag1_max.T).astype(np.float32)

    def log_probabilities(
        self, symbols: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's normalised probability given its history."""
        contexts, positions, targets, biases = self.parts()
        histories = build_histories(symbols)
        log_probs = (np.log(self.unigram) + biases)[symbols] - log_normalisers[
            histories[:, 0], histories[:, 1]
        ]
        for start in range(0, len(symbols), TOKENS_PER_PRODUCT):
            batch = slice(start, start + TOKENS_PER_PRODUCT)
            predictions = (
                contexts.take(histories[batch], axis=0).reshape(-1, len(positions))
                @ positions
            )
            log_probs[batch] += np.einsum(
                "td,td->t", predictions, targets.take(symbols[batch], axis=0)
            )
        return log_probs

    def _learn(
        self, histories: np.ndarray, symbols: np.ndarray, noise: np.ndarray, rate: float
    ) -> None:
        """Take one gradient step on the noise-contrastive objective, updating the weights in place."""
        contexts, positions, targets, biases = self.parts()
        inputs = contexts.take(histories, axis=0).reshape(len(symbols), -1)
        predictions = inputs @ positions
        grouped = predictions.reshape(len(noise), GROUP, -1)
        positives = targets.take(symbols, axis=0)
        negatives = targets.take(noise, axis=0)
        logit_bias = biases - math.log(NOISE_SAMPLES)

        positive_grads = _sigmoid(
            -np.einsum("td,td->t", predictions, positives) - logit_bias[symbols]
        )[:, None]
        negative_grads = -_sigmoid(
            negatives @ grouped.mT + logit_bias[noise][:, :, None]
        )
        prediction_grads = positive_grads * positives + (
            negative_grads.mT @ negatives
        ).reshape(predictions.shape)
        target_grads = np.concatenate(
            [
                positive_grads * predictions,
                (negative_grads @ grouped).reshape(noise.size, -1),
            ]
        )
        bias_grads = np.concatenate(
            [positive_grads, negative_grads.sum(axis=2).reshape(-1, 1)]
        )

        target_ids = np.concatenate([symbols, noise.ravel()])
        _apply_gradients(
            contexts,
            histories.ravel(),
            (prediction_grads @ positions.T).reshape(histories.size, -1),
            rate,
        )
        _apply_gradients(targets, target_ids, target_grads, rate)
        _apply_gradients(biases[:, None], target_ids, bias_grads, rate / DAMPING)
        positions += (
            rate / DAMPING * _clip_by_norm(inputs.T @ prediction_grads / len(symbols))
        )


def build_histories(symbols: np.ndarray) -> np.ndarray:
    """Return the two symbols preceding each symbol, resetting the history at text boundaries."""
    histories = np.full((len(symbols), 2), END_SYMBOL, symbols.dtype)
    histories[1:, 1] = symbols[:-1]
    histories[2:, 0] = np.where(symbols[1:-1] == END_SYMBOL, END_SYMBOL, symbols[:-2])
    return histories


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _apply_gradients(
    weights: np.ndarray, rows: np.ndarray, gradients: np.ndarray, rate: float
) -> None:
    """Update each row of ``weights`` in place with the damped, clipped mean of its gradients."""
    sums = np.stack([np.bincount(rows, column, len(weights)) for column in gradients.T])
    weights += rate * _clip_by_norm(
        (sums / (np.bincount(rows, minlength=len(weights)) + DAMPING)).T
    )


def _clip_by_norm(gradients: np.ndarray) -> np.ndarray:
    return gradients / np.maximum(
        np.linalg.norm(gradients, axis=1, keepdims=True) / MAX_STEP, 1
    )
