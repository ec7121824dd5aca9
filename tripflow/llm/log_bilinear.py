"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are multiplied by position-specific matrices and summed.
A symbol's score is the dot product of that prediction with its target embedding, plus its bias and
log frequency. Training only discriminates observed symbols from a few noise samples drawn by
frequency, so it never sums over the vocabulary. Scoring does, and is therefore exactly normalised.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tripflow.llm.ragged import RaggedArray

# End-of-text symbol, also used to pad the context at the start of a text.
END = 0

_POSITIONS_PER_STEP = 4_096
# Number of positions that share noise samples, so their scores can be computed as matrix products.
_POSITIONS_PER_DRAW = 64
_NOISE_SYMBOLS = 16
_LEARNING_RATE = 0.1


class Weights(NamedTuple):
    context: np.ndarray
    target: np.ndarray
    mixing: np.ndarray
    bias: np.ndarray


def build_trigrams(sequences: RaggedArray) -> np.ndarray:
    """Return one row per symbol: the two preceding symbols, then the symbol itself."""
    positions = sequences.positions()
    context_ids = (
        np.where(positions >= lag, np.roll(sequences.values, lag), END)
        for lag in (2, 1)
    )
    return np.column_stack([*context_ids, sequences.values])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    width = matrix.shape[1]
    flat_indices = row_indices.reshape(-1, 1) * width + np.arange(width)
    # `np.add.at` would be 40x slower on unpickled arrays.
    matrix += np.bincount(flat_indices.ravel(), updates.ravel(), matrix.size).reshape(
        matrix.shape
    )


@dataclass
class LogBilinear:
    """A trigram model. `state` has two rows: the weights and AdaGrad's squared gradient sums."""

    frequencies: np.ndarray
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, dimensions: int) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution regardless of context."""
        num_weights = (2 * dimensions + 1) * len(frequencies) + 2 * dimensions**2
        model = cls(frequencies, dimensions, np.zeros((2, num_weights), np.float32))
        weights = model.unpack(model.state[0])
        weights.context[:] = np.random.default_rng(0).normal(
            0, 0.1, weights.context.shape
        )
        weights.mixing[:] = np.vstack([0.5 * np.eye(dimensions), np.eye(dimensions)])
        model.state[1] = 10
        return model

    def unpack(self, flat: np.ndarray) -> Weights:
        """Split a flat vector with one entry per weight into `Weights` views."""
        num_symbols = len(self.frequencies)
        matrices = flat[:-num_symbols].reshape(-1, self.dimensions)
        return Weights(
            *np.split(matrices, [num_symbols, 2 * num_symbols]), flat[-num_symbols:]
        )

    def gradient(self, trigrams: np.ndarray, noise_ids: np.ndarray) -> np.ndarray:
        """Compute the NCE loss gradient for groups of trigrams and each group's noise samples."""
        weights = self.unpack(self.state[0])
        flat_grads = np.zeros_like(self.state[0])
        context_ids = trigrams[..., :2]
        target_ids = trigrams[..., 2]
        context_vectors = weights.context[context_ids].reshape(*target_ids.shape, -1)
        predicted = context_vectors @ weights.mixing
        target_vectors = weights.target[target_ids]
        noise_vectors = weights.target[noise_ids]
        # A symbol's frequency appears in both its score and its noise probability, so it cancels.
        logit_bias = weights.bias - float(np.log(noise_ids.shape[1]))
        target_error = (
            _sigmoid(
                np.einsum("gpd,gpd->gp", predicted, target_vectors)
                + logit_bias[target_ids]
            )
            - 1
        )
        noise_error = _sigmoid(
            predicted @ noise_vectors.mT + logit_bias[noise_ids][:, None]
        )

        grads = self.unpack(flat_grads)
        _scatter_add_rows(grads.target, target_ids, target_error[..., None] * predicted)
        _scatter_add_rows(grads.target, noise_ids, noise_error.mT @ predicted)
        _scatter_add_rows(grads.bias[:, None], target_ids, target_error)
        _scatter_add_rows(grads.bias[:, None], noise_ids, noise_error.sum(axis=1))
        prediction_grad = (
            target_error[..., None] * target_vectors + noise_error @ noise_vectors
        )
        prediction_grad = prediction_grad.reshape(target_ids.size, -1)
        grads.mixing[:] = (
            context_vectors.reshape(target_ids.size, -1).T @ prediction_grad
        )
        _scatter_add_rows(
            grads.context, context_ids, prediction_grad @ weights.mixing.T
        )
        return flat_grads

    def learn(self, sequences: RaggedArray, rng: np.random.Generator) -> None:
        """Run one pass of mini-batch AdaGrad over all positions, in random order."""
        trigrams = build_trigrams(sequences)
        order = rng.permutation(len(trigrams))
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        for start in range(0, len(order), _POSITIONS_PER_STEP):
            batch_indices = order[start : start + _POSITIONS_PER_STEP]
            num_groups = -(-len(batch_indices) // _POSITIONS_PER_DRAW)
            # Pad the last group of the final batch with positions from that batch's first group.
            group_indices = np.resize(
                batch_indices,
                (num_groups, min(len(batch_indices), _POSITIONS_PER_DRAW)),
            )
            noise_ids = np.searchsorted(
                noise_cdf, rng.random((num_groups, _NOISE_SYMBOLS))
            )
            grads = self.gradient(trigrams[group_indices].astype(np.intp), noise_ids)
            self.state[1] += grads * grads
            self.state[0] -= _LEARNING_RATE * grads / np.sqrt(self.state[1])

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables of lag-2 logits, lag-1 logits and the log normaliser of each context pair.

        A score is the sum of the two logits, so its exponential factorises and the normalisers of
        all context pairs can be computed with a single matrix product.
        """
        weights = self.unpack(self.state[0])
        position_matrices = weights.mixing.reshape(2, -1, self.dimensions)
        lag2_logits, lag1_logits = (
            weights.context @ position_matrices @ weights.target.T
        )
        lag1_logits += weights.bias + np.log(self.frequencies, dtype=np.float32)
        for logits in (lag2_logits, lag1_logits):
            logits -= logits.max(axis=1, keepdims=True)
        return (
            lag2_logits,
            lag1_logits,
            np.log(np.exp(lag2_logits) @ np.exp(lag1_logits).T),
        )

    def log10_probabilities(self, sequences: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each symbol given the two preceding symbols."""
        lag2_logits, lag1_logits, log_normalisers = self._tables
        lag2, lag1, target = build_trigrams(sequences).T
        log_probs = (
            lag2_logits[lag2, target]
            + lag1_logits[lag1, target]
            - log_normalisers[lag2, lag1]
        )
        return np.minimum(log_probs, 0) / np.log(10)
