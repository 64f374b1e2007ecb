"""A log-bilinear model of the symbol after two others, trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np

CONTEXT_SIZE = 2
# Neighbouring examples share their noise draws, which turns the noise scores into matrix products.
NOISE_GROUP_SIZE = 32

_TOKENS_PER_CHUNK = 4096


class ModelShape(NamedTuple):
    symbols: int
    dimensions: int

    @property
    def parts(self) -> list[tuple[int, int]]:
        """The sizes of the context vectors, the position matrices, the target vectors and the biases."""
        table = (self.symbols, self.dimensions)
        return [
            table,
            (CONTEXT_SIZE * self.dimensions, self.dimensions),
            table,
            (self.symbols, 1),
        ]


class LogBilinear:
    """Views of one flat parameter vector.

    The vectors of the preceding symbols, each through the matrix of its position, add up to a prediction.
    A symbol's score is its target vector times that prediction, plus its bias.
    """

    def __init__(self, shape: ModelShape, parameters: np.ndarray):
        ends = accumulate(rows * columns for rows, columns in shape.parts)
        views = [
            parameters[end - size[0] * size[1] : end].reshape(size)
            for end, size in zip(ends, shape.parts)
        ]
        self.shape = shape
        self._contexts, self._positions, self._targets, self._biases = (
            *views[:3],
            views[3].ravel(),
        )

    @staticmethod
    def initial_parameters(
        shape: ModelShape, unigram: np.ndarray, seed: int
    ) -> np.ndarray:
        """Small random vectors, and biases with which the model starts as the ``unigram`` distribution."""
        random = np.random.default_rng(seed)
        vectors = random.normal(0, 0.05, shape.parts[0])
        positions = np.tile(np.eye(shape.dimensions), (CONTEXT_SIZE, 1))
        return np.concatenate(
            [vectors, positions, vectors, np.log(unigram)], axis=None
        ).astype(np.float32)

    def contrastive_gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        log_expected_noise: np.ndarray,
    ) -> np.ndarray:
        """The gradient of the loss of telling each target from its group's row of ``noise``.

        ``log_expected_noise`` is, per symbol, the log of how often such a row is expected to hold it.
        """
        count, groups = len(targets), len(noise)
        inputs = self._inputs(contexts)
        predictions = np.zeros(
            (groups * NOISE_GROUP_SIZE, self.shape.dimensions), inputs.dtype
        )
        predictions[:count] = inputs @ self._positions
        grouped = predictions.reshape(groups, NOISE_GROUP_SIZE, -1)
        real = self._targets.take(targets, axis=0)
        fake = self._targets.take(noise, axis=0)

        shifts = self._biases - log_expected_noise
        real_errors = (
            _sigmoid(np.einsum("nd,nd->n", predictions[:count], real) + shifts[targets])
            - 1
        )
        fake_errors = _sigmoid(
            grouped @ fake.transpose(0, 2, 1) + shifts[noise][:, None, :]
        )
        fake_errors.reshape(len(predictions), -1)[count:] = 0

        to_predictions = (
            real_errors[:, None] * real
            + (fake_errors @ fake).reshape(predictions.shape)[:count]
        )
        gradient = np.zeros(
            sum(rows * columns for rows, columns in self.shape.parts), inputs.dtype
        )
        parts = LogBilinear(self.shape, gradient)
        _scatter_add_rows(parts._contexts, contexts, to_predictions @ self._positions.T)
        parts._positions += inputs.T @ to_predictions
        _scatter_add_rows(
            parts._targets, targets, real_errors[:, None] * predictions[:count]
        )
        _scatter_add_rows(
            parts._targets, noise, fake_errors.transpose(0, 2, 1) @ grouped
        )
        _scatter_add_rows(parts._biases, targets, real_errors)
        _scatter_add_rows(parts._biases, noise, fake_errors.sum(axis=1))
        return gradient

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Natural logs, normalised over all symbols."""
        logs = (
            self._biases[targets]
            - self._log_normalisers[contexts[:, 0], contexts[:, 1]]
        )
        for start in range(0, len(targets), _TOKENS_PER_CHUNK):
            block = slice(start, start + _TOKENS_PER_CHUNK)
            predictions = self._inputs(contexts[block]) @ self._positions
            logs[block] += np.einsum(
                "nd,nd->n", predictions, self._targets.take(targets[block], axis=0)
            )
        return np.minimum(logs, 0)

    @cached_property
    def _log_normalisers(self) -> np.ndarray:
        """For every pair of preceding symbols. Scores add up over positions, so one matrix product gives all."""
        matrices = np.split(self._positions.astype(np.float64), CONTEXT_SIZE)
        first, second = (
            np.exp(self._contexts @ matrix @ self._targets.T) for matrix in matrices
        )
        return np.log((first * np.exp(self._biases)) @ second.T)

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return self._contexts.take(contexts, axis=0).reshape(len(contexts), -1)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Like ``np.add.at``, which falls back to a far slower loop on arrays that came through a broadcast."""
    cells = np.arange(table.size).reshape(table.shape)
    table += np.bincount(
        cells.take(rows, axis=0).ravel(), values.ravel(), table.size
    ).reshape(table.shape)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
