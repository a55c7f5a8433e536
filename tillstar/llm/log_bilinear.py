"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The prediction vector is the position-weighted sum of the context embeddings. A symbol's score is
the dot product of its output embedding and the prediction, plus its bias. Probabilities use a
class-factored softmax, first over classes and then over symbols within the class (Baltescu and
Blunsom, 2015), so cost scales roughly with the square root of the number of symbols. All tables
store one vector per column.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillstar.llm.ragged import Ragged, lengths_to_offsets

_TOKENS_PER_STEP = 4096
_NOISE_GROUPS = 32
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LogBilinear:
    """Model architecture. Parameters are passed as one flat vector so that they can be averaged.

    Symbols are numbered from 0, ideally in descending order of ``unigram`` probability.
    """

    unigram: np.ndarray
    dimensions: int
    context: int
    noise_samples: int
    learning_rate: float

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial parameters that reproduce the unigram distribution."""
        parameters = np.zeros(self._columns[-1] * (self.dimensions + 1), np.float32)
        inputs, positions, classes, symbols = self._tables(parameters)
        inputs[:] = rng.normal(0, 0.1, inputs.shape)
        positions[:] = 1
        classes[-1], symbols[-1] = np.log(self._class_unigram), np.log(self.unigram)
        return parameters

    def train(
        self, parameters: np.ndarray, texts: Iterable[Ragged], rng: np.random.Generator
    ) -> tuple[np.ndarray, int]:
        """Run one AdaGrad epoch over ``texts``; return the updated parameters and token count."""
        # Use astype rather than copy: an unpickled array's dtype triggers a slow ``np.add.at`` path.
        parameters = parameters.astype(np.float32)
        squared_grad_sum = np.ones_like(parameters)
        num_tokens = 0
        _reuse_freed_memory()
        for batch in texts:
            contexts = self._contexts(batch)
            order = rng.permutation(len(batch.values))
            for start in range(0, len(order), _TOKENS_PER_STEP):
                indices = order[start : start + _TOKENS_PER_STEP]
                grad = self.gradient(
                    parameters, contexts[:, indices], batch.values[indices], rng
                )
                squared_grad_sum += grad * grad
                grad *= self.learning_rate
                grad /= np.sqrt(squared_grad_sum)
                parameters += grad
            num_tokens += len(order)
        return parameters, num_tokens

    def gradient(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the gradient of the NCE log likelihood for the targets and their classes."""
        grad = np.zeros_like(parameters)
        contexts = contexts.astype(np.intp)
        inputs, positions, *outputs = self._tables(parameters)
        input_grad, position_grad, *output_grads = self._tables(grad)
        vectors, prediction = self._predict(inputs, positions, contexts)

        labels = self._class_of[targets], targets.astype(np.intp)
        heads = zip(outputs, output_grads, labels, (self._class_unigram, self.unigram))
        prediction_grad = sum(self._contrast(prediction, *head, rng) for head in heads)[
            :-1
        ]
        for position, (symbols, vector) in enumerate(zip(contexts, vectors)):
            position_grad[:, position] = np.vecdot(prediction_grad, vector)
            _scatter_add_columns(
                input_grad, symbols, prediction_grad * positions[:, position, None]
            )
        return grad

    def log_probabilities(self, parameters: np.ndarray, texts: Ragged) -> np.ndarray:
        """Return each token's normalised natural log probability, given the tokens before it."""
        inputs, positions, classes, symbols = self._tables(parameters)
        contexts = self._contexts(texts)
        log_probs = np.empty(len(texts.values))
        _reuse_freed_memory()
        order = np.argsort(texts.values, kind="stable")
        offsets = np.searchsorted(texts.values[order], self._class_bounds)
        for class_id, (low, high) in enumerate(pairwise(self._class_bounds)):
            for start in range(
                offsets[class_id], offsets[class_id + 1], _SCORING_BATCH_SIZE
            ):
                indices = order[
                    start : min(start + _SCORING_BATCH_SIZE, offsets[class_id + 1])
                ]
                _, prediction = self._predict(inputs, positions, contexts[:, indices])
                class_log_probs = _target_log_softmax(classes.T @ prediction, class_id)
                labels = texts.values[indices] - low
                symbol_log_probs = _target_log_softmax(
                    symbols[:, low:high].T @ prediction, labels
                )
                log_probs[indices] = class_log_probs + symbol_log_probs
        return log_probs

    def _contrast(
        self,
        prediction: np.ndarray,
        table: np.ndarray,
        table_grad: np.ndarray,
        labels: np.ndarray,
        noise_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Accumulate one output table's NCE gradient in place and return the prediction's gradient.

        Groups of tokens in a minibatch share noise samples, so the noise terms can be computed as
        matrix products.
        """
        num_groups = math.gcd(len(labels), _NOISE_GROUPS)
        num_rows = len(prediction)
        noise_ids = rng.choice(
            len(noise_probs), (num_groups, self.noise_samples), p=noise_probs
        )
        expected_noise = (self.noise_samples * noise_probs).astype(np.float32)
        positives = table.take(labels, axis=1)
        negatives = table.T[noise_ids]
        grouped = prediction.reshape(num_rows, num_groups, -1).swapaxes(0, 1)
        pos_error = 1 - _compute_nce_posterior(
            np.einsum("ij,ij->j", positives, prediction), expected_noise[labels]
        )
        neg_error = _compute_nce_posterior(
            negatives @ grouped, expected_noise[noise_ids, None]
        )
        _scatter_add_columns(table_grad, labels, prediction * pos_error)
        _scatter_add_columns(
            table_grad,
            noise_ids.ravel(),
            -(neg_error @ grouped.mT).reshape(-1, num_rows).T,
        )
        positives *= pos_error
        positives.reshape(num_rows, num_groups, -1)[:] -= (
            negatives.mT @ neg_error
        ).swapaxes(0, 1)
        return positives

    def _predict(
        self, inputs: np.ndarray, positions: np.ndarray, contexts: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the context embeddings and their weighted sum, with a 1 appended for the bias."""
        vectors = [inputs.take(symbols, axis=1) for symbols in contexts]
        prediction = np.zeros((self.dimensions + 1, contexts.shape[1]), inputs.dtype)
        prediction[-1] = 1
        for position, vector in enumerate(vectors):
            prediction[:-1] += vector * positions[:, position, None]
        return vectors, prediction

    def _contexts(self, texts: Ragged) -> np.ndarray:
        """Return contexts where row ``i`` is the symbol at lag ``i + 1``, or a padding symbol."""
        contexts = np.empty((self.context, len(texts.values)), texts.values.dtype)
        previous_row = texts.values
        for row in contexts:
            row[1:] = previous_row[:-1]
            row[texts.offsets[:-1]] = len(self.unigram)
            previous_row = row
        return contexts

    def _tables(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position weights, and class and symbol outputs.

        The last row of each output table holds its biases.
        """
        num_rows = self.dimensions + 1
        parts = np.split(parameters, self._columns[1:-1] * num_rows)
        inputs, positions, *outputs = (part.reshape(num_rows, -1) for part in parts)
        return [inputs[:-1], positions[:-1], *outputs]

    @cached_property
    def _columns(self) -> np.ndarray:
        num_symbols = len(self.unigram)
        return lengths_to_offsets(
            [num_symbols + 1, self.context, len(self._class_unigram), num_symbols]
        )

    @cached_property
    def _class_bounds(self) -> np.ndarray:
        """Class boundaries. Sizes grow from 1, so that frequent symbols are cheapest to score."""
        fractions = np.linspace(0, 1, int(np.sqrt(len(self.unigram)) / 2) + 2) ** 3
        return np.unique(np.ceil(len(self.unigram) * fractions)).astype(int)

    @cached_property
    def _class_of(self) -> np.ndarray:
        return Ragged(self.unigram, self._class_bounds).owners

    @cached_property
    def _class_unigram(self) -> np.ndarray:
        return Ragged(self.unigram, self._class_bounds).sums()


def _reuse_freed_memory() -> None:
    """Make the C allocator reuse memory for each step's temporaries instead of mapping new pages.

    The allocator retains up to twice the size of the largest block freed so far. Without this, page
    faults take a third of the training time.
    """
    np.empty(16 << 20, np.uint8)


def _compute_nce_posterior(
    scores: np.ndarray, expected_noise: np.ndarray
) -> np.ndarray:
    exp_scores = np.exp(np.minimum(scores, 30, out=scores), out=scores)
    return np.divide(exp_scores, exp_scores + expected_noise, out=exp_scores)


def _target_log_softmax(scores: np.ndarray, labels: np.ndarray | int) -> np.ndarray:
    scores -= scores.max(axis=0)
    return scores[labels, np.arange(scores.shape[1])] - np.log(
        np.exp(scores).sum(axis=0)
    )


def _scatter_add_columns(
    table: np.ndarray, columns: np.ndarray, vectors: np.ndarray
) -> None:
    for row, values in zip(table, vectors):
        np.add.at(row, columns, values)
