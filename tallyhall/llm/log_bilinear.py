"""NumPy implementation of a class-factored log-bilinear language model, for use within a single Spark task.

The embeddings of the context symbols are multiplied by position-specific matrices and summed into a predicted vector
(Mnih and Hinton 2007). The next symbol is predicted with a two-level hierarchical softmax: first its class, then the
symbol within that class. Classes and symbols are both output nodes (`Choices`). A node's logit is the dot product of
its embedding with the prediction, plus a bias, plus its log unigram probability among its siblings. Training uses
noise-contrastive estimation (NCE) at both levels to avoid summing over siblings; scoring normalizes both exactly.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhall.llm.words import find_run_bounds

BATCH_TOKENS = 4096
SCORING_TOKENS = 8192
SOFTMAX_TOKENS = 1024
NOISE_SAMPLES = 2
NOISE_TABLE_WIDTH = 1 << 12
LEARNING_RATE = 0.5
POSITION_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Choices:
    """Output nodes: classes, then symbols. Each sibling group (all classes, or one class's symbols) is contiguous."""

    sibling_bounds: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @staticmethod
    def by_frequency(unigram: np.ndarray) -> "Choices":
        """Bin descending unigram probabilities into classes, so that frequent symbols have few siblings."""
        sqrt_probs = np.sqrt(unigram)
        class_bounds = find_run_bounds(
            (
                (np.cumsum(sqrt_probs) - sqrt_probs)
                / sqrt_probs.sum()
                * np.sqrt(len(unigram))
            ).astype(np.int64)
        )
        class_probs = np.add.reduceat(unigram, class_bounds[:-1])
        class_of = np.repeat(np.arange(len(class_probs)), np.diff(class_bounds))
        node_probs = np.concatenate([class_probs, unigram / class_probs[class_of]])
        return Choices(
            np.concatenate([[0], len(class_probs) + class_bounds]),
            class_of,
            np.log(node_probs),
        )

    @property
    def classes(self) -> int:
        return int(self.sibling_bounds[1])

    def noise_table(self) -> np.ndarray:
        """Build a sampling table with one row per sibling group, where nodes occur in proportion to their probability."""
        quantiles = (np.arange(NOISE_TABLE_WIDTH) + 0.5) / NOISE_TABLE_WIDTH
        rows = [
            start
            + np.searchsorted(
                np.cumsum(np.exp(self.log_share[start : end - 1])), quantiles
            )
            for start, end in pairwise(self.sibling_bounds)
        ]
        return np.array(rows, np.int32)


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. Parameters are stored in one flat vector so that they are easy to average across tasks."""

    choices: Choices
    context: int
    width: int
    parameters: np.ndarray

    @staticmethod
    def untrained(
        unigram: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that assigns every symbol its unigram probability."""
        choices = Choices.by_frequency(unigram)
        inputs = np.random.default_rng(seed).normal(0, 0.1, (len(unigram), width))
        positions = np.tile(np.eye(width), (context, 1)) / np.sqrt(context)
        outputs = np.zeros((len(choices.log_share), width + 1))
        tables = (
            np.column_stack([table, np.ones(len(table))]).ravel()
            for table in (inputs, positions, outputs)
        )
        return LogBilinear(
            choices, context, width, np.concatenate(list(tables), dtype=np.float32)
        )

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, the stacked position matrices, and the output embeddings and biases.

        The last column of each row is its Adagrad accumulator (the sum of squared gradients).
        """
        n_rows = len(self.choices.class_of), self.context * self.width
        inputs, positions, outputs = np.split(
            self.parameters, np.cumsum(n_rows) * (self.width + 1)
        )
        return (
            inputs.reshape(n_rows[0], -1),
            positions.reshape(n_rows[1], -1),
            outputs.reshape(-1, self.width + 2),
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its row of `contexts`."""
        outputs = self.tables()[2][:, :-1].copy()
        log_probs = np.zeros(len(targets))
        outputs[:, -1] += self.choices.log_share

        def log_softmax(
            group: int, predicted: np.ndarray, target_nodes: np.ndarray
        ) -> np.ndarray:
            start, end = self.choices.sibling_bounds[group : group + 2]
            logits = outputs[start:end] @ predicted.T
            logits -= logits.max(axis=0)
            target_logits = logits[target_nodes - start, np.arange(len(target_nodes))]
            return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

        by_class = np.argsort(
            self.choices.class_of.astype(np.uint16)[targets], kind="stable"
        )
        for offset in range(0, len(targets), SCORING_TOKENS):
            batch = by_class[offset : offset + SCORING_TOKENS]
            symbols = self.choices.classes + targets[batch]
            classes = self.choices.class_of[targets[batch]]
            _, predicted = self._predict(contexts.take(batch, axis=0))
            for start, end in pairwise(
                find_run_bounds(classes, np.arange(len(batch)) // SOFTMAX_TOKENS)
            ):
                class_log_probs = log_softmax(
                    0, predicted[start:end], classes[start:end]
                )
                symbol_log_probs = log_softmax(
                    1 + classes[start], predicted[start:end], symbols[start:end]
                )
                log_probs[batch[start:end]] = class_log_probs + symbol_log_probs
        return log_probs

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_table: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train in place for one shuffled epoch of NCE. `noise_table` comes from `Choices.noise_table`."""
        order = rng.permutation(len(targets))
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            self._step(
                contexts.take(batch, axis=0),
                self._with_noise(targets[batch], noise_table, rng),
            )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's concatenated input embeddings, and its prediction with a trailing 1 for the bias."""
        inputs, positions, _ = self.tables()
        embeddings = inputs.take(contexts, axis=0)[:, :, :-1].reshape(len(contexts), -1)
        predicted = embeddings @ positions
        predicted[:, -1] = 1
        return embeddings, predicted

    def _with_noise(
        self, targets: np.ndarray, noise_table: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Stack the two rows of true classes and symbols on rows of noise samples drawn from their sibling groups."""
        classes = self.choices.class_of[targets]
        noise_indices = rng.integers(
            NOISE_TABLE_WIDTH, size=(2, NOISE_SAMPLES, len(targets))
        )
        noise_indices[1] += NOISE_TABLE_WIDTH * (1 + classes)
        return np.vstack(
            [classes, self.choices.classes + targets, *noise_table.take(noise_indices)]
        )

    def _step(self, contexts: np.ndarray, nodes: np.ndarray) -> None:
        inputs, positions, outputs = self.tables()
        embeddings, predicted = self._predict(contexts)
        node_vectors = outputs.take(nodes, axis=0)[:, :, :-1]
        # The unigram term appears in both the model score and the noise probability, so it cancels out.
        log_odds = np.einsum("ctd,td->ct", node_vectors, predicted) - np.float32(
            np.log(NOISE_SAMPLES)
        )
        errors = -(1 + np.tanh(log_odds / 2)) / 2
        errors[:2] += 1

        prediction_grads = np.einsum("ctd,ct->td", node_vectors[:, :, :-1], errors)
        input_grads = (
            (positions[:, :-1] @ prediction_grads.T)
            .reshape(self.context, self.width, -1)
            .swapaxes(0, 1)
        )
        _ascend(inputs, *_sum_gradients_by_row(contexts.T, input_grads))
        _ascend(
            outputs,
            *_sum_gradients_by_row(
                nodes, (errors * component for component in predicted.T.copy())
            )
        )
        _ascend(
            positions,
            np.arange(len(positions)),
            embeddings.T @ prediction_grads,
            POSITION_LEARNING_RATE,
        )


def _sum_gradients_by_row(
    rows: np.ndarray, components: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and their summed gradients. `components` yields one array per dimension."""
    flat_rows = rows.ravel()
    lookup = np.bincount(flat_rows)
    unique_rows = np.flatnonzero(lookup > 0)
    lookup[unique_rows] = np.arange(len(unique_rows))
    inverse = lookup[flat_rows]
    return (
        unique_rows,
        np.array(
            [np.bincount(inverse, component.ravel()) for component in components],
            np.float32,
        ).T,
    )


def _ascend(
    table: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    rate: float = LEARNING_RATE,
) -> None:
    """Apply an Adagrad ascent step. Each row's update norm is at most `rate`, even if one word fills the batch."""
    updated = table.take(rows, axis=0)
    updated[:, -1] += np.einsum("rd,rd->r", gradients, gradients)
    updated[:, :-1] += gradients * (rate / np.sqrt(updated[:, -1:]))
    table[rows] = updated
