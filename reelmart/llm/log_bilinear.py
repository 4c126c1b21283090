"""A log-bilinear model for next-symbol prediction, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are each multiplied by a position-specific matrix and summed to form a
prediction vector. A symbol's score is the dot product of that vector with its target embedding, plus its bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BATCH_TOKENS = 1024
# Each group of SHARING_TOKENS tokens shares NOISE_SAMPLES negative samples, so scoring them is one matrix product.
NOISE_SAMPLES, SHARING_TOKENS = 8, 16
LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LogBilinearModel:
    """Model state packed into a single ``parameters`` matrix, so copies can be serialised and averaged row by row.

    The rows are the context embeddings, the target embeddings and the two position matrices. The last two columns hold
    the target bias and the row's AdaGrad accumulator (summed squared gradients). Biases are relative to ``noise``, the
    unigram distribution over symbols, so an untrained model is close to the unigram model.
    """

    parameters: np.ndarray
    noise: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, dimensions: int) -> LogBilinearModel:
        """Initialise a model with small random embeddings. The symbol ``counts`` must be positive."""
        parameters = np.zeros(
            (2 * (len(counts) + dimensions), dimensions + 2), np.float32
        )
        parameters[:, :dimensions] = np.random.default_rng(0).normal(
            0, 0.05, (len(parameters), dimensions)
        )
        parameters[2 * len(counts) :, :dimensions] = np.tile(np.eye(dimensions), (2, 1))
        return cls(parameters, counts / counts.sum())

    def learn(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one shuffled epoch of AdaGrad in place. Each row holds two context symbols and the target symbol."""
        trigrams = trigrams[rng.permutation(len(trigrams))]
        noise_samples = rng.choice(
            len(self.noise),
            (len(trigrams) // SHARING_TOKENS + 1, NOISE_SAMPLES),
            p=self.noise,
        )
        for start in range(0, len(trigrams), BATCH_TOKENS):
            batch = trigrams[start : start + BATCH_TOKENS]
            n_groups = -(-len(batch) // SHARING_TOKENS)
            self._step(
                np.resize(batch, (n_groups * SHARING_TOKENS, 3)),
                noise_samples[start // SHARING_TOKENS :][:n_groups],
            )

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log-sum-exp of the scores over all symbols, for every pair of context symbols.

        ``exp(score)`` factorises into one term per context position, so all the sums reduce to one matrix product.
        """
        contexts, targets, positions = self._parts()
        factors, max_scores = [], []
        for position, bias in zip(np.split(positions, 2), (0, self._biases())):
            scores = contexts @ position @ targets.T + bias
            max_scores.append(scores.max(axis=1, keepdims=True))
            factors.append(np.exp(scores - max_scores[-1]))
        return np.log(factors[0] @ factors[1].T) + max_scores[0] + max_scores[1].T

    def scores(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the unnormalised log probability of each trigram's target symbol."""
        contexts, targets, positions = self._parts()
        predicted = (
            contexts[trigrams[:, :2]].reshape(len(trigrams), len(positions)) @ positions
        )
        return (
            np.einsum("td,td->t", predicted, targets[trigrams[:, 2]])
            + self._biases()[trigrams[:, 2]]
        )

    def _parts(self) -> list[np.ndarray]:
        return np.split(self.parameters[:, :-2], [len(self.noise), 2 * len(self.noise)])

    def _biases(self) -> np.ndarray:
        return self.parameters[len(self.noise) : 2 * len(self.noise), -2] + np.log(
            self.noise, dtype=np.float32
        )

    def _step(self, batch: np.ndarray, noise_samples: np.ndarray) -> None:
        """Take one NCE gradient ascent step, contrasting each observed symbol with its group's noise samples."""
        n_symbols, (contexts, _, positions) = len(self.noise), self._parts()
        inputs = contexts[batch[:, :2]].reshape(len(batch), -1)
        predicted = np.ones((len(batch), positions.shape[1] + 1), np.float32)
        predicted[:, :-1] = inputs @ positions
        predicted_by_group = predicted.reshape(len(noise_samples), SHARING_TOKENS, -1)
        positives = self.parameters[n_symbols + batch[:, 2], :-1]
        negatives = self.parameters[n_symbols + noise_samples, :-1]
        positive_grad = (
            1
            - _nce_data_probability(np.einsum("td,td->t", predicted, positives))[
                :, None
            ]
        )
        negative_grad = -_nce_data_probability(
            predicted_by_group @ negatives.transpose(0, 2, 1)
        )
        predicted_grad = (
            positive_grad * positives
            + (negative_grad @ negatives).reshape(positives.shape)
        )[:, :-1]
        target_grad = np.concatenate(
            [
                positive_grad * predicted,
                (negative_grad.transpose(0, 2, 1) @ predicted_by_group).reshape(
                    noise_samples.size, -1
                ),
            ]
        )
        self._ascend(n_symbols + np.append(batch[:, 2], noise_samples), target_grad)
        self._ascend(
            batch[:, :2].ravel(),
            (predicted_grad @ positions.T).reshape(2 * len(batch), -1),
        )
        self._ascend(
            2 * n_symbols + np.arange(len(positions)),
            inputs.T @ predicted_grad,
            LEARNING_RATE / 4,
        )

    def _ascend(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        learning_rate: float = LEARNING_RATE,
    ) -> None:
        order = np.argsort(
            rows.astype(np.min_scalar_type(len(self.parameters))), kind="stable"
        )
        group_starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        rows = rows[order[group_starts]]
        gradients = np.add.reduceat(gradients[order], group_starts)
        updated = self.parameters[rows]
        updated[:, -1] += (
            np.einsum("rd,rd->r", gradients, gradients) / gradients.shape[1]
        )
        updated[:, : gradients.shape[1]] += gradients * (
            learning_rate / np.sqrt(updated[:, -1:] + 0.1)
        )
        self.parameters[rows] = updated


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a symbol came from the data rather than the noise, given its noise-relative score."""
    odds = np.exp(np.minimum(scores, 30))
    return odds / (odds + NOISE_SAMPLES)
