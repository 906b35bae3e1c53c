"""A small neural network that predicts each word's class from its left and right context."""

from dataclasses import dataclass

import numpy as np

from stationcast.llm.words import run_offsets, run_indices

# Embedding id for positions beyond either end of a text.
PADDING = 0


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of `reach` context words per side, one ReLU layer, and a softmax over classes.

    Weights are stored in one flat array so they can be averaged across tasks. Activations have
    one column per word.
    """

    reach: int = 2
    embeddings: int = 4096
    width: int = 8
    hidden: int = 24
    classes: int = 48

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights, with the output layer set to predict the class priors."""
        weights = np.random.default_rng(seed).normal(
            0, 0.3, sum(map(np.prod, self._shapes()))
        )
        _, _, b_hidden, w_output, b_output = self._layers(weights)
        b_hidden[:], w_output[:] = 0.1, 0
        b_output[:, 0] = np.log((class_counts + 1) / (class_counts + 1).sum())
        return weights.astype(np.float32)

    def lay_out(
        self, embedding_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding ids with padding around each text, and each word's output column."""
        columns = np.arange(len(embedding_ids)) + self.reach * run_indices(word_counts)
        padded_ids = np.full(
            len(embedding_ids) + self.reach * (len(word_counts) + 1), PADDING
        )
        padded_ids[columns + self.reach] = embedding_ids
        return padded_ids, columns

    def log_probabilities(
        self, weights: np.ndarray, padded_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the target class log-probability at each position with a full context window."""
        *_, logits = self._forward(weights, padded_ids)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self,
        weights: np.ndarray,
        padded_ids: np.ndarray,
        targets: np.ndarray,
        is_word: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over the `is_word` positions."""
        context, hidden, logits = self._forward(weights, padded_ids)
        loss_weights = is_word.astype(np.float32) / max(np.count_nonzero(is_word), 1)
        delta = np.exp(logits, out=logits)
        delta *= (loss_weights / delta.sum(axis=0)).astype(np.float32)
        delta[targets, np.arange(len(targets))] -= loss_weights

        _, w_hidden, _, w_output, _ = self._layers(weights)
        gradient = np.empty_like(weights)
        d_w_embed, d_w_hidden, d_b_hidden, d_w_output, d_b_output = self._layers(
            gradient
        )
        d_w_output[:], d_b_output[:, 0] = delta @ hidden.T, delta.sum(axis=1)
        delta = (w_output.T @ delta) * (hidden > 0)
        d_w_hidden[:], d_b_hidden[:, 0] = delta @ context.T, delta.sum(axis=1)
        d_vectors = np.zeros((self.width, len(padded_ids)), weights.dtype)
        for offset, d_context in zip(
            self._shifts(), np.split(w_hidden.T @ delta, 2 * self.reach)
        ):
            d_vectors[:, offset : offset + len(targets)] += d_context
        for d_row, values in zip(d_w_embed, d_vectors):
            d_row[:] = np.bincount(padded_ids, values, self.embeddings)
        return gradient

    def _forward(
        self, weights: np.ndarray, padded_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        w_embed, w_hidden, b_hidden, w_output, b_output = self._layers(weights)
        vectors = w_embed.take(padded_ids, axis=1)
        num_windows = len(padded_ids) - 2 * self.reach
        context = np.concatenate(
            [vectors[:, offset : offset + num_windows] for offset in self._shifts()]
        )
        hidden = w_hidden @ context
        hidden += b_hidden
        np.maximum(hidden, 0, out=hidden)
        logits = w_output @ hidden
        logits += b_output
        logits -= logits.max(axis=0)
        return context, hidden, logits

    def _shifts(self) -> list[int]:
        """Return the offsets within a context window, excluding the masked center word."""
        return [offset for offset in range(2 * self.reach + 1) if offset != self.reach]

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.width, self.embeddings),
            (self.hidden, 2 * self.reach * self.width),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        offsets = run_offsets([rows * columns for rows, columns in shapes])
        return [
            weights[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        ]
