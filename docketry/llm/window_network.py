"""A small neural network that predicts a masked token from its context window, and its trainer."""

import math
from dataclasses import dataclass

import numpy as np

from docketry.llm.arrays import sizes_to_offsets, find_runs


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds ``reach`` context tokens on each side, applies one hidden layer and predicts the masked token.

    The vocabulary size is ``branching`` squared. A hierarchical softmax predicts a class and then a member of it,
    replacing one large softmax with two small ones. All parameters are stored in one flat vector.
    """

    reach: int = 2
    embedding: int = 12
    hidden: int = 24
    branching: int = 32

    @property
    def tokens(self) -> int:
        return self.branching**2

    @property
    def sides(self) -> np.ndarray:
        """Offsets of the context tokens relative to the masked token."""
        return np.delete(np.arange(-self.reach, self.reach + 1), self.reach)

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        """Parameter shapes: embeddings, then the weights and biases of the hidden, class and member layers."""
        input_dim = 2 * self.reach * self.embedding
        hidden_dim = self.hidden
        fanout = self.branching
        layers = [
            (hidden_dim, input_dim),
            (hidden_dim, 1),
            (fanout, hidden_dim),
            (fanout, 1),
            (fanout, fanout, hidden_dim),
            (fanout, fanout, 1),
        ]
        return [(self.tokens, self.embedding), *layers]

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        offsets = sizes_to_offsets([math.prod(shape) for shape in self._shapes])
        return [
            vector[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], self._shapes)
        ]

    def initial(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the smoothed unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        vector = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, weights, _, _, class_bias, _, member_bias = self._layers(vector)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        weights[:] = rng.normal(0, weights.shape[1] ** -0.5, weights.shape)
        counts = (token_counts + 0.5).reshape(self.branching, self.branching).T
        class_bias[:, 0] = np.log(counts.sum(axis=1) / counts.sum())
        member_bias[..., 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return vector

    def log_chances(
        self,
        vector: np.ndarray,
        token_ids: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of the token at each of ``positions``, given its context.

        If ``gradient`` is provided, fill it in place with the gradient of the mean negative log-likelihood.
        """
        (
            embeddings,
            weights,
            bias,
            class_weights,
            class_bias,
            member_weights,
            member_bias,
        ) = self._layers(vector)
        order = np.argsort(
            (token_ids[positions] % self.branching).astype(np.uint16), kind="stable"
        )
        members, classes = np.divmod(token_ids[positions[order]], self.branching)
        blocks = [
            (classes[start], slice(start, start + size))
            for start, size in zip(*find_runs(classes))
        ]
        context = token_ids[positions[order, None] + self.sides]

        # Store examples as columns so NumPy can vectorize over long rows.
        inputs = embeddings.take(context, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(weights @ inputs.T + bias)
        class_scores = class_weights @ hidden + class_bias
        member_scores = np.empty_like(class_scores)
        for class_id, block in blocks:
            member_scores[:, block] = (
                member_weights[class_id] @ hidden[:, block] + member_bias[class_id]
            )
        log_probs = np.empty(len(positions), vector.dtype)
        log_probs[order] = _log_softmax_at(class_scores, classes) + _log_softmax_at(
            member_scores, members
        )
        if gradient is None:
            return log_probs

        gradient[:] = 0
        (
            d_embeddings,
            d_weights,
            d_bias,
            d_class,
            d_class_bias,
            d_member,
            d_member_bias,
        ) = self._layers(gradient)
        d_class[:], d_class_bias[:, 0] = class_scores @ hidden.T, class_scores.sum(
            axis=1
        )
        d_hidden = class_weights.T @ class_scores
        for class_id, block in blocks:
            errors = member_scores[:, block]
            d_member[class_id], d_member_bias[class_id, :, 0] = errors @ hidden[
                :, block
            ].T, errors.sum(axis=1)
            d_hidden[:, block] += member_weights[class_id].T @ errors
        d_hidden *= 1 - hidden * hidden
        d_weights[:], d_bias[:, 0] = d_hidden @ inputs, d_hidden.sum(axis=1)
        flat_indices = (
            np.arange(embeddings.size).reshape(embeddings.shape).take(context, axis=0)
        )
        np.add.at(
            d_embeddings.ravel(), flat_indices.ravel(), (d_hidden.T @ weights).ravel()
        )
        gradient /= len(positions)
        return log_probs


def _log_softmax_at(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log-probability. Overwrites ``scores`` with the softmax minus the one-hot targets."""
    columns = np.arange(len(targets))
    scores -= scores.max(axis=0)
    target_scores = scores[targets, columns]
    totals = np.exp(scores, out=scores).sum(axis=0)
    scores /= totals
    scores[targets, columns] -= 1
    return target_scores - np.log(totals)


class Trainer:
    """Optimizes a copy of the parameters with Adam. The batch size grows over time, which damps later updates."""

    _FIRST_BATCH, _BATCH_GROWTH, _LARGEST_BATCH = 128, 16, 8192

    def __init__(
        self,
        network: WindowNetwork,
        vector: np.ndarray,
        learning_rate: float,
        seed: int,
    ):
        self.vector, self.seen = vector.copy(), 0
        self._network = network
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(vector)), vector.dtype
        )
        self._steps = 0

    def learn(self, token_ids: np.ndarray, positions: np.ndarray) -> None:
        """Train for one epoch over ``positions``, in random order."""
        positions = self._random.permutation(positions)
        self.seen += len(positions)
        while len(positions):
            batch_size = min(
                self._FIRST_BATCH + self._BATCH_GROWTH * self._steps,
                self._LARGEST_BATCH,
            )
            # Merge a small remainder into the last batch to avoid a noisy update.
            batch, positions = np.split(
                positions,
                [batch_size if len(positions) >= 2 * batch_size else len(positions)],
            )
            self._network.log_chances(self.vector, token_ids, batch, self._gradient)
            self._steps += 1
            self._mean += 0.1 * (self._gradient - self._mean)
            self._square += 0.01 * (self._gradient**2 - self._square)
            grad_rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-4
            self.vector -= self._rate * self._mean / grad_rms
