"""Locality-sensitive hashing (LSH) for word-level edit distance, and exact distance computation.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016): a random walk emits the current word, then
advances on a coin flip determined by that word and the step number. Walks over similar sequences diverge at an
edit and soon resynchronise, so few edits give a small Hamming distance. Each hash samples a few coordinates.
"""

import numpy as np

from docketry.llm.arrays import combine_hashes

_SAMPLED_COORDINATES = 3
_NUM_TRIALS = 400
_MAX_WALKS = 1024
_WORD_BUCKETS = 1 << 12


class WalkHashes:
    """LSH family of ``num_walks`` independent walks over ``width``-word windows, each sampling its own coordinates."""

    def __init__(self, width: int, num_walks: int, seed: int):
        self.width, self.walks = width, num_walks
        # A walk takes two steps per word on average; later steps would mostly read the padding after the window.
        shape = (num_walks, 2 * width)
        coin_rng, weight_rng, sample_rng = (
            np.random.default_rng([seed, width, stream]) for stream in range(3)
        )
        self._coins = (coin_rng.integers(0, 1 << 32, shape) | 1).astype(np.uint32).T
        is_sampled = sample_rng.random(shape).argsort(axis=1) < _SAMPLED_COORDINATES
        self._weights = (
            ((weight_rng.integers(0, 1 << 32, shape) | 1) * is_sampled)
            .astype(np.uint32)
            .T
        )

    @classmethod
    def for_recall(
        cls, width: int, max_length: int, max_edits: int, recall: float, seed: int
    ) -> "WalkHashes":
        """Build the hash family with the fewest walks that reaches the target ``recall`` in simulation.

        Each trial applies ``max_edits`` edits to a sequence of ``max_length`` words and checks whether its first
        window still shares a key with the original's. Recall on real text is higher because neighbouring windows
        can match too. Raises ``ValueError`` if the target recall is unreachable.
        """
        rng = np.random.default_rng([seed, width])
        originals = rng.integers(1, 1 << 32, (_NUM_TRIALS, max_length + max_edits))
        edited = np.array(
            [
                _apply_random_edits(list(words), max_length, max_edits, rng)[:width]
                for words in originals
            ]
        )
        num_walks = 16
        while num_walks <= _MAX_WALKS:
            hasher = cls(width, num_walks, seed)
            matched = np.logical_or.accumulate(
                hasher.keys(originals[:, :width]) == hasher.keys(edited), axis=1
            )
            if (meets_recall := matched.mean(axis=0) >= recall).any():
                return cls(width, int(meets_recall.argmax()) + 1, seed)
            num_walks *= 4
        raise ValueError(
            f"A recall of {recall} is out of reach for {max_edits} edits in {max_length} words."
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one 64-bit LSH key per walk for each row of word hashes."""
        padded = np.zeros((len(windows), len(self._coins)), np.uint32)
        padded[:, : self.width] = windows
        positions = np.repeat(
            np.arange(0, padded.size, padded.shape[1])[:, None], self.walks, axis=1
        )
        keys = np.zeros(positions.shape, np.uint32)
        for coins, weights in zip(self._coins, self._weights):
            words = padded.take(positions)
            keys += words * weights
            positions += words * coins >> np.uint32(31)
        return combine_hashes(keys.astype(np.uint64), np.arange(self.walks))


def _apply_random_edits(
    words: list[int], length: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    for position in sorted(rng.choice(length, num_edits, replace=False), reverse=True):
        num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        words[position : position + num_deleted] = rng.integers(
            1, 1 << 32, num_inserted
        )
    return words


def count_missing_words(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Count each pattern's words that are definitely absent from its text, a cheap lower bound on edit distance."""
    is_present = np.zeros((len(texts), _WORD_BUCKETS), bool)
    is_present[np.arange(len(texts))[:, None], texts % _WORD_BUCKETS] = True
    is_word = np.arange(patterns.shape[1]) < lengths[:, None]
    return (is_word & ~is_present[text_idx[:, None], patterns % _WORD_BUCKETS]).sum(
        axis=1
    )


def find_best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to any substring of its text, and where that substring ends.

    Rows of ``patterns`` are padded beyond their ``lengths``. Uses Sellers' algorithm, one DP row at a time.
    """
    columns = np.arange(texts.shape[1] + 1, dtype=np.int16)
    distances = np.zeros((len(texts), len(columns)), np.int16)
    for row in range(lengths.max(initial=0)):
        next_row = distances + 1
        np.minimum(
            next_row[:, 1:],
            distances[:, :-1] + (texts != patterns[:, row, None]),
            out=next_row[:, 1:],
        )
        next_row = np.minimum.accumulate(next_row - columns, axis=1) + columns
        distances = np.where(row < lengths[:, None], next_row, distances)
    return distances.min(axis=1), distances.argmin(axis=1)
