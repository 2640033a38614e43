"""K-wise signatures for prefix filtering, based on Wang et al., "Local Similarity Search for Unstructured Text".

Tokens are sorted globally by ascending frequency. A rare token is a signature by itself. Frequent tokens would
generate too many candidate pairs, so they are hashed into buckets and form signatures only as pairs or triples
from one bucket. A prefix has *coverage* n if a set that shares none of its signatures must lack n of its tokens:
each rare token adds one, as does each token in a bucket after the first one or two. Prefixes are extended until
their coverage exceeds the number of tokens a similar set may lack, so similar sets always share a signature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from docketry.llm.arrays import (
    combine_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard ``threshold``. Each class limit a token's count exceeds adds one to its k."""

    threshold: Fraction
    class_limits: Sequence[int]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens each set must share with a similar set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def is_similar(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def sign(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        n_shared: np.ndarray,
        sizes: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the set index, hash and maximum match size of every signature in a batch, ordered by set.

        Each set has ``sizes`` tokens, of which ``n_shared`` have corpus ``counts`` above 1. ``tokens`` holds only
        those, sorted and concatenated by set. The others come first in every prefix and cannot match. The maximum
        match size is the size of the largest set that can be similar without sharing an earlier signature.

        Larger sets need more buckets to limit the number of combinations. A pair is matched in the buckets of the
        smaller set's tier (its size rounded down to a power of two), so each set also emits signatures for the
        tiers of smaller candidates.
        """
        tiers = own_tiers = 2 ** np.log2(sizes).astype(np.int64)
        parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        while (in_tier := 2 * tiers > self.least_overlap(sizes)).any():
            mask = np.repeat(in_tier, n_shared)
            tier_max_size = np.where(
                tiers == own_tiers, np.iinfo(np.int32).max, 2 * tiers - 1
            )
            for set_idx, signature, max_size in self._sign(
                tokens[mask], counts[mask], n_shared * in_tier, sizes, tiers
            ):
                parts.append(
                    (set_idx, signature, np.minimum(max_size, tier_max_size[set_idx]))
                )
            tiers = tiers // 2
        columns = [np.concatenate(column) for column in zip(*parts)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    def _cells(self, tiers: np.ndarray) -> np.ndarray:
        """Return the buckets per class: one per token that may be missing, capped so every set has enough coverage."""
        uncovered_per_bucket = max(sum(range(len(self.class_limits) + 1)), 1)
        min_overlap = self.least_overlap(tiers)
        return np.minimum(
            tiers - min_overlap + 1, (min_overlap - 1) // uncovered_per_bucket
        )

    def _sign(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        n_shared: np.ndarray,
        sizes: np.ndarray,
        tiers: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        set_idx = parent_indices(n_shared)
        size = sizes[set_idx]
        n_buckets = self._cells(tiers)[set_idx]
        n_extra_tokens = np.searchsorted(self.class_limits, counts) * (n_buckets > 0)
        bucket = (tokens % n_buckets.clip(1).astype(np.uint64)) * (n_extra_tokens > 0)
        bucket_order = np.lexsort((bucket, n_extra_tokens, set_idx))
        bucket_starts, bucket_sizes = find_runs(
            bucket[bucket_order], n_extra_tokens[bucket_order], set_idx[bucket_order]
        )
        rank_in_bucket = concat_ranges(np.zeros_like(bucket_starts), bucket_sizes)
        inverse_order = np.argsort(bucket_order)

        adds_coverage = rank_in_bucket[inverse_order] >= n_extra_tokens
        coverage = sizes_to_offsets(adds_coverage)
        max_overlap = n_shared[set_idx] - (
            coverage[:-1] - coverage[sizes_to_offsets(n_shared)[set_idx]]
        )
        max_size = (
            max_overlap
            * sum(self.threshold.as_integer_ratio())
            // self.threshold.numerator
            - size
        )

        last_idx = np.flatnonzero(
            adds_coverage & (max_overlap >= self.least_overlap(size))
        )
        pos = inverse_order[last_idx]
        signature = combine_hashes(tokens[last_idx], tiers[set_idx[last_idx]])
        for n_added in range(len(self.class_limits) + 1):
            is_complete = n_extra_tokens[last_idx] == n_added
            yield set_idx[last_idx[is_complete]], signature[is_complete], max_size[
                last_idx[is_complete]
            ]
            n_choices = rank_in_bucket[pos] * ~is_complete
            last_idx = np.repeat(last_idx, n_choices)
            signature = np.repeat(signature, n_choices)
            pos = concat_ranges(pos - n_choices, n_choices)
            signature = combine_hashes(signature, tokens[bucket_order[pos]])
