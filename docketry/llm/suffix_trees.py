"""A distributed word-level suffix tree, partitioned into subtrees that each fit in memory.

Suffixes are partitioned by a variable-length prefix: one word if few suffixes start with it, more words if many
do. Prefix length is capped at the requested depth, so every node at that depth or deeper is fully contained in
one subtree.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docketry.llm.arrays import (
    combine_hashes,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
)
from docketry.llm.corpus import arrow_schema, iter_chunks, map_groups
from docketry.llm.packets import (
    PACKET_SCHEMA,
    hash_to_group,
    sum_vectors,
    vector_to_packets,
)
from docketry.llm.words import Words

_LEAVES_SCHEMA = "subtree long, text string, doc_ids array<long>, starts array<int>"
_REPEATS_SCHEMA = "doc_id long, start int, end int"
_WORDS_PER_BATCH = 1 << 19
_PREFIXES_PER_SUBTREE = 16
_COUNTERS_PER_LENGTH = 1 << 16


class _Leaves:
    """A batch of deduplicated suffixes with the document ID and start offset of each occurrence."""

    def __init__(
        self,
        words: Words,
        doc_ids: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        suffixes = words.joined(
            concat_ranges(words.offsets[rows] + starts, lengths), lengths
        ).dictionary_encode()
        suffix_ids = suffixes.indices.to_numpy()
        order = np.argsort(suffix_ids, kind="stable")
        self.texts = suffixes.dictionary
        self.copies = np.bincount(suffix_ids)
        self.doc_ids = doc_ids[rows[order]]
        self.starts = starts[order]
        self.first_copies = sizes_to_offsets(self.copies)[:-1]
        self.lengths = lengths[order[self.first_copies]]

    def prefix_hashes(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return a matrix of prefix hashes with one row per suffix and one column per prefix length."""
        words = Words(self.texts)
        positions = np.arange(prefix_lengths[-1])
        return combine_hashes(
            words.hashes()[words.offsets[:-1, None] + positions], positions
        ).cumsum(axis=1)[:, prefix_lengths - 1]

    def rows(self, indices: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        """Return ``text``, ``doc_ids`` and ``starts`` for the first ``counts`` occurrences of the selected suffixes."""
        offsets = sizes_to_offsets(counts).astype(np.int32)
        occurrences = concat_ranges(self.first_copies[indices], counts)
        locations = [
            pa.ListArray.from_arrays(offsets, column[occurrences])
            for column in (self.doc_ids, self.starts)
        ]
        return [self.texts.take(indices), *locations]


def _iter_leaves(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[_Leaves]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        rows = pc.list_parent_indices(chunk["starts"]).to_numpy()
        starts = chunk["starts"].flatten().to_numpy()
        lengths = chunk["heads"].flatten().to_numpy() + depth - 1
        for batch_slice in batch_slices(lengths, _WORDS_PER_BATCH):
            yield _Leaves(
                words,
                doc_ids,
                rows[batch_slice],
                starts[batch_slice],
                lengths[batch_slice],
            )


class PrefixPlan:
    """Partitioning plan for suffixes, based on the total word count under each prefix of 1, 2, 4, ... ``depth`` words.

    Word counts are summed in a fixed number of hashed counters, so the plan's size does not depend on the corpus.
    Hash collisions overestimate a prefix's weight, which only results in a longer prefix being used.
    """

    def __init__(self, suffixes: DataFrame, depth: int, words_per_subtree: int):
        self._lengths = np.unique(
            np.minimum(2 ** np.arange(depth.bit_length() + 1), depth)
        )
        n_counters = len(self._lengths) * _COUNTERS_PER_LENGTH

        def sum_prefix_weights(batches):
            weights = np.zeros(n_counters)
            for leaves in _iter_leaves(batches, depth):
                np.add.at(
                    weights,
                    self._counters(leaves.prefix_hashes(self._lengths)),
                    leaves.lengths[:, None],
                )
            yield vector_to_packets(weights)

        weights = sum_vectors(
            suffixes.mapInArrow(sum_prefix_weights, PACKET_SCHEMA), n_counters
        )
        self.subtrees = (
            int(weights[:_COUNTERS_PER_LENGTH].sum()) // words_per_subtree + 1
        )
        self._is_light = weights <= words_per_subtree / _PREFIXES_PER_SUBTREE
        self._is_light[-_COUNTERS_PER_LENGTH:] = True

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % _COUNTERS_PER_LENGTH).astype(np.int64) + np.arange(
            len(self._lengths)
        ) * _COUNTERS_PER_LENGTH

    def prefixes(self, leaves: _Leaves) -> np.ndarray:
        """Return the hash of each suffix's shortest prefix within the weight limit, capped at ``depth`` words."""
        hashes = leaves.prefix_hashes(self._lengths)
        return hashes[
            np.arange(len(hashes)),
            self._is_light[self._counters(hashes)].argmax(axis=1),
        ]


def partition_leaves(
    suffixes: DataFrame, depth: int, words_per_subtree: int
) -> DataFrame:
    """Assign suffixes to subtrees, returning ``subtree``, ``text`` and their occurrences' ``doc_ids`` and ``starts``.

    ``suffixes`` has the columns from ``find_branching_suffixes`` plus ``text``, and must be checkpointed.
    Duplicates found within one task already form a complete node, so they go to an arbitrary subtree under a salted
    key, and only one representative goes to the subtree for their prefix. This avoids skew when a passage occurs in
    most documents.
    """
    plan = PrefixPlan(suffixes, depth, words_per_subtree)
    schema = arrow_schema(_LEAVES_SCHEMA)

    def assign_subtrees(batches):
        for leaves in _iter_leaves(batches, depth):
            prefixes = plan.prefixes(leaves)
            duplicates = np.flatnonzero(leaves.copies > 1)
            representatives = leaves.rows(
                np.arange(len(prefixes)), np.ones_like(leaves.copies)
            )
            yield pa.record_batch(
                [hash_to_group(prefixes, plan.subtrees), *representatives], schema
            )
            salted_subtrees = hash_to_group(
                combine_hashes(
                    prefixes[duplicates],
                    leaves.doc_ids[leaves.first_copies[duplicates]],
                ),
                plan.subtrees,
            )
            yield pa.record_batch(
                [salted_subtrees, *leaves.rows(duplicates, leaves.copies[duplicates])],
                schema,
            )

    return suffixes.mapInArrow(assign_subtrees, _LEAVES_SCHEMA)


def find_maximal_repeats(leaves: DataFrame, min_depth: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the path to each leaf's parent, if at least ``min_depth`` deep."""

    def find_subtree_repeats(subtree: pa.Table) -> dict:
        doc_ids = subtree["doc_ids"].combine_chunks()
        starts = subtree["starts"].combine_chunks()
        depths = parent_depths(
            subtree["text"].combine_chunks(), pc.list_value_length(starts).to_numpy()
        )
        depths = depths[pc.list_parent_indices(starts).to_numpy()]
        repeat_idx = np.flatnonzero(depths >= min_depth)
        starts = starts.flatten().to_numpy()[repeat_idx]
        return {
            "doc_id": doc_ids.flatten().take(repeat_idx),
            "start": starts,
            "end": starts + depths[repeat_idx],
        }

    return map_groups(leaves.groupBy("subtree"), find_subtree_repeats, _REPEATS_SCHEMA)


def parent_depths(suffixes: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return, for each suffix, the depth in words of the lowest internal node above its leaf.

    The tree is represented as a suffix array and a longest common prefix (LCP) array. A leaf's parent depth is the
    larger of its LCPs with its two neighbours. For a suffix that occurs more than once, it is the full length.
    """
    order = pc.sort_indices(pc.binary_join_element_wise(suffixes, "", " ")).to_numpy()
    paths = pc.split_pattern(suffixes.take(order), " ")
    symbols = paths.flatten().dictionary_encode().indices.to_numpy()
    offsets = paths.offsets.to_numpy()
    lengths = np.diff(offsets)

    max_lcp = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        symbols[concat_ranges(offsets[:-2], max_lcp)]
        != symbols[concat_ranges(offsets[1:-1], max_lcp)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    pair_offsets = sizes_to_offsets(max_lcp)[:-1]
    lcp = np.minimum(
        mismatches[np.searchsorted(mismatches, pair_offsets)] - pair_offsets, max_lcp
    )

    depths = np.empty(len(order), np.int64)
    depths[order] = np.where(
        counts[order] > 1, lengths, np.maximum(np.append(0, lcp), np.append(lcp, 0))
    )
    return depths
