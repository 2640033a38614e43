"""Benchmark decontamination: find documents that contain an exact or near-exact copy of a benchmark item.

Item-sized document windows are hashed with random walks and looked up in an index of item hashes. Each candidate is
verified by exact edit distance, so there are no false positives. Exact copies are always found, and edited copies
are found with at least the configured recall. The documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from docketry.llm.arrays import (
    HashLookup,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
    window_hashes,
)
from docketry.llm.cgk import WalkHashes, find_best_alignments, count_missing_words
from docketry.llm.corpus import (
    documents,
    map_chunks,
    checkpoint_and_cleanup,
    text_bytes,
)
from docketry.llm.words import Words

_MATCHES_SCHEMA = "doc_id long, item_id long, passage int, edits int, end_word long"
_MAX_PASSAGE_WORDS = 64
# Maximum ratio of longest to shortest word count among passages that share a window size.
_SIZE_CLASS_RATIO = 1.25
_ROWS_PER_BATCH = 1024
_HITS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ContaminationSearch:
    """Searches documents for benchmark items, given as ``item_id`` and ``text`` columns.

    Words are case-insensitive runs of letters and digits. A document matches an item if it contains a span whose
    word-level edit distance is at most ``max_edit_share`` of the item's length. Items longer than 64 words are split
    into equal passages, any of which can match. Items shorter than ``min_words`` words, including null or empty
    ones, are too short to indicate leakage and never match. Duplicate items count once.

    The benchmark is sent to the executors in shards of about ``shard_bytes`` of text, with one pass per shard.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 5
    shard_bytes: int = 4 << 20
    seed: int = 0

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``edits`` and ``end_word`` of the best match per ``doc_id``, ``item_id`` and ``passage``."""
        return self._matches(documents(docs), benchmark)

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``contaminated``, sorted ``item_ids`` and ``fewest_edits`` for each row of ``documents(docs)``.

        Null or empty texts are never flagged.
        """
        docs = documents(docs)
        matches = self._matches(docs, benchmark).groupBy("doc_id")
        matches = matches.agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.min("edits").alias("fewest_edits"),
        )
        return docs.join(matches, "doc_id", "left").select(
            "doc_id",
            isnotnull("fewest_edits").alias("contaminated"),
            coalesce("items", array()).alias("item_ids"),
            "fewest_edits",
        )

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.max_edit_share + 1e-9).astype(np.int64)

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select(
            col("item_id").cast("long").alias("item_id"), "text"
        ).dropna(subset="text")
        num_shards = text_bytes(items) // self.shard_bytes + 1
        shard_matches = []
        for shard in range(num_shards):
            shard_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            ).distinct()
            shard_matches.append(
                checkpoint_and_cleanup(
                    map_chunks(
                        docs,
                        _PassageIndex(shard_items.toArrow(), self).search,
                        _MATCHES_SCHEMA,
                    )
                )
            )
        return reduce(lambda acc, df: acc.union(df), shard_matches)


class _WindowIndex:
    """Hash index of the passages that share one window size."""

    def __init__(
        self,
        passages: np.ndarray,
        words: np.ndarray,
        lengths: np.ndarray,
        settings: ContaminationSearch,
    ):
        width = int(lengths.min())
        self.longest = int(lengths.max())
        self.edits = int(settings.allowed_edits(lengths).max())
        self.hashes = WalkHashes.for_recall(
            width, self.longest, self.edits, settings.recall, settings.seed
        )
        keys = self.hashes.keys(words[:, :width]).ravel()
        order = np.argsort(keys)
        self._starts, self._sizes = (
            column.astype(np.int32) for column in find_runs(keys[order])
        )
        self._keys = HashLookup(keys[order[self._starts]])
        self._passages = passages[order // self.hashes.walks].astype(np.int32)

    def hits(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of window indices and passage indices, with one pair per shared hash.

        Items generated from the same template skew the buckets, so hits are yielded in bounded batches.
        """
        buckets = self._keys.places(self.hashes.keys(windows).ravel())
        matched = np.flatnonzero(buckets >= 0)
        rows = matched // self.hashes.walks
        starts = self._starts[buckets[matched]]
        sizes = self._sizes[buckets[matched]]
        for batch in batch_slices(sizes, _HITS_PER_BATCH):
            yield np.repeat(rows[batch], sizes[batch]), self._passages[
                concat_ranges(starts[batch], sizes[batch])
            ]


class _PassageIndex:
    """Search index over the passages of one benchmark shard."""

    def __init__(self, items: pa.Table, settings: ContaminationSearch):
        words = Words(items["text"].combine_chunks(), plain=True)
        num_passages = np.where(
            words.counts >= settings.min_words,
            -(-words.counts // _MAX_PASSAGE_WORDS),
            0,
        )
        item = parent_indices(num_passages)
        self._number = concat_ranges(np.zeros_like(num_passages), num_passages)
        starts, ends = (
            words.offsets[item]
            + words.counts[item] * (self._number + end) // num_passages[item]
            for end in (0, 1)
        )
        hashes = np.append(words.hashes(), np.zeros(_MAX_PASSAGE_WORDS, np.uint64))

        self._item_ids = items["item_id"].combine_chunks().take(item)
        self._words = hashes[starts[:, None] + np.arange(_MAX_PASSAGE_WORDS)]
        self._lengths = ends - starts
        self._allowed = settings.allowed_edits(self._lengths)
        self._word_pairs = HashLookup(
            np.unique(
                window_hashes(hashes, 2)[concat_ranges(starts, self._lengths - 1)]
            )
        )
        self._classes = []
        unassigned = np.arange(len(starts))
        while len(unassigned):
            in_class = (
                self._lengths[unassigned]
                <= self._lengths[unassigned].min() * _SIZE_CLASS_RATIO
            )
            members = unassigned[in_class]
            unassigned = unassigned[~in_class]
            self._classes.append(
                _WindowIndex(
                    members, self._words[members], self._lengths[members], settings
                )
            )

    def search(self, doc_ids: pa.Array, texts: pa.Array) -> dict:
        words = Words(texts, plain=True)
        hashes = np.append(words.hashes(), np.zeros(_MAX_PASSAGE_WORDS, np.uint64))
        bigram_cumsum = sizes_to_offsets(
            self._word_pairs.places(window_hashes(hashes, 2)) >= 0
        ).astype(np.int32)
        matches = [np.empty((0, 4), np.int64)]
        for size_class in self._classes:
            candidates = self._candidates(
                size_class, hashes, bigram_cumsum, words.offsets
            )
            matches += [
                self._verify(batch, size_class.longest, hashes, words.offsets)
                for batch in candidates
            ]
        matches = np.unique(np.concatenate(matches), axis=0)
        row, passage, edits, end = matches[find_runs(matches[:, 0], matches[:, 1])[0]].T
        return {
            "doc_id": doc_ids.take(row),
            "item_id": self._item_ids.take(passage),
            "passage": self._number[passage],
            "edits": edits,
            "end_word": end - words.offsets[row],
        }

    @staticmethod
    def _candidates(
        size_class: _WindowIndex,
        hashes: np.ndarray,
        bigram_cumsum: np.ndarray,
        offsets: np.ndarray,
    ):
        """Yield batches of (text row, passage, approximate word position) where a window and a passage share a hash.

        An edit changes at most two word bigrams, so a window with too few benchmark bigrams cannot start a match
        and is pruned before random-walk hashing.
        """
        width = size_class.hashes.width
        num_words = offsets[-1]
        bigram_counts = (
            bigram_cumsum[width - 1 : width - 1 + num_words] - bigram_cumsum[:num_words]
        )
        for starts in _steps(
            np.flatnonzero(bigram_counts >= width - 1 - 2 * size_class.edits)
        ):
            for window, passage in size_class.hits(
                hashes[starts[:, None] + np.arange(width)]
            ):
                passage, window = np.divmod(
                    np.unique(passage.astype(np.int64) * len(starts) + window),
                    len(starts),
                )
                row = np.searchsorted(offsets, starts[window], "right") - 1
                anchor = starts[window] // size_class.longest * size_class.longest
                yield from _steps(
                    np.column_stack([row, passage, anchor])[
                        find_runs(row, passage, anchor)[0]
                    ]
                )

    def _verify(
        self,
        candidates: np.ndarray,
        max_length: int,
        hashes: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return (text row, passage, edit distance, exclusive end position) for candidates within the edit limit."""
        row, passage, anchor = candidates.T
        span_start = np.maximum(anchor - max_length, offsets[row])
        _, unique_idx, span_idx = np.unique(
            span_start, return_index=True, return_inverse=True
        )
        positions = span_start[unique_idx, None] + np.arange(5 * max_length)
        spans = np.where(
            positions < offsets[row[unique_idx] + 1, None],
            hashes.take(positions, mode="clip"),
            0,
        )

        num_missing = count_missing_words(
            self._words[passage, :max_length], self._lengths[passage], spans, span_idx
        )
        row, passage, span_start, span_idx = np.stack(
            [row, passage, span_start, span_idx]
        )[:, num_missing <= self._allowed[passage]]
        edits, ends = find_best_alignments(
            self._words[passage], self._lengths[passage], spans[span_idx]
        )
        return np.column_stack([row, passage, edits, span_start + ends])[
            edits <= self._allowed[passage]
        ]


def _steps(rows: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        yield rows[start : start + _ROWS_PER_BATCH]
