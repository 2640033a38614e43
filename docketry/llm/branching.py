"""Select the suffixes that a suffix tree needs to find all long repeats in a corpus.

A maximal repeat starts where its occurrences are preceded by different words. Any other suffix either has a
unique prefix or continues the previous suffix's repeat, so it adds nothing to the tree. Filtering these out
shuffles only a few bytes of fingerprints per word, rather than every word of each suffix. Fingerprints only
select candidates: repeats are verified in the tree against the actual words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.llm.arrays import (
    combine_hashes,
    mix_hashes,
    parent_indices,
    concat_ranges,
    find_runs,
    window_hashes,
)
from docketry.llm.corpus import map_chunks, text_bytes
from docketry.llm.packets import (
    PACKET_SCHEMA,
    Layout,
    Shuffle,
    hash_to_group,
    estimate_num_groups,
)
from docketry.llm.words import Words

_HEAD_LAYOUT = Layout(
    head=np.uint32,
    before=np.uint32,
    doc_id=np.int64,
    place=np.uint32,
    rising=("doc_id", "place"),
)
_BRANCH_FLAG_LAYOUT = Layout(
    doc_id=np.int64, place=np.uint32, branches=np.bool_, rising=("doc_id", "place")
)
_SUFFIXES_SCHEMA = "doc_id long, starts array<int>, heads array<int>"

# An n-gram that occurs more often than this in a chunk is a hot key and is sent to its group only once. All its
# occurrences are also compared under a salted key, with positions offset by _SALT_FLAG to keep the two
# comparisons separate.
_MAX_COPIES = 2
_SALT_FLAG = 1 << 31
_NO_PREDECESSOR = 0


def find_branching_suffixes(docs: DataFrame, depth: int) -> DataFrame:
    """Return the ``starts`` of candidate suffixes and the number of ``heads`` each spans, per document with any.

    A suffix is a candidate if its head (the n-gram of its first ``depth`` words) may occur elsewhere after a
    different word. It spans the consecutive repeated heads up to the next candidate, and is truncated after them.
    """
    num_groups = estimate_num_groups(text_bytes(docs))
    ngram_shuffle = Shuffle(_HEAD_LAYOUT, num_groups)
    doc_shuffle = Shuffle(_BRANCH_FLAG_LAYOUT, num_groups)

    def emit_ngrams(doc_ids: pa.Array, texts: pa.Array) -> dict:
        words, doc_ids = Words(texts), doc_ids.to_numpy()
        hashes = words.hashes()
        sizes = (words.counts - depth + 1).clip(0)
        starts = concat_ranges(words.offsets[:-1], sizes)
        doc_idx = parent_indices(sizes)
        keys = window_hashes(hashes, depth)[starts]
        unsalted_idx, salted_idx = _split_hot_keys(keys)

        emit_idx = np.concatenate([unsalted_idx, salted_idx])
        keys = np.concatenate(
            [keys[unsalted_idx], combine_hashes(keys[salted_idx], doc_ids[:1])]
        )
        starts = starts[emit_idx]
        doc_idx = doc_idx[emit_idx]
        is_consecutive = np.diff(starts, prepend=-2) == 1
        is_consecutive[len(unsalted_idx) : len(unsalted_idx) + 1] = False
        places = starts - words.offsets[doc_idx]
        prev_hashes = np.where(
            is_consecutive & (places > 0), hashes[starts - 1], _NO_PREDECESSOR
        )
        places[len(unsalted_idx) :] += _SALT_FLAG
        return ngram_shuffle.send(
            hash_to_group(keys, num_groups), keys, prev_hashes, doc_ids[doc_idx], places
        )

    def flag_branches(
        _: int,
        keys: np.ndarray,
        prev_hashes: np.ndarray,
        doc_ids: np.ndarray,
        places: np.ndarray,
    ) -> dict:
        order = np.argsort(keys)
        _, sizes = find_runs(keys[order])
        repeated = order[np.repeat(sizes > 1, sizes)]
        starts, sizes = find_runs(keys[repeated])
        min_prev, max_prev = (
            ufunc.reduceat(prev_hashes[repeated], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        branches = np.repeat(
            (min_prev < max_prev) | (min_prev == _NO_PREDECESSOR), sizes
        )
        doc_ids = doc_ids[repeated]
        return doc_shuffle.send(
            hash_to_group(mix_hashes(doc_ids.view(np.uint64)), num_groups),
            doc_ids,
            places[repeated],
            branches,
        )

    # A chunk's output depends on its rows, so sort to keep chunk boundaries deterministic across task retries.
    packets_df = map_chunks(
        docs.sortWithinPartitions("doc_id"), emit_ngrams, PACKET_SCHEMA
    )
    return doc_shuffle.reduce(
        ngram_shuffle.reduce(packets_df, flag_branches, PACKET_SCHEMA),
        _build_suffix_columns,
        _SUFFIXES_SCHEMA,
    )


def _split_hot_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys to send unsalted and of those to send salted."""
    order = np.argsort(keys)
    _, sizes = find_runs(keys[order])
    hot_idx = np.sort(order[np.repeat(sizes > _MAX_COPIES, sizes)])
    is_unsalted = np.ones(len(keys), bool)
    is_unsalted[hot_idx] = False
    is_unsalted[hot_idx[np.unique(keys[hot_idx], return_index=True)[1]]] = True
    return np.flatnonzero(is_unsalted), hot_idx


def _build_suffix_columns(
    _: int, doc_ids: np.ndarray, places: np.ndarray, branches: np.ndarray
) -> dict:
    order = np.lexsort((places, doc_ids))
    doc_ids = doc_ids[order]
    places = places[order].astype(np.int64)
    branches = branches[order]
    run_starts, head_counts = find_runs(
        doc_ids, places - np.arange(len(places)), branches.cumsum()
    )
    run_starts, head_counts = (
        run_starts[branches[run_starts]],
        head_counts[branches[run_starts]],
    )
    doc_starts, _ = find_runs(doc_ids[run_starts])
    offsets = np.append(doc_starts, len(run_starts)).astype(np.int32)
    return {
        "doc_id": doc_ids[run_starts[doc_starts]],
        "starts": pa.ListArray.from_arrays(
            offsets, (places[run_starts] % _SALT_FLAG).astype(np.int32)
        ),
        "heads": pa.ListArray.from_arrays(offsets, head_counts.astype(np.int32)),
    }
