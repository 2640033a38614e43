"""Exact substring deduplication: remove long passages that are repeated within or across documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from docketry.llm.arrays import sizes_to_offsets
from docketry.llm.branching import find_branching_suffixes
from docketry.llm.corpus import documents, map_chunks, checkpoint_and_cleanup
from docketry.llm.suffix_trees import find_maximal_repeats, partition_leaves
from docketry.llm.words import Words
from docketry.operators.joins import split_by_key_bitmap

_REWRITTEN_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"


def remove_repeats(
    docs: DataFrame, min_words: int = 50, words_per_subtree: int = 1 << 20
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least ``min_words`` words from ``documents(docs)``.

    Words are split on whitespace and compared exactly. Repeats are detected in the original input, may overlap,
    and never cross document boundaries. Returns one row per document with ``n_words``, ``n_removed``, ``repeats``
    (``start`` and exclusive ``end`` word offsets) and ``kept_text`` (the remaining words joined by single spaces).
    A null, empty or blank text has no words. Only texts that may contain a repeat are shuffled.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    docs = documents(docs)
    suffixes = checkpoint_and_cleanup(find_branching_suffixes(docs, min_words))
    candidates, non_candidates = split_by_key_bitmap(docs, suffixes, ["doc_id"])
    candidates = checkpoint_and_cleanup(candidates.join(suffixes, "doc_id", "left"))

    repeats = find_maximal_repeats(
        partition_leaves(candidates, min_words, words_per_subtree), min_words
    )
    repeats = checkpoint_and_cleanup(
        repeats.groupBy("doc_id").agg(
            sort_array(collect_set(struct("start", "end"))).alias("at")
        )
    )
    annotated = candidates.select("doc_id", "text").join(repeats, "doc_id", "left")
    return map_chunks(
        annotated.unionByName(non_candidates, allowMissingColumns=True),
        _rewrite,
        _REWRITTEN_SCHEMA,
    )


def _rewrite(doc_ids: pa.Array, texts: pa.Array, repeats: pa.Array) -> dict:
    words, repeats = Words(texts), repeats.fill_null([])
    doc_offsets = words.offsets[pc.list_parent_indices(repeats).to_numpy()]
    start_counts, end_counts = (
        np.bincount(doc_offsets + bound.to_numpy(), minlength=len(words.starts) + 1)
        for bound in repeats.flatten().flatten()
    )
    is_kept = (start_counts - end_counts).cumsum()[:-1] == 0
    n_kept = np.diff(sizes_to_offsets(is_kept)[words.offsets])
    return {
        "doc_id": doc_ids,
        "n_words": words.counts,
        "n_removed": words.counts - n_kept,
        "repeats": repeats,
        "kept_text": words.joined(np.flatnonzero(is_kept), n_kept),
    }
