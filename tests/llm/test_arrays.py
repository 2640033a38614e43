"""Tests for the array utilities shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.arrays import HashLookup, window_hashes
from docketry.llm.corpus import iter_chunks, map_chunks
from docketry.llm.packets import (
    PACKET_SCHEMA,
    Layout,
    Shuffle,
    sum_vectors,
    vector_to_packets,
)
from docketry.llm.words import Words
from tests.llm import plain
from tests.llm.corpora import corpus
from tests.support.results import collect_sorted_tuples

FRAGMENTS = [
    "a",
    "b",
    "\x00",
    "é",
    "😀",
    "12345678",
    "x" * 30,
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [plain.words(text) for text in texts]
    assert words.joined(
        np.arange(words.counts.sum()), words.counts
    ).to_pylist() == list(map(" ".join, expected))
    all_words = sum(expected, [])
    windows = [
        tuple(all_words[start : start + width])
        for start in range(len(all_words) - width + 1)
    ]
    hashes = window_hashes(words.hashes(), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_stem_hashes_match_iff_stems_are_equal(texts):
    def extract_stems(word: bytes) -> list[bytes]:
        return [*(word[:size] for size in range(3, 13) if size < len(word)), word]

    expected = [
        [stem for word in plain.words(text) for stem in extract_stems(word.encode())]
        for text in texts
    ]
    hashes, sizes = Words(pa.array(texts, pa.string())).with_stems(3, 12)
    all_stems = sum(expected, [])
    assert sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_stems, hashes.tolist(), strict=True)))
        == len(set(all_stems))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_lookup_returns_key_indices(keys, probe_keys):
    indices = HashLookup(np.array(keys, np.uint64)).places(
        np.array(keys + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_chunking_does_not_split_rows():
    texts = ["", "aaaa", "bb", "c" * 50, "d", ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=5)
    ]
    assert chunks == [["", "aaaa", "bb"], ["c" * 50], ["d", ""]]


@pytest.mark.parametrize("fan_out", [3, 1000])
def test_single_and_multi_stage_shuffles_route_records_to_their_groups(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("docketry.llm.packets.FAN_OUT", fan_out)
    shuffle = Shuffle(Layout(doc_id=np.int64, rising=("doc_id",)), groups=20)
    ids = [-(2**63), 2**63 - 1, *range(-50, 150)]
    docs_df = corpus(spark, ["text"] * len(ids), ids)
    packets_df = map_chunks(
        docs_df,
        lambda doc_ids, _: shuffle.send(doc_ids.to_numpy() % 20, doc_ids.to_numpy()),
        PACKET_SCHEMA,
        size=100,
    )
    schema = "group int, ids array<long>"
    grouped_df = shuffle.reduce(
        packets_df,
        lambda group, doc_ids: {"group": [group], "ids": [np.sort(doc_ids)]},
        schema,
    )
    assert collect_sorted_tuples(grouped_df) == [
        (group, sorted(doc_id for doc_id in ids if doc_id % 20 == group))
        for group in range(20)
    ]


def test_sums_vectors_across_tasks(spark):
    vector = np.arange(-5000, 5000) / 4
    packets_df = spark.range(0, 5, 1, 5).mapInArrow(
        lambda batches: [vector_to_packets(vector) for _ in batches], PACKET_SCHEMA
    )
    assert sum_vectors(packets_df, 10_001).tolist() == [*(5 * vector), 0]
