import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.packing import assemble_sequences, pack_documents, plan_patterns
from docketry.llm.vocabulary import TOKEN_ID_DTYPE, BytePairTokenizer, vocabulary_path
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_text
from tests.support.results import collect_dicts

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
    "é",
    "😀",
    "12",
    "!",
]
FRAGMENTS += ["<|endoftext|>", "'r", "e", ".", "\u0301"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text())
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(token_ids) == "".join(texts)


def test_rejects_non_byte_level_vocabulary(vocabulary_folder):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(vocabulary_path("word_bpe_49k.json", vocabulary_folder))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_per_piece_best_fit(histogram):
    patterns = plan_patterns(histogram, 24)
    sequences = [
        list(Counter(dict(pattern)).elements())
        for pattern, count in patterns
        for _ in range(count)
    ]
    assert Counter(length for sequence in sequences for length in sequence) == histogram
    assert sorted(
        24 - sum(sequence) for sequence in sequences
    ) == plain.best_fit_remaining_capacities(list(Counter(histogram).elements()), 24)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_patterns(
                {length: rng.randrange(10**11) for length in range(1, 1025)}, 1024
            )
        )
        <= 2048
    )


def test_sequences_contain_every_token_exactly_once(
    spark, as_if_large, vocabulary, tokenizer
):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(25)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        "<|endoftext|>",
        random_text(rng, 5000),
        *["hot"] * 80,
    ]
    packed_df = pack_documents(corpus(spark, texts), vocabulary, 32, 2)
    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }

    pieces = collect_dicts(packed_df.orderBy("doc_id", "piece"))
    reconstructed = [[] for _ in texts]
    for piece in pieces:
        assert piece["start"] == len(reconstructed[piece["doc_id"]]) and (
            piece["piece"] == 0 or piece["length"] == 32
        )
        sequence = np.frombuffer(sequences[piece["sequence_id"]], TOKEN_ID_DTYPE)
        reconstructed[piece["doc_id"]] += sequence[
            piece["offset"] : piece["offset"] + piece["length"]
        ].tolist()
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    remaining_capacities = sorted(
        32 - len(sequence) // TOKEN_ID_DTYPE.itemsize for sequence in sequences.values()
    )
    assert remaining_capacities == plain.best_fit_remaining_capacities(
        [piece["length"] for piece in pieces], 32
    )
