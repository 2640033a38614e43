import random

import numpy as np
import pyarrow as pa
import pytest

from docketry.llm.substrings import remove_repeats
from docketry.llm.suffix_trees import parent_depths, partition_leaves
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, edited, random_text
from tests.support.results import collect_by_key, collect_sorted_tuples


def repetitive_texts(width: int) -> list[str | None]:
    rng = random.Random(width)
    passage = random_text(rng, 3 * width)
    base = random_text(rng, 12 * width)
    repeated = random_text(rng, width)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * (width + 1),
        "ho " * width,
        "tick tock " * 3000,
        f"{repeated} and {repeated}",
    ]
    for _ in range(40):
        start = rng.randrange(2 * width)
        length = width + rng.randrange(-1, width)
        excerpt = " ".join(passage.split()[start : start + length])
        texts.append(
            "\t\n".join(
                [random_text(rng, rng.randrange(4)), excerpt, random_text(rng, 5)]
            )
        )
    texts += [edited(rng, base, rng.randrange(6)) for _ in range(25)]
    texts += [random_text(rng, 200, ["a", "b", "a\x01", "ab"]) for _ in range(10)]
    return [*texts, *[random_text(rng, width)] * 2, random_text(rng, 20_000)]


@pytest.mark.parametrize(
    ("width", "words_per_subtree"), [(35, 1 << 20), (35, 300), (6, 50), (1, 500)]
)
def test_removes_only_words_in_repeated_windows(
    spark, as_if_large, monkeypatch, width, words_per_subtree
):
    monkeypatch.setattr("docketry.llm.packets.RECORDS_PER_GROUP", 1 << 13)
    texts = repetitive_texts(width)
    result = remove_repeats(corpus(spark, texts), width, words_per_subtree)
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == [
        (
            doc_id,
            len(plain.words(text)),
            len(plain.words(text)) - len(kept_words),
            " ".join(kept_words),
        )
        for doc_id, (text, kept_words) in enumerate(
            zip(texts, plain.remove_repeated_windows(texts, width))
        )
    ]


def test_reports_maximal_repeated_spans(spark):
    docs_by_id = collect_by_key(
        remove_repeats(
            corpus(spark, ["x a b c d e y", "a b c d e z", "c d", "e y"]), 3
        ),
        "doc_id",
    )
    assert [docs_by_id[doc_id]["repeats"] for doc_id in range(4)] == [
        [{"start": 1, "end": 6}],
        [{"start": 0, "end": 5}],
        [],
        [],
    ]


def test_leaf_parent_is_deepest_branching_node():
    suffixes = pa.array(["a b c d", "a bb", "z", "a b c", "a b x", "q r s"])
    assert parent_depths(suffixes, np.array([1, 1, 1, 1, 1, 2])).tolist() == [
        3,
        1,
        0,
        3,
        2,
        3,
    ]


def test_suffixes_with_common_prefix_are_partitioned_by_longer_prefixes(spark):
    rng = random.Random(0)
    docs = corpus(
        spark, [f"it was a dark night {random_text(rng, 15)}" for _ in range(600)]
    )
    suffixes = docs.selectExpr("*", "array(0) AS starts", "array(1) AS heads")
    sizes = collect_sorted_tuples(
        partition_leaves(suffixes, 20, 1000).groupBy("subtree").count(), "count"
    )
    assert len(sizes) > 10 and max(sizes)[0] * 20 < 1500
