import random

import numpy as np
import pytest

from docketry.llm.cgk import WalkHashes, find_best_alignments, count_missing_words
from docketry.llm.decontamination import ContaminationSearch
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, edited, random_text
from tests.support.results import collect_sorted_tuples


def benchmark(spark, texts, ids=None):
    return corpus(spark, texts, ids).toDF("item_id", "text")


def test_finds_edited_items_at_target_recall_with_exact_edit_distance(spark):
    rng = random.Random(0)
    items = [random_text(rng, rng.randrange(10, 61)) for _ in range(60)]
    texts, expected = [], {}
    for doc_id in range(900):
        item = items[doc_id % 60]
        max_edits = len(item.split()) // 5
        leaked_item = edited(
            rng, item, [0, max_edits, max_edits, max_edits + 2, 1][doc_id // 180]
        )
        texts.append(
            f"{random_text(rng, rng.randrange(30))} {leaked_item} {random_text(rng, rng.randrange(9))}"
        )
        if (
            distance := plain.fewest_edits(item.split(), texts[-1].split())
        ) <= max_edits:
            expected[doc_id, doc_id % 60] = distance

    matches_df = ContaminationSearch(shard_bytes=10_000).matches(
        corpus(spark, texts), benchmark(spark, items)
    )
    actual = {
        (doc_id, item_id): edits
        for doc_id, item_id, edits in collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "edits"
        )
    }
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)
    hits_at_max_edits = [pair in actual for pair in expected if 180 <= pair[0] < 540]
    assert sum(hits_at_max_edits) >= 0.95 * len(hits_at_max_edits)


def test_flags_only_contaminated_documents_ignoring_case_and_punctuation(spark):
    rng = random.Random(1)
    item = random_text(rng, 20)
    long_item = random_text(rng, 300)
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    leaks = [
        f"“{item.upper().replace(' ', ',\n')}”",
        f"{random_text(rng, 100_000)} {item}",
        long_item[900:],
    ]
    benchmark_df = benchmark(
        spark, [item, item, long_item, None, "", "one"], [7, 7, 8, 9, 10, 11]
    )
    flagged_df = ContaminationSearch().flag(
        corpus(spark, [*leaks, *halves, *EDGE_CASE_TEXTS]).orderBy("doc_id"),
        benchmark_df,
    )
    assert collect_sorted_tuples(flagged_df) == [
        (0, True, [7], 0),
        (1, True, [7], 0),
        (2, True, [8], 0),
        *[(doc_id, False, [], None) for doc_id in range(3, 5 + len(EDGE_CASE_TEXTS))],
    ]


def test_distinguishes_items_sharing_a_template(spark):
    rng = random.Random(2)
    template = random_text(rng, 20)
    items = [f"{template} {random_text(rng, 12)}" for _ in range(6000)]
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}"
        for passage in [*items[:30], *[template] * 30]
    ]
    matches_df = ContaminationSearch().matches(
        corpus(spark, texts).coalesce(1), benchmark(spark, items)
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "edits") == [
        (i, i, 0) for i in range(30)
    ]


def test_missing_word_count_is_lower_bound_on_edit_distance():
    rng = np.random.default_rng(1)
    patterns = rng.integers(0, 12, (300, 9))
    texts = rng.integers(0, 12, (20, 14))
    lengths = rng.integers(1, 10, 300)
    text_indices = rng.integers(0, 20, 300)
    missing_counts = count_missing_words(patterns, lengths, texts, text_indices)
    assert (
        missing_counts.any()
        and (
            missing_counts
            <= find_best_alignments(patterns, lengths, texts[text_indices])[0]
        ).all()
    )


def test_alignments_minimize_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 4, (200, 9))
    texts = rng.integers(0, 4, (200, 14))
    lengths = rng.integers(1, 10, 200)
    expected = [
        plain.fewest_edits(pattern[:length], text)
        for pattern, length, text in zip(patterns, lengths, texts)
    ]
    assert find_best_alignments(patterns, lengths, texts)[0].tolist() == expected


def test_higher_recall_requires_more_walks_and_unreachable_recall_raises():
    assert (
        WalkHashes.for_recall(30, 30, 6, 0.5, 0).walks
        < WalkHashes.for_recall(30, 30, 6, 0.95, 0).walks
    )
    with pytest.raises(ValueError, match="out of reach"):
        WalkHashes.for_recall(5, 5, 5, 1.0, 0)
