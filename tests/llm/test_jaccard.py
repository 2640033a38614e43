import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from docketry.llm.arrays import mix_hashes
from docketry.llm.jaccard import JaccardJoin
from docketry.llm.signatures import PrefixScheme
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, edited, random_text
from tests.support.results import collect_sorted_tuples


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate exact duplicates and near-duplicates above and below the similarity threshold.

    Also includes a chain of successive edits and texts dominated by a shared passage.
    """
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length, num_copies in [
        (3, 3),
        (7, 6),
        (18, 8),
        (35, 12),
        (67, 40),
        (130, 25),
        (3000, 4),
    ]:
        base = random_text(rng, length)
        texts += [
            edited(rng, base, rng.randrange(length // 30 + 2))
            for _ in range(num_copies)
        ]
        texts.append(base.upper().replace(" ", "\n "))
    texts.append(random_text(rng, 90))
    for _ in range(20):
        texts.append(edited(rng, texts[-1], 1))
    passage = random_text(rng, 100)
    texts += [f"{passage} {random_text(rng, rng.randrange(5, 25))}" for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [(4, 85, {}), (5, 80, {"class_limits": (2, 9), "strip_size": 3})],
)
def test_components_and_pairs_match_brute_force(
    spark, as_if_large, width, percent, tuning
):
    texts = make_near_duplicate_texts(percent)
    shingles = {
        doc_id: plain.shingles(text, width) for doc_id, text in enumerate(texts)
    }
    pairs = plain.find_similar_pairs(shingles, percent)
    component_ids = plain.components(list(shingles), pairs)
    duplicate_ids = {
        left_id
        for left_id, right_id in pairs
        if shingles[left_id] == shingles[right_id]
    }

    join = JaccardJoin(corpus(spark, texts), width, percent / 100, **tuning)
    actual = collect_sorted_tuples(
        join.components(), "doc_id", "n_shingles", "component_id"
    )
    assert actual == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]
    assert collect_sorted_tuples(join.pairs()) == sorted(
        pair for pair in pairs if duplicate_ids.isdisjoint(pair)
    )
    link_counts = Counter(itertools.chain(*pairs))
    assert collect_sorted_tuples(join.link_counts(), "doc_id", "n_links") == [
        (doc_id, link_counts[doc_id]) for doc_id in shingles
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(21)]
    texts = [" ".join(words[:17]), " ".join(words[:20]), " ".join(words[4:])]
    assert collect_sorted_tuples(
        JaccardJoin(corpus(spark, texts), 1, 0.85).pairs()
    ) == [(1, 0)]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
@pytest.mark.parametrize("class_limits", [(), (1, 1), (3, 12), (2, 5, 20)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, class_limits):
    rng = random.Random(percent)
    sets = []
    for size in (1, 2, 5, 8, 15, 17, 30, 34, 66):
        base = rng.sample(range(150), size)
        for _ in range(14):
            base_subset = rng.sample(base, size - rng.randrange(size // 4 + 1))
            sets.append(
                frozenset(
                    base_subset + rng.sample(range(3000), rng.randrange(size // 6 + 1))
                )
            )
    counts = Counter(itertools.chain(*sets))
    shared_tokens = [
        sorted((counts[token], token) for token in tokens if counts[token] > 1)
        for tokens in sets
    ]
    token_counts, tokens = np.array(list(itertools.chain(*shared_tokens))).T
    sizes = [
        np.array([len(tokens) for tokens in token_groups])
        for token_groups in (shared_tokens, sets)
    ]

    size_bounds = defaultdict(dict)
    scheme = PrefixScheme(Fraction(percent, 100), class_limits)
    for set_id, signature, size_bound in zip(
        *scheme.sign(mix_hashes(tokens.astype(np.uint64)), token_counts, *sizes)
    ):
        size_bounds[set_id][signature] = size_bound
    pairs = plain.find_similar_pairs(dict(enumerate(sets)), percent)
    assert pairs
    for left, right in pairs:
        shared_signatures = size_bounds[left].keys() & size_bounds[right].keys()
        assert any(
            size_bounds[left][key] >= len(sets[right])
            and size_bounds[right][key] >= len(sets[left])
            for key in shared_signatures
        )
