import math
import random
from dataclasses import replace

import numpy as np
import pytest

from docketry.llm import lexicon
from docketry.llm.lexicon import Lexicon, word_counts
from docketry.llm.likelihood import MaskedModel
from docketry.llm.window_network import WindowNetwork
from tests.llm.corpora import EDGE_CASE_TEXTS, WORDS, corpus, random_text
from tests.support.results import collect_by_key, collect_sorted_tuples

NETWORK = WindowNetwork(embedding=3, hidden=4, branching=3)


def random_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial(np.ones(NETWORK.tokens), 0))
    )


def generate_markov_chain(rng: random.Random, length: int) -> list[str]:
    """Generate a word sequence in which each word has two possible successors."""
    indices = np.cumsum([rng.randrange(40), *rng.choices([1, 7], k=length - 1)])
    return [WORDS[index % 40] for index in indices]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [" ".join(generate_markov_chain(rng, 500)) for _ in range(400)]
    return MaskedModel.fit(corpus(spark, [*texts, *EDGE_CASE_TEXTS]), listed_words=41)


def test_token_probabilities_sum_to_one():
    streams = [np.array([1, 5, token, 2, 8]) for token in range(NETWORK.tokens)]
    log_probs = [
        NETWORK.log_chances(random_parameters(), stream, np.array([2]))
        for stream in streams
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    params = random_parameters()
    stream = np.random.default_rng(1).integers(0, 9, 40)
    positions = np.arange(2, 38)
    gradient = np.empty_like(params)
    baseline = NETWORK.log_chances(params, stream, positions, gradient).mean()
    perturbed = [
        NETWORK.log_chances(params + step, stream, positions).mean()
        for step in 1e-6 * np.eye(len(params))
    ]
    assert (baseline - np.array(perturbed)) / 1e-6 == pytest.approx(gradient, abs=1e-4)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(1)
    words = generate_markov_chain(rng, 20_000)
    texts = [words, rng.sample(words, len(words)), ["never", "seen"] * 10]
    scores = collect_sorted_tuples(
        model.score(corpus(spark, list(map(" ".join, texts)))),
        "doc_id",
        "pseudo_perplexity",
    )
    original_perplexity, shuffled_perplexity, oov_perplexity = (
        perplexity for _, perplexity in scores
    )
    # Left context alone leaves two equally likely words, which would give a perplexity of 2.
    assert original_perplexity < 1.9
    assert shuffled_perplexity > 40 and oov_perplexity > 40


def test_documents_are_scored_independently(spark, model):
    text = " ".join(generate_markov_chain(random.Random(2), 9))
    scores = collect_by_key(
        model.score(
            corpus(spark, [None, " ", text, "x y z", text, WORDS[0]]).coalesce(1)
        ),
        "doc_id",
    )
    assert scores[0] == {
        "doc_id": 0,
        "n_tokens": 0,
        "log_likelihood": 0,
        "pseudo_perplexity": None,
    }
    assert scores[2]["log_likelihood"] == pytest.approx(
        scores[4]["log_likelihood"], rel=1e-5
    )
    assert scores[2]["pseudo_perplexity"] == pytest.approx(
        math.exp(-scores[2]["log_likelihood"] / 9)
    )


def test_words_outside_in_memory_lexicon_are_scored_with_exact_counts(
    spark, monkeypatch, as_if_large
):
    rng = random.Random(3)
    texts = [random_text(rng, 200) for _ in range(60)]
    full_model = MaskedModel.fit(corpus(spark, texts), merges=1)
    vocab_size = full_model.network.tokens
    small_lexicon_model = replace(
        full_model,
        lexicon=Lexicon(full_model.counts, vocab_size, listed_words=vocab_size),
    )
    assert full_model.counts.count() > 3 * vocab_size

    texts += [*EDGE_CASE_TEXTS, texts[0], texts[1]]
    docs_df = corpus(spark, texts, [*range(len(texts) - 2), 0, None])
    expected = collect_sorted_tuples(
        full_model.score(docs_df), "doc_id", "n_tokens", "log_likelihood"
    )
    monkeypatch.setattr(lexicon, "RECORDS_PER_GROUP", 1000)
    actual = collect_sorted_tuples(
        small_lexicon_model.score(docs_df), "doc_id", "n_tokens", "log_likelihood"
    )
    assert actual == [
        (*row, pytest.approx(log_likelihood)) for *row, log_likelihood in expected
    ]
    assert len(actual) == len(texts)


def test_every_word_is_counted(spark):
    assert collect_sorted_tuples(
        word_counts(corpus(spark, ["a b a", "", "a\nc b", "A"])), "count"
    ) == [(1,), (1,), (2,), (3,)]
