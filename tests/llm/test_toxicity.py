import random

import pyarrow as pa
import pytest

from docketry.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_text
from tests.support.results import collect_sorted_tuples

# The toxic texts and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "moron", "buffoon"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "$tup1d": "stupid",
    "10s3r": "loser",
    "i d i o t": "idiot",
    "m.o.r.o.n": "moron",
    "l-0-s-3-r": "loser",
    "stuuuuupiiid": "stupid",
    "buffff000oon": "buffoon",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_flags = [doc_id % 6 == 0 for doc_id in range(900)]
    texts = [
        f"{random_text(rng, 30)} {random_text(rng, 2 * is_toxic, INSULTS)} {random_text(rng, 30)}"
        for is_toxic in toxic_flags
    ]
    labels = [
        (doc_id, int(is_toxic or rng.random() < 0.02))
        for doc_id, is_toxic in enumerate(toxic_flags)
    ]
    labels += [(1, None), (None, 1), (2, 0), (5000, 1), (3, 7)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return ToxicityModel.fit(corpus(spark, texts), labels, max_examples=700)


def score_texts(spark, model: ToxicityModel, texts: list) -> list[float]:
    return [
        score for _, score in collect_sorted_tuples(model.score(corpus(spark, texts)))
    ]


def test_restores_obfuscated_words(model):
    restored = model.deobfuscator.restore(
        pa.array([f"bake {word}, mino" for word in OBFUSCATED_INSULTS])
    )
    assert restored.to_pylist() == [
        f"bake {word}, mino" for word in OBFUSCATED_INSULTS.values()
    ]


def test_restores_words_with_doubled_letters_or_invisible_characters(spark, model):
    obfuscations = {
        "iddiot": "idiot",
        "stuupidd": "stupid",
        "mo\u200bron": "moron",
        "l\u00ado\u00ads\u2060er": "loser",
    }
    restored = model.deobfuscator.restore(
        pa.array([*obfuscations, "buffoon", "\u200bmino"])
    )
    assert restored.to_pylist() == [*obfuscations.values(), "buffoon", "\u200bmino"]
    assert min(score_texts(spark, model, list(obfuscations))) >= 0.7


def test_unobfuscated_text_is_only_lowercased(spark, model):
    texts = [
        None,
        "",
        "Hello, world!! It costs $15 in 2021.",
        "a b",
        "Straße 😀 ÉTÉ",
        "1 2 3",
    ]
    restored = collect_sorted_tuples(
        model.deobfuscator.restore_rows(corpus(spark, texts))
    )
    assert restored == [
        (doc_id, (text or "").lower()) for doc_id, text in enumerate(texts)
    ]


def test_classifies_unseen_texts_regardless_of_obfuscation_and_length(spark, model):
    rng = random.Random(1)
    clean = [
        random_text(rng, length) for length in (5, 60, 600, 50_000) for _ in range(3)
    ]
    toxic = [
        f"{text} {word}" for text, word in zip(clean, [*OBFUSCATED_INSULTS, *INSULTS])
    ]
    assert (
        max(
            score_texts(
                spark, model, [*clean, *EDGE_CASE_TEXTS, "a" * 300_000, "4 b " * 5000]
            )
        )
        < 0.2
    )
    assert 0.7 <= min(scores := score_texts(spark, model, toxic)) and max(scores) <= 1


def test_learns_rare_insult_alongside_common_insult(spark):
    rng = random.Random(2)
    endings = ["idiot"] * 100 + ["twerp"] * 4 + [""] * 300
    texts = [f"{random_text(rng, 20)} {ending}" for ending in endings]
    labels = spark.createDataFrame(
        list(enumerate(int(bool(ending)) for ending in endings)),
        "doc_id long, toxic int",
    )
    rare_score, clean_score = score_texts(
        spark,
        ToxicityModel.fit(corpus(spark, texts), labels),
        ["you twerp", random_text(rng, 500)],
    )
    assert rare_score >= 0.7 and clean_score < 0.2


def fit_model(
    spark, toxic_endings: list[str], clean_endings: list[str]
) -> ToxicityModel:
    """Fit a model on random texts with the given toxic and clean endings."""
    rng = random.Random(3)
    texts = [
        f"{random_text(rng, 20)} {ending}"
        for ending in [*toxic_endings, *clean_endings]
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_endings))) for doc_id in range(len(texts))
    ]
    return ToxicityModel.fit(
        corpus(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_ambiguous_words_are_toxic_only_in_combination(spark):
    model = fit_model(
        spark, ["trash clown"] * 120, ["trash"] * 25 + ["clown"] * 25 + [""] * 400
    )
    combined_score, *individual_scores = score_texts(
        spark,
        model,
        ["what a clown, what trash", "take out the trash", "a clown at the circus"],
    )
    assert combined_score >= 0.7 and max(individual_scores) < 0.5


def test_learns_long_stem_from_inflections(spark):
    toxic = [
        f"придурк{ending}" for ending in ("а", "у", "е", "и", "ом", "ов", "ам", "ах")
    ]
    model = fit_model(spark, toxic, ["придумать", "приду", ""] * 60)
    unseen_form_score, clean_score = score_texts(
        spark, model, ["придурками", "придумал"]
    )
    assert unseen_form_score >= 0.7 and clean_score < 0.2


def test_scores_are_zero_without_toxic_training_examples(spark):
    model = ToxicityModel.fit(
        corpus(spark, ["fine", None]),
        spark.createDataFrame([(0, 0)], "doc_id long, toxic int"),
    )
    assert score_texts(spark, model, ["fine", "idiot", None]) == [0, 0, 0]
