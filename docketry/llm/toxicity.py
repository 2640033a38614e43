"""Toxicity scoring for deobfuscated text.

One insult makes a long text as toxic as a short one, so no feature can lower a score. The weights of a text's cues
(predictive words or word prefixes) are summed and the sum is squared, so an ambiguous word contributes little
alone and much more alongside another cue. Cues and weights are learnt from labels alone.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    octet_length,
    xxhash64,
)

from docketry.llm.arrays import (
    HashLookup,
    counts_per_row,
    sizes_to_offsets,
    parent_indices,
)
from docketry.llm.corpus import (
    documents,
    map_chunks,
    checkpoint_and_cleanup,
    select_text_rows,
)
from docketry.llm.deobfuscation import Deobfuscator
from docketry.llm.packets import (
    PACKET_SCHEMA,
    Layout,
    Shuffle,
    hash_to_group,
    estimate_num_groups,
)
from docketry.llm.words import Words

_EXAMPLES_SCHEMA = "text string, toxic boolean"
# Lengths are in UTF-8 bytes; a Greek, Cyrillic or accented letter takes two.
_SHORTEST_STEM, _LONGEST_STEM = 4, 20
# Occurrences of a word beyond this cap do not increase the score.
_MAX_TERM_FREQUENCY = 4
_MIN_TOXIC_TEXTS = 3
_FEATURE_COUNT_LAYOUT = Layout(
    feature=np.uint64, texts=np.uint32, uses=np.uint32, toxic=np.bool_
)
# Regularization: a pseudocount of clean texts per cue, which shrinks the weights of redundant cues.
_PENALTY = 0.1
_MAX_MISS_RATE = 0.1
_STEPS, _DAMPING = 300, 0.15


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes of deobfuscated texts, and the number of hashes per text."""
    return Words(texts, plain=True).with_stems(_SHORTEST_STEM, _LONGEST_STEM)


def _find_cue_indices(
    texts: pa.Array, cues: HashLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cue indices, repeated by capped term frequency, and the number of indices per text."""
    features, sizes = _extract_features(texts)
    positions = cues.places(features)
    matches = np.flatnonzero(positions >= 0)
    cue_indices, term_freqs, sizes = counts_per_row(
        positions[matches], np.diff(np.searchsorted(matches, sizes_to_offsets(sizes)))
    )
    term_freqs = np.minimum(term_freqs, _MAX_TERM_FREQUENCY)
    return np.repeat(cue_indices, term_freqs), np.diff(
        sizes_to_offsets(term_freqs)[sizes_to_offsets(sizes)]
    )


class ToxicityModel:
    """Toxicity classifier. A text whose cue weights sum to z scores 1 - exp(-b - z^2), where b is the baseline."""

    def __init__(
        self,
        deobfuscator: Deobfuscator,
        cues: HashLookup,
        weights: np.ndarray,
        baseline: float,
    ):
        self.deobfuscator = deobfuscator
        self._cues = cues
        self._weights = weights
        self._baseline = baseline

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        max_cues: int = 8192,
    ):
        """Fit the language model on all rows, and the classifier on ``labels`` (``doc_id`` and ``toxic``).

        The classifier uses at most ``max_examples`` labelled documents, sampled by a hash of their IDs. Labels
        other than 0 and 1, and labels for unknown documents, are ignored. Identical texts are deduplicated into one
        example, which is toxic if at least half of its labels are. Without any toxic example every score is 0.

        Feature selection runs twice: on all examples, then on those the first model scores as non-toxic. The base
        rate of toxicity is low in that subset, which makes rarer cues detectable.
        """
        deobfuscator = Deobfuscator.fit(docs)
        examples = map_chunks(
            _sample_examples(documents(docs), labels, max_examples),
            lambda texts, toxic: {"text": deobfuscator.restore(texts), "toxic": toxic},
            _EXAMPLES_SCHEMA,
        )
        examples = checkpoint_and_cleanup(examples)
        initial_cues = _select_predictive_features(examples, max_cues)
        model = cls._with_cues(deobfuscator, examples, initial_cues)

        def select_predicted_clean(texts: pa.Array, toxic: pa.Array) -> dict:
            is_predicted_clean = model._scores(texts) < 0.5
            return {
                "text": texts.filter(is_predicted_clean),
                "toxic": toxic.filter(is_predicted_clean),
            }

        extra_cues = _select_predictive_features(
            map_chunks(examples, select_predicted_clean, _EXAMPLES_SCHEMA), max_cues
        )
        extra_cues = extra_cues[~np.isin(extra_cues, initial_cues)][
            : max_cues - len(initial_cues)
        ]
        return (
            cls._with_cues(deobfuscator, examples, np.append(initial_cues, extra_cues))
            if len(extra_cues)
            else model
        )

    @classmethod
    def _with_cues(
        cls, deobfuscator: Deobfuscator, examples: DataFrame, cue_hashes: np.ndarray
    ) -> "ToxicityModel":
        cues = HashLookup(cue_hashes)

        def featurize(texts: pa.Array, toxic: pa.Array) -> dict:
            cue_indices, sizes = _find_cue_indices(texts, cues)
            return {
                "cues": pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes).astype(np.int32), cue_indices
                ),
                "toxic": toxic,
            }

        example_counts = (
            map_chunks(examples, featurize, "cues array<int>, toxic boolean")
            .groupBy("cues", "toxic")
            .count()
        )
        return cls(
            deobfuscator,
            cues,
            *_fit_weights(
                example_counts.orderBy("cues", "toxic").toArrow(), len(cue_hashes)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on that row's full text.

        A text without cues, such as a null or empty one, gets the toxicity rate of training examples without cues.
        """

        def score_chunk(doc_ids: pa.Array, texts: pa.Array) -> dict:
            return {
                "doc_id": doc_ids,
                "score": self._scores(self.deobfuscator.restore(texts)),
            }

        return map_chunks(
            select_text_rows(docs), score_chunk, "doc_id long, score double"
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        cue_indices, sizes = _find_cue_indices(texts, self._cues)
        weight_sums = np.bincount(
            parent_indices(sizes), self._weights[cue_indices], len(sizes)
        )
        return np.round(1 - np.exp(-self._baseline - weight_sums**2), 9)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic")).filter(
        col("toxic").isin(0, 1)
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    sample = checkpoint_and_cleanup(
        labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return (
        docs.join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg((avg("toxic") >= 0.5).alias("toxic"))
    )


def _select_predictive_features(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Select features that occur mostly in toxic texts, using a log-likelihood ratio to rule out chance associations."""
    n_texts, n_toxic, n_bytes = examples.agg(
        count("*"), count_if("toxic"), F.sum(octet_length("text"))
    ).first()
    if not 0 < n_toxic < n_texts:
        return np.empty(0, np.uint64)
    n_groups = estimate_num_groups(2 * n_bytes)
    base_rate = n_toxic / n_texts
    min_llr = math.log(20 * n_texts)
    shuffle = Shuffle(_FEATURE_COUNT_LAYOUT, n_groups)

    def count_features(texts: pa.Array, is_toxic: pa.Array) -> dict:
        features, term_freqs, sizes = counts_per_row(*_extract_features(texts))
        is_toxic = np.repeat(is_toxic.to_numpy(zero_copy_only=False), sizes)
        features, feature_idx = np.unique(features, return_inverse=True)
        bins = 2 * feature_idx + is_toxic
        doc_freqs = np.bincount(bins)
        term_freqs = np.bincount(bins, np.minimum(term_freqs, _MAX_TERM_FREQUENCY))
        bins = np.flatnonzero(doc_freqs)
        features = features[bins // 2]
        return shuffle.send(
            hash_to_group(features, n_groups),
            features,
            doc_freqs[bins],
            term_freqs[bins],
            bins % 2,
        )

    def filter_features(
        _: int,
        features: np.ndarray,
        doc_freqs: np.ndarray,
        term_freqs: np.ndarray,
        is_toxic: np.ndarray,
    ) -> dict:
        features, feature_idx = np.unique(features, return_inverse=True)
        toxic_freqs = np.bincount(feature_idx, term_freqs * is_toxic)
        clean_freqs = np.bincount(feature_idx, term_freqs * ~is_toxic)
        toxic_rate = (toxic_freqs / (toxic_freqs + clean_freqs)).clip(1e-9, 1 - 1e-9)
        llr = toxic_freqs * np.log(toxic_rate / base_rate) + clean_freqs * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        is_predictive = (toxic_rate > max(base_rate, 0.5)) & (llr >= min_llr)
        is_predictive &= (
            np.bincount(feature_idx, doc_freqs * is_toxic) >= _MIN_TOXIC_TEXTS
        )
        return {
            "feature": features[is_predictive].view(np.int64),
            "evidence": llr[is_predictive],
        }

    candidates = shuffle.reduce(
        map_chunks(examples, count_features, PACKET_SCHEMA),
        filter_features,
        "feature long, evidence double",
    )
    top_features = candidates.orderBy(desc("evidence"), "feature").limit(max_cues)
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _fit_weights(example_counts: pa.Table, n_cues: int) -> tuple[np.ndarray, float]:
    """Fit maximum-likelihood weights and a baseline from the ``count`` of examples per ``cues`` and ``toxic``.

    At the optimum, a weight's positive gradient from toxic texts cancels its negative gradient from clean texts.
    Annotators miss some toxic texts, so the miss rate is estimated jointly, and a text labelled clean counts as toxic
    in proportion to its probability of being a false negative. Otherwise a few such texts would suppress all weights.
    """
    cues = example_counts["cues"].combine_chunks()
    counts = example_counts["count"].to_numpy()
    is_toxic = example_counts["toxic"].to_numpy()
    row_indices = pc.list_parent_indices(cues).to_numpy()
    cue_indices = cues.flatten().to_numpy()
    if not is_toxic.any():
        return np.zeros(n_cues), 0.0

    weights = np.full(n_cues, 0.1)
    baseline = 0.1
    miss_rate = _MAX_MISS_RATE / 2
    for _ in range(_STEPS):
        weight_sums = np.bincount(
            row_indices, weights[cue_indices], len(example_counts)
        )
        odds = np.expm1((baseline + weight_sums**2).clip(1e-12, 50))
        expected_toxic = counts * np.where(
            is_toxic, 1, miss_rate * odds / (miss_rate * odds + 1)
        )
        miss_rate = min(
            expected_toxic[~is_toxic].sum() / expected_toxic.sum(), _MAX_MISS_RATE
        )
        pos_grad, neg_grad = expected_toxic / odds, counts - expected_toxic
        baseline *= (pos_grad.sum() / (neg_grad.sum() + _PENALTY)) ** _DAMPING
        pos_grad, neg_grad = (
            np.bincount(cue_indices, (2 * weight_sums * grad)[row_indices], n_cues)
            for grad in (pos_grad, neg_grad)
        )
        weights *= (pos_grad / (neg_grad + _PENALTY)) ** (_DAMPING / 2)
    return weights, float(baseline)
