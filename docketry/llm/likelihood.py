"""Score text naturalness by masked pseudo-likelihood, using a model trained on the corpus itself.

A window network predicts each word's token from its left and right context. The token's probability is then split
among its words in proportion to their corpus frequencies. A text's score is the sum of its word log-probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, lit, pmod, try_divide, xxhash64

from docketry.llm.arrays import parent_indices
from docketry.llm.corpus import (
    iter_chunks,
    map_chunks,
    checkpoint_and_cleanup,
    select_text_rows,
)
from docketry.llm.lexicon import OUTSIDE, Lexicon, with_log_counts, word_counts
from docketry.llm.packets import PACKET_SCHEMA, sum_vectors, vector_to_packets
from docketry.llm.window_network import Trainer, WindowNetwork
from docketry.llm.words import Words

_PREDICTIONS_SCHEMA = (
    "doc_id long, n_tokens long, log_chances double, unlisted array<long>"
)
_WORDS_PER_BATCH = 8192


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """Masked language model: word ``counts``, the ``lexicon`` sent to tasks, a window ``network`` and its weights."""

    counts: DataFrame
    lexicon: Lexicon
    network: WindowNetwork
    vector: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        network: WindowNetwork = WindowNetwork(),
        listed_words: int = 200_000,
        merges: int = 3,
        learning_rate: float = 0.01,
        seed: int = 0,
    ) -> "MaskedModel":
        """Count words and train for one epoch over all rows. Words are split on whitespace and not normalized.

        Training runs in ``merges`` rounds, each on its own slice of the rows. Every task trains the current model
        on its partition, and the updates are averaged, weighted by word count. Tasks receive the counts of
        ``max(listed_words, network.tokens)`` words; ``listed_words`` affects performance but never the scores.
        """
        if network.tokens <= OUTSIDE:
            raise ValueError(f"The network needs more than {OUTSIDE} tokens.")
        text_df = select_text_rows(docs)
        counts = checkpoint_and_cleanup(word_counts(text_df))
        lexicon = Lexicon(counts, network.tokens, max(listed_words, network.tokens))
        model = cls(
            counts, lexicon, network, network.initial(lexicon.token_counts, seed)
        )
        for round_index in range(merges):
            round_df = text_df.filter(
                pmod(xxhash64("doc_id"), lit(merges)) == round_index
            ).select("text")
            model = model._trained(
                round_df, learning_rate / (round_index + 1), seed + round_index
            )
        return model

    def _trained(
        self, texts: DataFrame, learning_rate: float, seed: int
    ) -> "MaskedModel":
        lexicon = self.lexicon
        network = self.network
        weights = self.vector

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(network, weights, learning_rate, seed)
            for chunk in iter_chunks(batches):
                token_stream, positions, *_ = lexicon.read(
                    Words(chunk["text"]), network.reach
                )
                trainer.learn(token_stream, positions)
            yield vector_to_packets(
                np.append(trainer.vector - weights, 1.0) * trainer.seen
            )

        update_sum = sum_vectors(
            texts.mapInArrow(train_partition, PACKET_SCHEMA), len(weights) + 1
        )
        return replace(
            self,
            vector=weights
            + (update_sum[:-1] / max(update_sum[-1], 1)).astype(np.float32),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the total ``log_likelihood`` in nats and ``pseudo_perplexity`` per row.

        Null, empty or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Words missing from the
        training corpus get a count of 1. Text is never shuffled, only the hashes of words outside the lexicon.
        """
        lexicon = self.lexicon
        network = self.network
        weights = self.vector

        def predict(doc_ids: pa.Array, texts: pa.Array) -> dict:
            words = Words(texts)
            token_stream, positions, log_probs, unlisted_hashes = lexicon.read(
                words, network.reach
            )
            for start in range(0, len(positions), _WORDS_PER_BATCH):
                batch_slice = slice(start, start + _WORDS_PER_BATCH)
                log_probs[batch_slice] += network.log_chances(
                    weights, token_stream, positions[batch_slice]
                )
            doc_log_probs = np.bincount(
                parent_indices(words.counts), log_probs, len(texts)
            )
            return {
                "doc_id": doc_ids,
                "n_tokens": words.counts,
                "log_chances": doc_log_probs,
                "unlisted": unlisted_hashes,
            }

        scored = with_log_counts(
            map_chunks(select_text_rows(docs), predict, _PREDICTIONS_SCHEMA),
            self.counts,
        )
        scored = scored.selectExpr(
            "doc_id", "n_tokens", "log_chances + log_counts AS log_likelihood"
        )
        return scored.withColumn(
            "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )
