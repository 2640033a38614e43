"""Corpus word counts and the mapping from words to neural network tokens.

The most frequent words get dedicated tokens. Every other word maps to a prefix token derived from its first two
bytes, weighted by its relative frequency within that token. The counts table grows with the corpus, so tasks hold
only the most frequent entries in memory and look up the rest through a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from docketry.llm.arrays import HashLookup, mix_hashes, sizes_to_offsets, parent_indices
from docketry.llm.corpus import (
    arrow_schema,
    map_chunks,
    map_groups,
    checkpoint_and_cleanup,
    text_bytes,
)
from docketry.llm.packets import (
    PACKET_SCHEMA,
    RECORDS_PER_GROUP,
    Layout,
    Shuffle,
    hash_to_group,
    estimate_num_groups,
)
from docketry.llm.words import Words

# The lowest token ids are the prefix tokens. The next id is the padding token used outside text boundaries.
_SPELLINGS = 256
OUTSIDE = _SPELLINGS
_COUNTS = Layout(key=np.uint64, count=np.uint32)
_QUESTIONS = Layout(key=np.uint64, block=np.uint32, rising=("block",))
_ANSWERS = Layout(key=np.uint64, count=np.int64)


def _keys(words: Words) -> np.ndarray:
    """Hash each word so that ``key % _SPELLINGS`` is its prefix token."""
    return words.hashes() & ~np.uint64(_SPELLINGS - 1) | words.hashes(
        first_bytes=2
    ) & np.uint64(_SPELLINGS - 1)


def word_counts(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of every distinct word in the ``text`` column."""
    num_groups = estimate_num_groups(text_bytes(texts))
    shuffle = Shuffle(_COUNTS, num_groups)

    def count_words(chunk: pa.Array) -> dict:
        keys, counts = np.unique(_keys(Words(chunk)), return_counts=True)
        return shuffle.send(hash_to_group(keys, num_groups), keys, counts)

    def merge_counts(_: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        keys, inverse = np.unique(keys, return_inverse=True)
        return {
            "key": keys.view(np.int64),
            "count": np.bincount(inverse, counts).astype(np.int64),
        }

    return shuffle.reduce(
        map_chunks(texts.select("text"), count_words, PACKET_SCHEMA),
        merge_counts,
        "key long, count long",
    )


class Lexicon:
    """In-memory summary of ``word_counts`` sent to tasks: per-token totals and counts of the most frequent words.

    Holds at most ``listed_words`` words, which must be at least ``vocab_size``.
    """

    def __init__(self, counts: DataFrame, vocab_size: int, listed_words: int):
        top_words = (
            _top_words(counts, listed_words)
            .toArrow()
            .sort_by([("count", "descending"), ("key", "ascending")])
        )
        keys = top_words["key"].to_numpy().view(np.uint64)
        top_counts = top_words["count"].to_numpy()
        prefix_tokens = (keys % _SPELLINGS).astype(np.int64)
        word_tokens = np.arange(len(keys)) + OUTSIDE + 1
        top_tokens = np.where(word_tokens < vocab_size, word_tokens, prefix_tokens)

        self.token_counts = np.zeros(vocab_size)
        # Give each prefix token a pseudocount of one to allow for unseen words.
        self.token_counts[:_SPELLINGS] = 1
        for prefix_token, count in (
            counts.groupBy(pmod("key", lit(_SPELLINGS))).sum("count").collect()
        ):
            self.token_counts[prefix_token] += count
        np.subtract.at(self.token_counts, prefix_tokens, top_counts)
        np.add.at(self.token_counts, top_tokens, top_counts)

        self._listed = HashLookup(keys)
        self._tokens = np.append(top_tokens, np.arange(_SPELLINGS)).astype(np.int32)
        self._log_shares = np.log(
            np.append(top_counts, np.ones(_SPELLINGS)) / self.token_counts[self._tokens]
        )

    def read(
        self, words: Words, padding: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Encode the texts as one token stream, with ``padding`` padding tokens around each text.

        Returns the stream, each word's position in it, each word's log probability given its token, and the keys of
        each text's unlisted words. Unlisted words are assumed to occur once; ``with_log_counts`` corrects for this.
        """
        keys = _keys(words)
        entries = self._listed.places(keys)
        is_unlisted = entries < 0
        entries = np.where(
            is_unlisted, keys.view(np.int64) % _SPELLINGS - _SPELLINGS, entries
        )
        positions = np.arange(len(keys)) + padding * (parent_indices(words.counts) + 1)
        stream = np.full(
            len(keys) + padding * (len(words.counts) + 1), OUTSIDE, np.int32
        )
        stream[positions] = self._tokens[entries]
        offsets = sizes_to_offsets(is_unlisted)[words.offsets].astype(np.int32)
        unlisted = pa.ListArray.from_arrays(offsets, keys[is_unlisted].view(np.int64))
        return stream, positions, self._log_shares[entries], unlisted


def _top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` words by descending count, then key. Prefilters by count to keep the sort small."""
    # Safe to collect: the distinct counts sum to at most the total word count N, so there are fewer than sqrt(2N).
    histogram = sorted(
        counts.groupBy(col("count").alias("level")).count().collect(), reverse=True
    )
    cutoff_idx = np.searchsorted(np.cumsum([size for _, size in histogram]), limit)
    min_count = histogram[cutoff_idx][0] if cutoff_idx < len(histogram) else 0
    return (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "key")
        .limit(limit)
    )


def with_log_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's ``unlisted`` keys with ``log_counts``, the sum of the logarithms of their ``counts``.

    Words missing from ``counts`` default to a count of one. Rows are hash-partitioned into blocks, and each block
    looks up each distinct word once, so a hot key costs only one record per block.
    """
    rows = checkpoint_and_cleanup(
        rows.withColumn("serial", monotonically_increasing_id())
    )
    num_records = rows.agg(F.sum(F.size("unlisted") + 1)).first()[0] or 0
    counts = counts.filter(col("count") > 1)
    num_blocks = num_records // RECORDS_PER_GROUP + 1
    num_groups = (num_records + counts.count()) // RECORDS_PER_GROUP + 1
    blocks = rows.withColumn("block", pmod(xxhash64("serial"), num_blocks)).groupBy(
        "block"
    )
    request_shuffle = Shuffle(_QUESTIONS, num_groups)
    response_shuffle = Shuffle(_ANSWERS, num_blocks)

    def flatten_keys(block: pa.Table) -> np.ndarray:
        return pc.list_flatten(block["unlisted"]).to_numpy().view(np.uint64)

    def request_counts(block: pa.Table) -> dict:
        keys = pc.unique(flatten_keys(block)).to_numpy()
        return request_shuffle.send(
            hash_to_group(keys, num_groups),
            keys,
            np.full(len(keys), block["block"][0].as_py()),
        )

    def lookup_counts(requests: pa.Table, group_counts: pa.Table) -> pa.Table:
        keys, block_ids = _QUESTIONS.unpack(requests)
        indices = HashLookup(
            mix_hashes(group_counts["key"].to_numpy().view(np.uint64))
        ).places(mix_hashes(keys))
        matched = np.flatnonzero(indices >= 0)
        return pa.table(
            response_shuffle.send(
                block_ids[matched],
                keys[matched],
                group_counts["count"].to_numpy()[indices[matched]],
            ),
            packet_schema,
        )

    def sum_log_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        matched_keys, totals = _ANSWERS.unpack(responses)
        log_counts = np.log(np.append(totals, 1))[
            HashLookup(mix_hashes(matched_keys)).places(mix_hashes(flatten_keys(block)))
        ]
        sums = np.bincount(
            parent_indices(pc.list_value_length(block["unlisted"]).to_numpy()),
            log_counts,
            len(block),
        )
        return block.select(passthrough_columns).append_column(
            "log_counts", pa.array(sums, pa.float64())
        )

    output_schema = (
        rows.drop("unlisted", "serial")
        .withColumn("log_counts", lit(None).cast("double"))
        .schema
    )
    passthrough_columns = output_schema.names[:-1]
    packet_schema = arrow_schema(PACKET_SCHEMA)
    grouped_counts = counts.withColumn(
        "group", shiftright(shiftrightunsigned("key", 32) * num_groups, 32)
    ).groupBy("group")
    responses = (
        request_shuffle.gather(map_groups(blocks, request_counts, PACKET_SCHEMA))
        .cogroup(grouped_counts)
        .applyInArrow(lookup_counts, PACKET_SCHEMA)
    )
    return blocks.cogroup(response_shuffle.gather(responses)).applyInArrow(
        sum_log_counts, output_schema
    )
