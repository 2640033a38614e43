"""Counts and checksums of operator outputs, for auditing and comparing runs."""

import hashlib
import itertools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from docketry.llm.corpus import arrow_schema, iter_chunks

_CHAT_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def span_digests(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each ``doc_id`` and ``spans`` row as ``n_KIND`` per base kind, ``base_sha256`` and ``spans``.

    The output ``spans`` is a comma-separated list of all spans as ``kind:start:end``. ``base_sha256`` is the hash
    of that list filtered to the base kinds.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def chat_digests(parsed_chats: DataFrame) -> DataFrame:
    """Return counts and digests of each parsed conversation's turns and of the characters included in the loss.

    Each turn is hashed as role, newline, text, newline. Single-part conversations are hashed before the shuffle.
    SHA-256 is sequential, so the parts of a longer conversation are streamed through one task in order, without
    holding them all in memory.
    """
    transcript = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    transcript = concat_ws("", transcript)
    is_single_part = col("n_parts") == 1
    parts = parsed_chats.select(
        "conv_id",
        "part",
        when(
            is_single_part, array(sha2(transcript, 256), sha2("loss_text", 256))
        ).alias("digests"),
        when(is_single_part, "").otherwise(transcript).alias("text"),
        when(is_single_part, "").otherwise(col("loss_text")).alias("loss_text"),
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
    )
    schema = arrow_schema(_CHAT_DIGESTS_SCHEMA)

    def hash_conversation(conv_id: int, rows: Iterable[dict]) -> dict:
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for row in rows:
            turns_hasher.update(row["text"].encode())
            loss_hasher.update(row["loss_text"].encode())
            n_turns += row["n_turns"]
            loss_chars += row["loss_chars"]
            formatted_chars += row["formatted_chars"]
        turns_sha256, loss_sha256 = row["digests"] or (
            turns_hasher.hexdigest(),
            loss_hasher.hexdigest(),
        )
        return dict(
            zip(
                schema.names,
                (
                    conv_id,
                    n_turns,
                    turns_sha256,
                    loss_chars,
                    loss_sha256,
                    formatted_chars,
                ),
            )
        )

    def hash_partition(batches):
        rows = itertools.chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches)
        )
        digests = itertools.starmap(
            hash_conversation, itertools.groupby(rows, lambda row: row["conv_id"])
        )
        for batch in itertools.batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch, schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_partition, _CHAT_DIGESTS_SCHEMA)
    )
