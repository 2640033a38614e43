"""Pack documents into fixed-size training sequences, splitting only those that exceed the sequence capacity.

Best-fit decreasing bin packing is planned on the histogram of piece lengths, whose size depends on the capacity
rather than the corpus. Each piece is then assigned to a planned slot by its rank among pieces of the same length.
"""

import itertools
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from docketry.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from docketry.llm.corpus import (
    arrow_schema,
    documents,
    map_chunks,
    checkpoint_and_cleanup,
)
from docketry.llm.vocabulary import BytePairTokenizer, token_ids_to_binary
from docketry.operators.numbering import number_rows

# Tokenize in large chunks, since they contain a higher proportion of repeated words.
_ENCODED_BYTES = 16 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOTS_SCHEMA = "slot_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"

# The contents of a sequence, as (piece length, piece count) pairs.
Pattern = tuple[tuple[int, int], ...]


def tokenize_and_split(
    docs: DataFrame, tokenizer: BytePairTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each of ``documents(docs)``, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields just ``eos_id``.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids``, encoded as little-endian uint32.
    """

    def tokenize_chunk(doc_ids: pa.Array, texts: pa.Array) -> dict:
        ids, offsets = tokenizer.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (doc_lengths - (piece_counts - 1) * capacity)[
            doc_indices
        ] + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        token_ids = token_ids_to_binary(
            np.insert(ids, offsets[1:], eos_id), sizes_to_offsets(ends - starts)
        )
        return {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
            "token_ids": token_ids.cast(pa.binary()),
        }

    return map_chunks(documents(docs), tokenize_chunk, _PIECES_SCHEMA, _ENCODED_BYTES)


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing on a histogram of piece lengths and return (pattern, sequence count) pairs.

    A sequence that receives a piece remains the best fit for that length until no more fit. Sequences with the
    same pattern can therefore be filled in bulk, and each length adds at most two patterns.
    """
    patterns_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}."
            )
        for free_space in range(length, capacity + 1):
            while n_unassigned and (
                patterns_by_space[free_space] or free_space == capacity
            ):
                pattern, n_sequences = (
                    patterns_by_space[free_space].pop()
                    if free_space < capacity
                    else ((), n_unassigned)
                )
                while n_unassigned and n_sequences:
                    n_pieces = min(free_space // length, n_unassigned)
                    n_filled = min(n_sequences, n_unassigned // n_pieces)
                    patterns_by_space[free_space - n_pieces * length].append(
                        ((*pattern, (length, n_pieces)), n_filled)
                    )
                    n_sequences = n_sequences - n_filled
                    n_unassigned = n_unassigned - n_filled * n_pieces
                if pattern and n_sequences:
                    patterns_by_space[free_space].append((pattern, n_sequences))
    return list(
        itertools.chain.from_iterable(
            patterns_by_space[free_space] for free_space in sorted(patterns_by_space)
        )
    )


def _build_slot_table(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with one row per pattern and piece length, giving the range of ranks assigned to it."""
    schema = arrow_schema(_SLOTS_SCHEMA)
    rows = []
    next_rank = defaultdict(int)
    first_sequence = 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, n_pieces in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_pieces * n_sequences,
                    n_pieces,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_pieces * n_sequences
            offset += n_pieces * length
        first_sequence += n_sequences
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece. Requires ``doc_id``, ``piece`` and ``length`` columns.

    Other columns are preserved. Offsets are contiguous, but sequence ids have gaps. Pieces of equal length are
    assigned to slots in id order. A full-length piece gets its own sequence and is not shuffled.
    """
    input_row = struct(*[pieces[index] for index in range(len(pieces.columns))])
    pieces = pieces.select("doc_id", "piece", "length", input_row.alias("row"))
    pieces = checkpoint_and_cleanup(
        pieces.withColumn("serial", monotonically_increasing_id())
    )
    is_full = col("length") == capacity
    short_pieces = pieces.filter(~is_full)

    patterns = plan_patterns(
        dict(short_pieces.groupBy("length").count().collect()), capacity
    )
    # Safe to broadcast: there are at most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) lengths.
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(patterns)))
    rank = col("row_no") - 1
    join_condition = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    pieces_with_slots = number_rows(
        short_pieces, ["doc_id", "piece"], within=["length"]
    ).join(slots, join_condition)
    short_assignments = pieces_with_slots.withColumn(
        "nth", rank - col("first_rank")
    ).selectExpr(
        "row",
        "first_sequence + nth div copies AS sequence_id",
        "first_offset + nth % copies * length AS offset",
    )
    n_planned_sequences = sum(n_sequences for _, n_sequences in patterns)
    assignments = short_assignments.union(
        pieces.filter(is_full).select(
            "row", col("serial") + n_planned_sequences, lit(0)
        )
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assignments.select(output_row.alias("row")).select("row.*")


def pack_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and pack the pieces with ``assign_to_sequences``."""
    return assign_to_sequences(
        tokenize_and_split(docs, tokenizer, capacity, eos_id), capacity
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
