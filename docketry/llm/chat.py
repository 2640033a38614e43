"""Encode conversations as token ids with a loss mask, and decode them again.

Each text is tokenized separately, and the template's control tokens are inserted between texts as reserved ids
beyond the vocabulary, so no text can inject a control token. Control token strings that occur in a text are also
escaped, which keeps the decoded conversation unambiguous.
"""

import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
)

from docketry.llm.arrays import sizes_to_offsets
from docketry.llm.corpus import arrow_schema, checkpoint_and_cleanup
from docketry.llm.vocabulary import BytePairTokenizer
from docketry.operators.joins import split_by_key_bitmap
from docketry.operators.numbering import number_rows

_PART_COLUMNS = ["conv_id", "part", "n_parts"]
_FORMATTED_SCHEMA = "conv_id long, part long, n_parts long, token_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = """conv_id long, part long, n_parts long, turns array<struct<role: string, text: string>>,
    loss_text string, formatted string"""
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: the ``start`` token, then each turn's text wrapped in its role's control tokens (``marks``).

    A role not in ``marks`` is rendered as ``other[0]``, the role, ``other[1]``, the text, ``other[2]``. The loss
    covers the texts of ``learned_roles`` and, with ``learn_end``, their closing tokens. Texts are escaped by
    doubling backslashes and inserting a backslash after the first character of each control token.
    """

    start: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned_roles: Sequence[str] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self):
        open_tokens = [open_token for open_token, _ in self.marks.values()] + [
            self.other[0]
        ]
        if len(set(open_tokens)) < len(open_tokens) or any(
            len(token) < 2 or "\\" in token for token in self.controls
        ):
            raise ValueError(
                "Each role needs its own opening mark, and marks two characters and no backslash."
            )

    @cached_property
    def controls(self) -> list[str]:
        """All control tokens, in id order."""
        return list(
            dict.fromkeys(
                [self.start, *itertools.chain(*self.marks.values()), *self.other]
            )
        )

    @cached_property
    def _first_characters(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in self.controls
            )
        )

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no control tokens."""
        return self._first_characters.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``, restoring the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def split_conversations(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into parts with ``conv_id``, a zero-based ``part``, ``n_parts`` and the ordered ``turns``.

    Long conversations are numbered in sorted ranges, so even a heavily skewed one is spread across all tasks.
    """
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    df = df.select(
        col("conv_id").cast("long").alias("conv_id"), turn.alias("turn")
    ).dropna(subset="conv_id")
    long_convs_df = checkpoint_and_cleanup(
        df.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    parts_df = df.selectExpr("*", "0L AS part", "1L AS n_parts")
    if not long_convs_df.isEmpty():
        maybe_long_df, short_df = split_by_key_bitmap(
            parts_df, long_convs_df, ["conv_id"]
        )
        numbered_df = number_rows(maybe_long_df, ["turn"], within=["conv_id"])
        part_exprs = (
            f"(row_no - 1) div {turns_per_part}",
            f"ceil(group_size / {turns_per_part})",
        )
        parts_df = short_df.union(
            numbered_df.selectExpr("conv_id", "turn", *part_exprs)
        )
    return parts_df.groupBy(_PART_COLUMNS).agg(
        sort_array(collect_list("turn")).alias("turns")
    )


class ChatFormatter:
    """Formats conversations with a tokenizer and a chat template."""

    def __init__(
        self, tokenizer: BytePairTokenizer, template: ChatTemplate = ChatTemplate()
    ):
        self._vocabulary = tokenizer
        self._template = template
        self.control_ids = {
            token: tokenizer.size + i for i, token in enumerate(template.controls)
        }

    def format(self, df: DataFrame, turns_per_part: int = 256) -> DataFrame:
        """Encode rows of ``conv_id, turn, role, text`` as ``conv_id``, ``part``, ``token_ids`` and ``loss_mask``.

        Each row is a turn, including duplicates. Turns are ordered by number (nulls last), then by role and text.
        A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Conversations with
        more than ``turns_per_part`` turns are split into parts, and ``n_parts`` gives the part count.
        """
        schema = arrow_schema(_FORMATTED_SCHEMA)

        def encode_batches(batches):
            for batch in _steps(batches):
                yield pa.record_batch(
                    [*batch.select(_PART_COLUMNS).columns, *self._assemble(batch)],
                    schema,
                )

        return split_conversations(df, turns_per_part).mapInArrow(
            encode_batches, _FORMATTED_SCHEMA
        )

    def _segments(self, part: dict) -> list[tuple[int | str, bool]]:
        """Return a part's control token ids and escaped texts, each paired with its loss mask flag."""
        template, ids = self._template, self.control_ids
        segments = [] if part["part"] else [(ids[template.start], False)]
        for turn in part["turns"]:
            role = turn["role"]
            in_loss = turn["role"] in template.learned_roles
            if role not in template.marks:
                segments += [
                    (ids[template.other[0]], False),
                    (template.escape(role), False),
                ]
            open_token, close_token = template.marks.get(role, template.other[1:])
            segments += [
                (ids[open_token], False),
                (template.escape(turn["text"]), in_loss),
            ]
            segments.append((ids[close_token], in_loss and template.learn_end))
        return segments

    def _assemble(self, batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        segments_by_part = [self._segments(part) for part in batch.to_pylist()]
        contents, in_loss = zip(*itertools.chain(*segments_by_part))
        ids, offsets = self._vocabulary.encode(
            pa.array([text for text in contents if isinstance(text, str)])
        )
        encoded = iter(np.split(ids, offsets[1:-1]))
        segments = [
            next(encoded) if isinstance(content, str) else [content]
            for content in contents
        ]

        # Prefix sums of the lengths give the segment offsets; prefix sums of the flag deltas there give the mask.
        segment_offsets = sizes_to_offsets([len(segment) for segment in segments])
        deltas = np.bincount(
            segment_offsets, np.diff(np.array(in_loss, int), prepend=0, append=0)
        )
        mask = deltas.cumsum()[:-1] > 0
        part_offsets = segment_offsets[
            sizes_to_offsets([len(part) for part in segments_by_part])
        ].astype(np.int32)
        token_ids = np.concatenate(segments).astype(np.int32)
        return pa.ListArray.from_arrays(
            part_offsets, token_ids
        ), pa.ListArray.from_arrays(part_offsets, mask)

    def read_back(self, df: DataFrame) -> DataFrame:
        """Decode the output of ``format`` using only its token ids and loss masks.

        Those columns are replaced by ``turns`` (``role`` and ``text``), the unescaped ``loss_text`` selected by
        the mask, and the full ``formatted`` text including control tokens and escapes.
        """
        schema = arrow_schema(_DECODED_SCHEMA)

        def decode_batches(batches):
            for batch in _steps(batches):
                rows = batch.select(_PART_COLUMNS).to_pylist()
                for row, ids, mask in zip(rows, batch["token_ids"], batch["loss_mask"]):
                    row |= self._decode(
                        ids.values.to_numpy(),
                        mask.values.to_numpy(zero_copy_only=False),
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

        return df.select(*_PART_COLUMNS, "token_ids", "loss_mask").mapInArrow(
            decode_batches, _DECODED_SCHEMA
        )

    def _decode(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        template = self._template
        tokenizer = self._vocabulary
        control_positions = np.flatnonzero(ids >= tokenizer.size).tolist()
        spans = [
            slice(pos + 1, end)
            for pos, end in zip(control_positions, [*control_positions[1:], len(ids)])
        ]
        control_tokens = [
            template.controls[ids[pos] - tokenizer.size] for pos in control_positions
        ]
        texts = [tokenizer.decode(ids[span]) for span in spans]
        loss_texts = [
            tokenizer.decode(ids[span][mask[span]])
            for span in spans
            if mask[span].any()
        ]

        role_by_token = {
            open_token: role for role, (open_token, _) in template.marks.items()
        }
        turns = []
        i = int(control_tokens[0] == template.start)
        while i < len(control_tokens):
            role = role_by_token.get(control_tokens[i])
            if role is None:
                role, i = template.unescape(texts[i]), i + 1
            turns.append((role, template.unescape(texts[i])))
            i += 2
        formatted = "".join(itertools.chain(*zip(control_tokens, texts)))
        return {
            "turns": turns,
            "loss_text": "".join(map(template.unescape, loss_texts)),
            "formatted": formatted,
        }


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = len(batch) // (batch.nbytes // _BYTES_PER_BATCH + 1) + 1
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)
