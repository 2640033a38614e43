"""Vectorized word tokenization into byte offsets and 64-bit hashes, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docketry.llm.arrays import (
    combine_hashes,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets into them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """A batch of texts split into words on ASCII whitespace (space, tab, LF, VT, FF and CR).

    With ``plain``, words are lowercased alphanumeric runs instead. ``counts`` holds each text's word count and
    ``offsets`` the index of its first word; ``starts`` and ``ends`` are the words' byte offsets into ``data``.
    """

    def __init__(self, texts: pa.Array, plain: bool = False):
        if plain:
            texts = pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            )
        self.data, text_offsets = utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = self.data
        if plain:
            in_word = (
                (data > 127)
                | ((data >= ord("a")) & (data <= ord("z")))
                | ((data >= 48) & (data <= 57))
            )
        else:
            in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        self.starts, self.ends = map(np.ascontiguousarray, find_true_runs(in_word))
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hash each word, truncating it to ``first_bytes`` bytes if given."""
        sizes = self.ends - self.starts
        return self._hashes(
            self.starts, np.minimum(sizes, first_bytes) if first_bytes else sizes
        )

    def with_stems(
        self, min_bytes: int, max_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of each word's prefixes in the size range and of the full word, and the hash count per text."""
        lengths = self.ends - self.starts
        counts = (np.minimum(lengths, max_bytes + 1) - min_bytes).clip(0) + 1
        sizes = concat_ranges(np.full_like(counts, min_bytes), counts)
        offsets = sizes_to_offsets(counts)
        sizes[offsets[1:] - 1] = lengths
        return self._hashes(np.repeat(self.starts, counts), sizes), np.diff(
            offsets[self.offsets]
        )

    def _hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = combine_hashes(
            sizes.view(np.uint64),
            mix_hashes(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]),
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = combine_hashes(
                hashes[pending],
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)],
            )
            pending = pending[remaining > 8]
        for word_idx, start, size in zip(pending, starts[pending], sizes[pending]):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(padded[start : start + size])
        return hashes

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces into texts of ``counts`` words each."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), words_and_gaps.take(2 * indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )
