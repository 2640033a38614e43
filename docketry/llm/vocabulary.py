"""Tokenizers for public byte-level BPE vocabularies. Files are read on the driver and serialized with the tasks."""

import base64
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from docketry.llm.arrays import sizes_to_offsets
from docketry.llm.words import utf8_buffers

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level BPE maps bytes with no visible Latin-1 character to consecutive code points starting at U+0100.
_CODE_POINT_TO_BYTE = dict(
    enumerate(
        [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()],
        0x100,
    )
)
# The leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_BYTES_PER_CALL = 1 << 12

TOKEN_ID_DTYPE = np.dtype("<u4")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BytePairTokenizer:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` file. Special token strings are encoded as plain text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
            raise ValueError(
                f"{path} is not a byte-level vocabulary that takes texts as they are."
            )
        self.size = tokenizer.get_vocab_size()

    def __getstate__(self) -> dict:
        """Exclude the cached tokenizer. Pickling loses its settings, so each task rebuilds it."""
        return {"_definition": self._definition, "size": self.size}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> np.ndarray:
        """The bytes of each token, indexed by token ID."""
        tokens = (
            self._tokenizer.id_to_token(token_id).translate(_CODE_POINT_TO_BYTE)
            for token_id in range(self.size)
        )
        return np.array(
            [token.encode("latin-1", "replace") for token in tokens], object
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.fromiter(map(len, self._tokens), np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text independently and return the concatenated token IDs and per-text offsets.

        There is always a token boundary before a word's leading space, and between a letter and a following ASCII
        non-letter. Texts are split at these boundaries and each distinct word is encoded once, which is several
        times faster and gives the same IDs.
        """
        data, text_offsets = utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
        is_boundary[1:-1] |= (
            _IS_ASCII_LETTER[data[:-1]]
            & ~_IS_ASCII_LETTER[data[1:]]
            & (data[1:] < 0x80)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, offsets = utf8_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes. Words with a leading space are batched with the preceding words."""
        data, offsets = utf8_buffers(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        has_leading_space = (data[starts] == ord(" ")) & ~_MAY_START_SPACE[second_bytes]
        batch_offsets = [
            *starts[
                ~has_leading_space
                | (np.diff(starts // _BYTES_PER_CALL, prepend=-1) > 0)
            ].tolist(),
            len(data),
        ]
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            [encoded] = self._tokenizer.encode_batch_fast(
                [str(data[start:end], "utf-8")], add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(ids)
        return token_ids_to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text."""
        return b"".join(self._tokens[ids]).decode(errors="replace")


def token_ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of token IDs into a binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenCounter:
    """Token counter backed by a ``tiktoken`` rank file."""

    def __init__(self, path: str):
        self._lines = Path(path).read_bytes()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._lines.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        """Count the tokens in a text, encoding it in chunks because a very long word would overflow the encoder."""
        starts = range(0, len(text), _BYTES_PER_CALL)
        return sum(
            len(self._encoding.encode_ordinary(text[start : start + _BYTES_PER_CALL]))
            for start in starts
        )
