"""Restore words obfuscated by leetspeak, spacing or repetition, such as ``1d!0t`` or ``i d i o t``.

The text is modelled as the output of a noisy channel. Each character of a suspicious word has a few candidate
decodings, each with a channel cost. The Viterbi algorithm finds the path through this lattice with the lowest
combined cost under the channel and a character language model. All other words have a single path and are unchanged.

A word is suspicious if it contains leetspeak, spaced letters, an invisible character or a letter three times in a
row, or if doubled letters are its only unlikely characters under the language model.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docketry.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
    find_true_runs,
)
from docketry.llm.corpus import iter_chunks, map_chunks, select_text_rows
from docketry.llm.packets import PACKET_SCHEMA, sum_vectors, vector_to_packets

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Treated as punctuation unless followed by a letter or digit.
_ONLY_BEFORE_LETTERS = "!|+"
_SEPARATORS = " .-_*~"
_INVISIBLE = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)

# Channel costs in nats for decoding a character as a letter, a repetition or a separator, or keeping it as written.
_AS_LETTER = 1.0
_AS_REPETITION = 1.5
_AS_SPACER = 0.2
_AS_WRITTEN = 4.0
# Language model cost in nats above which a letter is considered unexpected.
_UNEXPECTED_COST = 7.0

# Model alphabet: 0 is the word boundary, 1 to 26 are a to z, and all other letters share the remaining symbols.
_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 1 << _BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_DROPPED = np.iinfo(np.uint32).max
# Longer words are decoded in segments.
_MAX_PATH_LENGTH = 48
_CHARACTERS_PER_BATCH = 1 << 17


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(1 << 7), list(characters.encode()))


def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(1 << 16, dtype=np.uint32)
    symbols = np.where(
        np.strings.isalpha(code_points.view("U1")),
        27 + code_points % (_NUM_SYMBOLS - 27),
        0,
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols.astype(np.uint8)


_SYMBOL_TABLE = _build_symbol_table()
_IS_LEET, _IS_PUNCTUATION, _IS_SPACER = map(
    _table, ("".join(LEETSPEAK), _ONLY_BEFORE_LETTERS, _SEPARATORS)
)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, newline-terminated texts, and the offset of each text."""
    texts = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) + 1 for text in texts])


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right, or left if ``offset`` is negative, padding with zeros."""
    padding = np.zeros(abs(offset), values.dtype)
    return (
        np.concatenate([padding, values])[: len(values)]
        if offset > 0
        else np.concatenate([values, padding])[-offset:]
    )


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and its preceding context within the word into one integer."""
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _ORDER):
        previous = _shift(symbols, lag) * in_word
        ngrams |= previous.astype(np.int32) << lag * _BITS
        in_word = previous > 0
    return ngrams


def _find_unexpected_repeats(
    symbols: np.ndarray, repeats: np.ndarray, model_costs: np.ndarray
) -> np.ndarray:
    """Return the positions of unexpected repeated letters in words that are plausible once they are removed."""

    def get_word_indices(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(text == 0), positions)

    unexpected = repeats[
        (symbols[repeats] > 0)
        & (model_costs[_encode_ngrams(symbols)[repeats]] > _UNEXPECTED_COST)
    ]
    collapsed = np.delete(symbols, unexpected)
    still_unexpected = np.flatnonzero(
        (model_costs > _UNEXPECTED_COST)[_encode_ngrams(collapsed)]
    )
    return unexpected[
        ~np.isin(
            get_word_indices(symbols, unexpected),
            get_word_indices(collapsed, still_unexpected),
        )
    ]


class _Lattice:
    """Candidate decodings for each character of the suspicious words in a text."""

    def __init__(self, code_points: np.ndarray, model_costs: np.ndarray):
        symbols = _SYMBOL_TABLE.take(code_points, mode="clip")
        is_letter = symbols > 0
        ascii_codes = np.minimum(code_points, 127).astype(np.uint8)
        is_leet, is_punctuation = _IS_LEET[ascii_codes], _IS_PUNCTUATION[ascii_codes]
        is_leet &= ~is_punctuation | _shift(is_letter | is_leet & ~is_punctuation, -1)
        in_word = is_letter | is_leet
        is_isolated = in_word & ~_shift(in_word, 1) & ~_shift(in_word, -1)
        is_spacer = (
            _IS_SPACER[ascii_codes] & _shift(is_isolated, 1) & _shift(is_isolated, -1)
        )
        is_spacer &= _shift(is_spacer, 2) | _shift(is_spacer, -2)
        inner_non_ascii = np.flatnonzero(
            (code_points > 127) & _shift(in_word, 1) & _shift(in_word, -1)
        )
        is_spacer[inner_non_ascii] = np.isin(
            code_points[inner_non_ascii], list(map(ord, _INVISIBLE))
        )
        is_repeat = in_word & (code_points == _shift(code_points, 1))

        starts, ends = find_true_runs(in_word | is_spacer)
        flagged = np.flatnonzero(is_leet | is_spacer | is_repeat & _shift(is_repeat, 1))
        flagged = np.append(
            flagged,
            _find_unexpected_repeats(symbols, np.flatnonzero(is_repeat), model_costs),
        )
        suspicious = np.unique(np.searchsorted(ends, flagged, "right"))
        starts, sizes = starts[suspicious], (ends - starts)[suspicious]
        has_letter = np.logical_or.reduceat(
            is_letter[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[:-1]
        )
        starts = starts[has_letter]
        sizes = sizes[has_letter]

        self.places = concat_ranges(starts, sizes)
        self.starts, self.sizes = find_runs(
            parent_indices(sizes),
            (self.places - np.repeat(starts, sizes)) // _MAX_PATH_LENGTH,
        )
        self._add_readings(
            *(
                values[self.places]
                for values in (code_points, is_leet, is_spacer, is_repeat)
            )
        )

    def _add_readings(
        self,
        code_points: np.ndarray,
        is_leet: np.ndarray,
        is_spacer: np.ndarray,
        is_repeat: np.ndarray,
    ):
        candidates = [
            (
                np.arange(len(code_points)),
                code_points,
                ((is_leet & ~is_repeat) | is_spacer) * _AS_WRITTEN,
            ),
            (np.flatnonzero(is_spacer), _DROPPED, _AS_SPACER),
            (np.flatnonzero(is_repeat), _DROPPED, _AS_REPETITION),
        ]
        for character, letters in LEETSPEAK.items():
            candidates += [
                (np.flatnonzero(code_points == ord(character)), ord(letter), _AS_LETTER)
                for letter in letters
            ]
        positions, outputs, costs = map(
            np.concatenate,
            zip(*(np.broadcast_arrays(*candidate) for candidate in candidates)),
        )
        order = np.argsort(positions, kind="stable")
        self.outputs, self.costs, self.readings = (
            outputs[order],
            costs[order],
            np.bincount(positions),
        )
        self.first_reading = sizes_to_offsets(self.readings)


class Deobfuscator:
    """Deobfuscates text using an interpolated model of within-word character 4-grams."""

    def __init__(self, counts: np.ndarray):
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            backoff_weight = np.count_nonzero(ngram_counts, axis=-1, keepdims=True) + 1
            probs = (ngram_counts + backoff_weight * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + backoff_weight
            )
        self._costs = -np.log(probs.ravel()).astype(np.float16)
        # A boundary symbol outside a word does not end one, so it has no cost.
        self._costs[0] = 0

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the fixed-size language model on the full text of every row."""

        def count_ngrams(batches):
            counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
            for chunk in iter_chunks(batches):
                symbols = _SYMBOL_TABLE.take(
                    _to_code_points(chunk["text"])[0], mode="clip"
                )
                counts += np.bincount(_encode_ngrams(symbols), minlength=len(counts))
            counts[0] = 0
            yield vector_to_packets(counts)

        return cls(
            sum_vectors(
                select_text_rows(docs)
                .select("text")
                .mapInArrow(count_ngrams, PACKET_SCHEMA),
                _NUM_CONTEXTS * _NUM_SYMBOLS,
            )
        )

    def restore_rows(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the lowercase ``restored_text`` for every row. Null text is treated as empty."""
        rows = select_text_rows(docs)
        schema = "doc_id long, restored_text string"
        return map_chunks(
            rows,
            lambda ids, texts: {"doc_id": ids, "restored_text": self.restore(texts)},
            schema,
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, in lowercase."""
        code_points, offsets = _to_code_points(texts)
        lattice = _Lattice(code_points, self._costs)
        code_points = code_points.copy()
        for batch in batch_slices(lattice.sizes, _CHARACTERS_PER_BATCH):
            for positions, outputs in self._best_paths(
                lattice, lattice.starts[batch], lattice.sizes[batch]
            ):
                code_points[lattice.places[positions]] = outputs
        dropped = lattice.places[code_points[lattice.places] == _DROPPED]
        offsets = (offsets - np.searchsorted(dropped, offsets)).tolist()
        restored = str(np.delete(code_points, dropped), "utf-32-le")
        return pa.array(
            [restored[start : end - 1] for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )

    def _best_paths(self, lattice: _Lattice, starts: np.ndarray, sizes: np.ndarray):
        """Run Viterbi decoding on a batch of words, yielding lattice positions and their decoded code points.

        Each step extends all paths by one character and keeps the lowest-cost path per word and model context.
        """
        word = np.arange(len(starts))
        context = np.zeros(len(starts), np.int64)
        cost = np.zeros(len(starts))
        backpointers = []
        for step in range(sizes.max()):
            positions = starts[word] + np.minimum(step, sizes[word] - 1)
            num_candidates = lattice.readings[positions] * (step < sizes[word])
            parent = parent_indices(num_candidates)
            candidate = concat_ranges(lattice.first_reading[positions], num_candidates)
            is_emitted = lattice.outputs[candidate] != _DROPPED
            symbol = _SYMBOL_TABLE.take(lattice.outputs[candidate], mode="clip")
            ngram = context[parent] * _NUM_SYMBOLS + symbol
            cost = (
                cost[parent]
                + lattice.costs[candidate]
                + self._costs[ngram] * is_emitted
            )
            context = np.where(
                is_emitted, ngram % _NUM_CONTEXTS * (symbol > 0), context[parent]
            )
            word = word[parent]

            is_last = sizes[word] == step + 1
            cost += self._costs[context * _NUM_SYMBOLS] * is_last
            state = word * _NUM_CONTEXTS + context * ~is_last
            order = np.lexsort((cost, state))
            best = order[find_runs(state[order])[0]]
            word = word[best]
            context = context[best]
            cost = cost[best]
            backpointers.append(
                (
                    starts[word] + step,
                    candidate[best],
                    parent[best],
                    np.flatnonzero(is_last[best]),
                )
            )

        paths = np.empty(0, np.int64)
        for positions, candidate, parent, completed in reversed(backpointers):
            paths = np.concatenate([paths, completed])
            yield positions[paths], lattice.outputs[candidate[paths]]
            paths = parent[paths]
