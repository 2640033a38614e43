"""Detect credentials by matching known patterns and by flagging strings that compress poorly under BPE.

A vocabulary trained on natural text and code encodes a word or name in a few tokens, but needs a token for every
one or two characters of a random string. Digests and identifiers can compress just as poorly without being secret,
so they are filtered out first.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketry.llm.corpus import map_chunks, select_text_rows
from docketry.llm.pii import mask_spans
from docketry.llm.vocabulary import TokenCounter

# Maps each kind of secret to (regex, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

_DIGEST_PREFIX_PATTERN = re.compile("(?:md5|sha1|sha256|sha384|sha512)-")
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})
    | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}             # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                      # ULID
    | [0-9TeE_/+-]+Z?                                                  # numbers and times
    | .*(?i:abcdefghij).*                                              # alphabets
    | [_/+-]*+(?:(?:[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+)*+|[A-Z]++[a-z]?)[0-9]*+(?:[_/+-]++|$))++  # words, names, paths
    """,
    re.VERBOSE,
)
_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int, chars_per_token: double>>"


class SecretScanner:
    """Scan texts for secrets using the ``tiktoken`` rank file at ``vocabulary_path``.

    A run of at least ``min_length`` standard or URL-safe Base64 characters is flagged as ``random`` if it averages
    at most ``max_chars_per_token``, is not a digest or identifier, and is not covered by a known pattern match. An
    unflagged run may be a path containing a key, so its path segments are checked as well.
    """

    def __init__(
        self,
        vocabulary_path: str,
        min_length: int = 20,
        max_chars_per_token: float = 1.9,
    ):
        self._counter = TokenCounter(vocabulary_path)
        self._run = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self._path_step = re.compile(rf"[A-Za-z0-9+_-]{{{min_length},}}")
        self._max_chars_per_token = max_chars_per_token

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for every row, including duplicates. Null text has no spans.

        Each span has ``kind``, ``start``, ``end`` and ``chars_per_token``. Offsets are zero-based, in code points,
        with exclusive ends. Spans are sorted by start, then in ``SECRET_PATTERNS`` order. No shuffle is required.
        """
        return map_chunks(
            select_text_rows(docs),
            lambda ids, texts: {"doc_id": ids, "spans": self._scan(texts)},
            _FINDINGS_SCHEMA,
        )

    def mask(self, docs: DataFrame) -> DataFrame:
        """Return the columns of ``find`` plus ``masked_text``, in which each secret is replaced with ``[KIND]``."""
        spans_df = map_chunks(
            select_text_rows(docs),
            lambda ids, texts: {
                "doc_id": ids,
                "spans": self._scan(texts),
                "text": texts,
            },
            f"{_FINDINGS_SCHEMA}, text string",
        )
        return spans_df.select(
            "doc_id",
            "spans",
            mask_spans(col("text"), col("spans")).alias("masked_text"),
        )

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for row, text in _find_matching_texts(texts, pattern):
                matches = re.finditer(pattern, text, re.ASCII)
                spans_by_row[row] += [
                    self._span(kind, text, *match.span())
                    for match in matches
                    if len(match[group]) >= min_length
                ]
        for row, text in _find_matching_texts(texts, self._run.pattern):
            spans_by_row[row] += self._random_spans(text, spans_by_row[row])
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _random_spans(self, text: str, known_spans: list[tuple]) -> list[tuple]:
        is_covered = bytearray(len(text))
        for _, start, end, _ in known_spans:
            is_covered[start:end] = b"\1" * (end - start)

        def detect_random_span(match: re.Match) -> list[tuple]:
            if is_covered.find(0, *match.span()) < 0 or _ALLOWLIST_PATTERN.fullmatch(
                match[0].rstrip("=")
            ):
                return []
            span = self._span(RANDOM_KIND, text, *match.span())
            return [span] if span[-1] <= self._max_chars_per_token else []

        spans = []
        for candidate in self._run.finditer(text):
            if not _DIGEST_PREFIX_PATTERN.match(candidate[0]):
                segments = self._path_step.finditer(text, *candidate.span())
                spans += detect_random_span(candidate) or [
                    span for segment in segments for span in detect_random_span(segment)
                ]
        return spans

    def _span(self, kind: str, text: str, start: int, end: int) -> tuple:
        return kind, start, end, (end - start) / self._counter.count(text[start:end])


def _find_matching_texts(texts: pa.Array, pattern: str) -> zip:
    """Return (row index, text) for rows matching ``pattern``. Filtering in Arrow is much faster than in Python."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
