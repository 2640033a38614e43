"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Mapping, Sequence


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(
    sets: Mapping[int, frozenset], threshold_percent: int
) -> set[tuple[int, int]]:
    """Return all (larger ID, smaller ID) pairs whose Jaccard similarity meets the threshold."""
    pairs = set()
    for (right_id, right), (left_id, left) in itertools.combinations(
        sorted(sets.items()), 2
    ):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            pairs.add((left_id, right_id))
    return pairs


def components(ids: Sequence[int], edges: set[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for node in ids}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def remove_repeated_windows(texts: Sequence[str | None], width: int) -> list[list[str]]:
    """Return each text's words, excluding those in any window that occurs more than once in the corpus."""
    texts = [words(text) for text in texts]
    windows = [
        [tuple(text[start : start + width]) for start in range(len(text) - width + 1)]
        for text in texts
    ]
    counts = Counter(itertools.chain(*windows))
    deduplicated = []
    for text, text_windows in zip(texts, windows):
        covered = {
            start + offset
            for start, window in enumerate(text_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduplicated.append(
            [word for pos, word in enumerate(text) if pos not in covered]
        )
    return deduplicated


def fewest_edits(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between the pattern and any contiguous span of the text."""
    prev_row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        row = [prev_row[0] + 1]
        for pos, word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (word != pattern_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def best_fit_remaining_capacities(lengths: Sequence[int], capacity: int) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sequences' remaining capacities, sorted."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(remaining_capacities)


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def spans(text: str | None, rules: Mapping) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each regex match that passes its rule's validator, sorted by start."""
    valid_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(valid_spans, key=lambda span: span[1])
