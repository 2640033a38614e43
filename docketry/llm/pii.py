"""Detect and mask personally identifiable information (PII) using only native Spark expressions.

For each kind of PII, a regex finds candidate spans, a validator checks their checksum or structure, and context
words adjust their score. No step requires a shuffle, and all patterns run in time linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

from docketry.functions.columns import let, once
from docketry.llm.corpus import select_text_rows

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.15


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_func: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""),
        lambda digit, index: term_func(F.ascii(digit) - ord("0"), index),
    )
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


def _luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return lambda value: length(_extract_digits(value)).between(
        min_digits, max_digits
    ) & (_digit_sum(reverse(_extract_digits(value)), luhn_term) % 10 == 0)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code <= ord("9"), remainder * 10 + code - ord("0")).otherwise(
                remainder * 100 + code - ord("A") + 10
            )
            % 97
        )

    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    )


def _is_routing_number(value: Column) -> Column:
    return (
        _digit_sum(value, lambda digit, index: digit * get(lit([3, 7, 1]), index % 3))
        % 10
        == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A validated match starts at ``score``; nearby ``support`` words raise it and ``doubt`` words lower it. Texts are
    prefiltered with the ``clue`` regex, which must be cheap to evaluate and occur in every match.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()
    clue: str = "[0-9]"


_CARD_WORDS = ("card", "visa", "mastercard", "amex", "maestro", "credit", "debit")
_PHONE_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")
_SERIAL_WORDS = ("order", "invoice", "serial", "isbn", "tracking")

# The first four meet the default threshold even with negative context. The last three need positive context to meet it.
# Repeated groups are possessive, because the JVM would otherwise recurse once for each repetition.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        support=("email", "mail", "contact"),
        doubt=("git", "ssh", "noreply"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.65,
        _is_ipv4_address,
        ("ip", "address", "host", "client", "login"),
        ("version", "release", "section"),
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){13,}+",
        0.65,
        _luhn_validator(14, 19),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        _digit_count_validator(10, 15),
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.75,
        _is_iban,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        _is_issued_ssn,
        ("ssn", "social security"),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][ -]?)[0-9](?:[ -]?[0-9]){11,12}+(?![ -]?[0-9])",
        0.3,
        _luhn_validator(12, 13),
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        _PHONE_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        0.2,
        _is_routing_number,
        ("routing", "aba", "rtn"),
    ),
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums. Doubling the stride on each pass keeps this fast for long arrays."""
    strides = transform(
        sequence(lit(0), log2(size(numbers) + 1).cast("int")), lambda n: F.pow(2, n)
    )
    return aggregate(
        strides.cast("array<int>"),
        numbers,
        lambda sums, stride: transform(
            sums, lambda x, index: x + zeroifnull(get(sums, index - stride))
        ),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CONTEXT_BEFORE)), left(after, lit(_CONTEXT_AFTER))
    )
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.support, _SUPPORT),
        (recognizer.doubt, -_DOUBT),
    ):
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += when(
                context.rlike(rf"(?i)(?<!\p{{L}})(?:{words_pattern})(?!\p{{L}})"),
                adjustment,
            ).otherwise(0)
    return F.round(least(score, lit(1.0)), 2)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span per valid match. Matches and gaps alternate, so offsets are prefix sums of their lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            score = _score_match(recognizer, gaps[index], gaps[index + 1])
            span = struct(
                lit(recognizer.kind), ends[index] - length(match), ends[index], score
            )
            return (
                when(recognizer.confirms(match), span) if recognizer.confirms else span
            )

        return array_compact(transform(matches, build_span)).cast(_SPANS_TYPE)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return let(
            let(segment_lengths, _prefix_sums),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        return _spans_or_empty(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_TYPE))


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``score`` of each PII span. Null text yields an empty array.

    Offsets are zero-based, in code points, with exclusive ends. Spans of the same kind never overlap, but spans of
    different kinds may. They are sorted by start offset, then by recognizer order.
    """
    spans_by_prefilter = [
        _spans_or_empty(
            text.rlike(prefilter),
            concat(
                *[
                    _find_validated_spans(text, r)
                    for r in recognizers
                    if r.clue == prefilter
                ]
            ),
        )
        for prefilter in dict.fromkeys(recognizer.clue for recognizer in recognizers)
    ]
    kinds = lit([recognizer.kind for recognizer in recognizers])
    filtered_spans = F.filter(
        concat(*spans_by_prefilter), lambda span: span["score"] >= min_score
    )
    sortable_spans = transform(
        filtered_spans,
        lambda span: struct(
            span["start"], array_position(kinds, span["kind"]), span.alias("span")
        ),
    )
    return sort_array(sortable_spans)["span"]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start offset; overlapping spans are merged."""

    def apply_masks(characters: Column, sorted_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = zeroifnull(get(sorted_ends, index - 1))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(array_max(sorted_ends), size(characters)),
        )

    # Ends can be sorted independently: if a span overlaps no earlier span, the earlier spans have the smallest ends.
    masked_text = let(
        split(text, ""),
        lambda chars: let(
            sort_array(spans["end"]), lambda ends: apply_masks(chars, ends)
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``spans`` (see ``pii_spans``) and ``masked_text`` for every row, including duplicates.

    Null text is treated as an empty string.
    """
    spans_df = select_text_rows(docs).select(
        "doc_id", "text", once(spans=pii_spans(col("text"), recognizers, min_score))
    )
    return spans_df.select(
        "doc_id", "spans", mask_spans(col("text"), col("spans")).alias("masked_text")
    )
