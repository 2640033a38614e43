import random

from docketry.llm.pii import find_pii
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tests.support.results import get_physical_plan, collect_sorted_tuples

# All addresses and numbers in this module are synthetic or published examples, not real PII.
FRAGMENTS = [
    "a@b.co",
    "x_y",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "1.2.3.4",
    "256",
    "0255",
    "4111111111111111",
    "😀",
]
FRAGMENTS += [
    "4111 1111-1111 1111",
    "+1 (555) 010-0199",
    "7",
    "é",
    "\n",
    "version ",
    "order ",
]


def detect_spans(spark, texts, **options) -> list[list[tuple]]:
    rows = collect_sorted_tuples(
        find_pii(corpus(spark, texts), **options), "doc_id", "spans"
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_common_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "me@example.org, " * 5000,
    ]
    actual = [
        [span[:3] for span in spans if span[0] in plain.PII_RULES]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [plain.spans(text, plain.PII_RULES) for text in texts]


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + "@",
        "+1" + "-" * 500_000,
        "a@b" + ".c" * 250_000,
    ]
    assert detect_spans(spark, texts) == [[], [], [], [], [("email", 0, 500_003, 0.8)]]


def test_validates_additional_pii_types_by_checksum_and_context(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.75)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "DE89370400440532013001": [],
        "SSN 078-05-1120": [("ssn", 4, 15, 0.85)],
        "order 078-05-1120": [],
        "666-05-1120": [],
        "Call (212) 555-0199": [("local_phone", 5, 19, 0.65)],
        "recall (212) 555-0199": [],
        "4222222222222 (visa)": [("short_card", 0, 13, 0.65)],
        "4222222222222": [],
        "routing 123456780": [("routing_number", 8, 17, 0.55)],
        "routing 123456781": [],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
    }
    assert detect_spans(spark, list(expected)) == list(expected.values())
    assert detect_spans(spark, ["version 1.2.3.4", "host 1.2.3.4"], min_score=0.6) == [
        [],
        [("ip", 5, 12, 1.0)],
    ]


def test_masks_spans_without_python_udfs_or_shuffle(spark):
    texts = [
        "😀 a@b.co or 1.2.3.4!",
        "x1.2.3.4y9.9.9.9@b.co end 8.8.8.8",
        "nothing",
        None,
    ]
    assert collect_sorted_tuples(
        find_pii(corpus(spark, texts)), "doc_id", "masked_text"
    ) == [
        (0, "😀 [EMAIL] or [IP]!"),
        (1, "[EMAIL] end [IP]"),
        (2, "nothing"),
        (3, ""),
    ]
    plan = get_physical_plan(
        find_pii(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
