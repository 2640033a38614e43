import random
import string

import pytest

from docketry.llm.secret_scan import RANDOM_KIND, SecretScanner
from docketry.llm.vocabulary import vocabulary_path
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tests.support.results import collect_sorted_tuples

# All credentials in this module are synthetic test data.
FRAGMENTS = [
    "password",
    "API_KEY",
    "apikey",
    "ToKen",
    "toKen",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "abc",
    "😀",
]
FRAGMENTS += ["AKIA", "ABCD1234", "0123456789ab", "\n", "x.y/z"]


@pytest.fixture(scope="module")
def scanner(vocabulary_folder):
    return SecretScanner(vocabulary_path("byte_bpe_50k.tiktoken", vocabulary_folder))


def detect_spans(spark, scanner, texts) -> list[list[tuple]]:
    rows = collect_sorted_tuples(scanner.find(corpus(spark, texts)))
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in rows
    ]


def test_known_secret_formats_match_reference_regexes(spark, scanner):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, "a" * 2_000_000, "Z9" * 200_000]
    actual = [
        [span for span in spans if span[0] != RANDOM_KIND]
        for spans in detect_spans(spark, scanner, texts)
    ]
    assert actual == [plain.spans(text, plain.SECRET_RULES) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(plain.SECRET_RULES)


def test_detects_random_keys_of_unknown_format(spark, scanner):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    actual = detect_spans(spark, scanner, [f"é use {key} here" for key in keys])
    assert sum(spans == [(RANDOM_KIND, 6, 38)] for spans in actual) >= 0.97 * len(keys)


def test_detects_key_embedded_in_url_path(spark, scanner):
    path = "https://example.org/services/notifications/channels/general/"
    assert detect_spans(spark, scanner, [f"{path}q8x1pw0k7t3mb5h2z9c4vd6n"]) == [
        [(RANDOM_KIND, len(path), len(path) + 24)]
    ]


def test_does_not_flag_digests_or_identifiers(spark, scanner):
    texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "D41D8CD98F00B204E9800998ECF8427E",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "parseXMLHttpRequestHeadersFromString",
        "x86_64-pc-linux-gnu/lib64/libz_v2",
        "MAX_RETRY_COUNT_PER_HOST_V2",
        "ungschtzpfkeitenbeachlichtzsch",
        "20210301T120000-20210302T120000",
        "50908_09287_30122_6727e+3",
        "abcdefghijklmnopqrstuvwxyzABCDEFGHIJ",
    ]
    assert detect_spans(spark, scanner, texts) == [[]] * len(texts)


def test_secrets_are_masked(spark, scanner):
    texts = [f'set token = "{"0f" * 20}" now', "and qZ8xV1pLw0Kj7YtR3mNb5Hs2.", None]
    masked = collect_sorted_tuples(
        scanner.mask(corpus(spark, texts)), "doc_id", "masked_text"
    )
    assert masked == [(0, 'set [ASSIGN]" now'), (1, "and [RANDOM]."), (2, "")]
