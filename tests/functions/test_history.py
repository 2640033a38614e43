import random
import sys

from docketry.functions import history
from tests.support import models
from tests.support.results import evaluate

WRIT = "|Writ of Restitution|"
DISMISSED = "|Dismissed Without Prejudice|"


def test_dismissal_at_or_after_latest_writ_clears_evicted_flag(spark):
    expected = {
        f"1/1/20{WRIT}, 1/3/20|Dismissed With Prejudice|": (True, False),
        f"1/3/20{WRIT}, 1/1/20{DISMISSED}": (True, True),
        f"1/1/20{WRIT}, 2020-01-01{DISMISSED}": (True, False),
        f"1/1/20 9:00 AM{WRIT}, 1/1/20{DISMISSED}": (True, True),
        f"1/5/20{WRIT}, 1/2/20{DISMISSED}, 1/1/20{WRIT}": (True, True),
        f"{WRIT}, 1/1/20{DISMISSED}": (True, True),
        "1/1/20|Writ of Restitution Returned|": (False, False),
        "1/1/20|Order|Writ of Restitution": (False, False),
        "": (False, False),
        None: (False, False),
    }
    actual = evaluate(spark, history.outcome, list(expected))
    assert {text: tuple(flags.values()) for text, flags in actual.items()} == expected


def test_malformed_histories_match_reference_implementation(spark):
    rng = random.Random(3)
    timestamps = [
        "1/1/20",
        " 1/2/20 1:00 PM",
        "2020-01-02 13:00:00",
        "1/3/20",
        "",
        "TBD",
        "\n1/4/20",
    ]
    actions = [
        "Writ of Restitution",
        "(wrıt) of\nreſtitution",
        "Dismißed with prejudice",
        "1 Writ of Restitution",
        "D",
    ]

    def random_entry() -> str:
        separator = rng.choice(["|", "|", "|", "|", "||", ","])
        return (
            rng.choice(timestamps)
            + separator
            + rng.choice(actions)
            + rng.choice(["", "|", "|Done", "|a|b"])
        )

    histories = [
        ",".join(random_entry() for _ in range(rng.randint(1, 5))) for _ in range(2000)
    ]
    assert evaluate(spark, history.outcome, histories) == {
        text: models.outcome(text) for text in histories
    }


def test_detects_writ_at_end_of_long_history(spark):
    text = "1/1/20|Hearing Continued|, " * 50_000 + f"1/2/20{WRIT}"
    assert evaluate(spark, history.outcome, [text])[text]["evicted_flag"]


def test_only_ascii_letters_can_start_writ_or_dismissal():
    """Entries are prefiltered by first letter, which is only safe if no non-ASCII letter uppercases to it."""
    letters = filter(str.isalnum, map(chr, range(128, sys.maxunicode + 1)))
    codes = (history.WRIT, *history.DISMISSALS)
    assert not [
        letter
        for letter in letters
        if any(code.startswith(letter.upper()) for code in codes)
    ]
