import csv
import io
import random

from pyspark.sql.functions import transform

from docketry.functions import csv_text
from tests.support.results import evaluate


def split(text):
    return transform(csv_text.records(text), csv_text.fields)


def test_round_trips_csv_writer_output(spark):
    rng = random.Random(7)

    def random_field() -> str:
        return "".join(
            rng.choices(
                ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "😀"], k=rng.randint(0, 4)
            )
        )

    expected = {}
    for _ in range(1000):
        rows = [
            [random_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(0, 4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(rows)
        expected[buffer.getvalue()] = rows
    assert evaluate(spark, split, list(expected)) == expected


def test_handles_empty_lines_byte_order_marks_and_stray_quotes(spark):
    expected = {
        "\n\r\na,b\n\n\nc": [["a", "b"], ["c"]],
        "\ufeffa,b\n": [["a", "b"]],
        '5" pipe,b\nc,d': [['5" pipe', "b"], ["c", "d"]],
        " \n,": [[" "], ["", ""]],
    }
    assert evaluate(spark, split, list(expected)) == expected


def test_large_field_is_not_truncated(spark):
    text = 'a,"' + 'x""\n' * 200_000 + '"\n'
    assert evaluate(spark, split, [text])[text] == [["a", 'x"\n' * 200_000]]


def test_header_is_lowercased(spark):
    expected = {'\nDate,"A, B"\n1,2': ["date", "a, b"], "": []}
    assert evaluate(spark, csv_text.header, list(expected)) == expected
