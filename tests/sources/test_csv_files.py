import csv
import io
import random

import pytest

from docketry.sources.csv_files import split_csv_into_chunks, read_csv
from tests.support.results import collect_sorted_tuples


def random_csv(rng: random.Random, num_rows: int, line_terminator: str) -> str:
    """Generate CSV text with quoted line breaks, literal quotes in unquoted fields, and blank lines between records."""

    def random_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(["", "plain", '5" nail', 'a""b"', " é "])
        tokens = ["x", ",", '""', "\n", "\r\n", "\n\n", ',""']
        return f'"{"".join(rng.choices(tokens, k=rng.choice([0, 1, 4, 9, 300])))}"'

    records = [
        ",".join(random_field() for _ in range(3))
        + line_terminator * rng.choice([1, 1, 2])
        for _ in range(num_rows)
    ]
    return f"a,b,c{line_terminator}{''.join(records)}"


def test_read_csv_matches_stdlib_reader_across_input_splits(
    spark, tmp_path, settings, as_if_large
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    rng = random.Random(0)
    texts = [
        random_csv(rng, 40, "\n"),
        "a,b,c\n",
        "",
        random_csv(rng, 40, "\r\n").rstrip(),
    ]
    expected = []
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(
            text.encode("utf-8-sig" if text else "utf-8")
        )
        expected += [row for row in csv.reader(io.StringIO(text, newline="")) if row][
            1:
        ]

    assert spark.read.text(str(tmp_path / "0.csv")).rdd.getNumPartitions() > 10
    rows = collect_sorted_tuples(
        read_csv(spark, str(tmp_path)), "row_id", "a", "b", "c"
    )
    assert rows == [(row_id, *row) for row_id, row in enumerate(expected, 1)]


def test_each_chunk_includes_its_source_file_header(spark, tmp_path):
    for i, text in enumerate(['a\n1\n"2\n"\n3\n', "b\n", "c\n4\n5\n6"]):
        (tmp_path / f"{i}.csv").write_text(text)
    chunks = collect_sorted_tuples(
        split_csv_into_chunks(spark.read.text(str(tmp_path)), 2),
        "csv_text",
        "records_before",
    )
    assert set(chunks) == {
        ("a\n1", 0),
        ('a\n"2\n"\n3', 1),
        ("b", 0),
        ("c", 0),
        ("c\n4\n5", 0),
        ("c\n6", 2),
    }


@pytest.mark.parametrize(
    ("second", "complaint"),
    [("a,c\n1,2\n", "different headers"), ('a,b\n1,"2\n', "ends inside")],
)
def test_rejects_mismatched_headers_and_unterminated_quotes(
    spark, tmp_path, second, complaint
):
    (tmp_path / "1.csv").write_text("A,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path))
