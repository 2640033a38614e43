"""Helpers for building small synthetic test corpora."""

import itertools
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docketry.llm.corpus import arrow_schema
from docketry.llm.inputs import SCHEMAS

WORDS = [
    "".join(parts)
    for parts in itertools.product(
        ["ba", "ke", "mi", "no", "ru", "sha", "te", "vé"], repeat=4
    )
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "a b c",
    "😀 ß İ\x00",
    "x" * 70,
    "x" * 70 + "y",
]


def random_text(
    rng: random.Random, num_words: int, vocabulary: Sequence[str] = WORDS
) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word insertions, deletions or substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words) or 1), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_removed] = rng.choices(WORDS, k=num_added)
    return " ".join(words)


def corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def write_corpus_tables(data_dir: Path, **tables: Sequence[tuple]) -> None:
    """Write all input tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, columns in SCHEMAS.items():
        schema = arrow_schema(columns)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
