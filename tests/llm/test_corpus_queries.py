"""Tests for the built-in corpus queries on sample tables, edge-case rows and empty input."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.llm import queries, queries_sql
from docketry.llm.vocabulary import TOKEN_ID_DTYPE
from tests.llm import plain
from tests.llm.corpora import write_corpus_tables
from tests.support.results import (
    to_multiset,
    collect_by_key,
    collect_dicts,
    collect_sorted_tuples,
)

ROW_WISE_QUERIES = [
    queries.personal_data,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.pseudo_likelihoods,
]
PER_DOCUMENT_QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.packed_pieces,
]

pytestmark = pytest.mark.usefixtures("vocabulary_folder")


@pytest.fixture(scope="module")
def samples(sample_data) -> str:
    return str(sample_data / "sf0.01")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES[:3])
def test_query_matches_reference_sql(spark, samples, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{samples}/documents.parquet").create_view("documents")
        expected = conn.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert to_multiset(query(spark, samples)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [(ROW_WISE_QUERIES[0], plain.PII_RULES), (ROW_WISE_QUERIES[1], plain.SECRET_RULES)],
)
def test_span_digests_match_reference_regexes(spark, samples, query, kinds):
    expected = []
    for doc_id, text in read_column_by_id(samples, "documents", "text").items():
        spans = plain.spans(text, kinds)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in kinds}
        expected.append(
            {
                "doc_id": doc_id,
                **counts,
                "base_sha256": plain.sha256(serialized),
                "spans": serialized,
            }
        )
    assert to_multiset(query(spark, samples)) == to_multiset(
        pa.Table.from_pylist(expected)
    )


def test_detects_held_out_toxic_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = read_column_by_id(data_dir, "labels", "toxic").items()
    held_out = [
        (label, scores[doc_id]["predicted"])
        for doc_id, label in labels
        if scores[doc_id]["held_out"]
    ]
    toxic, predicted = np.array(held_out).T
    # About 10% of the sample texts labeled toxic contain no toxicity signal, which limits recall.
    assert toxic @ predicted >= max(0.9 * predicted.sum(), 0.8 * toxic.sum())


def test_flags_only_documents_containing_benchmark_items(spark, samples):
    items = read_column_by_id(samples, "benchmark", "text")
    assert collect_sorted_tuples(
        queries.benchmark_leaks(spark, samples), "doc_id", "item_ids"
    ) == [
        (
            doc_id,
            [
                item_id
                for item_id, item in items.items()
                if " ".join(item.split()) in " ".join(text.split())
            ],
        )
        for doc_id, text in sorted(
            read_column_by_id(samples, "documents", "text").items()
        )
    ]


def test_packing_preserves_token_ids_with_little_unused_capacity(
    spark, samples, tokenizer
):
    texts = read_column_by_id(samples, "documents", "text")
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], TOKEN_ID_DTYPE)
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = collect_dicts(queries.packed_pieces(spark, samples))
    assert all(
        piece["ids_crc32"]
        == zlib.crc32(token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]])
        for piece in pieces
    )
    assert (total_tokens := sum(piece["length"] for piece in pieces)) == sum(
        map(len, token_ids.values())
    )
    assert len({piece["sequence_id"] for piece in pieces}) <= 1.01 * total_tokens / 1024


@pytest.mark.parametrize("query", [*ROW_WISE_QUERIES, *PER_DOCUMENT_QUERIES])
def test_only_per_document_queries_drop_null_and_duplicate_ids(spark, tmp_path, query):
    rows = [(None, "a"), (1, "a"), (1, "a"), (1, "b"), (2, None)]
    write_corpus_tables(
        tmp_path,
        documents=rows,
        labels=[(1, None, 1), (None, 0, 0)],
        benchmark=[(None, None)],
    )
    expected = (
        [(doc_id,) for doc_id, _ in rows] if query in ROW_WISE_QUERIES else [(1,), (2,)]
    )
    assert collect_sorted_tuples(query(spark, str(tmp_path)), "doc_id") == expected


@pytest.mark.parametrize("query", [*ROW_WISE_QUERIES, *PER_DOCUMENT_QUERIES])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    write_corpus_tables(tmp_path)
    assert collect_dicts(query(spark, str(tmp_path))) == []
