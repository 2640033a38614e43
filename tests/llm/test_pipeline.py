import random

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from docketry.llm.corpus import documents
from docketry.sources.store import TableStore
from tests.llm.corpora import corpus, random_text, write_corpus_tables
from tests.support.failures import stopped_at_commit
from tests.support.results import collect_dicts, collect_sorted_tuples

GENERATOR = random.Random(0)
ITEM = random_text(GENERATOR, 30)
BASE = random_text(GENERATOR, 200)
# The insults are synthetic test data.
TEXTS = [
    f"{random_text(GENERATOR, 50)} you 1d10t",
    BASE,
    BASE.replace(" ", "\n"),
    f"{BASE} and more",
    f"{random_text(GENERATOR, 50)} {ITEM}",
    None,
    random_text(GENERATOR, 30_000),
]
DROPPED_IDS_BY_STAGE = {
    "toxicity": {0},
    "exact_dedup": {2},
    "near_dedup": {2, 3},
    "decontamination": {4},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(100, 200)]
    labeled_docs = [
        (doc_id, random_text(GENERATOR, 40) + " idiot" * toxic)
        for doc_id, _, toxic in labels
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus_tables(
        corpus_dir,
        documents=[*enumerate(TEXTS), *labeled_docs],
        labels=labels,
        benchmark=[(1, ITEM)],
    )
    return str(corpus_dir)


def test_only_clean_documents_are_packed(spark, vocabulary_folder, data_dir, store):
    corpus_pipeline.main([data_dir, store])
    packed_ids = {
        doc_id
        for sequence in collect_dicts(spark.read.parquet(store))
        for doc_id in sequence["doc_ids"]
    }
    assert packed_ids == {
        1,
        5,
        6,
        *[doc_id for doc_id in range(100, 200) if doc_id % 5],
    }


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, vocabulary_folder, data_dir, store
):
    with stopped_at_commit(2):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, store)
    partial_snapshot = TableStore(spark, store).snapshot()
    assert list(partial_snapshot) == ["toxicity"]

    packed_ids = {
        doc_id
        for [doc_id] in collect_sorted_tuples(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, store), "doc_id"
        )
    }
    assert packed_ids == {
        1,
        5,
        6,
        *[doc_id for doc_id in range(100, 200) if doc_id % 5],
    }
    assert TableStore(spark, store).snapshot().folders(
        "toxicity"
    ) == partial_snapshot.folders("toxicity")
    with pytest.raises(ValueError, match="not done on"):
        corpus_pipeline.run_with_checkpoints(spark, f"{data_dir}-other", store)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_drops_only_expected_documents_despite_conflicting_column_names(
    spark, vocabulary_folder, data_dir, name, stage
):
    conflicting_columns = dict.fromkeys(
        ["score", "row", "count", "place", "_word", "kept", "length", "a.b"], lit(None)
    )
    docs_df = corpus(spark, [*TEXTS, TEXTS[1], "no id"], [*range(len(TEXTS)), 1, None])
    docs_df = docs_df.withColumns(conflicting_columns).withColumn(
        "digest", create_map(lit(1), "doc_id")
    )
    result_df = stage(spark, docs_df, data_dir)
    if name in DROPPED_IDS_BY_STAGE:
        assert result_df.dtypes == docs_df.dtypes
    else:
        result_df = result_df.filter("piece = 0")
    assert collect_sorted_tuples(result_df, "doc_id") == [
        (doc_id,)
        for doc_id in range(len(TEXTS))
        if doc_id not in DROPPED_IDS_BY_STAGE.get(name, ())
    ]


def test_empty_corpus_returns_no_pieces(spark, vocabulary_folder, tmp_path):
    write_corpus_tables(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_deduplicates_by_id_keeping_lexicographically_largest_text(spark):
    docs_df = corpus(spark, ["a", None, "b", "b", "c", None], [1, 1, 1, 1, None, 2])
    assert collect_sorted_tuples(documents(docs_df)) == [(1, "b"), (2, "")]
