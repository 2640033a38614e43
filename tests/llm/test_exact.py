from docketry.llm.exact import DigestIndex, text_digests
from tests.llm import plain
from tests.llm.corpora import corpus
from tests.support.results import get_physical_plan, collect_sorted_tuples

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, store):
    texts = ["ab", "a\x0bb", "a b", "AB", None, "", " \n", "a b"]
    decisions_df = DigestIndex(spark, store).add(corpus(spark, texts))
    assert collect_sorted_tuples(decisions_df, *DECISION_COLUMNS) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 6, 3, False),
        (5, 6, 3, False),
        (6, 6, 3, True),
        (7, 7, 1, True),
    ]
    assert collect_sorted_tuples(decisions_df, "doc_id", "digest")[2][
        1
    ].hex() == plain.sha256("ab")


def test_index_persists_across_jobs_and_reruns_are_idempotent(spark, tmp_path):
    location = str(tmp_path / "the 'main' index")
    DigestIndex(spark, location, buckets=3).add(
        corpus(spark, ["old", "older"], [10, 11])
    )
    # Simulate a new job, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, location)
    batch_df = corpus(spark, ["o l d", "new", "n ew"])
    for _ in range(2):
        assert collect_sorted_tuples(index.add(batch_df), *DECISION_COLUMNS) == [
            (0, 10, 1, False),
            (1, 2, 2, False),
            (2, 2, 2, True),
        ]
        assert collect_sorted_tuples(index.entries(), "keep_id") == [(2,), (10,), (11,)]
    assert index.buckets == 3


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for ids in (range(40), range(40, 80)):
        index.add(corpus(spark, [f"text {doc_id}" for doc_id in ids], ids))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets=3)
        assert len(list((tmp_path / "compact").glob("*.parquet"))) == 3
        assert collect_sorted_tuples(
            compacted_index.entries()
        ) == collect_sorted_tuples(index.entries())
    assert collect_sorted_tuples(
        compacted_index.add(corpus(spark, ["text 7"], [99])), *DECISION_COLUMNS
    ) == [(99, 7, 1, False)]


def test_anti_join_shuffles_only_incoming_batch(spark, store):
    index = DigestIndex(spark, store, buckets=5)
    index.add(corpus(spark, ["a", "b"]))
    plan = get_physical_plan(
        index.unseen(
            text_digests(
                spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
            )
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
