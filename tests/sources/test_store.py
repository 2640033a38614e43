from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from docketry.sources import store as store_module
from docketry.sources.files import Location
from docketry.sources.store import TableStore
from tests.support.results import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def tables(spark, store):
    return TableStore(spark, store)


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, tables):
    tables.publish({"numbers": spark.range(2)})
    old_snapshot = tables.snapshot()
    tables.publish({"numbers": tables.read("numbers").withColumn("id", col("id") + 10)})
    assert collect_sorted_tuples(tables.read("numbers")) == [(10,), (11,)]
    assert collect_sorted_tuples(old_snapshot.read("numbers")) == [(0,), (1,)]
    assert tables.superseded_folders() == old_snapshot.folders("numbers")


def test_interrupted_transaction_commits_nothing(spark, tables):
    tables.publish({"a": spark.range(1)})
    with pytest.raises(InterruptedError), tables.transaction() as transaction:
        transaction.replace("a", spark.range(5))
        transaction.replace("b", spark.range(5))
        raise InterruptedError
    assert list(tables.snapshot()) == ["a"]
    assert tables.read("a").count() == 1


def test_rejects_stale_transaction_after_concurrent_commit(spark, tables):
    with pytest.raises(FileExistsError), tables.transaction() as stale_transaction:
        stale_transaction.replace("a", spark.range(5))
        tables.publish({"a": spark.range(1)})
    assert tables.read("a").count() == 1


@pytest.mark.parametrize(
    ("oldest", "newest"),
    [(1, 1), (1, 2), (1, 3), (1, 512), (1, 777), (1, 1023), (40, 50)],
)
def test_finds_latest_commit_with_bounded_file_probes(tables, store, oldest, newest):
    Path(store, "_commits").mkdir(parents=True)
    for version in range(oldest, newest + 1):
        Path(store, "_commits", f"{version:010d}.json").write_text("{}")
    with (
        patch.object(
            Location, "is_file", autospec=True, side_effect=Location.is_file
        ) as is_file_spy,
        patch.object(
            Location, "last_match", autospec=True, side_effect=Location.last_match
        ) as last_match_spy,
    ):
        assert tables.snapshot().version == newest
    assert is_file_spy.call_count <= 20 and last_match_spy.called == (oldest > 1)


def test_unknown_table_error_lists_existing_tables(spark, tables):
    tables.publish({"numbers": spark.range(1)})
    with pytest.raises(KeyError, match="numbers"):
        tables.read("letters")


def test_append_rejects_schema_mismatch(spark, tables):
    tables.publish({"numbers": spark.range(1)})
    with pytest.raises(ValueError, match="extra"), tables.transaction() as transaction:
        transaction.append("numbers", spark.range(1).withColumn("extra", lit(1)))


def test_compaction_preserves_upserts_and_appends(spark, tables, monkeypatch):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_GENERATION", 2)
    expected_latest, expected_log = {}, []
    for batch_index, (start, end) in enumerate(
        [(0, 6), (2, 4), (3, 8), (0, 1), (3, 4), (7, 9), (2, 3)]
    ):
        df = spark.range(start, end).withColumn("turn", lit(batch_index))
        with tables.transaction() as transaction:
            transaction.upsert("latest", df, ["id"])
            transaction.append("log", df)
        expected_latest |= dict.fromkeys(range(start, end), batch_index)
        expected_log += [(key, batch_index) for key in range(start, end)]

    snapshot = tables.snapshot()
    assert collect_sorted_tuples(snapshot.read("latest")) == sorted(
        expected_latest.items()
    )
    assert collect_sorted_tuples(snapshot.read("log")) == sorted(expected_log)
    assert collect_sorted_tuples(snapshot.lookup("latest", spark.range(2, 30, 5))) == [
        (2, 6),
        (7, 5),
    ]
    assert len(snapshot.folders("log")) == 3


def test_lookup_pushes_down_predicate_for_small_key_sets(spark, tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    with tables.transaction() as transaction:
        transaction.upsert("numbers", spark.range(1000), ["id"])
    assert "EqualTo(id,7)" in get_physical_plan(
        transaction.lookup("numbers", spark.range(7, 8))
    )
    assert transaction.lookup("numbers", spark.range(400, 2000)).count() == 600


def test_reads_skewed_partition_without_shuffle(spark, tables, as_if_large):
    for rooms in (["a"] * 50 + ["b"], ["b", "b"]):
        with tables.transaction() as transaction:
            df = spark.createDataFrame(list(enumerate(rooms)), "id long, room string")
            transaction.upsert("dockets", df, ["room"], partition_by=["room"])
    assert collect_sorted_tuples(tables.read("dockets").groupBy("room").count()) == [
        ("a", 50),
        ("b", 2),
    ]
    assert "hashpartitioning" not in get_physical_plan(tables.read("dockets"))


def test_last_upsert_in_transaction_wins(spark, tables):
    with tables.transaction() as transaction:
        for batch_index in range(4):
            transaction.upsert(
                "latest", spark.range(1).withColumn("turn", lit(batch_index)), ["id"]
            )
    assert collect_sorted_tuples(tables.read("latest")) == [(0, 3)]


def test_apply_unseen_processes_each_input_exactly_once(spark, tables):
    def append_rows(new_df, transaction):
        transaction.append("kept", new_df)

    versions = [
        tables.apply_unseen(spark.range(size), "id", "seen", append_rows).version
        for size in (2, 4, 4)
    ]
    assert versions == [1, 2, 2]
    assert collect_sorted_tuples(tables.read("kept")) == [(0,), (1,), (2,), (3,)]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    location = tmp_path / "cases [2020]"
    notes_path = Path(location, "numbers", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("mine")
    tables = TableStore(spark, str(location))
    for size in (1, 2):
        tables.publish({"numbers": spark.range(size)})
    assert (tables.read("numbers").count(), notes_path.read_text()) == (2, "mine")
