from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketry.operators.derive import (
    derive_columns,
    get_flagged_hearings,
    with_outcome_flags,
)
from docketry.plans import ingest
from docketry.sources.sheet import load_sheet, read_sheet
from docketry.sources.store import Snapshot
from tests.support.builders import EVICTED_HISTORY, record, sheet_row, table
from tests.support.failures import stopped_at_commit
from tests.support.results import to_multiset, collect_sorted_tuples


def batch(spark, *rows):
    return get_flagged_hearings(table(spark, "case_records", rows))


def read_column_in_file_order(snapshot: Snapshot, column: str) -> list:
    files = sorted(Path(snapshot.folders(ingest.ALL_CASES)[0]).rglob("*.parquet"))
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def test_failed_merge_leaves_tables_unchanged_and_retry_is_idempotent(spark, store):
    sheet_df = table(spark, "stored_cases", [sheet_row(1, outreach="called")])
    batch_df = batch(
        spark, record(1, hearing_date="2020-04-07", action_history=EVICTED_HISTORY)
    )
    ingest.import_sheet(sheet_df, store, "monday")

    with stopped_at_commit():
        ingest.ingest_batch(batch_df, store, "first")
    assert collect_sorted_tuples(
        Snapshot(spark, store).read(ingest.ALL_CASES), "hearing_month"
    ) == [(3,)]
    assert collect_sorted_tuples(
        Snapshot(spark, store).read(ingest.MONTHLY_TOTALS), "hearing_month"
    ) == [(3,)]

    for _ in range(2):
        ingest.import_sheet(sheet_df, store, "monday")
        snapshot = ingest.ingest_batch(batch_df, store, "first")
    assert collect_sorted_tuples(
        snapshot.read(ingest.ALL_CASES), "hearing_month", "num_hearings", "outreach"
    ) == [(4, 1, "called")]
    assert collect_sorted_tuples(
        snapshot.read(ingest.MONTHLY_TOTALS), "hearing_month", "num_evictions"
    ) == [(4, 1)]
    assert collect_sorted_tuples(
        snapshot.read(ingest.WEEKLY_TOTALS), "week_start", "num_evictions"
    ) == [(date(2020, 4, 6), 1)]


def test_ingest_batch_writes_cases_sorted_by_hearing_date(spark, store, as_if_large):
    rows = [
        record(i, f"C{i}", hearing_date=f"{i * 7 % 12 + 1}/1/20") for i in range(60)
    ]
    dates = read_column_in_file_order(
        ingest.ingest_batch(batch(spark, *rows), store, "first"), "hearing_date"
    )
    assert len(dates) == 60 and dates == sorted(dates)


def test_import_sheet_writes_cases_sorted_by_hearing_date(spark, store, as_if_large):
    rows = [
        sheet_row(i, f"C{i}", hearing_date=f"3/{i * 7 % 30 + 1}/20") for i in range(60)
    ]
    dates = read_column_in_file_order(
        ingest.import_sheet(table(spark, "stored_cases", rows), store, "monday"),
        "hearing_date",
    )
    assert len(dates) == 60 and dates == sorted(dates)


def test_merge_writes_only_changed_month_partitions(spark, store):
    def ingest_and_list_months(batch_id: str, *rows: dict) -> list[str]:
        folder = ingest.ingest_batch(batch(spark, *rows), store, batch_id).folders(
            ingest.ALL_CASES
        )[-1]
        return sorted(partition.name[-2:] for partition in Path(folder).glob("*=*"))

    duplicate_rows = [
        sheet_row(1, "twice"),
        sheet_row(2, "twice", hearing_date="2/2/20", room="old"),
    ]
    ingest.import_sheet(
        table(spark, "stored_cases", [*duplicate_rows, sheet_row(3, hearing_date="")]),
        store,
        "monday",
    )
    new_rows = [
        record(month, f"C{month}", hearing_date=f"{month}/1/20") for month in (5, 6, 7)
    ]
    assert ingest_and_list_months("a", *new_rows) == ["03", "05", "06", "07"]
    # Both rows of the duplicated case now have its latest hearing date, so its hearing count is recomputed.
    assert ingest_and_list_months("b") == ["03"]
    assert ingest_and_list_months("c", record(1, "C5", hearing_date="7/9/20")) == ["07"]
    assert ingest_and_list_months("d") == []
    assert collect_sorted_tuples(
        Snapshot(spark, store).read(ingest.ALL_CASES),
        "case_number",
        "hearing_month",
        "num_hearings",
    ) == [
        ("C5", 7, 1),
        ("C6", 6, 1),
        ("C7", 7, 1),
        *[("twice", 3, 2)] * 2,
    ]


def test_ingest_batch_accepts_string_dates(spark, store):
    rows = [
        record(1, hearing_date="10/1/20"),
        record(2, hearing_date="9/1/20"),
        record(3, "B", hearing_date="TBD"),
    ]
    snapshot = ingest.ingest_batch(
        with_outcome_flags(table(spark, "case_records", rows)), store, "first"
    )
    assert collect_sorted_tuples(snapshot.read(ingest.ALL_CASES), "hearing_date") == [
        (date(2020, 10, 1),)
    ]


def test_sequential_ingest_resumes_from_first_unapplied_batch(spark, store):
    batches_df = batch(
        spark,
        record(1, batch_no=2, hearing_date="2020-03-01", room="first"),
        record(2, batch_no=2, hearing_date="2020-03-09", room=None),
        record(3, batch_no=10, hearing_date="2020-03-05", room="between"),
        record(4, batch_no=11, case_type="MONEY"),
    )
    with stopped_at_commit(2):
        ingest.ingest_batches_sequentially(batches_df, store)
    assert Snapshot(spark, store).applied == ["batch:2"]

    snapshot = ingest.ingest_batches_sequentially(batches_df, store)
    assert snapshot.applied == ["batch:2", "batch:10"]
    assert collect_sorted_tuples(
        snapshot.read(ingest.ALL_CASES), "room", "num_hearings"
    ) == [("first", 1)]


def test_initial_load_skips_merge_and_requires_empty_store(spark, store, as_if_large):
    rows = [
        record(3, room="b"),
        record(1, room="c", hearing_date="2020-05-05"),
        record(2, room="a"),
    ]
    derived_df = derive_columns(table(spark, "case_records", rows))
    ingest.import_sheet(table(spark, "stored_cases", []), store, "blank")

    assert collect_sorted_tuples(
        ingest.run_initial_load(derived_df, store, "first"), "sheet_row", "record_id"
    ) == [(1, 2), (2, 3), (3, 1)]
    assert read_column_in_file_order(Snapshot(spark, store), "room") == ["a", "b", "c"]
    assert collect_sorted_tuples(
        Snapshot(spark, store).read(ingest.MONTHLY_TOTALS), "num_fed_hearings"
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="already holds cases"):
        ingest.run_initial_load(derived_df, store, "second")


def test_sheet_export_round_trips(spark, store):
    notes = [
        "",
        " ",
        '"',
        '""',
        "a,b",
        "a\r\nb\nc\rd",
        "\\",
        '\\"',
        "#1",
        "null",
        "✓ " * 5000,
    ]
    sheet_df = table(
        spark,
        "stored_cases",
        [sheet_row(row_id, remarks=note) for row_id, note in enumerate(notes, 1)],
    )
    ingest.import_sheet(sheet_df, store, "monday")
    assert to_multiset(
        load_sheet(read_sheet(spark, ingest.export_sheet(spark, store)))
    ) == to_multiset(load_sheet(sheet_df))


def test_import_notes_preserves_later_merges(spark, store):
    ingest.import_sheet(
        table(spark, "stored_cases", [sheet_row(1, "A", remarks="kept")]),
        store,
        "monday",
    )
    ingest.ingest_batch(
        batch(spark, record(1, "A", room="170"), record(2, "new")), store, "tuesday"
    )

    rows = [
        sheet_row(1, "A", outreach="called"),
        sheet_row(2, "A", outreach="visited"),
        sheet_row(3, "unknown"),
    ]
    edited_df = table(spark, "stored_cases", rows).withColumnRenamed(
        "remarks", "Phone No."
    )
    cases_df = ingest.import_notes(edited_df, store, "wednesday").read(ingest.ALL_CASES)
    assert collect_sorted_tuples(
        cases_df, "case_number", "room", "outreach", "remarks", "phone no."
    ) == [
        ("A", "170", "called", "kept", ""),
        ("A", "170", "visited", "kept", ""),
        ("new", "104", None, None, None),
        ("unknown", "104", "", None, ""),
    ]
