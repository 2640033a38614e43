from datetime import date
from pathlib import Path

import pytest

from docketry.operators.derive import derive_columns
from docketry.plans import backfill, daily, ingest
from docketry.schema import FILE_NOTE_COLUMNS, TABLE_COLUMNS
from docketry.sources import backups
from docketry.sources.store import TableStore
from tests.support.builders import (
    EVICTED_HISTORY,
    case,
    csv_text,
    record,
    sheet_row,
    table,
)
from tests.support.failures import stopped_at_commit
from tests.support.results import to_multiset, collect_by_key, collect_sorted_tuples

RUN_DATE = date(2022, 4, 1)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def test_reads_and_parses_csv_files_in_folder(spark, folder):
    files = {
        "a 1.csv": csv_text(
            [case(room="007", plaintiff="N/A", case_title='é "x",\ny')]
        ),
        "b.csv": "TYPE,Case_Number,Remarks\r\nFED\r\n",
        "c.csv": "",
    }
    for name, text in (files | {"other.txt": "case_number\nX\n"}).items():
        (folder / name).write_bytes(text.encode())
    rows = backups.parse_backup_rows(backups.read_whole_files(spark, str(folder)))
    assert collect_sorted_tuples(
        rows, "file_name", "case_number", "case_type", "room", "plaintiff", "case_title"
    ) == [
        ("a 1.csv", "20C1", "FED", "007", None, 'é "x",\ny'),
        ("b.csv", None, "FED", None, None, None),
    ]


def test_chunked_upload_matches_whole_file_upload(spark, folder, tmp_path, settings):
    rows = [
        case(f"20C{index % 70}", case_title=f'"{index}",\nx', remarks=str(index))
        for index in range(2500)
    ]
    (large_file := folder / "all cases [1].csv").write_bytes(
        csv_text(rows).encode("utf-8-sig")
    )
    settings({"spark.sql.files.maxPartitionBytes": "50000"})

    chunks = backups.read_file_in_chunks(spark, str(large_file))
    assert collect_sorted_tuples(chunks, "records_before") == [(0,), (999,), (1999,)]
    columns = ("file_name", "line_no", "case_number", "case_title")
    whole_file_rows = backups.parse_backup_rows(
        backups.read_whole_files(spark, str(folder))
    )
    assert collect_sorted_tuples(
        backups.parse_backup_rows(chunks), *columns
    ) == collect_sorted_tuples(whole_file_rows, *columns)

    expected = backfill.upload_folder(
        spark, str(folder), str(tmp_path / "whole"), RUN_DATE
    )
    for _ in range(2):
        published = backfill.upload_folder(
            spark, str(large_file), str(tmp_path / "split"), RUN_DATE
        )
    assert published.version == 1
    assert collect_sorted_tuples(published.read(backfill.UPLOADED_FILES)) == [
        (large_file.name,)
    ]
    assert to_multiset(published.read(ingest.ALL_CASES)) == to_multiset(
        expected.read(ingest.ALL_CASES)
    )


def test_replay_processes_each_file_once_regardless_of_arrival_order(
    spark, folder, store
):
    corrected = sheet_row(
        1, "A", action_history=EVICTED_HISTORY, evicted_flag="False", outreach="called"
    )
    (folder / "b.csv").write_text(csv_text([corrected], without=["row_id"]))
    with stopped_at_commit():
        backfill.replay_folder(spark, str(folder), store, RUN_DATE)
    backfill.replay_folder(spark, str(folder), store, RUN_DATE)

    extra_fields = {"party_disposition": "x", "Phone No.": "555"}
    late_rows = [
        case("A", hearing_date="1/1/20", **extra_fields),
        case("B", action_history=EVICTED_HISTORY),
        case("C", case_type="MONEY"),
    ]
    (folder / "a.csv").write_text(csv_text(late_rows, without=["scraped_on"]))
    backfill.replay_folder(spark, str(folder), store, RUN_DATE)
    published = backfill.replay_folder(spark, str(folder), store, RUN_DATE)

    cases = published.read(ingest.ALL_CASES)
    assert cases.columns == [*TABLE_COLUMNS, *FILE_NOTE_COLUMNS, "phone no."]
    assert collect_sorted_tuples(
        cases,
        "case_number",
        "evicted_flag",
        "scraped_on",
        "num_hearings",
        "outreach",
        "phone no.",
    ) == [
        ("A", False, "2020-03-03", 1, "called", "555"),
        ("B", True, "2022-04-01", 1, None, None),
    ]
    assert collect_sorted_tuples(
        published.read(ingest.MONTHLY_TOTALS), "num_fed_hearings", "num_evictions"
    ) == [(2, 1)]


def test_incremental_replay_rewrites_only_affected_partitions_and_matches_full_replay(
    spark, folder, tmp_path
):
    first_batch = [
        case(case_number, hearing_date=f"{month}/1/20")
        for case_number, month in [("A", 1), ("B", 2), ("C", 2), ("D", 3)]
    ]
    (folder / "b.csv").write_text(csv_text(first_batch))
    backfill.replay_folder(spark, str(folder), str(tmp_path / "stepwise"), RUN_DATE)
    second_batch = [
        case("B", hearing_date="5/1/20", pets="dog"),
        case("D", hearing_date="5/2/20", pets=""),
    ]
    (folder / "a.csv").write_text(csv_text(second_batch))

    incremental = backfill.replay_folder(
        spark, str(folder), str(tmp_path / "stepwise"), RUN_DATE
    )
    written_partitions = Path(incremental.folders(ingest.ALL_CASES)[-1]).glob("_part=*")
    assert sorted(partition.name for partition in written_partitions) == [
        "_part=2020-02",
        "_part=2020-05",
    ]

    (folder / "c.csv").write_text(csv_text([case("A", case_type="MONEY")]))
    incremental = backfill.replay_folder(
        spark, str(folder), str(tmp_path / "stepwise"), RUN_DATE
    )
    full_replay = backfill.replay_folder(
        spark, str(folder), str(tmp_path / "at_once"), RUN_DATE
    )
    for name in (ingest.ALL_CASES, ingest.WEEKLY_TOTALS, ingest.MONTHLY_TOTALS):
        assert to_multiset(incremental.read(name)) == to_multiset(
            full_replay.read(name)
        )


def test_store_can_be_rebuilt_from_backups(spark, tmp_path):
    rows = [
        record(1, "A"),
        record(2, "A", hearing_date="4/1/20", action_history=EVICTED_HISTORY),
        record(3, "B", room="170"),
    ]
    derived = derive_columns(table(spark, "case_records", rows))
    original = ingest.ingest_batch(derived, str(tmp_path / "lost"), "first")
    daily.publish_backups(derived, str(tmp_path / "kept"))
    rebuilt = backfill.replay_folder(
        spark, str(tmp_path / "kept" / "backups"), str(tmp_path / "rebuilt"), RUN_DATE
    )
    # An empty CSV field is read as null.
    restored = rebuilt.read(ingest.ALL_CASES).select(*TABLE_COLUMNS).fillna("")
    assert to_multiset(restored) == to_multiset(
        original.read(ingest.ALL_CASES).drop("row_id")
    )


def test_restore_skips_superseded_and_uncommitted_backups(spark, tmp_path, as_if_large):
    def write_backups(*rows: dict) -> None:
        daily.publish_backups(
            derive_columns(table(spark, "case_records", rows)), str(tmp_path / "kept")
        )

    write_backups(
        record(1, "A", plaintiff="WRONG"),
        record(2, "removed"),
        record(3, "elsewhere", room="170"),
    )
    write_backups(record(1, "A", plaintiff="RIGHT"))
    with stopped_at_commit():
        write_backups(record(4, "unfinished"))

    for index, source in enumerate([tmp_path / "kept", tmp_path / "kept" / "backups"]):
        restored = backfill.replay_folder(
            spark, str(source), str(tmp_path / f"restored{index}"), RUN_DATE
        )
        assert collect_sorted_tuples(
            restored.read(ingest.ALL_CASES), "case_number", "plaintiff", "num_hearings"
        ) == [
            ("A", "RIGHT", 1),
            ("elsewhere", "OAK FLATS LLC", 1),
        ]
    with pytest.raises(ValueError, match="folders of a store"):
        backups.read_whole_files(spark, str(tmp_path))


def test_backfill_preserves_saved_flags_and_stored_notes_and_fills_missing_notes(
    spark, store
):
    stored = [
        sheet_row(1, "A", outreach="mine"),
        sheet_row(2, "A"),
        sheet_row(3, "B", room="175"),
    ]
    ingest.import_sheet(table(spark, "stored_cases", stored), store, "monday")
    backup_row = sheet_row(
        0,
        "A",
        action_history=EVICTED_HISTORY,
        evicted_flag="False",
        outreach="theirs",
        pets="dog",
    )
    files = table(
        spark,
        "backup_files",
        [
            {
                "file_name": "a.csv",
                "csv_text": csv_text([backup_row], without=["row_id"]),
            }
        ],
    )
    header = ["type", "case_number", "date", "outreach"]
    tabs = [
        {"tab_id": tab_id, "tab_title": title, "header_cells": header}
        for tab_id, title in enumerate("AB")
    ]
    lines = [["FED", "B", "1/5/20", "long ago"], ["FED", "C", "1/5/20", ""]]
    rows = [
        {"row_id": row_id, "tab_id": 0, "cells": cells}
        for row_id, cells in enumerate(lines)
    ]
    inputs = (
        "archive",
        RUN_DATE,
        files,
        (table(spark, "old_tabs", tabs), table(spark, "old_tab_rows", rows)),
    )

    with stopped_at_commit(after=True):
        backfill.backfill_store(TableStore(spark, store), *inputs)
    published = backfill.backfill_store(TableStore(spark, store), *inputs)
    assert collect_sorted_tuples(
        published.read(ingest.ALL_CASES),
        "row_id",
        "room",
        "evicted_flag",
        "outreach",
        "pets",
    ) == [
        (None, "", False, None, None),
        (1, "104", False, "mine", "dog"),
        (2, "104", False, "theirs", "dog"),
        (3, "175", False, "long ago", None),
    ]
    assert collect_sorted_tuples(published.read(backfill.BACKFILL_SOURCES)) == [
        ("A", "backup"),
        ("B", "stored"),
        ("C", "tabs"),
    ]
    assert collect_sorted_tuples(published.read(backfill.TAB_SCREENING), "verdict") == [
        ("empty",),
        ("used",),
    ]
    for source in ({"files": inputs[2]}, {"tabs": inputs[3]}):
        rerun = backfill.backfill_store(
            TableStore(spark, store), str(list(source)), RUN_DATE, **source
        )
        assert rerun.read(ingest.ALL_CASES).count() == 4


def test_replay_does_not_overwrite_cases_from_other_sources(spark, folder, store):
    ingest.import_sheet(table(spark, "stored_cases", [sheet_row(1)]), store, "monday")
    (folder / "a.csv").write_text(csv_text([case("B")]))
    with pytest.raises(ValueError, match="upload"):
        backfill.replay_folder(spark, str(folder), store, RUN_DATE)


def test_upload_recomputes_flags_and_matches_notes_by_case(spark, folder, store):
    stored = [
        sheet_row(1, "A", outreach="called", remarks="old"),
        sheet_row(2, "kept", remarks="mine"),
    ]
    ingest.import_sheet(table(spark, "stored_cases", stored), store, "monday")
    edited = [
        case(
            "other",
            case_type="MONEY",
            evicted_flag="False",
            remarks="not this",
            pets="cat",
        ),
        case(
            "A",
            action_history=EVICTED_HISTORY,
            evicted_flag="False",
            remarks="",
            pets="dog",
        ),
    ]
    (folder / "edited.csv").write_text(csv_text(edited))
    (folder / "later.csv").write_text(csv_text([case("B")]))

    cases = backfill.upload_folder(
        spark, str(folder), store, RUN_DATE, skip=["later.csv"]
    ).read(ingest.ALL_CASES)
    assert cases.columns == [*TABLE_COLUMNS, *FILE_NOTE_COLUMNS, "pets"]
    assert collect_sorted_tuples(
        cases, "case_number", "evicted_flag", "outreach", "remarks", "pets"
    ) == [
        ("A", True, "called", "", "dog"),
        ("kept", False, "", "mine", None),
    ]
    cases = backfill.upload_folder(spark, str(folder), store, RUN_DATE).read(
        ingest.ALL_CASES
    )
    assert collect_sorted_tuples(cases, "case_number", "num_hearings", "pets") == [
        ("A", 1, "dog"),
        ("B", 1, None),
        ("kept", 1, None),
    ]


def test_upload_can_preserve_manually_corrected_flags(spark, store):
    corrected = csv_text(
        [sheet_row(1, action_history=EVICTED_HISTORY, evicted_flag="False")],
        without=["row_id"],
    )
    files = table(
        spark, "backup_files", [{"file_name": "a.csv", "csv_text": corrected}]
    )
    published = backfill.upload_files(files, store, RUN_DATE, keep_saved_flags=True)
    assert collect_sorted_tuples(published.read(ingest.ALL_CASES), "evicted_flag") == [
        (False,)
    ]


@pytest.mark.parametrize("blanks_overwrite, room", [(True, ""), (False, "104")])
def test_consolidates_valid_tabs_and_reports_invalid_tabs(
    spark, store, blanks_overwrite, room
):
    required_columns = ["type", "case_number", "date"]
    workbook = {
        "January": (
            [*required_columns, "room", "pets", "case number"],
            ["FED", "A", "1/5/20", "104", "dog", "x"],
        ),
        "February": (
            ["date", "case_number", "type", "room"],
            ["2020-02-05", "A", "FED"],
            ["########", "B", "FED"],
        ),
        "Lit Drop Map": (required_columns, ["FED", "C", "1/5/20"]),
        "Blank": (required_columns,),
        "Renamed": (["Type", "case_number", "date"], ["FED", "D", "1/5/20"]),
        "Doubtful": (required_columns, ["FED", "E", "1/5/20"], ["FED", "F", "soon"]),
    }
    tabs, rows = [], []
    for tab_id, (title, (header, *lines)) in enumerate(workbook.items()):
        tabs.append({"tab_id": tab_id, "tab_title": title, "header_cells": header})
        rows += [
            {"row_id": len(rows) + index, "tab_id": tab_id, "cells": cells}
            for index, cells in enumerate(lines)
        ]

    inputs = table(spark, "old_tabs", tabs), table(spark, "old_tab_rows", rows)
    published = backfill.consolidate_tabs(
        *inputs, store, blanks_overwrite=blanks_overwrite
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(
            published.read(backfill.TAB_SCREENING), "tab_id", "verdict"
        )
    ]
    assert verdicts == [
        "used",
        "used",
        "ignored_title",
        "empty",
        "missing_columns",
        "bad_date",
    ]
    [case_row] = collect_by_key(published.read(backfill.CONSOLIDATED_CASES)).values()
    assert (case_row["hearing_date"], case_row["room"]) == (date(2020, 2, 5), room)
    assert (case_row["pets"], case_row["plaintiff"]) == ("dog", "")
    assert "case number" not in case_row


def test_upload_keeps_latest_value_for_each_of_many_note_columns(spark, folder, store):
    old_notes = {f"note {index:03d}": "old" for index in range(150)}
    new_notes = {f"note {index:03d}": "new" for index in range(5, 155)}
    (folder / "1.csv").write_text(csv_text([case(row_id="x", **old_notes)]))
    backfill.upload_folder(spark, str(folder), store, RUN_DATE)
    (folder / "2.csv").write_text(csv_text([case(note_row_id="y", **new_notes)]))
    [case_row] = collect_by_key(
        backfill.upload_folder(spark, str(folder), store, RUN_DATE).read(
            ingest.ALL_CASES
        )
    ).values()
    assert (
        old_notes | new_notes | {"note_row_id": "x", "note_note_row_id": "y"}
    ).items() <= case_row.items()
