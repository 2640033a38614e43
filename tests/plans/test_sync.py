import pytest

from docketry.operators.derive import get_flagged_hearings
from docketry.operators.sync import reconcile_cases
from docketry.plans import ingest, sync
from docketry.scratch import checkpoint
from docketry.sources.sheet import load_sheet
from tests.support.builders import record, sheet_row, table
from tests.support.failures import stopped_at_commit
from tests.support.results import count_shuffled_rows, collect_sorted_tuples


def test_sync_preserves_edits_and_merges_and_retry_is_idempotent(spark, store):
    case_numbers = ["corrected", "contested", "deleted", "revived", "moved"]
    base_df = table(
        spark, "stored_cases", [sheet_row(*row) for row in enumerate(case_numbers)]
    )
    ingest.import_sheet(base_df, store, "monday")
    scraped_rows = [
        record(*row, room="170")
        for row in enumerate(["contested", "revived", "moved", "scraped"])
    ]
    ingest.ingest_batch(
        get_flagged_hearings(table(spark, "case_records", scraped_rows)),
        store,
        "tuesday",
    )

    rows = [
        sheet_row(
            1, "corrected", room="186", hearing_date="3/3/20", unit_address="1 Elm"
        ),
        sheet_row(2, "contested", room="175"),
        sheet_row(3, "moved", unit_address="2 Oak"),
        sheet_row(4, "typed"),
        sheet_row(5, "undated", hearing_date="soon"),
        sheet_row(6, ""),
    ]
    edited_df = table(spark, "edited_cases", rows).withColumnRenamed(
        "unit_address", "Unit No."
    )
    with stopped_at_commit():
        sync.sync_sheet(base_df, edited_df, store, "wednesday")
    for _ in range(2):
        snapshot = sync.sync_sheet(base_df, edited_df, store, "wednesday")

    assert snapshot.version == 3
    assert collect_sorted_tuples(
        snapshot.read(ingest.ALL_CASES), "case_number", "row_id", "room", "unit no."
    ) == [
        ("contested", 2, "170", None),
        ("corrected", 1, "186", "1 Elm"),
        ("moved", 3, "170", "2 Oak"),
        ("revived", None, "170", None),
        ("scraped", None, "170", None),
        ("typed", 4, "104", None),
    ]
    assert collect_sorted_tuples(snapshot.read(sync.SYNC_REPORT)) == [
        ("contested", "conflict", ["room"]),
        ("deleted", "deleted", []),
        ("typed", "added", []),
    ]
    assert collect_sorted_tuples(
        snapshot.read(sync.SET_ASIDE_ROWS), "row_id", "reason"
    ) == [(5, "no_date"), (6, "no_case_number")]
    assert collect_sorted_tuples(
        snapshot.read(ingest.MONTHLY_TOTALS), "num_fed_hearings"
    ) == [(6,)]


def test_reconcile_shuffles_unskewed_cases_once(spark, as_if_large):
    sheet_df = checkpoint(
        load_sheet(
            table(spark, "stored_cases", [sheet_row(n, f"20C{n}") for n in range(50)])
        )
    )
    assert count_shuffled_rows(reconcile_cases(sheet_df, sheet_df, sheet_df)) == 3 * 50


@pytest.mark.parametrize("repeats", [0, 200], ids=["few rows", "many rows"])
def test_reconcile_result_is_independent_of_rows_per_case(spark, as_if_large, repeats):
    def build_typed_sheet(*rows: dict):
        return load_sheet(
            table(spark, "stored_cases", [*rows, sheet_row(1000, "plain")])
        )

    def build_row_pair(row_id: int, **values) -> list[dict]:
        return [
            sheet_row(row_id, "kept", **values),
            sheet_row(-row_id, "gone", **values),
        ]

    padding_rows = [row for i in range(repeats) for row in build_row_pair(10 + i)]
    base_df = build_typed_sheet(
        *build_row_pair(1),
        *build_row_pair(2, room="170", defendant=None),
        *padding_rows,
    )
    stored_df = build_typed_sheet(
        sheet_row(1, "kept", hearing_date="2020-01-07", case_title="EARLIER"),
        sheet_row(
            2,
            "kept",
            defendant="ROE",
            total_amount="$1.00",
            plaintiff=None,
            num_hearings="2",
            remarks="call",
        ),
        sheet_row(3, "gone", room="170", case_title=""),
    )
    edited_df = build_typed_sheet(
        sheet_row(1, "kept", room="175", defendant="POE", total_amount="$2.00"),
        sheet_row(2, "kept", room="186", evicted_flag="True"),
        sheet_row(3, "kept", room="170", case_title=""),
    ).drop("remarks")

    cases_df = checkpoint(reconcile_cases(stored_df, base_df, edited_df))
    assert collect_sorted_tuples(cases_df, "case_number", "_stays", "_conflicts") == [
        ("gone", False, []),
        ("kept", True, ["defendant", "total_amount"]),
        ("plain", True, []),
    ]
    columns = (
        "room",
        "case_title",
        "plaintiff",
        "defendant",
        "evicted_flag",
        "num_hearings",
        "remarks",
    )
    assert collect_sorted_tuples(cases_df.filter("case_number = 'kept'"), *columns) == [
        ("186", "OAK V DOE", "OAK FLATS LLC", "ROE", True, 2, "call")
    ]
