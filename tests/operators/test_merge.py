from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import lit, xxhash64

from docketry.analytics import audits
from docketry.operators.derive import get_flagged_hearings
from docketry.operators.merge import merge_batch, preview_merge
from docketry.operators.upkeep import deduplicate_cases
from docketry.schema import (
    DETAIL_COLUMNS,
    FLAG_COLUMNS,
    SHEET_NOTE_COLUMNS,
    TABLE_COLUMNS,
)
from docketry.sources.sheet import format_as_sheet, load_sheet
from tests.support.builders import EVICTED_HISTORY, record, sheet_row, table
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import collect_by_key, collect_dicts, collect_sorted_tuples


def make_merge_inputs(spark, stored, incoming):
    return load_sheet(table(spark, "stored_cases", stored)), get_flagged_hearings(
        table(spark, "case_records", incoming)
    )


def test_merge_takes_latest_non_null_value_per_column(spark):
    stored = [
        sheet_row(1, "A", hearing_date="2020-09-01", plaintiff="P1"),
        sheet_row(2, "B", hearing_date="2020-09-02", room="170", plaintiff="P2"),
    ]
    incoming = [
        record(
            1,
            "A",
            hearing_date="2020-09-08",
            scraped_on="2020-09-08",
            room="186",
            plaintiff=None,
        ),
        record(
            2,
            "A",
            hearing_date="2020-09-08",
            scraped_on="2020-09-09",
            room=None,
            plaintiff=None,
        ),
        record(
            3,
            "B",
            hearing_date="2020-08-25",
            scraped_on="2020-09-09",
            room="175",
            plaintiff="late",
        ),
        record(4, "C", hearing_date="2020-09-08", plaintiff="P3"),
        record(5, "C", hearing_date="2020-09-08", plaintiff=""),
    ]
    merged = merge_batch(*make_merge_inputs(spark, stored, incoming))
    assert collect_sorted_tuples(
        merged, "case_number", "hearing_date", "room", "plaintiff", "num_hearings"
    ) == [
        ("A", date(2020, 9, 8), "186", "P1", 2),
        ("B", date(2020, 9, 2), "170", "P2", 1),
        ("C", date(2020, 9, 8), "104", "", 2),
    ]


def test_merge_prefers_incoming_on_ties_and_treats_null_scrape_date_as_latest(spark):
    stored = [sheet_row(8, "A", room="stored"), sheet_row(9, "B", room="stored")]
    incoming = [
        record(1, "A", room="new"),
        record(2, "B", room="unknown day", scraped_on=None),
        record(3, "B", room="new"),
    ]
    assert collect_sorted_tuples(
        merge_batch(*make_merge_inputs(spark, stored, incoming)),
        "case_number",
        "room",
        "num_hearings",
    ) == [
        ("A", "new", 2),
        ("B", "unknown day", 3),
    ]


def test_merge_preserves_notes_per_stored_row(spark):
    stored = [
        sheet_row(1, "A", outreach="called"),
        sheet_row(2, "A", outreach="visited"),
        sheet_row(3, "nan", outreach="no case"),
        sheet_row(4, "B", hearing_date="TBD", outreach="no date"),
    ]
    merged = merge_batch(
        *make_merge_inputs(spark, stored, [record(1, "A", room="170"), record(2, "C")])
    )
    assert collect_sorted_tuples(merged, "case_number", "room", "outreach") == [
        ("A", "170", "called"),
        ("A", "170", "visited"),
        ("C", "104", None),
    ]


def test_columns_match_case_insensitively_and_stored_only_columns_are_notes(spark):
    stored, batch = make_merge_inputs(
        spark, [sheet_row(1, total_amount="$5")], [record(1, room="170")]
    )
    stored = stored.withColumn("Phone No.", lit("555"))
    batch = batch.withColumnsRenamed({"room": "ROOM", "hearing_date": "Date"}).drop(
        "total_amount"
    )
    merged = merge_batch(stored, batch)
    assert merged.columns == [
        "row_id",
        *TABLE_COLUMNS,
        *SHEET_NOTE_COLUMNS,
        "phone no.",
    ]
    assert collect_sorted_tuples(merged, "room", "total_amount", "phone no.") == [
        ("170", "$5", "555")
    ]


def test_merge_rejects_columns_differing_only_in_case(spark):
    stored, batch = make_merge_inputs(spark, [], [])
    with pytest.raises(ValueError, match="room"):
        merge_batch(stored, batch.select("*", lit("1").alias("Room")))


@pytest.mark.parametrize("seed", [2, 3])
def test_merge_matches_pandas_reference(spark, as_if_large, seed):
    tables = generate_edge_case_tables(seed)
    stored, batch = make_merge_inputs(
        spark, tables["stored_cases"], tables["case_records"]
    )
    columns = ["hearing_date", *DETAIL_COLUMNS, *FLAG_COLUMNS]

    combined = pd.DataFrame(
        collect_dicts(stored.orderBy("row_id"))
        + collect_dicts(batch.orderBy("record_id")),
        dtype=object,
    )
    expected = {}
    for case_number, rows in combined.sort_values(
        ["hearing_date", "scraped_on"]
    ).groupby("case_number"):
        values = [next(iter(rows[name].dropna()[::-1]), None) for name in columns]
        if values[0]:
            expected[case_number] = (*values, sum(rows["hearing_date"] == values[0]))

    merged = collect_sorted_tuples(
        merge_batch(stored, batch), "case_number", *columns, "num_hearings"
    )
    assert set(merged) == {
        (case_number, *values) for case_number, values in expected.items()
    }


def test_preview_reports_change_kind_and_changed_columns(spark):
    stored = [sheet_row(1, "A"), sheet_row(2, "B"), sheet_row(3, "untouched")]
    incoming = [
        record(1, "A"),
        record(2, "B", action_history=EVICTED_HISTORY),
        record(3, "C"),
    ]
    assert collect_sorted_tuples(
        preview_merge(*make_merge_inputs(spark, stored, incoming)),
        "case_number",
        "change_kind",
        "changed_columns",
    ) == [
        ("A", "unchanged", []),
        ("B", "updated", ["action_history", "evicted_flag", "writ_of_restitution"]),
        ("C", "inserted", []),
    ]


def test_deduplication_preserves_notes_from_all_duplicates(spark):
    rows = [
        sheet_row(1, outreach="called", hearing_date="TBD"),
        sheet_row(2, outreach=" ", volunteer="Bo"),
    ]
    case = collect_by_key(
        deduplicate_cases(load_sheet(table(spark, "stored_cases", rows)))
    )["20C1"]
    assert (case["row_id"], case["outreach"], case["volunteer"], case["remarks"]) == (
        1,
        "called",
        "Bo",
        "",
    )


def test_deduplicated_sheet_passes_audits(spark):
    deduplicated = deduplicate_cases(
        load_sheet(
            table(spark, "stored_cases", generate_edge_case_tables()["stored_cases"])
        )
    )
    sheet = format_as_sheet(deduplicated).withColumn("row_id", xxhash64("case_number"))
    assert not sheet.isEmpty()
    assert audits.find_sheet_issues(sheet).isEmpty()
    assert audits.find_stale_flags(sheet).isEmpty()
