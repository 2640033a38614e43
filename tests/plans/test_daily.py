"""Tests for the daily run and related jobs. All pages and parties are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from docketry.operators.derive import derive_columns
from docketry.operators.dockets import DocketRange
from docketry.plans import daily, housekeeping, ingest
from docketry.sources import backups
from docketry.sources.store import Snapshot
from docketry.sources.tables import read_table
from tests.support.builders import (
    case_html,
    case_page,
    docket_page,
    record,
    sheet_row,
    table,
    write_table,
)
from tests.support.failures import stopped_at_commit
from tests.support.results import (
    to_multiset,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

MARCH = DocketRange(date(2020, 3, 1), date(2020, 3, 31), ["104", "170"])
NON_EVICTION_HTML = case_html(
    "MONEY",
    [("PLAINTIFF", "PRIVATE A", ""), ("DEFENDANT", "PRIVATE B", "")],
    title="PRIVATE",
)
CASE_PAGES = [
    case_page(1, "A"),
    case_page(2, "A", room="170"),
    case_page(3, "failed"),
    case_page(4, "failed", html=""),
    case_page(5, "money", html=NON_EVICTION_HTML),
    case_page(6, "unlisted"),
    case_page(7, "april", hearing_date="2020-04-01"),
]


@pytest.fixture
def dockets(spark):
    pages = [
        docket_page(1, "A", "A", "failed", "money", "missing"),
        docket_page(2, "A", room="170"),
        docket_page(3, "april", hearing_date="2020-04-01"),
        docket_page(4),
        docket_page(5, html=None),
    ]
    return table(spark, "docket_pages", pages)


def test_daily_run_is_atomic_and_idempotent(spark, store, dockets):
    pages = table(spark, "case_pages", CASE_PAGES)
    stored = [sheet_row(1, "A", hearing_date="2020-02-02", outreach="called")]
    ingest.import_sheet(table(spark, "stored_cases", stored), store, "monday")
    with stopped_at_commit():
        daily.run_daily(dockets, pages, MARCH, store)
    assert backups.BACKUPS not in Snapshot(spark, store)

    daily.run_daily(dockets, pages, MARCH, store)
    published = daily.run_daily(dockets, pages, MARCH, store)
    assert collect_sorted_tuples(
        published.read(ingest.ALL_CASES),
        "case_number",
        "room",
        "num_hearings",
        "outreach",
    ) == [("A", "170", 2, "called")]
    assert collect_sorted_tuples(
        published.read(ingest.MONTHLY_TOTALS), "hearing_month", "num_fed_hearings"
    ) == [(3, 1)]
    assert collect_sorted_tuples(
        backups.read_backups(published), "case_number", "room"
    ) == [("A", "104"), ("A", "170")]
    assert collect_sorted_tuples(
        published.read(daily.ERRORS), "case_number", "reason"
    ) == [
        ("failed", "no_content"),
        ("missing", "missing_page"),
    ]
    assert "PRIVATE" not in str(
        [collect_dicts(published.read(name)) for name in published]
    )

    refetched = table(spark, "case_pages", [*CASE_PAGES, case_page(8, "missing")])
    published = daily.run_daily(dockets, refetched, MARCH, store)
    assert collect_sorted_tuples(published.read(ingest.ALL_CASES), "case_number") == [
        ("A",),
        ("missing",),
    ]


def test_backups_preserve_special_characters_and_rerun_overwrites_only_affected_dockets(
    spark, store
):
    def write_backups(*rows):
        return daily.publish_backups(
            derive_columns(table(spark, "case_records", rows)), store
        )

    special_chars = ' a, "b"\r\nc\\ 😀 '
    write_backups(
        record(1, room="007", case_title=special_chars),
        record(2, room=None),
        record(3),
        record(4),
    )
    published = write_backups(record(5, case_title="again"))
    assert collect_sorted_tuples(
        backups.read_backups(published).fillna(""), "room", "case_title"
    ) == [
        ("", "OAK V DOE"),
        ("007", special_chars),
        ("104", "again"),
    ]
    assert collect_sorted_tuples(
        backups.read_backups(published, ("2020-03-03", "007")), "case_title"
    ) == [(special_chars,)]

    [file] = Path(store).rglob("docket_room=007/*.csv")
    replayed = backups.parse_backup_rows(backups.read_whole_files(spark, str(file)))
    assert collect_sorted_tuples(
        replayed, "hearing_date", "case_title", "needs_derive"
    ) == [("2020-03-03", special_chars, False)]


def test_archive_contains_all_pages_of_eviction_cases_only(spark, store):
    refetched = [
        case_page(8, "money", html=None),
        case_page(9, "A", html=NON_EVICTION_HTML),
    ]
    pages = table(spark, "case_pages", CASE_PAGES + refetched)
    archive = housekeeping.archive_eviction_pages(pages, store).read(
        housekeeping.ARCHIVE
    )
    assert to_multiset(archive) == to_multiset(pages.filter("case_number != 'money'"))
    assert collect_sorted_tuples(housekeeping.summarize_archive(pages, archive)) == [
        ("2020-03-03", 7, 2, 1)
    ]


def test_date_filter_is_pushed_down_and_matches_mixed_date_formats(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    days = [
        "2020-03-03",
        "3/3/20",
        " 2020-03-03 ",
        "2020-03-03 23:59:59",
        "2020-03-04",
        "3/2/20",
    ]
    write_table(
        tmp_path,
        "docket_pages",
        [docket_page(page_id, hearing_date=day) for page_id, day in enumerate(days)],
    )
    single_day_range = DocketRange(date(2020, 3, 3), date(2020, 3, 3))
    pages = read_table(spark, str(tmp_path), "docket_pages").filter(
        single_day_range.covers_page()
    )
    pushed_filters = (
        "GreaterThanOrEqual(hearing_date,2020-03-03),LessThan(hearing_date,2020-03-04)"
    )
    assert pushed_filters in get_physical_plan(pages).split("PushedFilters")[1]
    assert collect_sorted_tuples(pages, "page_id") == [(0,), (1,), (2,), (3,)]
