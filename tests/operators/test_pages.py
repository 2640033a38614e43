"""Tests for docket, case, county and terminal pages. All pages are synthetic; some are deliberately malformed."""

from datetime import date

import pytest

from docketry.operators import case_pages, county, dockets, fetches, terminal
from tests.support.builders import (
    PARTIES,
    case_html,
    case_page,
    county_page,
    docket_page,
    table,
    terminal_page,
)
from tests.support.results import (
    collect_by_key,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_parsing_preserves_party_order_and_sorts_actions_by_date_string(spark):
    parties = [
        ("DEFENDANT", "ROE", ""),
        ("PLAINTIFF", "A & B", "LEE"),
        ("WITNESS", "X", ""),
        ("DEFENDANT", "DOE", ""),
    ]
    actions = [
        ("12/30/2019", "Filed", "Done"),
        ("01/02/2020", "Z", ""),
        ("ragged",),
        ("01/02/2020", "A", ""),
    ]
    pages = table(
        spark, "case_pages", [case_page(1, html=case_html("MONEY", parties, actions))]
    )
    parsed = collect_by_key(case_pages.parse_pages(pages))["20C1"]
    assert (parsed["reason"], parsed["case_type"], parsed["total_amount"]) == (
        None,
        "MONEY",
        "$900.00",
    )
    assert (parsed["plaintiff"], parsed["defendant"], parsed["defendant_attorney"]) == (
        "A & B",
        "ROE| DOE",
        ", ",
    )
    assert (
        parsed["action_history"]
        == "01/02/2020|Z|, 01/02/2020|A|, 12/30/2019|Filed|Done"
    )


def test_reports_reason_for_each_parse_failure(spark):
    expected = [
        (None, "no_content"),
        ('<p class="status">Busy</p>', "no_status_table"),
        ('<table class="status"></table>' + case_html(), "no_status_table"),
        (case_html(parties=()).replace("Total:", "Type:"), "repeated_label"),
        (case_html(parties=()), "no_plaintiff"),
        (case_html(parties=PARTIES[:1]), "no_defendant"),
        (case_html(actions=[("ragged",)]), "no_actions"),
        (case_html().replace("Total:", "Sum:"), None),
    ]
    pages = table(
        spark,
        "case_pages",
        [case_page(page_id, html=html) for page_id, (html, _) in enumerate(expected)],
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            case_pages.parse_pages(pages), "page_id", "reason"
        )
    ]
    assert reasons == [reason for _, reason in expected]


def test_filtering_parsed_pages_does_not_reparse(spark):
    parsed = case_pages.parse_pages(table(spark, "case_pages", [case_page(1)]))
    assert get_physical_plan(case_pages.select_case_records(parsed)).count(
        "regexp_extract"
    ) == get_physical_plan(parsed).count("regexp_extract")


def test_requests_are_unique_per_case_date_and_room_and_match_latest_page(spark):
    docket_rows = [
        docket_page(1, "A", "A", "", "B"),
        docket_page(2, "A", hearing_date="3/3/20"),
        docket_page(3, html=None),
    ]
    case_rows = [
        case_page(1, "A"),
        case_page(2, "A", html=None),
        case_page(3, "B", room="170"),
    ]
    requests = dockets.build_case_requests(table(spark, "docket_pages", docket_rows))
    result = dockets.with_latest_page_id(
        requests, table(spark, "case_pages", case_rows)
    )
    assert collect_sorted_tuples(
        result, "request_key", "num_lines", "case_page_id"
    ) == [
        ("casenumber=A&date=2020-03-03&room=104", 3, 2),
        ("casenumber=B&date=2020-03-03&room=104", 1, None),
    ]


def test_coverage_distinguishes_missing_from_empty_dockets(spark):
    pages = table(
        spark,
        "docket_pages",
        [docket_page(1, "A"), docket_page(2, "", hearing_date="2020-03-04")],
    )
    result = dockets.compute_docket_coverage(
        pages, dockets.DocketRange(date(2020, 3, 3), date(2020, 3, 5), ["104"])
    )
    assert [
        coverage
        for _, coverage in collect_sorted_tuples(result, "hearing_date", "coverage")
    ] == ["listed", "no_cases", "missing"]


def test_docket_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        dockets.DocketRange(date(2020, 3, 3), date(2020, 3, 2))


def test_county_docket_aggregates_distinct_values_per_case(spark):
    lines = [
        ("3/3/2020", "b", "C1", "FED Hearing"),
        ("3/3/2020", " a\n", " C1 ", "FED  Hearing"),
        ("", "b", "C1", "FED Hearing"),
        ("3/4/2020", "c", "C1", "fed hearing"),
        ("3/4/2020", "d", "", "FED Hearing"),
    ]
    docket = county.build_eviction_docket(
        table(spark, "county_pages", [county_page(1, *lines)])
    )
    assert collect_sorted_tuples(
        docket, "hearing_dates", "party_names", "divisions"
    ) == [("3/3/2020", "a; b", None)]


def test_terminal_parties_come_from_latest_page_with_parties(spark):
    rows = [
        terminal_page(1, "C112020C5", ("OLD", "Plaintiff")),
        terminal_page(
            2,
            "C112020C5",
            ("ROE", "Defendant"),
            ("", "Defendant"),
            ("DOE", "Defendant"),
        ),
        terminal_page(3, "C112020C5", html=""),
        terminal_page(4, "C112020C6", html="Busy"),
    ]
    pages = table(spark, "terminal_pages", rows)
    assert collect_sorted_tuples(terminal.case_parties(pages)) == [
        ("C112020C5", 2, "11/C/2020/C/5", None, "ROE; DOE")
    ]

    requested_cases = table(
        spark,
        "terminal_pages",
        [{"case_number": f"C112020C{serial}"} for serial in ("5", "6", "7", "x")],
    )
    assert collect_sorted_tuples(
        terminal.build_lookup_requests(requested_cases, pages),
        "lookup_path",
        "num_attempts",
    ) == [
        ("11/C/2020/C/6", 1),
        ("11/C/2020/C/7", 0),
    ]


def test_only_requests_whose_latest_fetch_failed_are_queued(spark):
    rows = [
        docket_page(1, html=None),
        docket_page(2),
        docket_page(3, room="170"),
        docket_page(4, room="170", html="Busy", scraped_on="2020-03-09"),
    ]
    assert collect_sorted_tuples(
        fetches.find_failed_requests(docket_pages=table(spark, "docket_pages", rows))
    ) == [
        (
            "docket_pages",
            "date=2020-03-03&room=170",
            2,
            1,
            "2020-03-09",
            "2020-03-03",
            "no_tables",
        )
    ]


def test_renamed_column_is_reported_as_new_layout(spark):
    renamed = case_page(
        2, html=case_html().replace("Attorney Name", "Counsel"), scraped_on="2020-04-01"
    )
    empty_sources = table(spark, "county_pages", []), table(spark, "terminal_pages", [])
    layouts = fetches.audit_table_layouts(
        table(spark, "case_pages", [case_page(1), renamed]), *empty_sources
    )
    assert collect_sorted_tuples(
        layouts, "page_part", "first_seen", "num_pages", "missing_headings"
    ) == [
        ("actions", "2020-03-03", 2, []),
        ("party", "2020-03-03", 1, []),
        ("party", "2020-04-01", 1, ["Attorney Name"]),
    ]
