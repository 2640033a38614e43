"""Test built-in queries on small inputs against hand-computed results. All names and pages are synthetic."""

from datetime import date

import pytest

from docketry.queries.catalog import QUERIES
from docketry.schema import INPUT_SCHEMAS
from tests.support.builders import (
    DAY,
    action,
    case,
    case_html,
    case_page,
    county_page,
    csv_text,
    docket_page,
    html_table,
    record,
    sheet_row,
    terminal_page,
    write_table,
)
from tests.support.results import collect_sorted_tuples

WRIT = "Writ of Restitution"
DISMISSAL = "Dismissed With Prejudice"
FED = "FED Hearing"


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for name in INPUT_SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return collect_sorted_tuples(
            QUERIES[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def party(
    party_id: int, case_number: str, role: str, name: str, attorney: str = "", **values
) -> dict:
    row = {
        "case_number": case_number,
        "party_type": role,
        "party_name": name,
        "attorney_name": attorney,
    }
    return {"party_id": party_id, "scrape_id": 1, "scraped_on": DAY} | row | values


def history_page(
    page_id: int, case_number: str, *events: tuple[str, str], header=("Date", "Event")
) -> dict:
    return terminal_page(
        page_id, case_number, html=html_table('id="caseHistoryTable"', header, *events)
    )


def test_vacated_hearings_are_deduplicated_across_docket_fetches(ask):
    vacated_pages = [
        docket_page(page_id, "", "", "", disposition="VACATED") for page_id in (1, 2)
    ]
    pages = [
        *vacated_pages,
        docket_page(3, "A", "A", disposition="Held"),
        docket_page(4, "A", ""),
    ]
    assert ask(
        "docket_dispositions",
        "disposition",
        "num_hearings",
        "month_share",
        docket_pages=pages,
    ) == [
        ("HELD", 1, 0.25),
        ("VACATED", 3, 0.75),
    ]


def test_case_deduplication_preserves_all_distinct_notes(ask):
    notes = ["flyer left", " ", "door knock", "flyer left"]
    sheet = [
        *[sheet_row(i, outreach=note) for i, note in enumerate(notes)],
        sheet_row(9, "B", remarks="x"),
    ]
    assert ask(
        "deduplicated_sheet", "row_id", "outreach", "remarks", stored_cases=sheet
    ) == [
        (0, "flyer left; door knock", ""),
        (9, "", "x"),
    ]


def test_failed_county_fetch_is_resolved_only_by_page_from_same_week(ask):
    fetches = [("2020-03-01", None), ("2020-03-07", "Busy"), ("2020-03-09", "<table>")]
    pages = [
        county_page(page_id, scraped_on=day, html=html)
        for page_id, (day, html) in enumerate(fetches)
    ]
    truncated_pages = [case_page(1, html=case_html(actions=()))]
    assert ask(
        "refetch_queue",
        "request_key",
        "reason",
        county_pages=pages,
        case_pages=truncated_pages,
    ) == [
        ("casenumber=20C1&date=2020-03-03&room=104", "no_actions"),
        ("county=Elm&location=Elm Hall&week=2020-03-02", "no_content"),
    ]


def test_event_heading_is_required_and_duration_is_optional(ask):
    tables = {
        "county_pages": [county_page(1)],
        "terminal_pages": [history_page(1, "A", header=("Date", "Entry"))],
    }
    assert ask(
        "page_table_layouts",
        "page_part",
        "missing_headings",
        "missing_optional_headings",
        **tables,
    ) == [
        ("caseHistoryTable", ["Event"], []),
        ("dockettable", [], ["Time", "Duration", "Location", "Division"]),
    ]


def test_case_records_use_latest_scrape_from_each_log(ask):
    later_scrape = {"scrape_id": 0, "scraped_on": "2020-04-01"}
    actions = [
        action(1, "A", "3/1/20", WRIT),
        action(2, "A", "3/1/20", WRIT, **later_scrape),
    ]
    actions += [action(3, "A", "3/2/20", DISMISSAL, **later_scrape)]
    parties = [
        party(1, "A", "DEFENDANT", "OLD"),
        party(2, "A", "DEFENDANT", "NEW", **later_scrape),
    ]
    parties += [party(3, "B", "DEFENDANT", "BO")]
    columns = "case_number", "defendant", "action_history", "evicted_flag"
    assert ask(
        "case_records_from_logs", *columns, case_actions=actions, case_parties=parties
    ) == [
        ("A", "NEW", f"3/1/20|{WRIT}|, 3/2/20|{DISMISSAL}|", False),
        ("B", "BO", None, False),
    ]


def test_days_to_hearing_is_measured_from_complaint_to_first_hearing(ask):
    docket = [
        county_page(
            1,
            ("3/11/20", "", "A", FED),
            ("3/25/20", "", "A", FED),
            ("3/22/20", "", "B", FED),
        )
    ]
    lookups = [
        history_page(1, "A", ("3/1/20", "Complaint")),
        history_page(2, "B", ("3/2/20", "complaint")),
    ]
    result = ask("county_days_to_hearing", county_pages=docket, terminal_pages=lookups)
    assert result == [("Elm", 2020, 2, 10, 15.0, 20)]


def test_rescheduled_county_case_counts_as_new_only_once(ask):
    rows = [
        ("3/3/20", "", "A", FED),
        ("3/5/20", "", "A", FED),
        ("3/9/20", "", "A", FED),
        ("3/9/20", "", "B", FED),
    ]
    assert ask(
        "county_weekly_cases",
        county_pages=[county_page(1, *rows), county_page(2, *rows)],
    ) == [
        ("Elm", date(2020, 3, 2), 1, 2, 1, 1),
        ("Elm", date(2020, 3, 9), 2, 2, 1, 1),
    ]


def test_action_transitions_ignore_duplicate_rows(ask):
    rows = [
        ("A", "3/1/20", "Filed"),
        ("A", "2020-03-01", "filed"),
        ("A", "3/4/20", "Served"),
    ]
    rows += [
        ("B", "3/1/20", "Filed"),
        ("B", "3/9/20", "Served"),
        ("B", "soon", "Closed"),
    ]
    result = ask(
        "action_transitions",
        case_actions=[action(i, *row) for i, row in enumerate(rows)],
    )
    assert result == [("FILED", "SERVED", 2, 2, 5.5, 8)]


def test_action_log_compaction_keeps_latest_non_null_status(ask):
    scrapes = [("2020-03-01", "Open"), ("2020-03-02", "Done"), ("2020-03-03", None)]
    actions = [
        action(
            i, "A", "3/1/20", "Filed", scrape_id=i, scraped_on=day, act_status=status
        )
        for i, (day, status) in enumerate(scrapes)
    ]
    columns = "latest_status", "first_seen", "last_seen", "num_scrapes"
    assert ask("compact_action_log", *columns, case_actions=actions * 2) == [
        ("Done", "2020-03-01", "2020-03-03", 3)
    ]


def test_reconciliation_previews_backfill_changes(ask):
    tables = {
        "stored_cases": [sheet_row(1, "A"), sheet_row(2, "B"), sheet_row(3, "C")],
        "case_records": [record(1, "A"), record(2, "D")],
        "backup_files": [
            {
                "file_name": "a.csv",
                "csv_text": csv_text([case("B", hearing_date="4/1/20")]),
            }
        ],
    }
    result = ask("source_reconciliation", "case_number", "finding", **tables)
    assert result == [
        ("A", "current"),
        ("B", "behind"),
        ("C", "only_stored"),
        ("D", "not_stored"),
    ]


def test_attorney_outcomes_count_case_with_multiple_clients_once(ask):
    rows = [
        ("A", "OAK", "Lee"),
        ("A", "ELM", "LEE."),
        ("B", "Oak", "lee"),
        ("C", "OAK", ""),
    ]
    parties = [party(i, row[0], "PLAINTIFF", *row[1:]) for i, row in enumerate(rows)]
    result = ask(
        "attorney_outcomes",
        case_parties=parties,
        case_actions=[action(1, "A", "3/1/20", WRIT)],
    )
    assert result == [("PLAINTIFF", "LEE", 2, 2, 1, 1, 0.5)]


def test_portfolio_links_landlords_transitively_through_shared_co_plaintiff(ask):
    rows = [("A", "OAK"), ("A", "YEW"), ("B", "Yew"), ("B", "ELM"), ("C", "FIR")]
    parties = [party(i, row[0], "PLAINTIFF", row[1]) for i, row in enumerate(rows)]
    assert ask(
        "landlord_portfolios",
        case_parties=parties,
        case_actions=[action(1, "A", "3/1/20", WRIT)],
    ) == [
        ("ELM", "ELM", 3, 2, 1),
        ("FIR", "FIR", 1, 1, 0),
        ("OAK", "ELM", 3, 2, 1),
        ("YEW", "ELM", 3, 2, 1),
    ]


def test_serial_filing_requires_two_cases_against_named_tenant(ask):
    sheet = [
        sheet_row(
            1, "A", defendant="DOE, ANN| ALL OTHER OCCUPANTS", evicted_flag="True"
        ),
        sheet_row(
            2,
            "B",
            defendant="Doe Ann| ROE, BO| ALL OTHER OCCUPANTS",
            hearing_date="3/13/20",
        ),
    ]
    result = ask("serial_filings", stored_cases=sheet)
    assert result == [
        ("OAKFLATSLLC", "DOEANN", 2, 1, date(2020, 3, 3), date(2020, 3, 13), 10)
    ]


def test_lenient_case_number_parsing_can_mistake_county_code_for_year(ask):
    pages = [terminal_page(1, "C202019C7"), terminal_page(2, "C112021C8")]
    counties = [{"county_code": "11", "county": "Elm"}]
    result = ask(
        "case_id_parts",
        "case_number",
        "county",
        "readings_agree",
        terminal_pages=pages,
        counties=counties,
    )
    assert result == [("C112021C8", "Elm", True), ("C202019C7", None, False)]


def test_record_linkage_matches_tenant_across_city_and_county(ask):
    sheet = [
        sheet_row(1, "A", defendant="QUILLFEATHER, ODALYS"),
        sheet_row(2, "B", defendant="ROE, BO"),
    ]
    pages = [
        terminal_page(
            1,
            "C112020C1",
            ("Oak Flats LLC", "Plaintiff"),
            ("Quilfeather, Odalys", "Defendant"),
        )
    ]
    columns = "case_number", "num_cases", "in_city_and_county"
    assert ask(
        "tenant_record_linkage", *columns, stored_cases=sheet, terminal_pages=pages
    ) == [
        ("A", 2, True),
        ("B", 1, False),
        ("C112020C1", 2, True),
    ]


def test_record_linkage_deduplicates_manually_entered_cases(ask):
    sheet = [sheet_row(1, "A", defendant="QUILLFEATHER, ODALYS")]
    manual_rows = [
        ("C1", "oak flats llc", "Quil, O"),
        ("C1", "", "odalys quillfeather"),
        (None, "ELM", "ROE, BO"),
    ]
    fields = "lookup_id", "case_number", "plaintiff", "defendant"
    lookups = [dict(zip(fields, (i, *row))) for i, row in enumerate(manual_rows)]
    result = ask(
        "tenant_linkage_with_lookups",
        "case_number",
        "num_cases",
        stored_cases=sheet,
        terminal_lookups=lookups,
    )
    assert result == [("A", 2), ("C1", 2)]
