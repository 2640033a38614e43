import json
from pathlib import Path

from docketry.plans import counties, exports
from docketry.schema import CASE_COLUMNS
from tests.support.builders import county_page, record, table, terminal_page
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import to_multiset, collect_sorted_tuples


def read_request_bodies(folder: Path) -> list[list[dict]]:
    lines = [
        line
        for file in sorted(folder.glob("*.txt"))
        for line in file.read_bytes().splitlines()
    ]
    return [
        [element["fields"] for element in json.loads(line)["records"]] for line in lines
    ]


def hearing_row(case_number: str) -> tuple[str, ...]:
    return "3/3/2020", "DOE", case_number, "FED Hearing"


def test_export_writes_all_records_in_order_and_overwrites_previous_run(
    spark, store, as_if_large
):
    rows = [record(3 * i, f"C{i}", room=None, case_title='"é"\n\\') for i in range(47)]
    exports.export_records(table(spark, "case_records", [record(1, "earlier")]), store)
    snapshot = exports.export_records(
        table(spark, "case_records", [*rows[::-1], record(4, case_type="MONEY")]), store
    )

    [folder] = snapshot.folders(exports.BODIES)
    bodies = read_request_bodies(Path(folder))
    assert list(map(len, bodies)) == [10, 10, 10, 10, 7]
    assert sum(bodies, []) == [
        {name: row[name] for name in CASE_COLUMNS} for row in rows
    ]


def test_county_export_partitions_by_endpoint_and_reports_missing_endpoints(
    spark, store
):
    pages = [
        county_page(1, hearing_row("C2"), hearing_row("C1"), hearing_row("C3")),
        county_page(2, hearing_row("C4"), county="Fir"),
        county_page(3, hearing_row("C5"), county="Yew"),
    ]
    county_rows = [
        {"county": "Elm", "endpoint_id": "east"},
        {"county": "Fir", "endpoint_id": "west"},
        {"county": "Yew"},
    ]
    inputs = table(spark, "county_pages", pages), table(spark, "counties", county_rows)
    snapshot = exports.export_county_dockets(*inputs, store, size=2)

    def read_case_numbers(endpoint: str) -> list[list[str]]:
        folder = Path(snapshot.folders(exports.BODIES)[0], f"endpoint={endpoint}")
        return [
            [fields["case_number"] for fields in body]
            for body in read_request_bodies(folder)
        ]

    assert (read_case_numbers("east"), read_case_numbers("west")) == (
        [["C1", "C2"], ["C3"]],
        [["C4"]],
    )
    assert collect_sorted_tuples(snapshot.read(exports.WITHOUT_ENDPOINT)) == [
        ("Yew", 3, "C5")
    ]


def test_publish_county_docket_filters_by_county_and_reports_unparseable_pages(
    spark, store
):
    pages = [
        county_page(1, hearing_row("C1")),
        county_page(2, html=None),
        county_page(3, ("C2",), header=["Case #"]),
        county_page(4, hearing_row("C3"), county="Fir"),
    ]
    snapshot = counties.publish_county_docket(
        table(spark, "county_pages", pages), store, only_county="Elm"
    )
    assert collect_sorted_tuples(
        snapshot.read(counties.COUNTY_DOCKET), "case_number"
    ) == [("C1",)]
    assert collect_sorted_tuples(
        snapshot.read(counties.COUNTY_PAGE_PROBLEMS), "page_id", "problem"
    ) == [
        (2, "no_docket_table"),
        (3, "no_hearing_type_column"),
    ]


def test_incremental_county_upserts_match_full_load(spark, tmp_path):
    pages = generate_edge_case_tables()["county_pages"]
    full_load = counties.upsert_county_cases(
        table(spark, "county_pages", pages), str(tmp_path / "once")
    )
    for batch in (pages[30:], pages[10:35], pages):
        incremental = counties.upsert_county_cases(
            table(spark, "county_pages", batch), str(tmp_path / "parts")
        )
    expected_df = counties.read_county_cases(full_load)
    assert to_multiset(counties.read_county_cases(incremental)) == to_multiset(
        expected_df
    )
    assert (
        to_multiset(counties.read_county_cases(incremental, "Fir/Ash"))
        == to_multiset(expected_df.filter("county = 'Fir/Ash'"))
        != {}
    )


def test_reports_invalid_terminal_pages(spark, store):
    pages = [
        terminal_page(1, "C112020C5"),
        terminal_page(2, "C11"),
        terminal_page(3, "C112020C6", html="Busy"),
    ]
    snapshot = counties.publish_terminal_parties(
        table(spark, "terminal_pages", pages), store
    )
    assert collect_sorted_tuples(
        snapshot.read(counties.TERMINAL_PAGE_PROBLEMS), "page_id", "problem"
    ) == [
        (2, "malformed_case_number"),
        (3, "no_party_table"),
    ]
