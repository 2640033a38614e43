from datetime import date

from docketry.analytics.caseload import get_latest_cases
from docketry.plans import counties
from tests.support.builders import county_page, sheet_row, table, terminal_page
from tests.support.results import collect_sorted_tuples


def test_publish_region_combines_city_and_county_cases_and_overwrites_on_rerun(
    spark, store
):
    sheet = [
        sheet_row(1, "A", defendant="DOE, ANN| ALL OTHER OCCUPANTS| DOE, ANN"),
        sheet_row(2, "B", plaintiff="-"),
    ]
    docket = [
        ("3/9/20", "", "A", "FED Hearing"),
        ("12/1/19", "", "A", "FED Hearing"),
        ("TBD", "", "C", "FED Hearing"),
    ]
    parties = [
        ("Oak Flats, LLC", "Plaintiff"),
        ("ROE, BO", "Defendant"),
        ("ROE, CY", "Defendant"),
    ]
    inputs = (
        get_latest_cases(table(spark, "stored_cases", sheet)),
        table(
            spark,
            "county_pages",
            [county_page(1, *docket), county_page(2, *docket[1:])],
        ),
        table(spark, "terminal_pages", [terminal_page(1, "A", *parties)]),
    )
    for _ in range(2):
        snapshot = counties.publish_region(*inputs, store)

    columns = (
        "county",
        "case_number",
        "hearing_date",
        "defendants",
        "evicted_flag",
        "plaintiff_courts",
    )
    assert collect_sorted_tuples(counties.read_region(snapshot), *columns) == [
        ("", "A", date(2020, 3, 3), ["DOE, ANN", "DOE, ANN"], False, 2),
        ("", "B", date(2020, 3, 3), ["DOE, ANN"], False, None),
        ("Elm", "A", date(2020, 3, 9), ["ROE, BO", "ROE, CY"], None, 2),
        ("Elm", "C", None, [], None, None),
    ]
    assert collect_sorted_tuples(
        counties.read_region(snapshot, ("city", "")), "case_number"
    ) == [("A",), ("B",)]
