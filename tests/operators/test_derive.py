from datetime import date

import pytest

from docketry.operators import totals
from docketry.operators.derive import derive_columns, get_flagged_hearings
from docketry.schema import EXTRA_COLUMNS
from tests.support.builders import (
    EVICTED_HISTORY,
    FILED,
    DISMISSED_HISTORY,
    record,
    table,
)
from tests.support.results import to_multiset, collect_sorted_tuples


@pytest.fixture
def records(spark):
    rows = [
        record(1, action_history=EVICTED_HISTORY),
        record(2, hearing_date="3/3/20 1:00 PM", action_history=None),
        record(3, hearing_date="2021-01-01", action_history=DISMISSED_HISTORY),
        record(4, case_type="fed"),
        record(5, "nan"),
        record(6, None),
        record(7, hearing_date="########"),
    ]
    return table(spark, "case_records", rows)


def test_adds_derived_columns_to_eviction_hearings(records):
    assert collect_sorted_tuples(
        derive_columns(records), "record_id", *EXTRA_COLUMNS
    ) == [
        (1, 2020, 3, 10, True, True, 2),
        (2, 2020, 3, 10, False, False, 2),
        (3, 2021, 1, 53, True, False, 1),
    ]


def test_derive_columns_is_idempotent(records):
    derived = derive_columns(records.drop("record_id"))
    assert to_multiset(derive_columns(derived)) == to_multiset(derived)


def test_missing_scrape_date_defaults_to_run_date(records):
    assert set(
        collect_sorted_tuples(
            derive_columns(records.drop("scraped_on"), date(2022, 4, 1)), "scraped_on"
        )
    ) == {("2022-04-01",)}
    with pytest.raises(ValueError, match="run_date"):
        derive_columns(records.drop("scraped_on"))


def test_weekly_and_iso_weekly_totals_differ_at_year_boundary(spark):
    days = ["2019-01-02", "2019-12-30", "2020-12-31", "2021-01-01"]
    cases = get_flagged_hearings(
        table(spark, "case_records", [record(1, hearing_date=day) for day in days])
    )
    first_week = date(2018, 12, 31)
    second_week = date(2019, 12, 30)
    third_week = date(2020, 12, 28)
    assert collect_sorted_tuples(
        totals.weekly_totals(cases), "week_start", "num_fed_hearings"
    ) == [(first_week, 2), (third_week, 1), (third_week, 1)]
    assert collect_sorted_tuples(
        totals.iso_weekly_totals(cases),
        "week_start",
        "iso_year",
        "iso_week",
        "num_fed_hearings",
    ) == [
        (first_week, 2019, 1, 1),
        (second_week, 2020, 1, 1),
        (third_week, 2020, 53, 2),
    ]


def test_rates_use_total_hearings_as_denominator(spark):
    histories = [EVICTED_HISTORY] * 3 + [DISMISSED_HISTORY] + [FILED] * 4
    cases = get_flagged_hearings(
        table(
            spark,
            "case_records",
            [record(1, action_history=history) for history in histories],
        )
    )
    assert collect_sorted_tuples(totals.monthly_totals(cases)) == [
        (2020, 3, 8, 4, 3, 0.375, 0.5, 0.125)
    ]
