"""Compare sketch estimates with exact values computed in plain Python."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from docketry.analytics import estimates
from tests.support import models
from tests.support.builders import action, record, table
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import collect_by_key, collect_sorted_tuples


@pytest.fixture(scope="module")
def records():
    """Return edge-case rows plus enough distinct synthetic names to put the sketches in estimation mode."""
    rng = random.Random(17)
    landlords = ["BIG"] * 300 + ["JUST ENOUGH"] * 11 + ["TOO FEW"] * 4 + [None] * 685
    synthetic_records = [
        record(
            i,
            hearing_date=f"{rng.randint(1, 3)}/1/2020",
            plaintiff=landlords[i % 1000] or f"SMALL {i}",
            defendant=f"T{rng.randrange(50_000)}| ALL OTHER OCCUPANTS",
        )
        for i in range(60_000)
    ]
    return synthetic_records + generate_edge_case_tables()["case_records"]


@pytest.fixture(scope="module")
def hearings(records):
    return [
        (models.parse_timestamp(row["hearing_date"]), row)
        for row in records
        if models.is_eviction_hearing(row)
    ]


def test_distinct_tenant_estimates_are_within_three_percent(spark, records, hearings):
    row_counts, tenants = Counter(), defaultdict(set)
    for day, row in hearings:
        if tenant_codes := set(
            map(models.code, (row["defendant"] or "").split("|"))
        ) - {"", "ALLOTHEROCCUPANTS"}:
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                row_counts[period] += 1
                tenants[period] |= tenant_codes
    assert collect_sorted_tuples(
        estimates.estimate_distinct_tenants(table(spark, "case_records", records))
    ) == [
        (period, row_counts[period], pytest.approx(len(tenants[period]), rel=0.03))
        for period in sorted(row_counts)
    ]


def test_frequent_plaintiffs_include_all_above_threshold_and_none_far_below(
    spark, records, hearings
):
    plaintiff_keys = [
        (day.year, code)
        for day, row in hearings
        if (code := models.code(row["plaintiff"]))
    ]
    exact_counts = Counter(plaintiff_keys)
    year_totals = Counter(year for year, _ in plaintiff_keys)
    actual = collect_sorted_tuples(
        estimates.find_frequent_plaintiffs(table(spark, "case_records", records))
    )

    assert {row[:2] for row in actual} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * year_totals[key[0]]
    }
    assert (2020, "JUSTENOUGH") in {row[:2] for row in actual}
    for year, code, estimate, year_records in actual:
        assert year_records == year_totals[year]
        assert exact_counts[year, code] >= 0.005 * year_records
        assert abs(estimate - exact_counts[year, code]) <= 0.001 * year_records


def test_days_to_writ_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(19)
    rows = [action(0, None, None, None), action(1, "undated", "TBD", "Complaint Filed")]
    days_by_period = defaultdict(list)
    for i in range(15_000):
        filing_date, days = (
            date(2020, rng.choice([1] * 200 + [2]), 5),
            int(rng.expovariate(1 / 400)) - 5,
        )
        writ = action(
            i, f"C{i}", str(filing_date + timedelta(days)), "writ of restitution"
        )
        rows += [action(i, f"C{i}", str(filing_date), "Complaint Filed"), writ, writ]
        if days >= 0:
            days_by_period[f"{filing_date:%Y-%m}"].append(days)
            days_by_period["all"].append(days)

    actual = collect_by_key(
        estimates.days_to_writ(table(spark, "case_actions", rows)), "period"
    )
    assert {period: row["num_cases"] for period, row in actual.items()} == {
        p: len(days) for p, days in days_by_period.items()
    }
    for period, days in days_by_period.items():
        for percentile in (25, 50, 75, 95):
            estimate = actual[period][f"p{percentile}_days"]
            ranks = [
                rank for rank, value in enumerate(sorted(days), 1) if value == estimate
            ]
            assert (
                min(abs(rank - percentile / 100 * len(days)) for rank in ranks)
                <= 0.001 * len(days) + 1
            )
