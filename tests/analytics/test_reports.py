"""Test each report on an example small enough to verify by hand. All names are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from docketry.analytics import caseload, landlords, networks, revisions, timelines
from tests.support.builders import EVICTED_HISTORY, action, record, sheet_row, table
from tests.support.results import collect_sorted_tuples

FILING = "Complaint Filed"
WRIT = "Writ of Restitution"
DISMISSAL = "Dismissed With Prejudice"


def march(day: int) -> date:
    return date(2020, 3, day)


def cases(spark, *overrides: dict):
    rows = [sheet_row(i, f"C{i}", **fields) for i, fields in enumerate(overrides)]
    return caseload.get_latest_cases(table(spark, "stored_cases", rows))


def log(spark, **events: dict[int, str]):
    """Build ``case_actions`` from each case's actions keyed by day of March 2020, all scraped on March 6."""
    rows = [
        (case, str(march(day)), description)
        for case, actions in events.items()
        for day, description in actions.items()
    ]
    return table(
        spark,
        "case_actions",
        [action(i, *row, scraped_on="2020-03-06") for i, row in enumerate(rows)],
    )


def make_plaintiffs(spark, **names: list[str]):
    rows = [
        {"case_number": case, "party_name": name}
        for case in names
        for name in names[case]
    ]
    return table(
        spark, "case_parties", [row | {"party_type": "PLAINTIFF"} for row in rows]
    )


def test_weekly_trend_includes_weeks_without_cases(spark):
    trend = caseload.weekly_trend(
        cases(spark, {"evicted_flag": "true"}, {}, {"hearing_date": "2020-03-22"})
    )
    assert collect_sorted_tuples(
        trend, "week_start", "num_cases", "avg_cases_4w", "evictions_to_date"
    ) == [
        (march(2), 2, 2.0, 1),
        (march(9), 0, 1.0, 1),
        (march(16), 1, 1.0, 1),
    ]


def test_claim_quantiles_are_not_interpolated(spark):
    claims = cases(
        spark,
        *[
            {"total_amount": text}
            for text in ("$1,000", "10", "10", "20.5", "N/A", "($5)")
        ],
    )
    assert collect_sorted_tuples(caseload.summarize_claim_amounts(claims)) == [
        (march(1), 6, 4, Decimal("1040.5"), 10, 1000)
    ]


def test_outreach_list_includes_only_named_tenants_without_attorney_or_prior_outreach(
    spark,
):
    eligible_case = {
        "defendant": " Roe, Bo| ROE BO| ALL OTHER OCCUPANTS",
        "defendant_attorney": ", ",
    }
    cases_df = cases(
        spark,
        eligible_case,
        {"outreach": "called"},
        {"defendant_attorney": "KIM"},
        {"hearing_date": "2/2/20"},
    )
    assert collect_sorted_tuples(
        caseload.build_outreach_list(cases_df, march(1)), "defendant_name", "days_until"
    ) == [("Roe, Bo", 2)]


def test_evictor_ranking_uses_most_frequent_spelling(spark):
    outcomes = [
        ("Oak", "true"),
        ("OAK.", "true"),
        ("Oak", "true"),
        ("ELM", "true"),
        ("FIR", "false"),
    ]
    cases_df = cases(
        spark, *[{"plaintiff": name, "evicted_flag": flag} for name, flag in outcomes]
    )
    assert collect_sorted_tuples(
        landlords.rank_evictors(cases_df),
        "evictor_rank",
        "plaintiff_name",
        "cumulative_share",
    ) == [
        (1, "Oak", 0.75),
        (2, "ELM", 1.0),
        (3, "FIR", 1.0),
    ]


def test_household_cases_are_grouped_transitively_by_shared_members(spark):
    tenants = [
        {"defendant": "ANN"},
        {"defendant": "ANN| BO"},
        {"defendant": "BO| CY", "hearing_date": "1/1/20"},
    ]
    cases_df = cases(spark, *tenants, {"defendant": "CY", "plaintiff": "ELM"})
    assert collect_sorted_tuples(networks.group_cases_by_household(cases_df)) == [
        ("C0", "C2", 2, 3),
        ("C1", "C2", 3, 3),
        ("C2", "C2", 1, 3),
        ("C3", "C3", 1, 1),
    ]


def test_typos_are_clustered_transitively_only_for_long_names(spark):
    plaintiffs = make_plaintiffs(
        spark, A=["OAK FLATS LLC", "OAK FLATZ LLC"], B=["OAK FLATZ LC", "OAK FLATZ L"]
    )
    assert collect_sorted_tuples(
        networks.cluster_plaintiff_names(plaintiffs),
        "plaintiff_code",
        "cluster_code",
        "cluster_cases",
    ) == [
        ("OAKFLATSLLC", "OAKFLATSLLC", 2),
        ("OAKFLATZL", "OAKFLATZL", 1),
        ("OAKFLATZLC", "OAKFLATSLLC", 2),
        ("OAKFLATZLLC", "OAKFLATSLLC", 2),
    ]


def test_backlog_never_resolves_case_before_filing_date(spark):
    actions = log(
        spark, A={1: FILING, 4: WRIT}, B={1: FILING}, C={1: DISMISSAL, 2: FILING}
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(timelines.compute_daily_backlog(actions))
    ] == [(2, 0, 2), (1, 1, 2), (0, 0, 2), (0, 1, 1)]


def test_writ_survival_censors_cases_at_end_of_observation(spark):
    actions = log(
        spark,
        A={1: FILING, 2: WRIT},
        B={4: FILING},
        C={1: FILING, 4: WRIT},
        D={1: FILING},
    )
    curve = timelines.estimate_writ_survival(actions, make_plaintiffs(spark))
    assert collect_sorted_tuples(curve, "duration_days", "num_at_risk", "survival") == [
        (1, 4, 0.75),
        (2, 3, 0.75),
        (3, 2, 0.375),
        (5, 1, 0.375),
    ]


def test_judgment_counts_as_default_unless_tenant_responded_first(spark):
    judgment = "Judgment for Possession"
    answer = "Answer Filed"
    actions = log(
        spark,
        silent={1: FILING, 3: judgment, 5: WRIT},
        late={1: FILING, 3: judgment, 4: answer},
        heard={1: FILING, 2: answer, 3: judgment, 5: WRIT},
        pending={1: FILING},
    )
    assert collect_sorted_tuples(timelines.summarize_default_judgments(actions)) == [
        (march(1), 4, 3, 2, 1, pytest.approx(2 / 3))
    ]


def test_reverting_to_earlier_values_creates_new_version(spark):
    rows = [record(day, scraped_on=str(march(day))) for day in (1, 2, 4, 6)]
    rows[2]["action_history"] = EVICTED_HISTORY
    versions = revisions.build_outcome_versions(table(spark, "case_records", rows))
    assert collect_sorted_tuples(
        versions,
        "version_no",
        "evicted_flag",
        "valid_from",
        "valid_to",
        "num_scrape_days",
    ) == [
        (1, False, march(1), march(4), 2),
        (2, True, march(4), march(6), 1),
        (3, False, march(6), None, 1),
    ]


def test_continued_case_moves_to_new_month_and_stale_batch_does_not_revert_it(spark):
    rows = [
        record(1),
        record(2, batch_no=2, hearing_date="2020-05-05"),
        record(3, batch_no=3),
    ]
    totals_df = revisions.monthly_totals_by_batch(table(spark, "case_records", rows))
    assert collect_sorted_tuples(totals_df, "as_of_batch", "month_start") == [
        (1, march(1)),
        (2, date(2020, 5, 1)),
        (3, date(2020, 5, 1)),
    ]
