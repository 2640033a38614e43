"""Evaluate the ML models on held-out data. All names are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from docketry.analytics import risk, segments
from docketry.analytics.caseload import get_latest_cases
from docketry.analytics.forecast import forecast_hearings
from docketry.plans import scoring
from docketry.queries import estimates, shared_sql, streams_sql
from docketry.queries.settings import FORECAST_FROM, SCORED_FROM
from tests.support.builders import record, sheet_row, table
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import (
    collect_by_key,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def area_under_roc(risks, evicted) -> float:
    risks = np.array(risks)
    evicted = np.array(evicted)
    return (np.sign(risks[evicted][:, None] - risks[~evicted]).mean() + 1) / 2


def test_risk_model_trains_only_on_earlier_cases_and_scores_match_after_reload(
    spark, tmp_path, store
):
    rng = random.Random(23)
    rows = []
    for i in range(1000, 4000):
        landlord = rng.choice(["HARSH LLC", "MILD LLC"])
        attorney = rng.choice(["", "KIM"])
        evicted = rng.random() < (0.7 if landlord == "HARSH LLC" else 0.2) * (
            0.3 if attorney else 1
        )
        fields = {
            "plaintiff": landlord,
            "defendant_attorney": attorney,
            "evicted_flag": str(evicted),
        }
        rows.append(sheet_row(i, f"C{i}", hearing_date=f"6/1/{2020 + i % 2}", **fields))
    cases = get_latest_cases(
        table(spark, "stored_cases", rows + generate_edge_case_tables()["stored_cases"])
    )

    published = scoring.train_and_score(
        cases, SCORED_FROM, str(tmp_path / "model"), store
    )
    scores = collect_by_key(published.read(scoring.RISK_SCORES))
    assert all(
        row["hearing_date"] >= SCORED_FROM and 0 < row["risk"] < 1
        for row in scores.values()
    )
    labelled = [
        (row["risk"], row["evicted_flag"])
        for row in scores.values()
        if row["evicted_flag"] is not None
    ]
    [metrics] = collect_dicts(published.read(scoring.RISK_QUALITY))
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(*zip(*labelled)), abs=0.001
    )
    assert metrics["area_under_roc"] > 0.75

    unlabelled = [
        row | {"evicted_flag": "", "action_history": "", "outreach": "called"}
        for row in rows[1:40:2]
    ]
    model = PipelineModel.load(str(tmp_path / "model"))
    rescored = collect_sorted_tuples(
        risk.score(model, get_latest_cases(table(spark, "stored_cases", unlabelled))),
        "case_number",
        "risk",
    )
    assert rescored == [
        (row["case_number"], scores[row["case_number"]]["risk"]) for row in unlabelled
    ]


def test_risk_model_meets_auc_and_calibration_thresholds_on_sample_data(
    spark, sample_data
):
    scores = collect_by_key(
        estimates.eviction_risk_scores(spark, str(sample_data / "sf0.1"))
    )
    cases = run_duckdb_sql(shared_sql.SHEET_CASES, sample_data / "sf0.1").to_pylist()
    holdout = [case for case in cases if case["hearing_date"] >= SCORED_FROM]
    assert scores.keys() == {case["case_number"] for case in holdout}
    labelled = [case for case in holdout if case["evicted_flag"] is not None]
    risks, evicted = zip(
        *[
            (scores[case["case_number"]]["risk"], case["evicted_flag"])
            for case in labelled
        ]
    )
    assert area_under_roc(risks, evicted) >= 0.62
    assert mean(risks) == pytest.approx(mean(evicted), abs=0.05)


def test_forecast_captures_level_and_seasonality_without_data_leakage(spark):
    rows = []
    for week in range(-156, 13):
        day = FORECAST_FROM + timedelta(weeks=week, days=2)
        rows += [
            record(0, f"C{case}", hearing_date=str(day))
            for case in range(20 if day.month >= 10 else 10)
        ] * 2
    rows += [record(0, None), record(0, room=None), record(0, hearing_date="TBD")]
    past_rows = [row for row in rows if row["hearing_date"] < str(FORECAST_FROM)]

    def run_forecast(input_rows):
        forecast_df = forecast_hearings(
            table(spark, "case_records", input_rows),
            FORECAST_FROM,
            rooms=["104", "closed"],
        )
        return collect_sorted_tuples(
            forecast_df, "room", "week_start", "forecast_hearings", "actual_hearings"
        )

    with_future = run_forecast(rows)
    assert [row[2] for row in with_future] == pytest.approx(
        [row[2] for row in run_forecast(past_rows)]
    )
    assert [row[3] for row in with_future] == [20] * 13 + [0] * 13
    assert [row[2] for row in with_future] == pytest.approx(
        [20] * 13 + [0] * 13, rel=0.15
    )


def test_forecast_learns_seasonality_from_full_eight_year_history(spark):
    def forecast_third_week(early_autumn_cases: int) -> float:
        rows = []
        for week in range(-8 * 52, 0):
            day = FORECAST_FROM + timedelta(weeks=week)
            num_cases = early_autumn_cases if week < -5 * 52 and day.month >= 9 else 2
            rows += [
                record(0, f"C{case}", hearing_date=str(day))
                for case in range(num_cases)
                if not -260 <= week < -52
            ]
        forecast_df = forecast_hearings(
            table(spark, "case_records", rows), FORECAST_FROM, weeks=3, rooms=["104"]
        )
        return collect_sorted_tuples(forecast_df, "week_start", "forecast_hearings")[
            -1
        ][1]

    assert forecast_third_week(2) == pytest.approx(2) and forecast_third_week(6) > 2.5


def test_forecast_rejects_non_monday_start_date(spark):
    with pytest.raises(ValueError, match="Monday"):
        forecast_hearings(table(spark, "case_records", []), date(2021, 10, 5))


def test_forecast_mae_is_within_tolerance_of_prior_year_baseline_on_sample_data(
    spark, sample_data
):
    counts = run_duckdb_sql(
        streams_sql.STREAM_WEEKLY_HEARINGS, sample_data / "sf0.1"
    ).to_pylist()
    actual = Counter(
        {(row["room"], row["week_start"]): row["num_hearings"] for row in counts}
    )
    forecasts = collect_sorted_tuples(
        estimates.weekly_hearings_forecast(spark, str(sample_data / "sf0.1"))
    )

    def prior_year_mean(room: str) -> float:
        return mean(
            actual[room, FORECAST_FROM - timedelta(weeks=lag)] for lag in range(1, 53)
        )

    assert [row[2] for row in forecasts] == [actual[row[:2]] for row in forecasts]
    mae = mean(abs(hearings - forecast) for _, _, hearings, forecast in forecasts)
    assert mae <= 1.25 * mean(
        abs(hearings - prior_year_mean(room)) for room, _, hearings, _ in forecasts
    )


def test_segmentation_recovers_synthetic_landlord_clusters(spark):
    rng = random.Random(29)
    centroids = [(4, 0.1, 0.1), (8, 0.9, 0.1), (16, 0.5, 0.9), (500, 0.1, 0.9)]
    profiles = [
        (
            kind,
            num_cases + rng.randint(0, 1),
            eviction_share + rng.uniform(-0.1, 0.1),
            attorney_share + rng.uniform(-0.1, 0.1),
        )
        for kind, (num_cases, eviction_share, attorney_share) in enumerate(centroids)
        for _ in range(40)
    ]
    df = spark.createDataFrame(
        profiles,
        "kind int, num_cases long, eviction_share double, attorney_share double",
    )
    assert set(
        collect_sorted_tuples(segments.segment_landlords(df), "kind", "segment")
    ) == {(kind, kind) for kind in range(4)}


def test_identical_landlord_profiles_share_one_segment(spark):
    rows = [sheet_row(i, f"C{i}", plaintiff=["A", "B", "-"][i % 3]) for i in range(9)]
    profiles = segments.build_landlord_profiles(
        get_latest_cases(table(spark, "stored_cases", [*rows, sheet_row(9)]))
    )
    assert collect_sorted_tuples(segments.segment_landlords(profiles)) == [
        ("A", 3, 0.0, 1.0, 0),
        ("B", 3, 0.0, 1.0, 0),
    ]


def test_segments_are_compact_on_sample_data(spark, sample_data):
    segments_pdf = estimates.landlord_segments(
        spark, str(sample_data / "sf0.1")
    ).toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf["num_cases"]),
            segments_pdf["eviction_share"],
            segments_pdf["attorney_share"],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[segments_pdf["segment"] == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.95
    assert (
        distances[np.arange(len(segments_pdf)), segments_pdf["segment"]].sum()
        <= 0.55 * (features**2).sum()
    )
