"""Test model accuracy on a time-based holdout set and check for target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from punctuality.models.airport_profiles import (
    SHARE_COLUMNS,
    build_punctuality_profiles,
    with_cluster,
)
from punctuality.models.arrival_delay import ArrivalDelayModel
from punctuality.models.departure_forecast import (
    count_daily_departures,
    forecast_departures,
)
from punctuality.models.holdout import split_arrivals
from punctuality.models.late_risk import LateRiskModel
from punctuality.plans import predictions
from punctuality.sources.archive import Archive
from tests.support.inputs import arrival, at, departure, create_events_df
from tests.support.results import collect_sorted_rows, run_sql, to_arrow_table

SCORED_ARRIVALS_SQL = """
    SELECT event_id, date_diff('second', scheduled_departure_time, departure_time) AS departure_delay,
           date_diff('second', scheduled_arrival_time, arrival_time) AS delay
    FROM flight_events
    WHERE info_type = 'A' AND scheduled_departure_time >= '2025-03-10' AND departure_delay + delay IS NOT NULL"""

SCHEDULE_COLUMNS = [
    "airline",
    "start_airport",
    "dest_airport",
    "scheduled_departure_time",
    "scheduled_arrival_time",
]


@pytest.fixture(params=["sample_archive", "large_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def join_ground_truth(predictions_df, archive: str) -> pd.DataFrame:
    predicted = to_arrow_table(predictions_df).to_pandas()
    ground_truth = run_sql(archive, SCORED_ARRIVALS_SQL).to_pandas()
    assert sorted(predicted["event_id"]) == sorted(ground_truth["event_id"])
    return predicted.merge(ground_truth, on="event_id")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_delay_model_outperforms_departure_delay_baseline(spark, archive):
    scored = join_ground_truth(
        predictions.predict_arrival_delay(spark, archive), archive
    )
    assert scored["actual_delay"].equals(scored["delay"])
    mae = (
        scored[["predicted_delay", "departure_delay"]]
        .sub(scored["delay"], axis=0)
        .abs()
        .mean()
    )
    assert mae["predicted_delay"] <= 0.85 * mae["departure_delay"]


def test_late_risk_meets_auc_threshold_and_is_calibrated(spark, archive):
    scored = join_ground_truth(
        predictions.predict_late_arrival_risk(spark, archive), archive
    )
    assert scored["was_late"].equals(scored["delay"] > 1800)
    assert scored["risk"].between(0, 1).all()
    assert area_under_roc(scored["risk"], scored["was_late"]) >= (
        0.62 if len(scored) >= 10_000 else 0.58
    )
    assert scored["risk"].mean() == pytest.approx(scored["was_late"].mean(), abs=0.05)


def test_forecast_accuracy_against_seasonal_naive_baseline(spark, archive):
    statement = """
        SELECT start_airport, date_trunc('day', order_column)::TIMESTAMP, count(*) FROM flight_events
        WHERE info_type = 'D' AND start_airport IS NOT NULL AND order_column IS NOT NULL GROUP BY ALL"""
    counts = {
        (airport, day): count
        for airport, day, count in collect_sorted_rows(run_sql(archive, statement))
    }
    expected_keys = {
        (airport, at(day))
        for airport, observed_day in counts
        if observed_day < at(10)
        for day in range(10, 17)
    }

    rows = collect_sorted_rows(predictions.forecast_airport_departures(spark, archive))
    assert [(airport, day, actual) for airport, day, _, actual in rows] == [
        (*key, counts.get(key, 0)) for key in sorted(expected_keys)
    ]
    assert all(forecast >= 0 for _, _, forecast, _ in rows)
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    naive_error = sum(
        abs(counts.get((airport, day - timedelta(7)), 0) - actual)
        for airport, day, _, actual in rows
    )
    assert (
        error <= (0.97 if sum(row[3] for row in rows) >= 10_000 else 1.1) * naive_error
    )


def test_clusters_are_compact_and_assign_profiles_to_nearest_centroid(spark, archive):
    profiles = to_arrow_table(
        predictions.cluster_airport_profiles(spark, archive)
    ).to_pandas()
    points = profiles[list(SHARE_COLUMNS)].to_numpy()
    cluster_ids = profiles["cluster_id"].to_numpy()
    assert sorted(set(cluster_ids)) == [0, 1, 2, 3]
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances <= squared_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


def test_profiles_respect_bucket_boundaries_and_share_cluster_when_identical(spark):
    delays = {
        "AAA": [-1, 0, 30, 31, 90] * 2,
        "BBB": [-1, 0, 30, 31, 90] * 4,
        "CCC": [91] * 10,
        "FEW": [0] * 9,
    }
    events = [
        arrival(at(2), delay, dest_airport=airport)
        for airport, values in delays.items()
        for delay in values
    ]
    assert collect_sorted_rows(
        with_cluster(build_punctuality_profiles(create_events_df(spark, events)))
    ) == [
        ("AAA", 10, 0.2, 0.4, 0.4, 0.0, 1),
        ("BBB", 20, 0.2, 0.4, 0.4, 0.0, 1),
        ("CCC", 10, 0.0, 0.0, 0.0, 1.0, 0),
    ]


def test_models_score_edge_cases_without_target_leakage(spark, odd_archive):
    train_df, test_df = split_arrivals(
        Archive(spark, odd_archive).events(), predictions.CUTOFF
    )
    unseen_df = test_df.withColumns(
        {"airline": F.lit("never seen"), "dest_airport": F.lit(None).cast("string")}
    )
    flights_df = test_df.union(unseen_df)

    takeoff_features_df = flights_df.select(
        *SCHEDULE_COLUMNS, "departure_time", "taxi_out"
    )
    delays = [
        delay
        for (delay,) in collect_sorted_rows(
            takeoff_features_df.select(
                ArrivalDelayModel.fit(train_df).predicted_delay()
            )
        )
    ]
    risks = [
        risk
        for (risk,) in collect_sorted_rows(
            LateRiskModel.fit(train_df).with_risk(flights_df.select(*SCHEDULE_COLUMNS)),
            "risk",
        )
    ]
    assert len(delays) == len(risks) == flights_df.count()
    assert np.isfinite(delays).all()
    assert all(0 < risk < 1 for risk in risks)


def test_models_fall_back_to_baselines_without_training_data(spark):
    empty_df = create_events_df(spark, [])
    flight_df = create_events_df(spark, [arrival(at(12), late=20)])
    assert collect_sorted_rows(
        flight_df.select(ArrivalDelayModel.fit(empty_df).predicted_delay())
    ) == [(1200.0,)]
    assert collect_sorted_rows(
        LateRiskModel.fit(empty_df).with_risk(flight_df), "risk"
    ) == [(0.5,)]


def test_forecast_captures_weekly_seasonality_and_ignores_events_after_cutoff(spark):
    history = [
        departure(at(day))
        for day in range(1, 15)
        for _ in range(2 if at(day).weekday() == 5 else 6)
    ]
    future_events = [
        departure(at(15), start_airport=airport)
        for airport in ("ZZZ", "NEW")
        for _ in range(50)
    ]
    forecasts_df = forecast_departures(
        count_daily_departures(create_events_df(spark, history + future_events)),
        date(2025, 3, 15),
    )
    assert collect_sorted_rows(forecasts_df) == [
        ("ZZZ", at(day), pytest.approx(2 if day == 15 else 6)) for day in range(15, 22)
    ]
