"""Test sketches against exact counts and models against held-out rows from a synthetic season."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubstats.operators import models
from clubstats.plans import estimates as jobs
from clubstats.sources.storage import checkpoint
from tests.samples import parse_timestamp, make_activity_record, make_df, write_inputs

CUTOFF = date(2023, 7, 17)
# Typical speed in metres per second and calories per hour.
SPORTS = {"Ride": (7.0, 550), "Run": (3.0, 720), "Walk": (1.3, 250)}


def generate_season() -> list[dict]:
    rng, rows = random.Random(5), []
    for athlete in range(500):
        sport = rng.choice(list(SPORTS))
        activity_probability = rng.uniform(0.15, 0.6)
        speed, calories_per_hour = SPORTS[sport]
        for day in range(rng.randrange(15, 110)):
            if day < 56 and rng.random() < activity_probability:
                seconds = rng.randrange(900, 9000)
                columns = {
                    "club_id": str(athlete // 200),
                    "athlete_id": str(athlete) if athlete else "",
                    "activity_type": sport,
                    "activity_location": rng.choice(
                        [None, " ", f" Town {int(rng.paretovariate(0.7))}"]
                    ),
                    "moving_time": seconds,
                    "distance": seconds * speed * rng.uniform(0.7, 1.3),
                    "average_heart_rate": rng.choice([None, rng.uniform(100, 170)]),
                    "calories": rng.choice(
                        [
                            None,
                            seconds / 3600 * calories_per_hour * rng.uniform(0.8, 1.2),
                        ]
                    ),
                }
                rows.append(
                    make_activity_record(
                        0,
                        str(len(rows)),
                        str(parse_timestamp("2023-06-05 09:00") + timedelta(day)),
                        **columns,
                    )
                )
    return rows


ROWS = generate_season()
EDGE_CASE_ROWS = [
    make_activity_record(
        0, "race", activity_type="Race", moving_time=3600, distance=30_000.0
    ),
    make_activity_record(
        0,
        "absurd",
        activity_type="Unheard of",
        moving_time=2**31 - 1,
        average_watts=1e300,
        elevation_gain=-1e12,
    ),
    make_activity_record(
        0,
        "not a number",
        activity_type=None,
        moving_time=1,
        distance=float("nan"),
        average_watts=0.0,
    ),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("season"), club_activities=ROWS + ROWS[:100]
    )


@pytest.fixture(scope="module")
def odd_inputs(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd_season"), club_activities=ROWS + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def season(spark):
    return checkpoint(make_df(spark, "club_activities", ROWS))


@pytest.fixture(scope="module")
def odd_season(spark, season):
    return season.union(make_df(spark, "club_activities", EDGE_CASE_ROWS))


def test_merged_sketches_approximate_distinct_athlete_counts(spark, inputs):
    athletes_by_group = defaultdict(set)
    for row in ROWS:
        day = row["activity_date"].date()
        for club in (row["club_id"], None):
            for week in (day - timedelta(day.weekday()), None):
                athletes_by_group[club, week].add(row["athlete_id"])
    estimates = {
        row[:2]: row.athletes
        for row in jobs.approx_active_athletes(spark, inputs).collect()
    }
    assert estimates == pytest.approx(
        {group_key: len(athletes) for group_key, athletes in athletes_by_group.items()},
        rel=0.03,
    )


def test_quantile_rank_error_is_within_tolerance(spark, inputs):
    quantiles = jobs.approx_distance_quantiles(spark, inputs).collect()
    assert len(quantiles) == 5 * len(SPORTS)
    for sport, percentile, count, distance in quantiles:
        distances = sorted(
            row["distance"] for row in ROWS if row["activity_type"] == sport
        )
        assert count == len(distances)
        assert (
            abs(distances.index(distance) + 1 - percentile * count / 100)
            <= 0.002 * count + 1
        )


def test_frequent_locations_match_exact_counts(spark, inputs):
    exact_counts = Counter(
        location
        for row in ROWS
        if (location := (row["activity_location"] or "").strip())
    )
    expected = {
        (location, count, exact_counts.total())
        for location, count in exact_counts.items()
        if count >= 0.0045 * exact_counts.total()
    }
    assert set(jobs.approx_frequent_locations(spark, inputs).collect()) == expected


def test_model_classifies_activity_families(spark, odd_inputs, store):
    predictions_df = jobs.activity_family_model(spark, odd_inputs, store.folder)
    accuracies = [
        row.accuracy for row in store.read("reports/activity_family_accuracy").collect()
    ]
    assert len(accuracies) == 2 and min(accuracies) > 0.95
    assert predictions_df.filter("activity_id = 'race'").first()[1:4] == (
        "apply",
        None,
        "Cycling",
    )


def test_calorie_model_beats_median_baseline_without_data_leakage(
    spark, odd_inputs, odd_season, store
):
    estimates_df = jobs.calorie_estimates(spark, odd_inputs, store.folder)
    errors = store.read("reports/calorie_errors").first()
    assert errors.model_error < 0.3 * errors.median_error
    estimates_by_id = dict(
        estimates_df.select("activity_id", "estimated_calories").collect()
    )
    assert len(estimates_by_id) == len(ROWS) + len(EDGE_CASE_ROWS)
    assert all(0 <= estimate < float("inf") for estimate in estimates_by_id.values())

    factor = F.when(F.to_date("activity_date") >= F.lit(CUTOFF), 10).otherwise(1)
    refit_estimates_df = models.estimate_calories(
        odd_season.withColumn("calories", F.col("calories") * factor), CUTOFF
    )
    assert dict(
        refit_estimates_df.select("activity_id", "estimated_calories").collect()
    ) == pytest.approx(estimates_by_id)


def test_segments_are_compact_and_independent_of_row_order(spark, inputs, season):
    athletes = sorted(jobs.athlete_segments(spark, inputs).collect())
    points = np.log([row[1:4] for row in athletes])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in athletes])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.5 * (points**2).sum()
    )
    repartitioned_results = sorted(
        models.segment_athletes(season.repartition(3)).collect()
    )
    assert [row.segment for row in repartitioned_results] == segments.tolist()


def test_inactivity_risk_ranks_inactive_athletes_higher_without_data_leakage(
    spark, inputs, season
):
    athletes = jobs.inactivity_risk(spark, inputs).collect()
    inactive_risks, active_risks = (
        np.array([row.risk for row in athletes if row.went_inactive == is_inactive])
        for is_inactive in (True, False)
    )
    assert (inactive_risks[:, None] > active_risks).mean() > 0.85
    pre_cutoff_predictions = models.predict_inactivity(
        season.filter(F.to_date("activity_date") < F.lit(CUTOFF)), CUTOFF
    ).collect()
    assert {row[0]: row.risk for row in pre_cutoff_predictions} == pytest.approx(
        {row[0]: row.risk for row in athletes}
    )


@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_insufficient_training_data(spark, size):
    activities_df = make_df(
        spark,
        "club_activities",
        [make_activity_record(0, "a", moving_time=60, distance=400.0, calories=9.0)][
            :size
        ],
    )
    assert len(models.segment_athletes(activities_df).collect()) == size
    for model in (
        models.predict_family,
        models.estimate_calories,
        models.predict_inactivity,
    ):
        assert len(model(activities_df, CUTOFF).collect()) == size
