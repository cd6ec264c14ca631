"""Estimation jobs: sketch-based approximate aggregations, and ML models of activities and athletes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import models, sketches
from clubstats.operators.activities import get_latest_activities
from clubstats.sources.inputs import read_input
from clubstats.sources.store import Store

# Models are evaluated on a holdout set covering the last two weeks of a challenge.
HELD_OUT_DAYS = 14


def approx_active_athletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active athletes per club, week and overall from stored, mergeable sketches."""
    hll_sketches = sketches.build_athlete_sketches(
        read_input(spark, data_dir, "club_activities")
    )
    return sketches.estimate_active_athletes(
        Store(spark, out_dir).publish("sketches/active_athletes", hll_sketches)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance quantiles per sport, for setting challenge goals."""
    return sketches.estimate_distance_quantiles(
        _read_latest_activities(spark, data_dir)
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent activity start locations, with approximate counts."""
    return sketches.estimate_frequent_locations(
        _read_latest_activities(spark, data_dir)
    )


def activity_family_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Classify activities as cycling or foot sports from their measures, to disambiguate races and detect mislabelling."""
    store = Store(spark, out_dir)
    predictions = models.predict_family(
        _read_latest_activities(spark, data_dir, challenge), _holdout_cutoff(challenge)
    )
    published = store.publish("estimates/activity_family", predictions)
    store.publish("reports/activity_family_accuracy", models.family_accuracy(published))
    return published


def calorie_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Train a model on activities with reported calories and predict calories for all activities."""
    store = Store(spark, out_dir)
    estimates = models.estimate_calories(
        _read_latest_activities(spark, data_dir, challenge), _holdout_cutoff(challenge)
    )
    published = store.publish("estimates/calories", estimates)
    store.publish("reports/calorie_errors", models.calorie_errors(published))
    return published


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes by training volume and speed into four divisions for fairer competition."""
    return models.segment_athletes(_read_latest_activities(spark, data_dir))


def inactivity_risk(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Predict which recently active athletes will be inactive in the last two weeks of the challenge."""
    return models.predict_inactivity(
        _read_latest_activities(spark, data_dir, challenge),
        _holdout_cutoff(challenge),
        HELD_OUT_DAYS,
    )


def _read_latest_activities(
    spark: SparkSession, data_dir: str, challenge: Challenge | None = None
) -> DataFrame:
    club_activities = read_input(spark, data_dir, "club_activities")
    return get_latest_activities(
        challenge.own_rows(club_activities) if challenge else club_activities
    )


def _holdout_cutoff(challenge: Challenge) -> date:
    return challenge.last_day - timedelta(days=HELD_OUT_DAYS - 1)
