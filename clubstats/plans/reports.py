"""Standings, engagement and fair-play reports for challenge organisers."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import engagement, fair_play, standings
from clubstats.operators.activities import (
    get_latest_activities,
    get_latest_club_activities,
)
from clubstats.operators.leaderboards import BOARD_SIZE, build_leaderboard
from clubstats.operators.members import deduplicate_stored_rows
from clubstats.schemas import ACTIVITIES, LEADERBOARD, MEMBERS
from clubstats.sources.inputs import read_input, read_teams, read_typed_sheet
from clubstats.sources.store import Store


def weekly_club_ranking(
    spark: SparkSession, data_dir: str, top: int = BOARD_SIZE
) -> DataFrame:
    """Recompute each club's weekly ranking (top 100 by default) from activities, for any week."""
    return standings.rank_club_weeks(
        get_latest_club_activities(_deliveries(spark, data_dir)), top
    )


def challenge_standings(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Aggregate the captured weekly leaderboards into each club's overall challenge standings."""
    raw_df = challenge.own_rows(read_input(spark, data_dir, "raw_leaderboard"))
    return standings.overall_standings(
        build_leaderboard(raw_df, challenge.window, challenge.time_zone)
    )


def team_weekly_standings(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Rank teams in each challenge week by the distance of their athletes."""
    activities_df = get_latest_activities(
        challenge.own_rows(_deliveries(spark, data_dir))
    )
    return standings.rank_team_weeks(
        activities_df, read_teams(spark, data_dir, challenge), challenge.window
    )


def country_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published leaderboard by week and athlete country."""
    return standings.aggregate_country_weeks(
        read_typed_sheet(spark, data_dir, LEADERBOARD)
    )


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank changes, new entries and re-entries for each stored weekly leaderboard."""
    return standings.compute_rank_changes(
        read_typed_sheet(spark, data_dir, LEADERBOARD)
    )


def club_daily_progress(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Compute each club's daily challenge progress, with cumulative and rolling seven-day totals."""
    club_activities_df = get_latest_club_activities(
        challenge.own_rows(_deliveries(spark, data_dir))
    )
    return standings.compute_daily_progress(
        club_activities_df, challenge.first_day, challenge.last_day
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a cube of totals by club, sport family and week, without double-counting activities."""
    totals_df = standings.build_totals_cube(_deliveries(spark, data_dir))
    return Store(spark, out_dir).publish("reports/dashboard_totals", totals_df)


def club_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of each club's known members who logged an activity."""
    return engagement.weekly_participation(
        *_read_members_and_activities(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each join-week cohort still active in each week after joining."""
    return engagement.retention_by_cohort(
        *_read_members_and_activities(spark, data_dir)
    )


def athlete_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's longest streak of consecutive active days, for consistency prizes."""
    return engagement.compute_streaks(
        get_latest_activities(_deliveries(spark, data_dir))
    )


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that broke an athlete's personal distance record in a sport."""
    return engagement.find_distance_records(
        get_latest_activities(_deliveries(spark, data_dir))
    )


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities recorded twice by the same athlete, which a challenge would double-count."""
    return fair_play.find_overlapping_activities(
        get_latest_activities(_deliveries(spark, data_dir))
    )


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag activities that are implausibly fast for their sport, such as a car trip logged as a ride."""
    return fair_play.find_speed_outliers(
        get_latest_activities(_deliveries(spark, data_dir))
    )


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "club_activities")


def _read_members_and_activities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    members_df = deduplicate_stored_rows(read_typed_sheet(spark, data_dir, MEMBERS))
    return members_df, read_typed_sheet(spark, data_dir, ACTIVITIES)
