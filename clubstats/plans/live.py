"""Streaming jobs that process all available input and then stop.

Each call resumes from the checkpoint in ``out_dir``, processes any new files and returns the current
result. Files are read from ``data_dir`` unless a separate ``inbox`` source is given. To run a job
continuously, build it from :mod:`clubstats.streaming` and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.sources.inputs import read_teams
from clubstats.sources.store import Store
from clubstats.streaming import collection, merges, totals
from clubstats.streaming.jobs import StreamingFileSource


def stream_challenge_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Merge new captures into all three history tables, propagating member changes to every leaderboard row."""
    capture_streams = {
        name: _read_stream(spark, data_dir, inbox, name)
        for name in merges.CAPTURE_TABLES
    }
    return merges.merge_captures(
        capture_streams, data_dir, Store(spark, out_dir), challenge
    ).catch_up()


def stream_activities_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Parse newly captured activity pages and upsert them into the activity history."""
    pages = _read_stream(spark, data_dir, inbox, "raw_activity")
    return merges.merge_activity_pages(
        pages, data_dir, Store(spark, out_dir), challenge
    ).catch_up()


def stream_members_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Merge newly captured member rows into the member history, preserving first-seen dates."""
    raw_rows = _read_stream(spark, data_dir, inbox, "raw_member")
    return merges.merge_member_rows(
        raw_rows, data_dir, Store(spark, out_dir), challenge
    ).catch_up()


def stream_leaderboard_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Overwrite club weeks in the leaderboard history as newer captures arrive."""
    raw_rows = _read_stream(spark, data_dir, inbox, "raw_leaderboard")
    return merges.merge_board_rows(
        raw_rows, data_dir, Store(spark, out_dir), challenge
    ).catch_up()


def stream_weekly_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Incrementally update each club's weekly totals, handling new activities, corrections and duplicates."""
    club_activities = _read_stream(spark, data_dir, inbox, "club_activities")
    return totals.stream_weekly_totals(
        club_activities, Store(spark, out_dir)
    ).catch_up()


def stream_team_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Incrementally update each team's challenge totals, deduplicating activities across clubs."""
    club_activities = challenge.own_rows(
        _read_stream(spark, data_dir, inbox, "club_activities")
    )
    teams = read_teams(spark, data_dir, challenge)
    return totals.live_team_totals(
        club_activities, teams, Store(spark, out_dir), challenge.window
    ).catch_up()


def stream_feed_new_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Emit each feed activity exactly once per club, deduplicating across overlapping feed captures."""
    entries = _read_stream(spark, data_dir, inbox, "raw_feed")
    return collection.stream_new_activity_ids(
        entries, Store(spark, out_dir), challenge
    ).catch_up()


def stream_feed_page_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Join the feed and page streams to report which feed activities were fetched within six hours."""
    entries, pages = (
        _read_stream(spark, data_dir, inbox, name)
        for name in ("raw_feed", "raw_activity")
    )
    return collection.stream_fetch_delays(
        entries, pages, Store(spark, out_dir)
    ).catch_up()


def stream_rate_limit_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: StreamingFileSource | None = None,
) -> DataFrame:
    """Count total and rate-limited pages over sliding one-hour windows of capture time."""
    pages = _read_stream(spark, data_dir, inbox, "raw_activity")
    return collection.stream_refusal_counts(pages, Store(spark, out_dir)).catch_up()


def _read_stream(
    spark: SparkSession, data_dir: str, inbox: StreamingFileSource | None, name: str
) -> DataFrame:
    return (inbox or StreamingFileSource(data_dir)).stream(spark, name)
