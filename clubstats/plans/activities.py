"""Jobs that process captured activity pages and incoming activity records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import activities, audits, fair_play
from clubstats.operators.relational import filter_not_null, sort_nulls_last
from clubstats.schemas import ACTIVITIES
from clubstats.sources import capture_files
from clubstats.sources.inputs import read_input, read_typed_sheet
from clubstats.sources.storage import stage
from clubstats.sources.store import Store

DEFAULT_ACTIVITY_TYPES = ("E-Bike Ride", "Hike", "Ride", "Run", "Walk")


def capture_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load date-partitioned JSON Lines captures into the raw table, quarantining corrupt lines."""
    store = Store(spark, out_dir)
    lines = stage(capture_files.read_capture_lines(spark, data_dir, days))
    store.together(
        lambda: store.quarantine(
            "capture_lines", capture_files.get_corrupt_lines(lines), ["file_name"]
        ),
        lambda: capture_files.append_new_pages(
            lines, store.path("raw_activity.parquet"), days
        ),
    )
    return capture_files.count_lines(lines)


def activities_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    activity_types: Sequence[str] | None = None,
) -> DataFrame:
    """Parse captured activity pages into a typed activities table for the challenge window."""
    store = Store(spark, out_dir)
    pages = challenge.own_rows(_pages(spark, data_dir))
    latest_pages = activities.get_latest_pages(pages, challenge.window, activity_types)
    # A global sort reads its input twice, so parse the stats after sorting.
    parsed = activities.pages_to_activities(
        sort_nulls_last(latest_pages, ACTIVITIES.order)
    )
    published, _ = store.together(
        lambda: store.publish("built/activities", parsed),
        lambda: store.quarantine(
            "activity_pages", activities.get_rejected_pages(pages), ["capture_id"]
        ),
    )
    return published


def activity_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the athlete, sport, commute flag, start time and kudos from each activity page."""
    return _read_page_columns(
        spark, data_dir, *ACTIVITIES.key, *activities.HEADER_COLUMNS
    )


def activity_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's elapsed and moving time into seconds, falling back to the workout duration."""
    return _read_page_columns(spark, data_dir, *activities.DURATION_LABELS)


def activity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's distance, elevation gain, speed, heart rate, power and other stats into standard units."""
    return _read_page_columns(spark, data_dir, *activities.MEASURE_COLUMNS)


def activity_stat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's two stat blocks into label-value pairs, regardless of order and layout."""
    return activities.explode_stats(_pages(spark, data_dir))


def activity_paces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pace strings of runs, walks and swims into numbers, and derive speed for foot sports."""
    latest = activities.get_latest_activities(
        read_input(spark, data_dir, "club_activities")
    )
    return activities.with_pace_metrics(
        filter_not_null(latest, "pace").select("activity_id", "activity_type", "pace")
    )


def activities_by_type_and_window(
    spark: SparkSession,
    data_dir: str,
    challenge: Challenge | None = SUMMER_2023,
    activity_types: Sequence[str] | None = DEFAULT_ACTIVITY_TYPES,
) -> DataFrame:
    """Filter activities by type and challenge window, flagging those that a midnight end bound would exclude."""
    club_activities = activities.get_latest_club_activities(
        read_input(spark, data_dir, "club_activities")
    ).select(
        *ACTIVITIES.key,
        "activity_date",
        "athlete_id",
        "activity_type",
        "moving_time",
        "distance"
    )
    if challenge is None:
        return activities.select_activities(club_activities, activity_types)
    challenge_activities = challenge.own_rows(club_activities)
    return activities.select_activities(
        challenge_activities, challenge.types_or(activity_types), challenge.window
    )


def export_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and order stored activities for GPS track export, by sport family."""
    candidates = stage(
        activities.get_tracks_to_export(read_typed_sheet(spark, data_dir, ACTIVITIES))
    )
    sort_cols = ["activity_type", "export_order"]
    Store(spark, out_dir).publish(
        "lists/tracks_to_export",
        candidates.select(*sort_cols, "activity_id").distinct(),
        sort_cols,
    )
    return candidates


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the activity merge, reporting inserted, updated, unchanged and retained keys per club."""
    batch = activities.get_latest_club_activities(
        read_input(spark, data_dir, "club_activities")
    )
    return audits.preview_merge(read_typed_sheet(spark, data_dir, ACTIVITIES), batch)


def activity_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edits that athletes made to their activities between captures."""
    return fair_play.edits(_pages(spark, data_dir))


def rate_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate-limited and failed activity pages per club, and the rate-limited pages fetched later."""
    return audits.refusals_by_club(read_input(spark, data_dir, "raw_activity"))


def parse_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse errors per field and day to detect changes in page layouts or unit settings."""
    return audits.unreadable_fields(_pages(spark, data_dir))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_activity")


def _read_page_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    parsed = activities.parse_pages(_pages(spark, data_dir))
    return parsed.select("capture_id", *columns).distinct()
