"""Jobs that build weekly leaderboards from captured rows, captured HTML or activities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import leaderboards, pages
from clubstats.operators.activities import get_latest_club_activities
from clubstats.operators.relational import filter_not_null
from clubstats.schemas import LEADERBOARD
from clubstats.sources import layouts
from clubstats.sources.inputs import read_input
from clubstats.sources.storage import checkpoint
from clubstats.sources.store import Store

# The activity types that count towards a club's leaderboard.
BOARD_ACTIVITY_TYPES = (
    "Ride",
    "E-Bike Ride",
    "Mountain Bike Ride",
    "E-Mountain Bike Ride",
    "Indoor Cycling",
    "Virtual Ride",
    "Race",
    "Run",
    "Trail Run",
    "Treadmill workout",
    "Walk",
    "Hike",
)


def weekly_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    activity_types: Sequence[str] | None = BOARD_ACTIVITY_TYPES,
    *,
    challenge: Challenge = SUMMER_2023,
    club_id: str | None = None,
    club_name: str | None = None,
    club_activity_type: str | None = None,
    club_location: str | None = None,
) -> DataFrame:
    """Aggregate individual activities into weekly (Monday to Sunday) leaderboard rows per athlete.

    ``challenge`` determines the clubs and, if it lists any, the activity types. Its date window is not applied.
    """
    leaderboard = leaderboards.roll_up_weeks(
        get_latest_club_activities(
            challenge.own_rows(read_input(spark, data_dir, "club_activities"))
        ),
        challenge.types_or(activity_types),
        club_id=club_id,
        club_name=club_name,
        club_activity_type=club_activity_type,
        club_location=club_location,
    )
    sort_cols = [*leaderboards.CLUB_WEEK_KEY, "athlete_name", "athlete_id"]
    return Store(spark, out_dir).publish(
        "built/weekly_leaderboard", leaderboard, sort_cols
    )


def leaderboard_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Build one typed leaderboard from the current-week and previous-week captures of all club types."""
    return Store(spark, out_dir).publish(
        "built/leaderboard",
        _build_captured_leaderboard(spark, data_dir, challenge),
        LEADERBOARD.order,
    )


def board_files_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Load a directory of captured leaderboards with differing schemas and renamed columns as one typed table.

    Each row lists the unknown columns in its source file; ``reports/unknown_board_columns`` reports them per file.
    """
    store = Store(spark, out_dir)
    raw_rows = challenge.own_rows(layouts.read_leaderboards(spark, data_dir))
    annotated = layouts.with_unknown_column_names(raw_rows)
    leaderboard = leaderboards.build_leaderboard(
        annotated, challenge.window, challenge.time_zone, notes=["unknown_columns"]
    )
    return store.together(
        lambda: store.publish(
            "built/leaderboard_files", leaderboard, LEADERBOARD.order
        ),
        lambda: store.publish(
            "reports/unknown_board_columns", layouts.unknown_columns(raw_rows)
        ),
    )[0]


def leaderboard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the leaderboard columns of cycling, running and mixed clubs to a common typed schema."""
    return leaderboards.parse_board_values(
        read_input(spark, data_dir, "raw_leaderboard")
    )


def leaderboard_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    activity_types: Sequence[str] | None = BOARD_ACTIVITY_TYPES,
) -> DataFrame:
    """Backfill unranked rows for late joiners and other active athletes missing from a captured club week."""
    leaderboard = checkpoint(_build_captured_leaderboard(spark, data_dir, challenge))
    club_activities = get_latest_club_activities(
        challenge.own_rows(read_input(spark, data_dir, "club_activities"))
    )
    backfilled = leaderboards.backfill(
        leaderboard,
        club_activities,
        challenge.window,
        challenge.types_or(activity_types),
    )
    return Store(spark, out_dir).publish(
        "built/backfilled_leaderboard", backfilled, LEADERBOARD.order
    )


def leaderboard_coverage(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Report which club weeks were fully, partially or never captured. The site retains only two weeks.

    Includes both row and HTML captures. Covers every club in the challenge or, if it lists none, every club
    with a capture attempt.
    """
    raw_rows = challenge.own_rows(read_input(spark, data_dir, "raw_leaderboard"))
    html_pages = _read_challenge_pages(spark, data_dir, challenge)
    captures = leaderboards.summarize_board_captures(raw_rows).unionByName(
        pages.board_captures(pages.parse_board_pages(html_pages))
    )
    challenge_clubs = spark.range(1).select(
        F.explode(F.lit(list(challenge.clubs or ())).cast("array<string>"))
    )
    clubs = (
        raw_rows.select("club_id")
        .union(filter_not_null(html_pages, "club_id").select("club_id"))
        .union(challenge_clubs)
    )
    return leaderboards.compute_week_coverage(
        captures, clubs, challenge.window, challenge.time_zone
    )


def page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each leaderboard page as usable, empty, rate-limited or broken, and parse its club header."""
    return pages.parse_board_pages(
        read_input(spark, data_dir, "raw_page"), cells=False
    ).select(*pages.PAGE_HEADER_COLUMNS)


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leaderboard table from each HTML page, with column names and each cell's link."""
    return pages.explode_table_cells(
        pages.parse_board_pages(read_input(spark, data_dir, "raw_page"))
    )


def leaderboard_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Build the typed weekly leaderboard directly from captured HTML pages."""
    store = Store(spark, out_dir)
    parsed_pages = checkpoint(
        pages.parse_board_pages(_read_challenge_pages(spark, data_dir, challenge))
    )
    leaderboard = pages.build_leaderboard_from_pages(
        parsed_pages, challenge.window, challenge.time_zone
    )
    published, _ = store.together(
        lambda: store.publish("built/page_leaderboard", leaderboard, LEADERBOARD.order),
        lambda: store.quarantine(
            "leaderboard_pages", pages.get_unusable_pages(parsed_pages), ["page_id"]
        ),
    )
    return published


def _read_challenge_pages(
    spark: SparkSession, data_dir: str, challenge: Challenge
) -> DataFrame:
    return challenge.own_rows(
        pages.with_club_id(read_input(spark, data_dir, "raw_page"))
    )


def _build_captured_leaderboard(
    spark: SparkSession, data_dir: str, challenge: Challenge
) -> DataFrame:
    raw_rows = challenge.own_rows(read_input(spark, data_dir, "raw_leaderboard"))
    return leaderboards.build_leaderboard(
        raw_rows, challenge.window, challenge.time_zone
    )
