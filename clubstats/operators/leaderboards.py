"""Parse weekly leaderboards from captured rows, aggregate them from activities, and merge them into history."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.challenge import UNBOUNDED_WINDOW, DateWindow
from clubstats.functions import links, units
from clubstats.functions.dates import to_local_date, week_columns, week_start
from clubstats.functions.sports import has_activity_type
from clubstats.functions.text import fingerprint, trim
from clubstats.functions.totals import total
from clubstats.operators.clubs import CLUB_COLUMNS, club_header_columns
from clubstats.operators.relational import (
    conform_to_schema,
    filter_not_null,
    semi_join,
    anti_join,
    lookup_join,
    require_unique,
)
from clubstats.schemas import (
    BOARD_ROW_SCHEMA,
    LEADERBOARD,
    MEMBER_ATTRIBUTES,
    MEMBERS,
    select_fields,
    schema,
)
from clubstats.sources.storage import stage

# Maximum number of athletes shown on a captured leaderboard.
BOARD_SIZE = 100
# Rank assigned to rows missing from the captured leaderboard, so they sort after the ranked rows.
UNRANKED_SENTINEL = 999
# Placeholder that a leaderboard displays instead of zero.
MISSING_VALUE_MARKER = "--"

VALUE_COLUMNS = tuple(BOARD_ROW_SCHEMA.names[BOARD_ROW_SCHEMA.names.index("rank") :])
CLUB_WEEK_KEY = ("club_id", "leaderboard_date_start")
BOARD_ROW_KEY = (*LEADERBOARD.key, "athlete_id")


def parse_board_values(board_rows: DataFrame) -> DataFrame:
    """Deduplicate captured rows and parse their cells into typed columns, for any club sport."""
    parsed = board_rows.distinct().withColumns(_typed_cells())
    return parsed.select("club_id", "captured_at", "week_offset", *VALUE_COLUMNS)


def with_source_row_hash(board_rows: DataFrame) -> DataFrame:
    """Add a hash of each raw row to identify duplicates, since distinct rows can parse to the same values."""
    return board_rows.withColumn("source_row", fingerprint(*board_rows.columns))


def filter_weeks_in_window(
    captures: DataFrame, window: DateWindow, timezone: Column | str
) -> DataFrame:
    """Add the start date (Monday) of the week each capture shows, and keep weeks entirely within ``window``."""
    week_start_date = F.date_add(
        week_start(to_local_date("captured_at", timezone)), F.col("week_offset") * 7
    )
    with_week_start = captures.withColumn("leaderboard_date_start", week_start_date)
    return with_week_start.filter(window.holds_week("leaderboard_date_start"))


def with_board_columns(board_rows: DataFrame) -> DataFrame:
    """Parse the cells of rows from :func:`filter_weeks_in_window`, and add the week label and end date."""
    return board_rows.withColumns(
        {**_typed_cells(), **week_columns(F.col("leaderboard_date_start"))}
    )


def build_leaderboard(
    board_rows: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    timezone: Column | str = "UTC",
    group_cols: Sequence[str] = (),
    notes: Sequence[str] = (),
) -> DataFrame:
    """Build the leaderboard from the latest capture of each club week within each ``group_cols`` group.

    ``notes`` lists pass-through columns. Rows that differ only in these are deduplicated, keeping each column's maximum.
    """
    in_window = filter_weeks_in_window(board_rows, window, timezone)
    week_key = [*group_cols, *CLUB_WEEK_KEY]
    latest_captures = in_window.groupBy(week_key).agg(
        F.max("captured_at").alias("captured_at")
    )
    latest_rows = semi_join(in_window, latest_captures, [*week_key, "captured_at"])
    note_aggs = [F.max(n).alias(n) for n in notes]
    deduplicated = (
        latest_rows.groupBy(latest_rows.drop(*notes).columns).agg(*note_aggs)
        if notes
        else latest_rows.distinct()
    )
    return (
        with_board_columns(deduplicated)
        .withColumns(club_header_columns())
        .select(*group_cols, *BOARD_ROW_SCHEMA.names, *notes)
    )


def summarize_board_captures(board_rows: DataFrame) -> DataFrame:
    """Return one row per captured leaderboard, with its maximum rank as ``ranks``."""
    return board_rows.groupBy("club_id", "captured_at", "week_offset").agg(
        F.max(_typed_cells()["rank"]).alias("ranks")
    )


def compute_week_coverage(
    captures: DataFrame, clubs: DataFrame, window: DateWindow, timezone: str
) -> DataFrame:
    """Report how completely ``captures`` cover each club and week of a bounded ``window``.

    A week is ``final`` if it was captured after its Sunday, ``unfinished`` if it was only captured while in
    progress, and ``missing`` if it was never captured. ``cut_off`` flags leaderboards that hit the row limit.
    """
    latest = F.max(F.struct("captured_at", "ranks"))
    latest_captures = (
        filter_weeks_in_window(captures, window, timezone)
        .groupBy(*CLUB_WEEK_KEY)
        .agg(
            latest["captured_at"].alias("last_captured_at"),
            latest["ranks"].alias("ranks"),
        )
    )
    days = F.sequence(F.lit(window.first_day), F.lit(window.last_day))
    week_starts = F.explode(F.filter(days, lambda day: F.weekday(day) == 0))
    club_weeks = (
        clubs.select("club_id")
        .distinct()
        .withColumn("leaderboard_date_start", week_starts)
    )
    days_after_start = F.datediff(
        to_local_date("last_captured_at", timezone), "leaderboard_date_start"
    )
    status = (
        F.when(days_after_start >= 7, "final")
        .when(days_after_start < 7, "unfinished")
        .otherwise("missing")
    )
    return lookup_join(
        club_weeks.filter(window.holds_week("leaderboard_date_start")),
        latest_captures,
        CLUB_WEEK_KEY,
    ).select(
        *CLUB_WEEK_KEY,
        "last_captured_at",
        status.alias("status"),
        (F.col("ranks") >= BOARD_SIZE).eqNullSafe(True).alias("cut_off"),
    )


def weekly_aggregates() -> list[Column]:
    """Return the aggregate expressions for an athlete's week. Speed is an unweighted mean over activities."""
    return [
        total("moving_time"),
        total("distance"),
        F.max("distance").alias("distance_longest"),
        F.avg("average_speed").alias("average_speed"),
        total("elevation_gain"),
    ]


def roll_up_weeks(
    activities: DataFrame,
    activity_types: Sequence[str] | None = None,
    *,
    group_cols: Sequence[str] = (),
    club_id: str | None = None,
    club_name: str | None = None,
    club_activity_type: str | None = None,
    club_location: str | None = None,
) -> DataFrame:
    """Aggregate activities by athlete, week and ``group_cols`` into unranked leaderboard rows for the given club.

    An activity that is listed under two clubs counts once in ``activities`` but twice in the measures.
    """
    weekly_totals = (
        filter_not_null(activities, "activity_date")
        .filter(has_activity_type(activity_types))
        .groupBy(
            *group_cols,
            week_start("activity_date").alias("monday"),
            "athlete_id",
            "athlete_name",
        )
        .agg(F.count_distinct("activity_id").alias("activities"), *weekly_aggregates())
    )
    metadata_cols = {
        "club_id": F.lit(club_id),
        "club_name": F.lit(club_name),
        "club_activity_type": F.lit(club_activity_type),
        "club_location": F.lit(club_location),
        "rank": F.lit(UNRANKED_SENTINEL),
        **week_columns(F.col("monday")),
    }
    return conform_to_schema(
        weekly_totals.withColumns(metadata_cols),
        schema(select_fields(weekly_totals.schema, *group_cols), BOARD_ROW_SCHEMA),
    ).drop("pace")


def backfill(
    leaderboard: DataFrame,
    club_activities: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    activity_types: Sequence[str] | None = None,
) -> DataFrame:
    """Append an unranked row for each athlete who was active in a club week but is missing from its leaderboard."""
    join_keys = [*CLUB_WEEK_KEY, "athlete_id"]
    weekly_totals = _get_weekly_activities(club_activities, window, activity_types)
    target_schema = select_fields(BOARD_ROW_SCHEMA, *CLUB_WEEK_KEY, *VALUE_COLUMNS)
    captured = conform_to_schema(leaderboard, target_schema).withColumn(
        "origin", F.lit("board")
    )
    missing = conform_to_schema(
        anti_join(weekly_totals, leaderboard, join_keys), target_schema
    ).withColumn("origin", F.lit("manual"))
    return captured.union(missing).drop("athlete_name", "average_speed", "pace")


def build_unranked_rows(
    history: DataFrame,
    club_activities: DataFrame,
    clubs: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    activity_types: Sequence[str] | None = None,
) -> DataFrame:
    """Build full unranked rows, with attributes from ``clubs``, for active athletes missing from a week of ``history``."""
    weekly_totals = _get_weekly_activities(
        club_activities, window, activity_types
    ).withColumns(week_columns(F.col("leaderboard_date_start")))
    missing = anti_join(weekly_totals, history, BOARD_ROW_KEY)
    return conform_to_schema(
        lookup_join(missing, clubs.select("club_id", *CLUB_COLUMNS), ["club_id"]),
        BOARD_ROW_SCHEMA,
    )


def with_member_attributes(
    leaderboard: DataFrame, members: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Enrich leaderboard rows with current member attributes. ``members`` must have one row per member."""
    join_keys = [*group_cols, *MEMBERS.key]
    target_schema = schema(
        select_fields(leaderboard.schema, *group_cols), BOARD_ROW_SCHEMA
    )
    return lookup_join(
        conform_to_schema(leaderboard, target_schema),
        members.select(*join_keys, *MEMBER_ATTRIBUTES),
        join_keys,
    )


def merge_leaderboard(
    history: DataFrame,
    batch: DataFrame,
    members: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert whole club weeks from ``batch`` into ``history``, then refresh the member attributes of every row.

    Each ``group_cols`` group has its own history and members.
    """
    require_unique(members, [*group_cols, *MEMBERS.key], "the members table")
    target_schema = schema(select_fields(history.schema, *group_cols), BOARD_ROW_SCHEMA)
    # Staging gives the batch keys a known size, so Spark can run the anti join without shuffling the history.
    batch_keys = stage(
        conform_to_schema(batch, target_schema)
        .select(*group_cols, *LEADERBOARD.key)
        .distinct()
    )
    merged = conform_to_schema(batch, target_schema).union(
        anti_join(
            conform_to_schema(history, target_schema), batch_keys, batch_keys.columns
        )
    )
    return with_member_attributes(merged, members, group_cols)


def _get_weekly_activities(
    club_activities: DataFrame, window: DateWindow, activity_types: Sequence[str] | None
) -> DataFrame:
    latest_name = F.max_by("athlete_name", "capture_id").alias("athlete_name")
    return (
        filter_not_null(club_activities, "club_id", "athlete_id", "activity_date")
        .filter(
            has_activity_type(activity_types) & window.holds_day_of("activity_date")
        )
        .withColumn("leaderboard_date_start", week_start("activity_date"))
        .groupBy(*CLUB_WEEK_KEY, "athlete_id")
        .agg(
            latest_name,
            F.lit(UNRANKED_SENTINEL).alias("rank"),
            F.count("*").alias("activities"),
            *weekly_aggregates(),
        )
    )


@cache
def _typed_cells() -> dict[str, Column]:
    def clean_cell(name: str) -> Column:
        return units.remove_commas(trim(name))

    def zero_if_missing(text: Column, value: Column) -> Column:
        return F.when(text == MISSING_VALUE_MARKER, 0.0).otherwise(value)

    is_cycling, is_running = (
        F.col("club_activity_type") == sport for sport in ("Cycling", "Running")
    )
    count_text = (
        F.when(is_cycling, clean_cell("rides"))
        .when(is_running, clean_cell("runs"))
        .otherwise(clean_cell("activities"))
    )
    time_text = F.coalesce(clean_cell("time_text"), F.lit(""))
    distance_text = clean_cell("distance")
    elevation_text = clean_cell("elev_gain")
    return {
        "rank": units.whole_number(clean_cell("rank_text")),
        "athlete_id": links.athlete_id("athlete_href"),
        "athlete_name": F.col("athlete"),
        "activities": units.whole_number(count_text),
        "moving_time": F.when(time_text.isin("", MISSING_VALUE_MARKER), 0.0).otherwise(
            units.hours_minutes_seconds(time_text)
        ),
        "distance": zero_if_missing(
            distance_text, units.parse_km_to_metres(distance_text)
        ),
        "distance_longest": F.when(
            is_cycling, units.parse_km_to_metres(clean_cell("longest"))
        ),
        "average_speed": F.when(
            is_cycling, units.metres_per_second(clean_cell("avg_speed"))
        ),
        "pace": F.when(is_running, F.col("avg_pace")),
        "elevation_gain": zero_if_missing(
            elevation_text, units.quantity(elevation_text, "m")
        ),
    }
