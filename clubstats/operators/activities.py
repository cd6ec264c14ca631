"""Parse captured activity pages into typed activities, and deduplicate deliveries to their latest version."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.challenge import UNBOUNDED_WINDOW, DateWindow
from clubstats.functions import links, units
from clubstats.functions.dates import page_date
from clubstats.functions.sports import has_activity_type, sport_family
from clubstats.functions.stats import stat_labels, parse_stats, stat_value
from clubstats.operators.ordering import with_dense_rank
from clubstats.operators.relational import (
    with_column_no_pushdown,
    filter_not_null,
    keep_first_per_key,
)
from clubstats.schemas import ACTIVITIES, ACTIVITY_SCHEMA

TITLE_SEPARATOR = " – "

# Maps each measure column to its label on the page and the parser for its text.
MEASURES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "distance": ("Distance", units.metres),
    "max_speed": ("Max Speed", units.metres_per_second),
    "average_speed": ("Average Speed", units.metres_per_second),
    "relative_effort": ("Relative Effort", units.quantity),
    "tough_relative_effort": ("Tough Relative Effort", units.quantity),
    "historic_relative_effort": ("Historic Relative Effort", units.quantity),
    "massive_relative_effort": ("Massive Relative Effort", units.quantity),
    "steps": ("Steps", units.quantity),
    "elevation_gain": ("Elevation", partial(units.quantity, unit="m")),
    "max_heart_rate": ("Max Heart Rate", partial(units.quantity, unit="bpm")),
    "average_heart_rate": ("Average Heart Rate", partial(units.quantity, unit="bpm")),
    "max_cadence": ("Max Cadence", units.quantity),
    "average_cadence": ("Average Cadence", units.quantity),
    "max_watts": ("Max Power", partial(units.quantity, unit="W")),
    "average_watts": ("Average Power", partial(units.quantity, unit="W")),
    "calories": ("Calories", units.quantity),
    "average_temperature": ("Temperature", units.degrees),
}
# Labels for the two durations (gym workouts show a single one instead) and for stats kept as strings.
DURATION_LABELS = {"elapsed_time": "Elapsed Time", "moving_time": "Moving Time"}
WORKOUT_DURATION_LABEL = "Duration"
TEXT_STATS = {"pace": "Pace", "carbon_saved": "Carbon Saved"}

HEADER_COLUMNS = (
    "athlete_id",
    "athlete_name",
    "activity_type",
    "commute",
    "activity_date",
    "activity_kudos",
)
MEASURE_COLUMNS = tuple(
    name for name in ACTIVITY_SCHEMA.names if name in MEASURES or name in TEXT_STATS
)
PAGE_VERSION_COLUMNS = ("captured_at", "capture_id")


def filter_loaded_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that were fetched without an error."""
    return pages.filter(F.col("page_error").isNull())


def with_activity_date(pages: DataFrame) -> DataFrame:
    return with_column_no_pushdown(pages, "activity_date", _activity_date())


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct pages that cannot be parsed into an activity, with the rejection reason."""
    return page_rejections(pages).distinct()


def page_rejections(pages: DataFrame) -> DataFrame:
    """Like :func:`get_rejected_pages`, but keep duplicates to avoid a shuffle."""
    dated = with_activity_date(pages)
    reason = F.when(F.isnotnull("page_error"), "page_error").when(
        F.isnull("activity_date"), "unreadable_date"
    )
    checked = dated.select(
        *PAGE_VERSION_COLUMNS,
        *ACTIVITIES.key,
        "page_error",
        "date_text",
        reason.alias("reason"),
    )
    return filter_not_null(checked, "reason")


def explode_stats(pages: DataFrame) -> DataFrame:
    """Explode stat blocks into one row per loaded page and stat label."""
    page_stats = (
        filter_loaded_pages(pages)
        .select("capture_id", _stat_list().alias("stats"))
        .distinct()
    )
    exploded = page_stats.withColumn("stat_label", F.explode(stat_labels("stats")))
    value = stat_value("stats", F.col("stat_label"))
    return exploded.select("capture_id", "stat_label", value.alias("stat_value"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the activity columns to every loaded page, plus ``<column>_text`` with each stat's raw text.

    This is a single narrow transformation; column pruning skips parsing anything the caller doesn't select.
    """
    return _with_details(
        filter_loaded_pages(pages).withColumn("activity_date", _activity_date())
    )


def filter_pages_in_window(pages: DataFrame, window: DateWindow) -> DataFrame:
    """Add ``activity_date`` to the loaded pages and keep those within ``window``."""
    dated = with_activity_date(filter_loaded_pages(pages))
    return filter_not_null(dated, "activity_date").filter(
        window.holds_instant("activity_date")
    )


def get_latest_pages(
    pages: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    activity_types: Sequence[str] | None = None,
    extra_keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the latest page dated within ``window`` per club, activity and ``extra_keys``.

    The window ends at 00:00 on its last day. Only the date and title are parsed; see :func:`pages_to_activities`.
    """
    in_window = filter_pages_in_window(pages, window)
    filtered = in_window.withColumn(
        "activity_type", _typed_columns()["activity_type"]
    ).filter(has_activity_type(activity_types))
    return get_latest_page_versions(filtered.drop("activity_type"), extra_keys)


def get_latest_page_versions(
    versions: DataFrame, extra_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the latest capture per club, activity and ``extra_keys``."""
    return keep_first_per_key(
        versions, [*extra_keys, *ACTIVITIES.key], *map(F.desc, PAGE_VERSION_COLUMNS)
    )


def pages_to_activities(dated_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the stats of the pages selected by :func:`get_latest_pages`, preserving row order."""
    return _with_details(dated_pages).select(*extra_columns, *ACTIVITY_SCHEMA.names)


def build_activities(
    pages: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    activity_types: Sequence[str] | None = None,
) -> DataFrame:
    """Build the typed activities table: one row per club and activity, from its latest page in ``window``."""
    return pages_to_activities(get_latest_pages(pages, window, activity_types))


def get_latest_club_activities(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per club and activity. An activity in two clubs has two rows."""
    return keep_first_per_key(deliveries, ACTIVITIES.key, F.desc("capture_id"))


def get_latest_activities(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each activity across all clubs."""
    return keep_first_per_key(deliveries, ["activity_id"], F.desc("capture_id"))


def select_activities(
    activities: DataFrame,
    activity_types: Sequence[str] | None = None,
    window: DateWindow = UNBOUNDED_WINDOW,
) -> DataFrame:
    """Filter by type and calendar day, and flag the rows that an end bound of 00:00 would exclude."""
    selected = activities.filter(
        has_activity_type(activity_types) & window.holds_day_of("activity_date")
    )
    return selected.withColumn(
        "after_midnight_bound", ~window.holds_instant("activity_date")
    )


def with_pace_metrics(activities: DataFrame) -> DataFrame:
    """Parse the pace text into ``seconds_per_km`` and ``pace_speed`` (metres per second)."""
    with_pace = activities.withColumn(
        "seconds_per_km", units.pace_seconds_per_km("pace")
    )
    return with_pace.withColumn(
        "pace_speed", F.try_divide(F.lit(units.METRES_PER_KM), "seconds_per_km")
    )


def get_tracks_to_export(activities: DataFrame) -> DataFrame:
    """Return distinct cycling and foot activities with the sport family as their type, ranked by date per family."""
    family = sport_family(F.col("activity_type"), F.col("pace"))
    deduplicated = (
        activities.select(ACTIVITY_SCHEMA.names)
        .drop("club_id")
        .filter(family.isNotNull())
        .distinct()
    )
    by_family = deduplicated.withColumn("activity_type", family)
    return with_dense_rank(
        by_family, "export_order", ["activity_type"], ["activity_date", "activity_id"]
    )


def _with_details(pages: DataFrame) -> DataFrame:
    return (
        pages.withColumn("stats", _stat_list())
        .withColumns(_stat_texts())
        .withColumns(_typed_columns())
    )


# The large expressions below are cached per process: building them takes longer than running a micro-batch.
@cache
def _activity_date() -> Column:
    return page_date("date_text")


@cache
def _stat_list() -> Column:
    return parse_stats("inline_stats", "more_stats")


@cache
def _stat_texts() -> dict[str, Column]:
    get_stat_text = partial(stat_value, F.col("stats"))
    workout_duration = get_stat_text(WORKOUT_DURATION_LABEL)
    return {
        **{
            f"{name}_text": get_stat_text(label)
            for name, (label, _) in MEASURES.items()
        },
        **{
            f"{name}_text": F.coalesce(get_stat_text(label), workout_duration)
            for name, label in DURATION_LABELS.items()
        },
        **{name: get_stat_text(label) for name, label in TEXT_STATS.items()},
    }


@cache
def _typed_columns() -> dict[str, Column]:
    title_parts = F.split("title", TITLE_SEPARATOR)
    return {
        "athlete_id": links.athlete_id("athlete_href"),
        "athlete_name": F.get(title_parts, 0),
        "activity_type": F.get(title_parts, 1),
        "commute": F.when(F.get(title_parts, 2) == "Commute", True),
        "activity_kudos": units.whole_number("kudos"),
        **{name: units.duration_seconds(f"{name}_text") for name in DURATION_LABELS},
        **{name: parse(F.col(f"{name}_text")) for name, (_, parse) in MEASURES.items()},
    }
