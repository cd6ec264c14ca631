"""Parse a club's activity feed to resolve entry dates, extract activity links and find pages left to fetch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.challenge import DateWindow
from clubstats.functions import links
from clubstats.functions.dates import parse_feed_date, to_local_date, to_local_time
from clubstats.operators.activities import PAGE_VERSION_COLUMNS
from clubstats.operators.ordering import with_row_number
from clubstats.operators.relational import with_column_no_pushdown, filter_not_null
from clubstats.schemas import ACTIVITIES

ACTIVITY_KEY = list(ACTIVITIES.key)


def resolve_entry_dates(feed: DataFrame, timezone: str) -> DataFrame:
    """Return each entry's date, resolving ``Today`` and ``Yesterday`` against the local capture date."""
    dated_feed = _with_entry_date(feed, timezone)
    return dated_feed.select(
        "club_id", "captured_at", "entry_pos", "capture_day", "entry_date"
    ).distinct()


def explode_activity_links(feed: DataFrame) -> DataFrame:
    """Return one row per feed entry and activity link, with the link's ``activity_id``."""
    exploded = feed.withColumn("href", F.explode("hrefs"))
    with_ids = with_column_no_pushdown(
        exploded, "activity_id", links.activity_id("href")
    )
    return filter_not_null(with_ids, "activity_id").drop("hrefs", "href")


def get_announced_activities(
    feed: DataFrame,
    window: DateWindow,
    timezone: Column | str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``group_cols`` and the activity key for each link in entries dated in ``window``, keeping duplicates."""
    entries = filter_not_null(_with_entry_date(feed, timezone), "entry_date").filter(
        window.holds_day_of("entry_date")
    )
    return explode_activity_links(entries).select(*group_cols, *ACTIVITY_KEY)


def build_fetch_list(feed: DataFrame, window: DateWindow, timezone: str) -> DataFrame:
    """Return the distinct activities linked in the feed, numbered per club in fetch order."""
    feed_activities = get_announced_activities(feed, window, timezone).distinct()
    return with_row_number(feed_activities, "fetch_order", ["club_id"], _fetch_order())


def find_pending_pages(
    feed: DataFrame, pages: DataFrame, window: DateWindow, timezone: str
) -> DataFrame:
    """Return feed activities with no successfully loaded page in their club, with a summary of failed attempts."""
    attempts = (
        pages.select(*ACTIVITY_KEY, *PAGE_VERSION_COLUMNS, "page_error")
        .distinct()
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct(*PAGE_VERSION_COLUMNS, "page_error")).alias("last"),
            F.bool_or(F.col("page_error").isNull()).alias("loaded"),
        )
    )
    pending = (
        get_announced_activities(feed, window, timezone)
        .distinct()
        .join(attempts, ACTIVITY_KEY, "left")
        .filter(~F.col("loaded").eqNullSafe(True))
        .select(
            *ACTIVITY_KEY,
            F.zeroifnull("attempts").alias("attempts"),
            F.col("last.captured_at").alias("last_attempt_at"),
            F.col("last.page_error").alias("last_error"),
        )
    )
    return with_row_number(pending, "resume_order", ["club_id"], _fetch_order())


def compute_feed_coverage(
    feed: DataFrame, window: DateWindow, timezone: str
) -> DataFrame:
    """Report how far back each feed capture extends, and flag possible gaps since the previous capture."""
    captures = (
        resolve_entry_dates(feed, timezone)
        .groupBy("club_id", "captured_at")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("entry_date").isNull()).alias("undated"),
            F.max_by(
                "entry_date", F.nvl2("entry_date", "entry_pos", F.lit(None))
            ).alias("last_entry_date"),
        )
    )
    # Window partitions stay small: a club has one row per collection run, regardless of feed length.
    previous_captured_at = F.lag("captured_at").over(
        Window.partitionBy("club_id").orderBy("captured_at")
    )
    previous_captured_at = to_local_time(previous_captured_at, timezone)
    oldest_entry_date = F.col("last_entry_date")
    return captures.withColumns(
        {
            "reached_window_start": (
                oldest_entry_date.cast("date") < F.lit(window.first_day)
            ).eqNullSafe(True),
            "previous_visit": previous_captured_at,
            "possible_gap": (oldest_entry_date > previous_captured_at).eqNullSafe(True),
        }
    )


def _with_entry_date(feed: DataFrame, timezone: Column | str) -> DataFrame:
    with_capture_day = feed.withColumn(
        "capture_day", to_local_date("captured_at", timezone)
    )
    return with_column_no_pushdown(
        with_capture_day,
        "entry_date",
        parse_feed_date("date_text", F.col("capture_day")),
    )


def _fetch_order() -> list[Column]:
    """Return sort keys that order string IDs of any length numerically (9 before 10)."""
    return [F.length("activity_id"), F.col("activity_id")]
