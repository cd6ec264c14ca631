"""Jobs that process club activity feeds, which determine the pages the collector fetches."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import feed
from clubstats.sources.inputs import read_input
from clubstats.sources.store import Store


def feed_entry_dates(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Resolve the feed's relative and absolute display dates against the capture date."""
    return feed.resolve_entry_dates(
        _entries(spark, data_dir, challenge), challenge.time_zone
    )


def feed_activity_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """List the activities in each club's feed within the challenge window, in fetch order."""
    fetch_list = feed.build_fetch_list(
        _entries(spark, data_dir, challenge), challenge.window, challenge.time_zone
    )
    return Store(spark, out_dir).publish("lists/announced_activities", fetch_list)


def pending_activity_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """List the feed activities that still lack a usable page, for the next collection run."""
    entries = _entries(spark, data_dir, challenge)
    pages = read_input(spark, data_dir, "raw_activity")
    pending = feed.find_pending_pages(
        entries, challenge.own_rows(pages), challenge.window, challenge.time_zone
    )
    return Store(spark, out_dir).publish("lists/pending_activity_pages", pending)


def feed_coverage(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Report the date coverage of each feed capture and any gaps where activities may have been missed."""
    return feed.compute_feed_coverage(
        _entries(spark, data_dir, challenge), challenge.window, challenge.time_zone
    )


def _entries(spark: SparkSession, data_dir: str, challenge: Challenge) -> DataFrame:
    return challenge.own_rows(read_input(spark, data_dir, "raw_feed"))
