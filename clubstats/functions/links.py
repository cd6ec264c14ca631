"""Extract athlete, club and activity IDs from URLs."""

from pyspark.sql import Column

from clubstats.functions.text import ColumnOrName, regexp_extract_or_null


def athlete_id(href: ColumnOrName) -> Column:
    return regexp_extract_or_null(href, "/athletes/([0-9]+)", 1)


def club_id(url: ColumnOrName) -> Column:
    return regexp_extract_or_null(url, "/clubs/([0-9]+)", 1)


def activity_id(href: ColumnOrName) -> Column:
    """The path segment after the last ``/activities/``, if it is all digits."""
    return regexp_extract_or_null(
        href, r"(?s)\A(?>.*/activities/)([0-9]+)(?:[?/#]|\z)", 1
    )
