"""Date parsing, time zone conversion and Monday-to-Sunday weeks, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.functions.text import (
    ColumnOrName,
    regexp_extract_or_null,
    squeeze,
    whole_match,
)

# English month and weekday names as they appear on the pages.
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_WEEKDAY = "(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)"

_YEAR = "(?!0000)[0-9]{4}"
_LONG_DATE = f"{_MONTH} [0-9]{{1,2}}, {_YEAR}"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_US_DATE = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_FULL_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TWELVE_HOUR_TIME = "(?:0?[1-9]|1[0-2]):[0-5][0-9] [AP]M"


def to_local_time(utc_timestamp: ColumnOrName, time_zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone`` (a zone name, or a column of names)."""
    # ROC is the only IANA name that the JVM does not recognise.
    jvm_time_zone = F.when(F.lit(time_zone) == "ROC", "Asia/Taipei").otherwise(
        F.lit(time_zone)
    )
    return F.convert_timezone(F.lit("UTC"), jvm_time_zone, utc_timestamp)


def to_local_date(utc_timestamp: ColumnOrName, time_zone: Column | str) -> Column:
    return to_local_time(utc_timestamp, time_zone).cast("date")


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds.

    Avoids ``date_format``, which converts through the session time zone and shifts times in its DST gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("long")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def week_columns(start_date: Column) -> dict[str, Column]:
    """Return the label, start date and end date columns for the leaderboard week starting on a given Monday."""
    end_date = F.date_add(start_date, 6)
    return {
        "leaderboard_week": F.concat(
            start_date.cast("string"), F.lit(" to "), end_date.cast("string")
        ),
        "leaderboard_date_start": start_date,
        "leaderboard_date_end": end_date,
    }


def page_date(text: ColumnOrName) -> Column:
    """``5:30 PM on Sunday, July 9, 2023``, or the day alone for midnight."""
    matched = regexp_extract_or_null(
        squeeze(text), rf"\A(?:{_TWELVE_HOUR_TIME} on )?{_WEEKDAY}, {_LONG_DATE}\z"
    )
    return _combine_date_and_time(
        _parse_long_date(F.substring_index(matched, ", ", -2)), matched
    )


def parse_feed_date(text: ColumnOrName, capture_date: Column) -> Column:
    """Parse ``Today``, ``Yesterday`` or ``July 8, 2023``, each with an optional `` at 5:30 PM`` suffix."""
    matched = regexp_extract_or_null(
        squeeze(text),
        rf"\A(?:Today|Yesterday|{_LONG_DATE})(?: at {_TWELVE_HOUR_TIME})?\z",
    )
    day = (
        F.when(matched.startswith("Today"), capture_date)
        .when(matched.startswith("Yesterday"), F.date_sub(capture_date, 1))
        .otherwise(_parse_long_date(F.substring_index(matched, " at ", 1)))
    )
    return _combine_date_and_time(day, matched)


def iso_day(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return regexp_extract_or_null(text, rf"\A{_ISO_DATE}\z").try_cast("date")


def sheet_date(text: ColumnOrName) -> Column:
    """Parse ``2023-06-05``, ``2023-06-05 17:30:00`` or ``6/5/2023`` as a ``timestamp_ntz``."""
    matched = whole_match(text, f"{_ISO_DATE}(?: {_FULL_TIME})?|{_US_DATE}")
    return F.regexp_replace(matched, rf"\A{_US_DATE}", "$3-$1-$2").try_cast(
        "timestamp_ntz"
    )


def _parse_long_date(text: Column) -> Column:
    return F.try_to_date(text, "MMMM d, yyyy")


def _combine_date_and_time(day: Column, text: Column) -> Column:
    hour = F.substring_index(F.substring_index(text, ":", 1), " ", -1).cast("int") % 12
    minute = F.substring(F.substring_index(text, ":", -1), 1, 2).cast("int")
    pm_offset = F.when(text.contains(" PM"), 12).otherwise(0)
    minutes = F.when(text.contains(":"), (hour + pm_offset) * 60 + minute).otherwise(0)
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)
