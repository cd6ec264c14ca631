"""Parse the club header that is repeated on every row of member lists and leaderboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.text import empty_to_null, first_line, trim, remove_prefix

CLUB_COLUMNS = ("club_name", "club_activity_type", "club_location")
HEADER_TEXT_COLUMNS = ("club_header", "club_activity_type", "club_location_text")


def club_header_columns() -> dict[str, Column]:
    """Return expressions for the club name without its badge lines and the location without its sport prefix."""
    location = remove_prefix(F.col("club_location_text"), F.col("club_activity_type"))
    return {
        "club_name": empty_to_null(first_line("club_header")),
        "club_location": empty_to_null(trim(location)),
    }


def describe_clubs(member_rows: DataFrame) -> DataFrame:
    """Return each club's latest header, visit count and last capture time."""
    visits = member_rows.groupBy("club_id", "captured_at").agg(
        F.max_by(F.struct(*HEADER_TEXT_COLUMNS), "capture_id").alias("header")
    )
    clubs = visits.groupBy("club_id").agg(
        F.max_by("header", "captured_at").alias("header"),
        F.count("*").alias("visits"),
        F.max("captured_at").alias("last_captured_at"),
    )
    parsed = clubs.select("*", "header.*").withColumns(club_header_columns())
    return parsed.select("club_id", *CLUB_COLUMNS, "visits", "last_captured_at")
