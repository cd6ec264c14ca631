"""Schemas for the inputs and the three history tables.

IDs are strings, to preserve leading zeros and match the sheets' sort order. Measures are in
seconds, metres, metres per second, beats per minute, watts and degrees Celsius. ``captured_at`` is
UTC; activity times are in the athlete's local time. Both are stored without a time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source_schema: StructType, *names: str) -> StructType:
    """Return a schema containing the named fields of ``source_schema``."""
    return StructType([source_schema[name] for name in names])


ACTIVITY_SCHEMA = schema(
    club_id=TEXT,
    activity_date=TIMESTAMP,
    athlete_id=TEXT,
    athlete_name=TEXT,
    activity_type=TEXT,
    activity_id=TEXT,
    activity_name=TEXT,
    activity_description=TEXT,
    activity_location=TEXT,
    commute=BOOLEAN,
    elapsed_time=INT,
    moving_time=INT,
    distance=DOUBLE,
    max_speed=DOUBLE,
    average_speed=DOUBLE,
    pace=TEXT,
    relative_effort=DOUBLE,
    tough_relative_effort=DOUBLE,
    historic_relative_effort=DOUBLE,
    massive_relative_effort=DOUBLE,
    steps=DOUBLE,
    elevation_gain=DOUBLE,
    max_heart_rate=DOUBLE,
    average_heart_rate=DOUBLE,
    max_cadence=DOUBLE,
    average_cadence=DOUBLE,
    max_watts=DOUBLE,
    average_watts=DOUBLE,
    calories=DOUBLE,
    activity_device=TEXT,
    average_temperature=DOUBLE,
    carbon_saved=TEXT,
    activity_kudos=INT,
)

MEMBER_SCHEMA = schema(
    club_id=TEXT,
    club_name=TEXT,
    club_location=TEXT,
    club_activity_type=TEXT,
    athlete_id=TEXT,
    athlete_name=TEXT,
    athlete_location=TEXT,
    athlete_location_country_code=TEXT,
    athlete_location_country=TEXT,
    join_date=DATE,
    athlete_team=TEXT,
    athlete_picture=TEXT,
)

BOARD_ROW_SCHEMA = schema(
    club_id=TEXT,
    club_name=TEXT,
    club_activity_type=TEXT,
    club_location=TEXT,
    leaderboard_week=TEXT,
    leaderboard_date_start=DATE,
    leaderboard_date_end=DATE,
    rank=INT,
    athlete_id=TEXT,
    athlete_name=TEXT,
    activities=INT,
    moving_time=DOUBLE,
    distance=DOUBLE,
    distance_longest=DOUBLE,
    average_speed=DOUBLE,
    pace=TEXT,
    elevation_gain=DOUBLE,
)

COUNTRY_COLUMNS = ("athlete_location_country_code", "athlete_location_country")
MEMBER_ATTRIBUTES = (
    "athlete_location",
    *COUNTRY_COLUMNS,
    "athlete_team",
    "athlete_picture",
)
PUBLISHED_BOARD_ROW_SCHEMA = schema(
    BOARD_ROW_SCHEMA, select_fields(MEMBER_SCHEMA, *MEMBER_ATTRIBUTES)
)

HISTORY_SUMMARY_SCHEMA = schema(
    select_fields(MEMBER_SCHEMA, "club_id", "club_name", "athlete_id", "athlete_name"),
    schema(record_date=DATE),
    select_fields(BOARD_ROW_SCHEMA, "rank"),
    select_fields(ACTIVITY_SCHEMA, "activity_id", "distance", "activity_kudos"),
    select_fields(MEMBER_SCHEMA, *MEMBER_ATTRIBUTES),
)

RUN_LOG_SCHEMA = schema(last_execution=TEXT)

# Error message the site returns instead of a page when it rate-limits requests.
RATE_LIMIT_MESSAGE = "Too Many Requests"

INPUT_SCHEMAS = {
    "raw_activity": schema(
        capture_id=LONG,
        club_id=TEXT,
        activity_id=TEXT,
        captured_at=TIMESTAMP,
        page_error=TEXT,
        title=TEXT,
        date_text=TEXT,
        athlete_href=TEXT,
        activity_name=TEXT,
        activity_description=TEXT,
        activity_location=TEXT,
        inline_stats=TEXT,
        more_stats=TEXT,
        activity_device=TEXT,
        kudos=TEXT,
    ),
    "raw_feed": schema(
        club_id=TEXT,
        captured_at=TIMESTAMP,
        entry_pos=INT,
        date_text=TEXT,
        hrefs=ArrayType(TEXT),
    ),
    "raw_member": schema(
        capture_id=LONG,
        club_id=TEXT,
        captured_at=TIMESTAMP,
        club_header=TEXT,
        club_activity_type=TEXT,
        club_location_text=TEXT,
        athlete_href=TEXT,
        athlete_name=TEXT,
        athlete_location=TEXT,
        avatar_props=TEXT,
    ),
    "raw_leaderboard": schema(
        club_id=TEXT,
        club_header=TEXT,
        club_activity_type=TEXT,
        club_location_text=TEXT,
        captured_at=TIMESTAMP,
        week_offset=INT,
        rank_text=TEXT,
        athlete=TEXT,
        athlete_href=TEXT,
        rides=TEXT,
        runs=TEXT,
        activities=TEXT,
        time_text=TEXT,
        distance=TEXT,
        longest=TEXT,
        avg_speed=TEXT,
        avg_pace=TEXT,
        elev_gain=TEXT,
    ),
    "raw_page": schema(page_id=LONG, url=TEXT, captured_at=TIMESTAMP, html=TEXT),
    "club_activities": schema(schema(capture_id=LONG), ACTIVITY_SCHEMA),
    "teams": schema(athlete_team=TEXT, athlete_ids=TEXT),
    "run_config": schema(config_id=LONG, config_text=TEXT),
    "gazetteer": select_fields(MEMBER_SCHEMA, "athlete_location", *COUNTRY_COLUMNS),
}


@dataclass(frozen=True, eq=False)
class Dataset:
    """Definition of a persistent table: its schema, merge key and published sort order.

    The table is partitioned by its first key column and by the year-month prefix of the ``dated_by`` column.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    order: tuple[str, ...]
    dated_by: str | None = None

    @property
    def numbered_schema(self) -> StructType:
        """The schema with a leading ``sheet_row`` column for the row number in the text sheet."""
        return schema(schema(sheet_row=LONG), self.schema)

    @property
    def date_column(self) -> str:
        """The name of the first date or timestamp column."""
        return next(
            field.name for field in self.schema if field.dataType in (DATE, TIMESTAMP)
        )


ACTIVITIES = Dataset(
    "activities",
    ACTIVITY_SCHEMA,
    key=("club_id", "activity_id"),
    order=("club_id", "activity_date", "activity_id"),
    dated_by="activity_date",
)
MEMBERS = Dataset(
    "members",
    MEMBER_SCHEMA,
    key=("club_id", "athlete_id"),
    order=("club_id", "athlete_id"),
)
LEADERBOARD = Dataset(
    "leaderboard",
    PUBLISHED_BOARD_ROW_SCHEMA,
    key=("club_id", "leaderboard_week"),
    order=("club_id", "leaderboard_date_start", "rank", "athlete_id"),
    dated_by="leaderboard_week",
)
HISTORY_DATASETS = (MEMBERS, LEADERBOARD, ACTIVITIES)
