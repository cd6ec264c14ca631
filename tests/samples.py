"""Builders for small synthetic test inputs. Omitted columns default to null."""

import uuid
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubstats.schemas import ACTIVITIES, INPUT_SCHEMAS, LEADERBOARD, MEMBERS
from clubstats.sources.sheets import build_sheet_schema

TABLE_SCHEMAS = INPUT_SCHEMAS | {
    f"stored_{dataset.name}": build_sheet_schema(dataset)
    for dataset in (ACTIVITIES, MEMBERS, LEADERBOARD)
}

parse_timestamp = datetime.fromisoformat


def make_df(
    spark: SparkSession, columns: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``columns`` is a schema, a DDL string or the name of an input table."""
    if isinstance(columns, str):
        columns = TABLE_SCHEMAS.get(columns) or StructType.fromDDL(columns)
    return spark.createDataFrame(_to_arrow_table(columns, rows), columns)


def add_file(data_dir: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_inputs(data_dir: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def make_activity_page(
    capture_id: int,
    activity_id: str = "70",
    captured_at: str = "2023-07-10 08:00",
    **columns,
) -> dict:
    return {
        "capture_id": capture_id,
        "club_id": "1",
        "activity_id": activity_id,
        "captured_at": parse_timestamp(captured_at),
        "title": "Ann – Ride",
        "date_text": "5:30 PM on Sunday, July 9, 2023",
        "athlete_href": "/athletes/7",
        **columns,
    }


def make_feed_entry(
    entry_pos: int, *activity_ids: str, captured_at: str = "2023-07-10 08:00", **columns
) -> dict:
    return {
        "club_id": "1",
        "captured_at": parse_timestamp(captured_at),
        "entry_pos": entry_pos,
        "date_text": "Yesterday",
        "hrefs": [f"/activities/{activity_id}" for activity_id in activity_ids],
        **columns,
    }


def make_member_row(
    capture_id: int,
    athlete_id: str | None,
    captured_at: str = "2023-07-10 08:00",
    **columns,
) -> dict:
    return {
        "capture_id": capture_id,
        "club_id": "1",
        "captured_at": parse_timestamp(captured_at),
        "club_header": "Orby Wheelers\nVerified",
        "club_activity_type": "Cycling",
        "club_location_text": "CyclingOrby, Velland",
        "athlete_href": athlete_id and f"/athletes/{athlete_id}",
        "athlete_name": "Ann",
        **columns,
    }


def make_leaderboard_row(
    athlete_id: str,
    captured_at: str = "2023-07-12 08:00",
    week_offset: int = 0,
    **columns,
) -> dict:
    return {
        "club_id": "1",
        "club_activity_type": "Cycling",
        "captured_at": parse_timestamp(captured_at),
        "week_offset": week_offset,
        "rank_text": "1",
        "athlete_href": f"/athletes/{athlete_id}",
        **columns,
    }


def make_activity_record(
    capture_id: int,
    activity_id: str,
    activity_date: str | None = "2023-07-05 10:00",
    **columns,
) -> dict:
    return {
        "capture_id": capture_id,
        "club_id": "1",
        "activity_id": activity_id,
        "activity_date": activity_date and parse_timestamp(activity_date),
        "athlete_id": "7",
        "activity_type": "Ride",
        **columns,
    }


def sheet(header: str, *rows: tuple) -> list[dict]:
    """Build stored sheet rows keyed by the space-separated column names in ``header``, numbered from 2."""
    return [
        dict(zip(header.split(), row, strict=True), sheet_row=row_number)
        for row_number, row in enumerate(rows, 2)
    ]


def make_settings_ini(clubs: str, teams: str = "", **general: str) -> str:
    settings = {
        "DATE_MIN": "2023-06-05",
        "DATE_MAX": "2023-07-30",
        "TIMEZONE": "CET",
        **general,
    }
    lines = (f"{name} = {value}" for name, value in settings.items())
    return "\n".join(
        [
            "[GENERAL]",
            *lines,
            "[SOURCE]",
            f"CLUB_IDS = {clubs}",
            f"CLUB_MEMBERS_TEAMS = {teams}",
        ]
    )


def _to_arrow_table(columns: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns.names, row, strict=True))
        for row in rows
    ]
    assert all(
        record.keys() <= set(columns.names) for record in records
    ), "unknown column in a sample row"
    return pa.Table.from_pylist(records, to_arrow_schema(columns))
