"""Parse captured HTML leaderboard pages into their status, club header, table cells and typed rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clubstats.challenge import UNBOUNDED_WINDOW, DateWindow
from clubstats.functions import links, page_markup
from clubstats.functions.text import (
    column_name,
    empty_to_null,
    first_line,
    squeeze,
    trim,
    remove_prefix,
)
from clubstats.operators.clubs import CLUB_COLUMNS
from clubstats.operators.leaderboards import (
    CLUB_WEEK_KEY,
    filter_weeks_in_window,
    with_board_columns,
)
from clubstats.operators.relational import filter_not_null, keep_first_per_key
from clubstats.schemas import BOARD_ROW_SCHEMA, RATE_LIMIT_MESSAGE, schema

# Pickle the page parser by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(page_markup)

# Maps each column of a captured leaderboard row to its normalized table heading.
COLUMN_HEADINGS = {
    "rank_text": "rank",
    "athlete": "athlete",
    "rides": "rides",
    "runs": "runs",
    "activities": "activities",
    "time_text": "time",
    "distance": "distance",
    "longest": "longest",
    "avg_speed": "avg_speed",
    "avg_pace": "avg_pace",
    "elev_gain": "elev_gain",
}
PAGE_HEADER_COLUMNS = ("page_id", "club_id", "week_offset", *CLUB_COLUMNS, "status")
PAGE_BATCH_SIZE = 256


def with_club_id(pages: DataFrame) -> DataFrame:
    """Add ``club_id`` from each page's URL, so that pages can be filtered by club before parsing."""
    return pages.withColumn("club_id", links.club_id("url"))


def parse_board_pages(pages: DataFrame, cells: bool = True) -> DataFrame:
    """Parse each page into one row: club header, ``status`` and, if ``cells`` is set, ``column_names`` and ``rows``.

    The status is ``rate_limited``, ``empty`` (no active athletes), ``ok``, or ``broken`` if the
    leaderboard table is missing or truncated.
    """
    page_schema = StructType.fromDDL(page_markup.PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGE_BATCH_SIZE):
                chunk = batch.slice(start, PAGE_BATCH_SIZE)
                parsed = [
                    page_markup.parse_page(html, cells)
                    for html in chunk["html"].to_pylist()
                ]
                yield chunk.drop_columns("html").append_column(
                    "page", pa.array(parsed, arrow_type)
                )

    raw_pages = pages.select("page_id", "url", "captured_at", "html")
    parsed_pages = raw_pages.mapInArrow(
        parse_batches, schema(raw_pages.drop("html").schema, page=page_schema)
    )
    sport = empty_to_null(trim("page.club_activity_type"))
    status = (
        F.when(
            F.exists("page.notices", lambda notice: trim(notice) == RATE_LIMIT_MESSAGE),
            "rate_limited",
        )
        .when(F.col("page.empty_marker").isNotNull(), "empty")
        .when(F.col("page.board_complete"), "ok")
        .otherwise("broken")
    )
    return parsed_pages.withColumns(
        {
            "club_id": links.club_id("url"),
            "week_offset": F.when(
                F.col("url").endswith("week_offset=-1"), -1
            ).otherwise(0),
            "club_name": empty_to_null(trim(first_line(trim("page.club_header")))),
            "club_activity_type": sport,
            "club_location": empty_to_null(
                trim(remove_prefix(trim("page.club_location_text"), sport))
            ),
            "status": status,
            "column_names": F.transform(
                "page.headings", lambda heading: column_name(heading)
            ),
            "rows": F.col("page.rows"),
        }
    ).drop("page")


def get_unusable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages from :func:`parse_board_pages` that have to be fetched again."""
    failed_pages = parsed_pages.where(F.col("status").isin("rate_limited", "broken"))
    return failed_pages.select("page_id", "url", "captured_at", "status")


def board_captures(parsed_pages: DataFrame) -> DataFrame:
    """Count the ``ranks`` on each page from :func:`parse_board_pages` that has a leaderboard, even an empty one."""
    board_pages = filter_not_null(parsed_pages, "club_id").where(
        F.col("status").isin("ok", "empty")
    )
    rank_count = F.when(F.col("status") == "ok", F.size("rows")).otherwise(0)
    return board_pages.select(
        "club_id", "captured_at", "week_offset", rank_count.alias("ranks")
    )


def explode_table_cells(parsed_pages: DataFrame) -> DataFrame:
    """Explode the usable pages from :func:`parse_board_pages` into one row per table cell."""
    rows = _filter_usable_pages(parsed_pages).select(
        "page_id", "column_names", F.posexplode("rows").alias("row", "cells")
    )
    cells = rows.select(
        "page_id", "column_names", "row", F.posexplode("cells").alias("column", "cell")
    )
    return cells.select(
        "page_id",
        (F.col("row") + 1).alias("row_no"),
        (F.col("column") + 1).alias("column_no"),
        F.get("column_names", "column").alias("column_name"),
        _cell_text(F.col("cell")).alias("cell_text"),
        "cell.href",
    )


def build_leaderboard_from_pages(
    parsed_pages: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    timezone: str = "UTC",
) -> DataFrame:
    """Build typed leaderboard rows from the latest non-empty page for each club and week."""

    def get_cell(heading: str) -> Column:
        return F.get(
            "cells", (F.array_position("column_names", heading) - 1).cast("int")
        )

    non_empty_pages = filter_not_null(
        _filter_usable_pages(parsed_pages), "club_id"
    ).where(F.size("rows") > 0)
    latest_pages = keep_first_per_key(
        filter_weeks_in_window(non_empty_pages, window, timezone),
        CLUB_WEEK_KEY,
        F.desc("captured_at"),
        F.desc("page_id"),
    )
    text_columns = {
        name: _cell_text(get_cell(heading)) for name, heading in COLUMN_HEADINGS.items()
    }
    rows = latest_pages.withColumn("cells", F.explode("rows"))
    raw_rows = rows.withColumns(
        {**text_columns, "athlete_href": get_cell("athlete")["href"]}
    )
    return with_board_columns(raw_rows).select(BOARD_ROW_SCHEMA.names)


def _filter_usable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.where(F.col("status") == "ok")


def _cell_text(cell: Column) -> Column:
    return empty_to_null(squeeze(cell["text"]))
