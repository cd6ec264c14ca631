"""Tests for schema drift across captured leaderboard files."""

import pyarrow as pa
import pyarrow.parquet as pq

from clubstats.plans.leaderboards import board_files_load, leaderboard_build
from clubstats.sources.inputs import read_input
from clubstats.streaming.jobs import StreamingFileSource
from tests.samples import to_multiset, make_leaderboard_row


def test_maps_renamed_columns_and_reports_unknown_columns(spark, store, tmp_path):
    def make_renamed_row(athlete_id, **columns):
        row = make_leaderboard_row(athlete_id) | columns
        return {
            "Rank" if name == "rank_text" else name: value
            for name, value in reversed(row.items())
        }

    drifted_columns = {
        "Distance": "2 km",
        "Elev. Gain": "20 m",
        "Time": "1h",
        "Trend": "up",
        "a `b`.c": "x",
    }
    rows_by_file = {
        "early": [make_leaderboard_row("1", distance="1 km", elev_gain="10 m")],
        "later": [
            make_renamed_row("2", **drifted_columns),
            make_renamed_row("3", **drifted_columns | {"Trend": None}),
        ],
        "again": [
            make_leaderboard_row("1", distance="1 km", elev_gain="10 m", Streak=3)
        ],
    }
    (table_dir := tmp_path / "raw_leaderboard.parquet").mkdir()
    for name, rows in rows_by_file.items():
        typed_rows = [row | {"week_offset": pa.scalar(0, pa.int32())} for row in rows]
        pq.write_table(pa.Table.from_pylist(typed_rows), table_dir / f"{name}.parquet")

    leaderboard_df = board_files_load(spark, str(table_dir), store.folder)
    assert to_multiset(
        leaderboard_df,
        "athlete_id",
        "rank",
        "distance",
        "elevation_gain",
        "moving_time",
        "unknown_columns",
    ) == to_multiset(
        [
            ("1", 1, 1000, 10, 0, "Streak"),
            *((athlete, 1, 2000, 20, 3600, "Trend, a `b`.c") for athlete in "23"),
        ]
    )
    report_df = store.read("reports/unknown_board_columns")
    assert to_multiset(
        report_df.selectExpr(
            "column_name", "substring_index(file_name, '/', -1)", "row_count"
        )
    ) == to_multiset(
        [
            ("Streak", "again.parquet", 1),
            ("Trend", "later.parquet", 2),
            ("a `b`.c", "later.parquet", 2),
        ]
    )
    assert to_multiset(leaderboard_build(spark, str(tmp_path))) == to_multiset(
        leaderboard_df.drop("unknown_columns")
    )

    stream_writer = (
        StreamingFileSource(str(tmp_path))
        .stream(spark, "raw_leaderboard")
        .writeStream.format("memory")
        .queryName("boards")
    )
    stream_writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert to_multiset(spark.table("boards")) == to_multiset(
        read_input(spark, str(tmp_path), "raw_leaderboard")
    )
