"""Tests for text sheets, CSV and JSON files. The malformed cells and lines are synthetic."""

import csv
import itertools
import json
from datetime import date
from pathlib import Path

import pytest

from clubstats.plans import histories
from clubstats.plans.activities import capture_files_load
from clubstats.schemas import (
    ACTIVITIES,
    ACTIVITY_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    LEADERBOARD,
    MEMBERS,
    TEXT,
)
from clubstats.sources import capture_files, csv_files, sheets
from tests.comparing import assert_same_rows
from tests.samples import parse_timestamp, to_multiset, make_df

EDGE_CASE_TEXTS = [
    ' padded, "quoted" ',
    "a\rb",
    "a\r\nb\n",
    "back\\slash\\",
    '"',
    "😀",
    "#",
    "long " * 5000,
]


def test_unparseable_cells_become_null_and_are_reported(spark):
    rows = [
        {
            "sheet_row": 2,
            "club_id": " 07",
            "moving_time": " 12.0 ",
            "distance": "-1.5",
            "commute": "True",
        },
        {
            "sheet_row": 3,
            "club_id": "\xa0",
            "moving_time": "12.5",
            "distance": "1,234.0",
            "commute": "yes",
        },
        {"sheet_row": 5, "moving_time": "", "activity_date": "tbd"},
    ]
    sheet_df = make_df(spark, "stored_activities", rows)
    assert to_multiset(
        sheets.parse_sheet(sheet_df, ACTIVITIES),
        "club_id",
        "moving_time",
        "distance",
        "commute",
    ) == to_multiset([(" 07", 12, -1.5, True), (None,) * 4, (None,) * 4])
    assert to_multiset(
        sheets.find_unparseable_cells(sheet_df, ACTIVITIES)
    ) == to_multiset(
        [
            (3, "moving_time", "12.5"),
            (3, "distance", "1,234.0"),
            (3, "commute", "yes"),
            (5, "activity_date", "tbd"),
        ]
    )


def test_parse_sheet_validates_schema(spark, caplog):
    with pytest.raises(sheets.SheetSchemaError, match="athlete_id"):
        sheets.parse_sheet(
            make_df(spark, "sheet_row long, club_id string", [(2, "1")]), MEMBERS
        )
    with pytest.raises(sheets.SheetSchemaError, match="not text"):
        sheets.parse_sheet(
            make_df(
                spark, "sheet_row long, club_id int, athlete_id string", [(2, 1, "7")]
            ),
            MEMBERS,
        )
    partial_sheet_df = make_df(
        spark,
        "sheet_row long, club_id string, athlete_id string, notes string",
        [(2, "1", "7", "x")],
    )
    assert (
        sheets.parse_sheet(partial_sheet_df, MEMBERS).schema == MEMBERS.numbered_schema
    )
    assert "notes" in caplog.text
    assert (
        sheets.parse_sheet(make_df(spark, "sheet_row long", []), MEMBERS).schema
        == MEMBERS.numbered_schema
    )


def test_format_as_sheet_returns_sorted_numbered_text_rows(spark, many_partitions):
    rows = [
        {"club_id": None, "activity_id": "1", "distance": float("nan")},
        {
            "club_id": "9",
            "activity_id": "2",
            "activity_date": None,
            "commute": False,
            "distance": 1.25e-7,
        },
        {
            "club_id": "9",
            "activity_id": "30",
            "activity_date": parse_timestamp("2023-06-05 23:00"),
            "distance": 1.5e21,
        },
        {
            "club_id": "9",
            "activity_id": "4",
            "activity_date": parse_timestamp("2023-06-05 01:00"),
            "distance": -2.5,
        },
        {"club_id": "10", "activity_id": "5", "commute": True},
    ]
    sheet_df = sheets.format_as_sheet(make_df(spark, ACTIVITY_SCHEMA, rows), ACTIVITIES)
    assert sheet_df.columns == sheets.build_sheet_schema(ACTIVITIES).names
    assert sorted(
        to_multiset(
            sheet_df, "sheet_row", "activity_id", "activity_date", "commute", "distance"
        )
    ) == [
        (2, "5", "", "TRUE", ""),
        (3, "30", "2023-06-05", "", "1500000000000000000000"),
        (4, "4", "2023-06-05", "", "-2.5"),
        (5, "2", "", "FALSE", "0.000000125"),
        (6, "1", "", "", ""),
    ]


@pytest.mark.parametrize(
    ("write", "dataset"),
    [
        (histories.members_sheet_write, MEMBERS),
        (histories.leaderboard_sheet_write, LEADERBOARD),
    ],
)
def test_sheet_write_overwrites_longer_sheet_and_round_trips(
    spark, store, write, dataset
):
    values_by_type = {
        TEXT: EDGE_CASE_TEXTS,
        INT: [-(2**31), 999],
        DOUBLE: [5e-324, -0.1, 1e300],
        DATE: [date(2023, 6, 5)],
    }
    rows = itertools.islice(
        zip(
            *(
                itertools.cycle(values_by_type[field.dataType])
                for field in dataset.schema
            )
        ),
        8,
    )
    history_df = make_df(spark, dataset.schema, [*rows, {}, {}])
    for version_df in (history_df.union(history_df), history_df):
        store.table_of(dataset).replace(version_df)
        sheet_df = write(spark, "unused", store.folder, as_stored=True)
    assert sorted(to_multiset(sheet_df, "sheet_row")) == [
        (row_number,) for row_number in range(2, 12)
    ]
    assert_same_rows(
        sheets.parse_sheet(sheet_df, dataset).drop("sheet_row"), history_df
    )


def test_csv_export_overwrites_previous_export_and_round_trips(spark, store):
    path = store.path("export")
    rows = [
        {
            "activity_id": f"0{i}",
            "activity_description": text,
            "activity_date": parse_timestamp("2023-03-12 02:30:00.000001"),
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    activities_df = make_df(
        spark,
        ACTIVITY_SCHEMA,
        [*rows, {"activity_id": "x", "distance": 0.1 + 0.2, "commute": False}],
    )
    csv_files.export_csv(activities_df.union(activities_df), path)
    csv_files.export_csv(activities_df.coalesce(1), path)
    assert_same_rows(csv_files.read_export(spark, path, ACTIVITY_SCHEMA), activities_df)
    (csv_path,) = Path(path).rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert [row["activity_description"] for row in csv.DictReader(file)] == [
            *EDGE_CASE_TEXTS,
            "",
        ]


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        csv_files.export_csv(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_csv_import_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "old").mkdir()
    files = {
        "old/a.csv": 'sheet_row,club_id,athlete_name,distance\n2,07,"Ann ""A"",\nB",5.5\n3,sheet_row\n',
        "b b.csv": '\N{BYTE ORDER MARK}"Distance","a, b",club_id,sheet_row\r\n#N/A,x,8,4\r\n',
        "header only.csv": "sheet_row,club_id\n",
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    imported_df = histories.leaderboard_files_import(spark, str(tmp_path))
    assert imported_df.schema == LEADERBOARD.numbered_schema
    assert to_multiset(
        imported_df, "sheet_row", "club_id", "athlete_name", "distance"
    ) == to_multiset(
        [
            (2, "07", 'Ann "A",\nB', 5.5),
            (3, "sheet_row", None, None),
            (4, "8", None, None),
        ]
    )


def test_capture_load_is_idempotent_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    def make_line(capture_id, **columns):
        required_fields = {
            "club_id": "1",
            "activity_id": "7",
            "captured_at": "2023-07-10T08:00:00.000001",
        }
        return json.dumps({"capture_id": capture_id, **required_fields, **columns})

    malformed_lines = [
        make_line(3)[:-9],
        make_line(4) + "x",
        "",
        '{"capture_id": 5}',
        make_line(7) + make_line(8),
        make_line(9) + " junk}",
    ]
    valid_lines = [
        make_line(1, title="a\n😀", kudos=""),
        make_line(1, title="a\n😀", kudos=""),
        make_line(2, page_error="Not Found"),
    ]
    for day, lines in {
        "2023-07-10": [*malformed_lines, *valid_lines],
        "2023-07-11": [make_line(6)],
    }.items():
        (partition_dir := tmp_path / "landing" / f"capture_date={day}").mkdir(
            parents=True
        )
        (partition_dir / "pages.jsonl").write_text("\n".join(lines))

    first_day_summary_df = capture_files_load(
        spark, str(tmp_path / "landing"), store.folder, days=[date(2023, 7, 10)]
    )
    assert to_multiset(first_day_summary_df) == to_multiset(
        [(date(2023, 7, 10), 9, 6, 2, 1, 1)]
    )
    capture_files_load(spark, str(tmp_path / "landing"), store.folder)

    loaded_df = capture_files.read_loaded_pages(
        spark, store.path("raw_activity.parquet")
    )
    assert to_multiset(loaded_df, "capture_id", "title", "kudos") == to_multiset(
        [(1, "a\n😀", ""), (2, None, None), (6, None, None)]
    )
    assert loaded_df.first().captured_at.microsecond == 1
    quarantined_rows = store.read("quarantine/capture_lines").collect()
    assert sorted(row.line for row in quarantined_rows) == sorted(malformed_lines)
    assert all(row.file_name.endswith("pages.jsonl") for row in quarantined_rows)
