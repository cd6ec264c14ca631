"""Tests for the scheduled sync against a table store, including reruns and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest

from clubstats.challenge import SUMMER_2023
from clubstats.plans import histories, sync
from clubstats.schemas import (
    ACTIVITIES,
    HISTORY_DATASETS,
    LEADERBOARD,
    MEMBERS,
    RATE_LIMIT_MESSAGE,
)
from clubstats.sources import versions
from clubstats.sources.store import Store
from tests.samples import (
    add_file,
    parse_timestamp,
    to_multiset,
    make_leaderboard_row,
    make_feed_entry,
    make_member_row,
    make_activity_page,
    write_inputs,
)


@pytest.fixture
def inputs(tmp_path):
    def make_sheet_row(sheet_row, **cells):
        return {"sheet_row": sheet_row, "club_id": "1", "athlete_id": "7", **cells}

    return write_inputs(
        tmp_path / "inputs",
        raw_member=[
            make_member_row(1, "7"),
            make_member_row(2, None),
            make_member_row(3, "8", club_id="2"),
        ],
        raw_leaderboard=[make_leaderboard_row("7", distance="5 km")],
        raw_feed=[make_feed_entry(1, "70")],
        raw_activity=[
            make_activity_page(1, "70"),
            make_activity_page(2, "71"),
            make_activity_page(3, "72", page_error=RATE_LIMIT_MESSAGE),
        ],
        teams=[("North", "7")],
        stored_members=[
            make_sheet_row(3, join_date="2023-04-04"),
            make_sheet_row(2, join_date="2023-03-03"),
        ],
        stored_leaderboard=[
            make_sheet_row(2, leaderboard_week="2023-07-10 to 2023-07-16", distance="1")
        ],
        stored_activities=[
            make_sheet_row(2, activity_id="70", distance="1"),
            make_sheet_row(3, activity_id="60", distance="2"),
        ],
    )


def read_store_contents(store):
    return [
        to_multiset(store.table_of(dataset).read())
        for dataset in (MEMBERS, LEADERBOARD, ACTIVITIES)
    ]


def test_empty_inputs_produce_empty_tables_with_full_schema(spark, store, tmp_path):
    assert sync.challenge_run(
        spark, write_inputs(tmp_path / "inputs"), store.folder
    ).isEmpty()
    for dataset in (MEMBERS, LEADERBOARD, ACTIVITIES):
        assert store.read(dataset.name).schema == dataset.schema


def test_run_respects_club_filter_and_load_activities_flag(spark, inputs, store):
    challenge = replace(SUMMER_2023, clubs=("1",), load_activities=False)
    summary_df = sync.challenge_run(spark, inputs, store.folder, challenge)
    assert to_multiset(summary_df) == to_multiset(
        [
            ("members", "1", 1, 1, 0),
            ("leaderboard", "1", 1, 1, 5000),
            ("activities", "1", 2, 1, 3),
        ]
    )
    assert not store.table_of(ACTIVITIES).exists()


def test_new_teams_and_settings_take_effect_without_new_captures(spark, inputs, store):
    sync.leaderboard_sync(
        spark, inputs, store.folder, replace(SUMMER_2023, clubs=("2",))
    )
    assert to_multiset(
        sync.leaderboard_sync(spark, inputs, store.folder), "distance", "athlete_team"
    ) == to_multiset([(5000, "North")])
    add_file(Path(inputs), "teams", [("East", "7")])
    assert to_multiset(
        sync.leaderboard_sync(spark, inputs, store.folder), "athlete_team"
    ) == to_multiset([("East, North",)])


def test_run_publishes_sheets_and_imports_do_not_modify_history_tables(
    spark, inputs, store
):
    published_df = sync.challenge_publish(spark, inputs, store.folder)
    assert to_multiset(published_df) == to_multiset(
        [
            ("Members", 2, "1", "7", "2023-03-03", None, None, 4),
            ("Members", 3, "2", "8", "2023-07-10", None, None, 7),
            ("Leaderboard", 2, "1", "7", "2023-07-10", None, 5000, 10),
            ("Activities", 2, "1", "7", "2023-07-09", "70", None, 6),
            ("Activities", 3, "1", "7", "", "60", 2, 4),
        ]
    )
    contents_before_import = read_store_contents(store)
    standalone_dir = f"{store.folder} alone"
    writers = (
        histories.members_sheet_write,
        histories.leaderboard_sheet_write,
        histories.activity_history_sheet_write,
    )
    for write_sheet, dataset in zip(writers, HISTORY_DATASETS):
        assert to_multiset(write_sheet(spark, inputs, standalone_dir)) == to_multiset(
            spark.table(store.catalog.name(f"sheets/{dataset.name}"))
        )
    for job in (
        histories.members_store_read,
        histories.leaderboard_store_read,
        histories.activities_store_read,
    ):
        job(spark, inputs, store.folder)
    assert read_store_contents(store) == contents_before_import
    assert to_multiset(store.read("imported/activities"), "distance") == to_multiset(
        [(1,), (2,)]
    )


def test_single_club_sync_rewrites_only_its_partitions_in_source_and_replica(
    spark, inputs, store
):
    add_file(Path(inputs), "raw_leaderboard", [make_leaderboard_row("8", club_id="2")])
    sync.leaderboard_sync(spark, inputs, store.folder)
    replica = Store(spark, f"{store.folder} copy")
    sync.history_copies_sync(spark, store.folder, replica.folder)
    tables = [
        table_store.table_of(dataset)
        for table_store in (store, replica)
        for dataset in (MEMBERS, LEADERBOARD)
    ]
    first_club_files = [table.rows_of(["1"]).inputFiles() for table in tables]

    location_updates = [
        make_member_row(4, "8", club_id="2", athlete_location="Orby"),
        make_member_row(5, "7", athlete_location="Velby"),
    ]
    add_file(Path(inputs), "raw_member", location_updates)
    leaderboard_df = sync.leaderboard_sync(
        spark, inputs, store.folder, replace(SUMMER_2023, clubs=("2",))
    )
    assert to_multiset(
        leaderboard_df, "club_id", "athlete_location", "athlete_team"
    ) == to_multiset([("1", None, "North"), ("2", "Orby", None)])
    sync.history_copies_sync(spark, store.folder, replica.folder)
    assert read_store_contents(replica) == read_store_contents(store)
    assert [table.rows_of(["1"]).inputFiles() for table in tables] == first_club_files
