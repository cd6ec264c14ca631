"""Tests for the bucketing, shuffle and staging behavior that keeps merge cost proportional to row count."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clubstats import merging
from clubstats.challenge import SUMMER_2023
from clubstats.operators.relational import conform_to_schema
from clubstats.plans import sync
from clubstats.schemas import ACTIVITIES, MEMBERS
from clubstats.sources import partitioned
from clubstats.sources.storage import get_source_size, stage
from tests.comparing import get_shuffle_columns
from tests.samples import (
    add_file,
    to_multiset,
    make_feed_entry,
    make_df,
    make_member_row,
    make_activity_page,
    write_inputs,
)


@pytest.fixture
def shuffles(monkeypatch) -> list[set[str]]:
    """Record the columns of each shuffle in the DataFrames that a merge stages."""
    shuffle_columns = []

    def stage_spy(df):
        shuffle_columns.extend(get_shuffle_columns(df))
        return stage(df)

    monkeypatch.setattr(merging, "stage", stage_spy)
    return shuffle_columns


@pytest.fixture
def all_shuffles(monkeypatch, configure) -> list[set[str]]:
    """Record the columns of each shuffle in every write. Auto-broadcast is disabled to simulate large tables."""
    shuffle_columns = []

    def make_write_spy(original_write):
        def write_spy(writer, *args, **kwargs):
            shuffle_columns.extend(get_shuffle_columns(writer._df))
            original_write(writer, *args, **kwargs)

        return write_spy

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for method_name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            make_write_spy(getattr(DataFrameWriter, method_name)),
        )
    return shuffle_columns


def make_rides(spark, start: int, end: int, kudos: int = 0):
    """Create and stage synthetic activities for one club, with IDs in [start, end)."""
    columns = (
        "'1' club_id",
        "string(id) activity_id",
        "'Ride' activity_name",
        f"{kudos} activity_kudos",
    )
    return stage(spark.range(start, end, numPartitions=1).selectExpr(*columns))


def test_bucket_count_scales_with_table_size_and_preserves_change_log(
    spark, store, monkeypatch
):
    def make_members(start, end):
        return stage(
            spark.range(start, end, numPartitions=1).selectExpr(
                "'1' club_id", "md5(string(id)) athlete_id"
            )
        )

    table = store.table_of(MEMBERS)
    initial_df = make_members(0, 5000)
    num_buckets = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(
        partitioned, "MAX_BUCKET_BYTES", get_source_size(initial_df) // num_buckets
    )
    table.replace(initial_df)
    table.upsert(make_members(5000, 5001))
    assert table.layout().buckets == num_buckets
    table.upsert(make_members(5000, 20000))
    assert table.layout().buckets > partitioned.MAX_OVERFILL_FACTOR * num_buckets
    assert to_multiset(table.read(), "athlete_id") == to_multiset(
        make_members(0, 20000), "athlete_id"
    )
    assert to_multiset(table.changes(1), "change_type") == {("added",): 15000}
    assert table.held(initial_df).count() == 5000


def test_incremental_run_shuffles_pages_no_more_than_initial_run(
    spark, store, tmp_path, configure, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_pages = [
        make_activity_page(5, "70", kudos="5"),
        make_activity_page(6, "71", kudos="6"),
        make_activity_page(7, "72", kudos="7", club_id=None),
    ]
    feed = [make_feed_entry(1, "70"), make_feed_entry(1, "72", club_id=None)]
    input_dir = write_inputs(
        tmp_path / "inputs", raw_activity=initial_pages, raw_feed=feed
    )
    sync.activities_sync(spark, input_dir, store.folder)
    initial_shuffle_count = sum(
        {"inline_stats", "activity_date"} <= columns for columns in shuffles
    )

    shuffles.clear()
    add_file(
        tmp_path / "inputs",
        "raw_activity",
        [
            make_activity_page(1, "70", kudos="1"),
            make_activity_page(2, "71", kudos="2"),
        ],
    )
    add_file(tmp_path / "inputs", "raw_feed", [make_feed_entry(2, "71")])
    history_df = sync.activities_sync(spark, input_dir, store.folder)
    assert to_multiset(history_df, "activity_id", "activity_kudos") == to_multiset(
        [("70", 5), ("71", 6), ("72", 7)]
    )
    assert (
        0
        < sum({"inline_stats", "activity_date"} <= columns for columns in shuffles)
        <= initial_shuffle_count
    )


def test_older_member_snapshots_are_not_shuffled(
    spark, store, tmp_path, configure, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    rows = [
        *(make_member_row(i, str(i), "2023-07-03 08:00") for i in range(5000)),
        make_member_row(5000, "7"),
    ]
    history_df = sync.members_sync(
        spark, write_inputs(tmp_path, raw_member=rows), store.folder
    )
    assert to_multiset(history_df, "athlete_id") == to_multiset([("7",)])
    assert sum("avatar_props" in columns for columns in shuffles) == 1


def test_history_with_fewer_buckets_than_shuffle_partitions_is_not_shuffled(
    spark, store, configure
):
    configure({partitioned.BUCKETS_SETTING: "2", "spark.sql.shuffle.partitions": "7"})
    table = store.table_of(ACTIVITIES)
    batch_df = make_rides(spark, 40, 60, kudos=1)
    table.replace(make_rides(spark, 0, 50))
    merged_df = table.merged(batch_df, batch_df, table.layout().written_by)
    assert get_shuffle_columns(table.held(batch_df)) == [{partitioned.MERGE_KEY}]
    assert (
        sum("activity_name" in columns for columns in get_shuffle_columns(merged_df))
        == 1
    )
    assert len(get_shuffle_columns(merged_df)) == 2
    assert to_multiset(merged_df, "activity_kudos") == {(0,): 40, (1,): 20}


def test_first_merge_shuffles_imported_history_once(spark, store, all_shuffles):
    duplicated_df = make_rides(spark, 0, 50).union(make_rides(spark, 0, 50))
    store.publish(
        ACTIVITIES.name, conform_to_schema(duplicated_df, ACTIVITIES.numbered_schema)
    )
    table = store.table_of(ACTIVITIES)
    table.upsert(make_rides(spark, 40, 60, kudos=1), clear=make_rides(spark, 30, 45))
    assert to_multiset(table.read(), "activity_kudos") == {(0,): 60, (1,): 20}
    assert len(all_shuffles) == 1


def test_change_log_adds_no_row_shuffle(spark, store, all_shuffles):
    table = store.table_of(ACTIVITIES)
    batch_df = make_rides(spark, 30, 40).union(make_rides(spark, 40, 60, kudos=1))
    table.replace(make_rides(spark, 0, 50))
    all_shuffles.clear()
    table.upsert(batch_df)
    assert to_multiset(table.changes(1), "change_type", "activity_kudos") == {
        ("removed", 0): 10,
        ("added", 1): 20,
    }
    assert sum(columns != {partitioned.MERGE_KEY} for columns in all_shuffles) == 1


def test_row_accounting_stages_raw_text_only_for_pending_pages(
    spark, store, tmp_path, monkeypatch
):
    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    staged_dfs = []
    monkeypatch.setattr(merging, "stage", stage_spy)
    pages = [
        make_activity_page(km, str(km), inline_stats=f"{km} km\nDistance")
        for km in (70, 71)
    ]
    input_dir = write_inputs(
        tmp_path / "inputs", raw_activity=pages, raw_feed=[make_feed_entry(1, "70")]
    )
    counts_df = sync.run_row_accounting(spark, input_dir, store.folder)
    assert to_multiset(
        counts_df, "loaded", "unannounced", "merged", "published"
    ) == to_multiset([(2, 1, 1, 1)])
    staged_text = str([df.collect() for df in staged_dfs])
    assert "71 km" in staged_text and "70 km" not in staged_text


def test_late_snapshot_shuffles_member_observations_once_and_writes_zstd(
    spark, store, tmp_path, all_shuffles
):
    def merge(*rows):
        all_shuffles.clear()
        merger.merge_member_rows(make_df(spark, "raw_member", rows))

    merger = merging.HistoryMerger(
        store, write_inputs(tmp_path / "inputs"), SUMMER_2023
    )
    merge(
        make_member_row(2, "7", athlete_location="Misread", club_id=None),
        make_member_row(3, "8", athlete_location="Old"),
    )
    merge(
        make_member_row(4, "7", club_id=None),
        make_member_row(1, "7", "2023-07-03", athlete_location="Orby", club_id=None),
    )
    assert to_multiset(
        store.read(MEMBERS.name), "athlete_id", "athlete_location"
    ) == to_multiset([("7", "Orby"), ("8", "Old")])
    assert (
        sum({"capture_id", "athlete_picture"} <= columns for columns in all_shuffles)
        == 1
    )
    assert {file.suffixes[-2] for file in Path(store.folder).rglob("*.parquet")} == {
        ".zstd"
    }
