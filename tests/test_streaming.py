"""Tests for streaming jobs with out-of-order captures. Jobs are stopped and restarted after each input batch."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from clubstats.plans import histories, live, sync
from clubstats.plans.activities import capture_files_load
from clubstats.plans.feed import feed_activity_ids
from clubstats.schemas import HISTORY_DATASETS, LEADERBOARD, MEMBERS, RATE_LIMIT_MESSAGE
from clubstats.sources import versions
from clubstats.sources.store import Store
from clubstats.streaming.collection import stream_refusal_counts
from clubstats.streaming.jobs import StreamingFileSource
from tests.samples import (
    add_file,
    parse_timestamp,
    to_multiset,
    make_leaderboard_row,
    make_activity_record,
    make_feed_entry,
    make_member_row,
    make_activity_page,
    write_inputs,
)


@pytest.fixture
def deliver(spark, store, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir = tmp_path / "inputs"

    def run_job(job, **rows_by_table):
        if input_dir.exists():
            for table_name, rows in rows_by_table.items():
                add_file(input_dir, table_name, rows)
        else:
            write_inputs(input_dir, **rows_by_table)
        return job(spark, str(input_dir), store.folder)

    return run_job


def test_late_page_does_not_overwrite_newer_page(deliver, store):
    job = live.stream_activities_merge
    stored_rows = [
        {"sheet_row": row_number, "club_id": "1", "activity_id": activity_id}
        for row_number, activity_id in enumerate(["70", "60"] * 2)
    ]
    deliver(
        job,
        stored_activities=stored_rows,
        raw_activity=[make_activity_page(1, captured_at="2023-07-17 08:00", kudos="5")],
    )
    activities_df = deliver(
        job,
        raw_activity=[
            make_activity_page(2, kudos="1"),
            make_activity_page(3, "71", kudos="2"),
            make_activity_page(4, page_error=RATE_LIMIT_MESSAGE),
        ],
    )
    assert to_multiset(activities_df, "activity_id", "activity_kudos") == to_multiset(
        [("70", 5), ("71", 2), ("60", None), ("60", None)]
    )
    assert to_multiset(
        store.read("quarantine/activity_pages"), "capture_id"
    ) == to_multiset([(4,)])


def test_sheet_includes_streamed_activities(deliver):
    stored_rows = [{"sheet_row": 2, "club_id": "1", "activity_id": "60"}]
    deliver(
        live.stream_activities_merge,
        stored_activities=stored_rows,
        raw_activity=[make_activity_page(1)],
    )
    sheet_df = deliver(histories.activity_history_sheet_write)
    assert to_multiset(sheet_df, "sheet_row", "activity_id") == to_multiset(
        [(2, "70"), (3, "60")]
    )


def test_new_row_in_existing_snapshot_upserts_only_that_member(
    spark, deliver, store, monkeypatch
):
    job = live.stream_members_merge
    deliver(
        job,
        raw_member=[make_member_row(i, str(i)) for i in range(300)],
        teams=[("North", "7, 300")],
    )
    table, upserted_ids = store.table_of(MEMBERS), {}
    original_upsert = type(table).upsert

    def spy_upsert(target, rows, **options):
        if target.versions.path == table.versions.path:
            upserted_ids.update(to_multiset(rows, "athlete_id"))
        original_upsert(target, rows, **options)

    monkeypatch.setattr(type(table), "upsert", spy_upsert)
    history_df = deliver(job, raw_member=[make_member_row(300, "300")])
    assert to_multiset(history_df, "athlete_team") == {("North",): 2, (None,): 299}
    assert upserted_ids == to_multiset([("300",)])
    assert spark.read.parquet(*table.folders()).count() == 301


def test_leaderboard_capture_can_span_multiple_batches(deliver):
    job = live.stream_leaderboard_merge
    stored_rows = [
        {
            "sheet_row": 2,
            "club_id": "1",
            "leaderboard_week": "2023-07-10 to 2023-07-16",
            "athlete_id": "replaced",
        },
        {
            "sheet_row": 3,
            "club_id": "1",
            "leaderboard_week": "2023-07-03 to 2023-07-09",
            "athlete_id": "kept",
        },
    ]
    deliver(
        job,
        stored_leaderboard=stored_rows,
        raw_leaderboard=[
            make_leaderboard_row("1"),
            make_leaderboard_row("2", distance="3 mi"),
        ],
    )
    late_rows = [
        make_leaderboard_row("1"),
        make_leaderboard_row("2", distance="4 mi"),
        make_leaderboard_row("3", "2023-07-11 08:00"),
    ]
    assert to_multiset(
        deliver(job, raw_leaderboard=late_rows), "athlete_id"
    ) == to_multiset([("kept",), ("1",), ("2",), ("2",)])


def test_late_member_rows_correct_history(deliver):
    job = live.stream_members_merge
    initial_rows = [
        make_member_row(3, "7", "2023-07-10 08:00", athlete_location="Misread"),
        make_member_row(4, "8", "2023-07-10 08:00"),
    ]
    stored_rows = [
        {
            "sheet_row": 2,
            "club_id": "uncaptured",
            "athlete_id": "9",
            "athlete_team": "Stale",
        }
    ]
    deliver(
        job,
        raw_member=initial_rows,
        teams=[("North", "7, 8, 9")],
        stored_members=stored_rows,
    )
    late_rows = [
        make_member_row(5, "7", "2023-07-10 08:00"),
        make_member_row(1, "7", "2023-07-03 08:00", athlete_location="Orby"),
        make_member_row(6, "7", "2023-07-17 08:00"),
    ]
    assert to_multiset(
        deliver(job, raw_member=late_rows),
        "athlete_id",
        "join_date",
        "athlete_location",
        "athlete_team",
    ) == to_multiset(
        [
            ("7", date(2023, 7, 3), "Orby", "North"),
            ("8", date(2023, 7, 10), None, None),
            ("9", None, None, None),
        ]
    )


def test_interleaved_streaming_and_batch_runs_preserve_member_data(
    spark, store, tmp_path, deliver
):
    deliver(
        live.stream_members_merge,
        raw_member=[
            make_member_row(1, "7", "2023-06-05 08:00", athlete_location="Old")
        ],
    )
    batch_rows = [
        make_member_row(i, str(i), "2023-06-12 08:00", athlete_location="Orby")
        for i in (7, 8)
    ]
    sync.members_sync(
        spark, write_inputs(tmp_path / "scheduled", raw_member=batch_rows), store.folder
    )
    stream_rows = [make_member_row(i + 10, str(i), "2023-06-19 08:00") for i in (7, 8)]
    history = to_multiset(
        deliver(live.stream_members_merge, raw_member=stream_rows),
        "athlete_id",
        "join_date",
        "athlete_location",
    )
    assert history == to_multiset(
        [("7", date(2023, 6, 5), "Orby"), ("8", date(2023, 6, 12), "Orby")]
    )


def test_streamed_member_changes_propagate_to_all_leaderboard_weeks(
    spark, store, tmp_path, deliver
):
    stored_rows = [
        {
            "sheet_row": 2,
            "club_id": "1",
            "leaderboard_week": "2023-05-01 to 2023-05-07",
            "athlete_id": "7",
        }
    ]
    initial_inputs = {
        "raw_member": [make_member_row(1, "7")],
        "teams": [("North", "7, 8")],
        "stored_leaderboard": stored_rows,
    }
    deliver(live.stream_members_merge, **initial_inputs)
    deliver(live.stream_leaderboard_merge, raw_leaderboard=[make_leaderboard_row("8")])
    deliver(
        live.stream_members_merge,
        raw_member=[
            make_member_row(2, "8", "2023-07-17 08:00", athlete_location="Orby")
        ],
    )
    streamed_df = store.table_of(LEADERBOARD).read()
    assert to_multiset(streamed_df, "athlete_location", "athlete_team") == to_multiset(
        [(None, None), ("Orby", "North")]
    )
    assert to_multiset(streamed_df) == to_multiset(
        sync.leaderboard_sync(spark, str(tmp_path / "inputs"))
    )


def test_interleaved_streaming_and_batch_runs_match_single_batch_run(
    spark, store, tmp_path, deliver
):
    initial_inputs = {
        "raw_leaderboard": [make_leaderboard_row("7")],
        "raw_activity": [make_activity_page(2, kudos="2"), make_activity_page(3, "71")],
    }
    batch_inputs = {
        "raw_feed": [make_feed_entry(1, "70")],
        "raw_activity": [make_activity_page(1, "70", "2023-07-09 20:00", kudos="1")],
    }
    final_inputs = {"raw_member": [make_member_row(1, "7", athlete_location="Orby")]}
    deliver(live.stream_challenge_run, **initial_inputs)
    sync.challenge_run(
        spark,
        write_inputs(tmp_path / "scheduled", **batch_inputs),
        store.folder,
        every_visit=True,
    )
    summary_df = deliver(live.stream_challenge_run, **final_inputs)
    assert to_multiset(
        summary_df, "dataset", "record_date", "activity_kudos", "athlete_location"
    ) == to_multiset(
        [
            ("members", date(2023, 7, 10), None, "Orby"),
            ("leaderboard", date(2023, 7, 10), None, "Orby"),
            ("activities", date(2023, 7, 9), 2, None),
        ]
    )
    single_run_store = Store(spark, f"{store.folder} at once")
    sync.challenge_run(
        spark,
        write_inputs(tmp_path / "inputs", **batch_inputs),
        single_run_store.folder,
        every_visit=True,
    )
    for dataset in HISTORY_DATASETS:
        assert to_multiset(
            spark.table(store.catalog.name(dataset.name))
        ) == to_multiset(single_run_store.read(dataset.name))


def test_correction_retracts_activity_from_old_week_after_crash_recovery(
    deliver, store, monkeypatch
):
    job = live.stream_weekly_leaderboard
    original_create_marker = versions.create_marker

    def fail_between_commit_and_checkpoint(session, marker):
        original_create_marker(session, marker)
        raise OSError("storage went away")

    other_athlete_rows = [
        make_activity_record(5, "b", distance=8.0, athlete_id="8"),
        make_activity_record(6, "c", distance=2.0, athlete_id="8"),
    ]
    deliver(
        job,
        club_activities=[
            make_activity_record(2, "a", "2023-07-05 10:00", distance=9.0),
            *other_athlete_rows,
        ],
    )
    late_rows = [
        make_activity_record(3, "a", "2023-07-12 10:00", distance=4.0),
        make_activity_record(1, "a", "2023-06-01 10:00", distance=1.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(versions, "create_marker", fail_between_commit_and_checkpoint)
        deliver(
            job,
            club_activities=[
                *late_rows * 2,
                make_activity_record(7, "b", None, athlete_id="8"),
            ],
        )
    totals = to_multiset(deliver(job), "week_start", "activities", "distance_longest")
    assert totals == to_multiset([(date(2023, 7, 10), 1, 4), (date(2023, 7, 3), 1, 2)])
    assert list(store.table_names()) == ["live/weekly_totals"]


def test_team_totals_update_when_activity_is_reassigned(deliver):
    job = live.stream_team_totals
    columns = ("athlete_team", "activities", "distance")
    initial_rows = [
        make_activity_record(1, "a", distance=9.0),
        make_activity_record(2, "a", distance=9.0, club_id="2"),
    ]
    totals_df = deliver(
        job,
        club_activities=initial_rows,
        teams=[("A", "7"), ("B", "8"), ("Both", "7, 8"), ("Empty", "")],
    )
    assert to_multiset(totals_df, *columns) == to_multiset(
        [("A", 1, 9), ("B", 0, 0), ("Both", 1, 9)]
    )
    totals_df = deliver(
        job,
        club_activities=[make_activity_record(3, "a", distance=5.0, athlete_id="8")],
    )
    assert to_multiset(totals_df, *columns) == to_multiset(
        [("A", 0, 0), ("B", 1, 5), ("Both", 1, 5)]
    )


def test_feed_activity_ids_are_deduplicated_per_club(deliver):
    job = live.stream_feed_new_ids
    deliver(job, raw_feed=[make_feed_entry(1, "70", "70")])
    second_batch = [
        make_feed_entry(1, "70", "71", captured_at="2023-07-30 08:00"),
        make_feed_entry(1, "70", club_id="2"),
    ]
    assert to_multiset(deliver(job, raw_feed=second_batch)) == to_multiset(
        [("1", "70"), ("1", "71"), ("2", "70")]
    )


def test_single_file_table_can_be_streamed(spark, data_dir):
    expected_df = feed_activity_ids(spark, data_dir).drop("fetch_order")
    assert to_multiset(live.stream_feed_new_ids(spark, data_dir)) == to_multiset(
        expected_df
    )


def test_running_stream_processes_newly_loaded_capture_files(
    spark, store, tmp_path, configure
):
    def ingest_capture(capture_id, day):
        (partition_dir := tmp_path / "landing" / f"capture_date={day}").mkdir(
            parents=True
        )
        (partition_dir / "pages.jsonl").write_text(
            json.dumps(make_activity_page(capture_id, captured_at=day), default=str)
        )
        capture_files_load(spark, str(partition_dir.parent), store.folder)

    configure({"spark.sql.shuffle.partitions": "2"})
    ingest_capture(1, "2023-07-10")
    job = stream_refusal_counts(
        StreamingFileSource(store.folder).stream(spark, "raw_activity"), store
    )
    query = job.start(every="200 milliseconds")
    try:
        ingest_capture(2, "2023-07-11")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.read(), "pages") == {(1,): 8}


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_feed"):
        live.stream_feed_new_ids(spark, str(tmp_path))


def test_pages_match_feed_entries_regardless_of_arrival_order(deliver):
    job = live.stream_feed_page_match
    early_pages = [
        make_activity_page(1, "1", "2023-07-10 14:00"),
        make_activity_page(2, "2", "2023-07-10 09:00"),
        make_activity_page(3, "3", "2023-07-10 07:59:59"),
    ]
    deliver(job, raw_feed=[make_feed_entry(1, "2", "3")], raw_activity=early_pages)
    late_pages = [
        make_activity_page(4, "2", "2023-07-10 08:00:01.9"),
        make_activity_page(5, "3", "2023-07-10 14:00:00.000001"),
    ]
    delays_df = deliver(
        job, raw_feed=[make_feed_entry(2, "1", "2")], raw_activity=late_pages
    )
    assert to_multiset(delays_df, "activity_id", "delay_seconds") == to_multiset(
        [("1", 21600), ("2", 1), ("3", None)]
    )


def test_rate_limit_windows_include_late_pages_and_ignore_duplicates(deliver):
    job = live.stream_rate_limit_windows
    rate_limited_page = make_activity_page(1, page_error=RATE_LIMIT_MESSAGE)
    deliver(
        job,
        raw_activity=[
            rate_limited_page,
            make_activity_page(2, captured_at="2023-08-01 00:00"),
        ],
    )
    windows_df = deliver(
        job,
        raw_activity=[
            rate_limited_page,
            make_activity_page(3, captured_at="2023-07-10 08:59:59"),
        ],
    )
    metrics_by_window = {
        row.window_start: (row.pages, row.refusal_share) for row in windows_df.collect()
    }
    assert len(metrics_by_window) == 11
    assert [
        metrics_by_window[parse_timestamp(f"2023-07-10 {start}")]
        for start in ("07:15", "08:00", "08:45")
    ] == [(1, 1), (2, 0.5), (1, 0)]


def test_member_batch_replayed_after_crash_can_still_be_corrected(deliver, monkeypatch):
    job = live.stream_members_merge
    original_create_marker = versions.create_marker

    def fail_after_members_commit(session, marker):
        original_create_marker(session, marker)
        if marker.endswith("-parts"):
            raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(versions, "create_marker", fail_after_members_commit)
        deliver(job, raw_member=[make_member_row(2, "7", athlete_location="Misread")])
    history_df = deliver(
        job,
        raw_member=[
            make_member_row(3, "7"),
            make_member_row(1, "7", "2023-07-03 08:00"),
        ],
    )
    assert to_multiset(history_df, "join_date", "athlete_location") == to_multiset(
        [(date(2023, 7, 3), None)]
    )
