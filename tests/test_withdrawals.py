"""Tests for stateful processing of corrections when many record keys share a state group."""

from datetime import date

import pytest

from clubstats.challenge import SUMMER_2023
from clubstats.plans import live
from clubstats.sources.inputs import read_teams
from clubstats.sources.partitioned import PartitionedTable
from clubstats.streaming import totals, withdrawals
from clubstats.streaming.jobs import StreamingFileSource
from tests.samples import add_file, to_multiset, make_activity_record, write_inputs

ACTIVITY_RECORDS = [
    make_activity_record(100 + number, str(number), "2023-07-05 10:00", distance=1.0)
    for number in range(50)
]


@pytest.fixture
def inputs(tmp_path, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(withdrawals, "STATE_GROUPS", 3)
    return write_inputs(
        tmp_path / "inputs", club_activities=ACTIVITY_RECORDS, teams=[("A", "7")]
    )


def test_python_udf_calls_are_bounded_by_state_group_count(spark, store, inputs):
    activities_stream = StreamingFileSource(inputs).stream(spark, "club_activities")
    teams_df = read_teams(spark, inputs, SUMMER_2023)
    job = totals.live_team_totals(
        activities_stream, teams_df, store, SUMMER_2023.window
    )
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }
    assert state_row_counts["applyInPandasWithState"] == 3
    assert to_multiset(job.read(), "activities", "distance") == to_multiset([(50, 50)])


def test_correction_does_not_affect_other_keys_in_state_group(
    spark, store, inputs, tmp_path
):
    live.stream_weekly_leaderboard(spark, inputs, store.folder)
    corrected_record, stale_record = (
        make_activity_record(*version_and_id, "2023-07-12 10:00", distance=4.0)
        for version_and_id in ((200, "1"), (1, "2"))
    )
    add_file(
        tmp_path / "inputs",
        "club_activities",
        [corrected_record, stale_record, *ACTIVITY_RECORDS[:10]],
    )
    weekly_totals = to_multiset(
        live.stream_weekly_leaderboard(spark, inputs, store.folder),
        "week_start",
        "activities",
        "distance",
    )
    assert weekly_totals == to_multiset(
        [(date(2023, 7, 3), 49, 49), (date(2023, 7, 10), 1, 4)]
    )


def test_weekly_totals_are_deleted_only_when_no_activities_remain(
    spark, store, inputs, tmp_path, monkeypatch
):
    def spy_upsert(table, rows, clear):
        deleted_athlete_ids.extend(row.athlete_id for row in clear.collect())
        original_upsert(table, rows, clear)

    deleted_athlete_ids = []
    original_upsert = PartitionedTable.upsert
    monkeypatch.setattr(PartitionedTable, "upsert", spy_upsert)
    for version, athlete_id in ((1, "8"), (2, "9")):
        add_file(
            tmp_path / "inputs",
            "club_activities",
            [make_activity_record(version, "moved", athlete_id=athlete_id)],
        )
        weekly_totals_df = live.stream_weekly_leaderboard(spark, inputs, store.folder)
    assert to_multiset(weekly_totals_df, "athlete_id", "activities") == to_multiset(
        [("7", 50), ("9", 1)]
    )
    assert deleted_athlete_ids == ["8"]
