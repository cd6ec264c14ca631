from datetime import date

import pytest

from clubstats.operators import members, teams
from clubstats.schemas import MEMBER_SCHEMA
from clubstats.sources.storage import checkpoint
from tests.comparing import assert_same_rows
from tests.samples import parse_timestamp, to_multiset, make_df, make_member_row

CAPTURE_TIMES = ["2023-06-04 22:30", "2023-06-12 08:00", "2023-06-19 08:00"]
ROWS = [
    make_member_row(
        1,
        "7",
        CAPTURE_TIMES[0],
        athlete_location=" ORBY ",
        avatar_props='{"src": "old.jpg"}',
    ),
    make_member_row(2, "8", CAPTURE_TIMES[0], athlete_name=None),
    make_member_row(3, "8", CAPTURE_TIMES[1], athlete_location="Orby"),
    make_member_row(4, "8", CAPTURE_TIMES[1], athlete_name=None),
    make_member_row(
        5, "7", CAPTURE_TIMES[2], athlete_location="Nowhere", athlete_name="Anne"
    ),
    make_member_row(6, None, CAPTURE_TIMES[2]),
]


@pytest.fixture
def gazetteer(spark):
    return make_df(spark, "gazetteer", [("Orby", "xv", "Velland")])


@pytest.fixture
def team_lists(spark):
    return make_df(
        spark,
        "teams",
        [("B", "7, 8,\xa0 7"), ("A  1", "7, 1,2, "), ("A 1", "7"), ("C", None)],
    )


def test_collects_teams_by_athlete(team_lists):
    assert to_multiset(teams.collect_teams_by_athlete(team_lists)) == to_multiset(
        [("7", "A 1, B", 2), ("8", "B", 1), ("1,2", "A 1", 1)]
    )


def test_build_uses_latest_snapshot_and_teams_are_optional(spark, gazetteer):
    members_df = members.build_members(make_df(spark, "raw_member", ROWS), gazetteer)
    assert to_multiset(
        members_df, "club_name", "club_location", "athlete_id", "athlete_team"
    ) == to_multiset([("Orby Wheelers", "Orby, Velland", "7", None)])


def test_replay_matches_incremental_merges(spark, gazetteer, team_lists):
    history_df = make_df(spark, MEMBER_SCHEMA, [])
    for capture_time in [*CAPTURE_TIMES, CAPTURE_TIMES[-1]]:
        snapshot_df = make_df(
            spark,
            "raw_member",
            [
                row
                for row in ROWS
                if row["captured_at"] == parse_timestamp(capture_time)
            ],
        )
        history_df = checkpoint(
            members.merge_members(
                history_df,
                members.build_members(snapshot_df, gazetteer, team_lists, "CET"),
            )
        )

    assert_same_rows(
        members.replay_members(
            make_df(spark, "raw_member", ROWS), gazetteer, team_lists, "CET"
        ),
        history_df,
    )
    assert to_multiset(history_df, *MEMBER_SCHEMA.names[4:]) == to_multiset(
        [
            (
                "7",
                "Ann",
                "Nowhere",
                "xv",
                "Velland",
                date(2023, 6, 5),
                "A 1, B",
                "old.jpg",
            ),
            ("8", None, None, None, None, date(2023, 6, 5), None, None),
        ]
    )


def test_turnover_distinguishes_returning_from_new_members(spark):
    raw_df = make_df(
        spark, "raw_member", [*ROWS, make_member_row(7, None, "2023-06-26 08:00")]
    )
    counts = [
        tuple(row)[2:] for row in sorted(members.compute_turnover(raw_df).collect())
    ]
    assert counts == [(2, 2, 0, 0), (1, 0, 0, 1), (1, 0, 1, 1), (0, 0, 0, 1)]


def test_absence_from_snapshot_closes_profile_period(spark):
    periods_df = members.build_profile_periods(make_df(spark, "raw_member", ROWS))
    first_ts, second_ts, third_ts = map(parse_timestamp, CAPTURE_TIMES)
    assert to_multiset(
        periods_df, "athlete_id", "valid_from", "valid_to", "visits"
    ) == to_multiset(
        [
            ("7", first_ts, second_ts, 1),
            ("7", third_ts, None, 1),
            ("8", first_ts, third_ts, 2),
        ]
    )
