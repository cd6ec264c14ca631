from datetime import date

import pytest

from clubstats.challenge import SUMMER_2023
from clubstats.operators import leaderboards, standings
from clubstats.operators.relational import DuplicateKeyError
from clubstats.schemas import (
    BOARD_ROW_SCHEMA,
    MEMBER_SCHEMA,
    PUBLISHED_BOARD_ROW_SCHEMA,
)
from tests.samples import (
    to_multiset,
    make_leaderboard_row,
    make_activity_record,
    make_df,
)


def test_parses_sport_specific_columns(spark):
    cells = {
        "rides": "1",
        "runs": "2",
        "activities": "1,003",
        "longest": "8 km",
        "avg_pace": "5:12 /km",
    }
    rows = [
        make_leaderboard_row("1", **cells, distance="1,042.5 km", time_text="1h 1m"),
        make_leaderboard_row(
            "2", **cells, club_activity_type="Running", distance=" -- ", time_text="n/a"
        ),
        make_leaderboard_row("3", **cells, club_activity_type=None, distance="3 mi"),
    ]
    parsed_df = leaderboards.parse_board_values(make_df(spark, "raw_leaderboard", rows))
    assert to_multiset(
        parsed_df, "activities", "distance", "moving_time", "distance_longest", "pace"
    ) == to_multiset(
        [
            (1, 1042500, 3660, 8000, None),
            (2, 0, None, None, "5:12 /km"),
            (1003, None, 0, None, None),
        ]
    )


def test_uses_latest_capture_per_club_week(spark):
    rows = [
        make_leaderboard_row("1", "2023-07-26 08:00"),
        # Sunday in UTC, but Monday in the challenge's time zone.
        make_leaderboard_row("2", "2023-07-30 22:30", week_offset=-1),
        make_leaderboard_row("2", "2023-07-30 22:30", week_offset=-1),
        make_leaderboard_row("3", "2023-07-30 22:30"),
        make_leaderboard_row("4", "2023-07-12 08:00"),
    ]
    leaderboard_df = leaderboards.build_leaderboard(
        make_df(spark, "raw_leaderboard", rows), SUMMER_2023.window, "CET"
    )
    assert to_multiset(leaderboard_df, "athlete_id", "leaderboard_week") == to_multiset(
        [("2", "2023-07-24 to 2023-07-30"), ("4", "2023-07-10 to 2023-07-16")]
    )


def test_weeks_roll_up_from_monday_to_sunday(spark):
    rows = [
        make_activity_record(
            1, "a", "2023-07-09 23:59", distance=10.0, average_speed=4.0
        ),
        make_activity_record(
            2, "a", "2023-07-09 23:59", distance=10.0, average_speed=4.0, club_id="2"
        ),
        make_activity_record(
            3, "b", "2023-07-03 00:00", distance=5.0, average_speed=1.0
        ),
        make_activity_record(4, "c", "2023-07-10 00:00", activity_type=None),
        make_activity_record(5, "d", None),
    ]
    weekly_df = leaderboards.roll_up_weeks(
        make_df(spark, "club_activities", rows), club_id="9"
    )
    measures = ("activities", "distance", "distance_longest", "average_speed")
    assert to_multiset(
        weekly_df, "club_id", "leaderboard_date_start", "rank", *measures
    ) == to_multiset(
        [
            ("9", date(2023, 7, 3), 999, 2, 25, 10, 3),
            ("9", date(2023, 7, 10), 999, 1, 0, None, None),
        ]
    )


def test_merge_replaces_whole_weeks_and_refreshes_member_attributes(spark):
    def make_row(week, athlete_id, **columns):
        return {
            "club_id": "1",
            "leaderboard_week": week,
            "athlete_id": athlete_id,
            **columns,
        }

    history_rows = [
        make_row("old", "7", athlete_team="stale"),
        make_row("old", "8", athlete_team="stale"),
        make_row("new", "9", rank=999),
    ]
    history_df = make_df(spark, PUBLISHED_BOARD_ROW_SCHEMA, history_rows)
    batch_df = make_df(spark, BOARD_ROW_SCHEMA, [make_row("new", "7")])
    members_df = make_df(
        spark,
        MEMBER_SCHEMA,
        [{"club_id": "1", "athlete_id": "7", "athlete_team": "North"}],
    )
    merged_df = leaderboards.merge_leaderboard(history_df, batch_df, members_df)
    assert to_multiset(
        merged_df, "leaderboard_week", "athlete_id", "athlete_team"
    ) == to_multiset([("old", "7", "North"), ("old", "8", None), ("new", "7", "North")])
    with pytest.raises(DuplicateKeyError):
        leaderboards.merge_leaderboard(
            history_df, batch_df, members_df.union(members_df)
        )


def test_top_n_keeps_ties_at_cutoff(spark):
    distances = [9.0, 5.4, 4.5, 1.0]
    rows = [
        make_activity_record(i, str(i), athlete_id=str(i), distance=distance)
        for i, distance in enumerate(distances)
    ]
    ranked_df = standings.rank_club_weeks(
        make_df(spark, "club_activities", rows), top=2
    )
    assert to_multiset(ranked_df, "athlete_id", "rank") == to_multiset(
        [("0", 1), ("1", 2), ("2", 2)]
    )
