"""Edge case tests for standings, engagement and club overlap reports."""

from datetime import date

from clubstats.operators import engagement, networks, standings
from clubstats.schemas import LEADERBOARD, MEMBER_SCHEMA
from tests.samples import parse_timestamp, to_multiset, make_activity_record, make_df


def test_subtotals_deduplicate_activities_across_clubs(spark):
    rows = [
        make_activity_record(1, "a", distance=1.0),
        make_activity_record(2, "a", distance=2.0, club_id="2"),
        make_activity_record(3, "a", distance=5.0, club_id=None, activity_type=None),
        make_activity_record(4, "clubless", distance=100.0, club_id=None),
    ]
    cube_df = standings.build_totals_cube(make_df(spark, "club_activities", rows))
    expected = [
        (level, club_id, 1, 5)
        for level in range(8)
        for club_id in (["1", "2"] if level < 4 else [None])
    ]
    assert to_multiset(
        cube_df, "total_level", "club_id", "activities", "distance"
    ) == to_multiset(expected)


def test_daily_progress_includes_inactive_days_and_clubs(spark):
    rows = [
        make_activity_record(1, "a", "2023-07-01 23:59", distance=3.0),
        make_activity_record(2, "b", None, club_id="idle"),
    ]
    progress_df = standings.compute_daily_progress(
        make_df(spark, "club_activities", rows), date(2023, 7, 1), date(2023, 7, 8)
    )
    distances = to_multiset(progress_df, "club_id", "total_distance", "distance_7_days")
    assert distances == {("1", 3, 3): 7, ("1", 3, 0): 1, ("idle", 0, 0): 8}


def test_rank_changes_use_exact_one_week_lookback(spark):
    rank_by_day = {3: 5, 6: 9, 10: 2, 17: 999, 24: 4}
    member = {"club_id": "1", "athlete_id": "7"}
    rows = [
        {**member, "leaderboard_date_start": date(2023, 7, day), "rank": rank}
        for day, rank in rank_by_day.items()
    ]
    changes_df = standings.compute_rank_changes(
        make_df(spark, LEADERBOARD.numbered_schema, rows)
    )
    assert to_multiset(changes_df, "rank", "places_gained", "movement") == to_multiset(
        [(5, None, "new"), (9, None, "back"), (2, 3, "up"), (4, None, "back")]
    )


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    rows = [
        make_activity_record(0, "a", f"2023-07-{day:02} 10:00")
        for day in (1, 3, 4, 4, 6, 7)
    ]
    streaks_df = engagement.compute_streaks(make_df(spark, "club_activities", rows))
    assert to_multiset(streaks_df) == to_multiset(
        [("7", 5, 3, 2, date(2023, 7, 3), date(2023, 7, 4))]
    )


def test_participation_and_retention_count_members_from_join_week(spark):
    join_dates = {"7": date(2023, 6, 26), "8": date(2023, 7, 16), "9": None}
    members_df = make_df(
        spark,
        MEMBER_SCHEMA,
        [
            {
                "club_id": "1",
                "athlete_id": athlete_id,
                "join_date": join_dates[athlete_id],
            }
            for athlete_id in join_dates
        ],
    )
    rows = [
        make_activity_record(1, "a", "2023-07-03 10:00", athlete_id="8"),
        make_activity_record(2, "b", "2023-07-17 10:00"),
    ]
    activities_df = make_df(spark, "club_activities", rows)
    participation_rows = sorted(
        engagement.weekly_participation(members_df, activities_df).collect()
    )
    assert [tuple(row)[2:] for row in participation_rows] == [
        (1, 0, 0, 0),
        (2, 1, 0, 0),
        (2, 0, 1, 0.5),
    ]
    retention_rows = sorted(
        engagement.retention_by_cohort(members_df, activities_df).collect()
    )
    assert [(row.weeks_since, row.retention) for row in retention_rows] == [
        (1, 0),
        (2, 0),
        (3, 1),
        (0, 0),
        (1, 0),
    ]


def test_club_overlap_counts_all_athletes_with_identical_memberships(spark):
    clubs_by_athlete = {"1": "ab", "2": "ba", "3": "abc", "4": "cc", " ": "ac"}
    rows = [
        {"club_id": club_id, "athlete_id": athlete_id}
        for athlete_id in clubs_by_athlete
        for club_id in clubs_by_athlete[athlete_id]
    ]
    assert to_multiset(
        networks.compute_club_overlap(make_df(spark, MEMBER_SCHEMA, rows))
    ) == to_multiset(
        [("a", "b", 3, 3, 3, 1), ("a", "c", 1, 3, 2, 0.25), ("b", "c", 1, 3, 2, 0.25)]
    )
