"""Tests for standings and manual leaderboards on hand-written rows: ties, nulls, duplicates and window boundaries."""

from datetime import date

from clubstats.plans import activities, leaderboards, reports
from tests.samples import to_multiset, make_leaderboard_row, make_activity_record


def test_equal_distances_share_rank_within_club(run):
    rows = [
        *[make_leaderboard_row("7", distance="5 km", rides="2", time_text="1h 0m")] * 2,
        make_leaderboard_row(
            "7", week_offset=-1, rank_text="3", distance="1 km", elev_gain="20 m"
        ),
        make_leaderboard_row("8", rank_text="n/a", distance="6 km"),
        make_leaderboard_row("9", rank_text="2", distance="--"),
        make_leaderboard_row("", distance="99 km"),
        make_leaderboard_row("9", "2023-08-02 08:00", distance="99 km"),
    ]
    assert to_multiset(
        run(reports.challenge_standings, raw_leaderboard=rows)
    ) == to_multiset(
        [
            ("1", "7", 1, 2, 1, 1, 2, 3600, 6000, 20, 0),
            ("1", "8", 1, 1, 0, None, 0, 0, 6000, 0, 0),
            ("1", "9", 3, 1, 0, 2, 0, 0, 0, 0, 6000),
        ]
    )


def test_activity_counts_once_per_athlete_team(run):
    rows = [
        *(
            make_activity_record(1, "a", distance=99.0),
            make_activity_record(2, "a", distance=9.5, club_id="2"),
        ),
        make_activity_record(3, "b", "2023-07-30 23:59", athlete_id="8"),
        make_activity_record(4, "c", "2023-07-31 00:00", distance=5.0),
    ]
    standings_df = run(
        reports.team_weekly_standings,
        club_activities=rows,
        teams=[("A, B", "7, 7"), ("C", "7, 8, 0, 1")],
    )
    assert to_multiset(standings_df) == to_multiset(
        [
            ("A, B", date(2023, 7, 3), 1, 1, 1, 1, 10, 10),
            ("C", date(2023, 7, 3), 1, 4, 1, 1, 10, 2.5),
            ("C", date(2023, 7, 24), 1, 4, 1, 1, 0, 0),
        ]
    )


def test_backfill_adds_only_athletes_missing_from_leaderboard(run):
    rows = [
        make_activity_record(1, "a", "2023-07-10 00:00", distance=1.0),
        *(
            make_activity_record(2, "b", "2023-07-09 23:59", distance=8.0),
            make_activity_record(3, "b", "2023-07-09 23:59", distance=2.0),
        ),
        make_activity_record(4, "c", "2023-07-12 10:00", athlete_id="8"),
        *(
            make_activity_record(5, "d", activity_type="Swim"),
            make_activity_record(6, "e", "2023-06-04 23:59"),
            make_activity_record(7, "f", club_id=None),
        ),
    ]
    leaderboard_df = run(
        leaderboards.leaderboard_backfill,
        club_activities=rows,
        raw_leaderboard=[make_leaderboard_row("7", rides="3")],
    )
    columns = (
        "leaderboard_date_start",
        "rank",
        "athlete_id",
        "activities",
        "distance",
        "distance_longest",
        "origin",
    )
    assert to_multiset(leaderboard_df, *columns) == to_multiset(
        [
            (date(2023, 7, 10), 1, "7", 3, None, None, "board"),
            (date(2023, 7, 3), 999, "7", 1, 2, 2, "manual"),
            (date(2023, 7, 10), 999, "8", 1, 0, None, "manual"),
        ]
    )


def test_tie_does_not_set_new_personal_best(run):
    rows = [
        *(
            make_activity_record(1, "9", distance=5.0),
            make_activity_record(2, "10", distance=5.0),
            make_activity_record(3, "0", distance=0.0),
        ),
        make_activity_record(4, "c", "2023-07-06 10:00", distance=99.0),
        make_activity_record(5, "c", "2023-07-06 10:00", distance=6.0, club_id="2"),
        *(
            make_activity_record(6, "d", None, distance=50.0),
            make_activity_record(7, "e", activity_type="Run", distance=1.0),
        ),
    ]
    columns = ("activity_id", "distance", "previous_best", "is_current")
    personal_bests = to_multiset(
        run(reports.personal_bests, club_activities=rows), *columns
    )
    assert personal_bests == to_multiset(
        [("10", 5, None, False), ("c", 6, 5, True), ("e", 1, None, True)]
    )


def test_paces_are_parsed_from_latest_activity_versions(run):
    expected_by_pace = {
        " 4:10\xa0/km": (250, 4),
        "2:05/100m": (1250, 0.8),
        "0 /km": (0, None),
        "8:00 /mi": (None, None),
    }
    rows = [
        make_activity_record(i, str(i), pace=pace)
        for i, pace in enumerate(expected_by_pace)
    ]
    rows += [
        make_activity_record(8, "x", pace="5:00 /km"),
        make_activity_record(9, "x", club_id="2"),
    ]
    actual = to_multiset(
        run(activities.activity_paces, club_activities=rows),
        "pace",
        "seconds_per_km",
        "pace_speed",
    )
    assert actual == to_multiset(
        (pace, *metrics) for pace, metrics in expected_by_pace.items()
    )
