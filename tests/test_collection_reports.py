"""Tests for data collection reports using hand-written rows. All captures, including malformed ones, are synthetic."""

from dataclasses import replace
from datetime import date

from clubstats.challenge import SUMMER_2023
from clubstats.plans import activities, feed, leaderboards, members, sync
from clubstats.schemas import RATE_LIMIT_MESSAGE
from tests.samples import (
    parse_timestamp,
    to_multiset,
    make_leaderboard_row,
    make_feed_entry,
    make_member_row,
    make_activity_page,
)

LEADERBOARD_HTML = '<table class="dense striped sortable"><tr><th>Rank<th>Athlete<th>Distance</tr>{}</table>'
RIDER_ROW_HTML = '<tr><td>1<td><a href="/athletes/7">Ann</a><td>{} km</tr>'


def make_html_page(page_id, club_id, html, captured_at="2023-07-12 08:00", query=""):
    return (
        page_id,
        f"https://clubs.example/clubs/{club_id}/leaderboard{query}",
        parse_timestamp(captured_at),
        html,
    )


def test_club_directory_uses_latest_header(run):
    rows = [
        make_member_row(9, "7", "2023-07-03 08:00", club_header="Old"),
        make_member_row(1, "7", club_header="Misread"),
        *[make_member_row(2, None)] * 2,
        make_member_row(
            3,
            "8",
            club_id="2",
            club_header="\nBadge",
            club_location_text=" cyclingOrby ",
        ),
    ]
    captured_at = parse_timestamp("2023-07-10 08:00")
    assert to_multiset(run(members.club_directory, raw_member=rows)) == to_multiset(
        [
            ("1", "Orby Wheelers", "Cycling", "Orby, Velland", 2, captured_at),
            ("2", None, "Cycling", "cyclingOrby", 1, captured_at),
        ]
    )


def test_team_roster_and_assignment_audit(run):
    rows = [
        *(
            make_member_row(1, "7"),
            make_member_row(2, "7", club_id="2"),
            make_member_row(3, "10"),
            make_member_row(4, "5"),
        ),
        *(
            make_member_row(5, "8", athlete_name=None),
            make_member_row(6, "9", "2023-07-03 08:00"),
        ),
    ]
    tables = {
        "raw_member": rows,
        "teams": [("North", "7, 8, 10, 7, 3,4"), ("A, North", "10"), ("Left", "9")],
    }
    assert to_multiset(run(members.team_roster, **tables)) == to_multiset(
        [
            ("A", 1, "Ann", "10"),
            *[
                ("North", 1, "Ann", "10"),
                ("North", 2, "Ann", "10"),
                ("North", 3, "Ann", "7"),
                ("North", 4, None, "8"),
            ],
        ]
    )
    assert to_multiset(run(members.team_assignment_audit, **tables)) == to_multiset(
        [
            ("North", "3,4", "malformed_id"),
            ("Left", "9", "not_a_member"),
            (None, "5", "no_team"),
        ]
    )


def test_feed_coverage_reports_gaps_between_captures(run):
    entries = [
        make_feed_entry(
            1, captured_at="2023-06-06 08:00", date_text="June 4, 2023 at 11:59 PM"
        ),
        *[make_feed_entry(2, captured_at="2023-06-06 08:00", date_text="some day")] * 2,
        make_feed_entry(
            1, captured_at="2023-06-13 08:00", date_text="June 6, 2023 at 10:00 AM"
        ),
        make_feed_entry(
            1, captured_at="2023-06-20 08:00", date_text="June 13, 2023 at 10:01 AM"
        ),
        make_feed_entry(1, club_id="2", date_text="June 5, 2023"),
        make_feed_entry(1, club_id="3", date_text=None),
    ]
    assert to_multiset(
        run(feed.feed_coverage, raw_feed=entries).drop("captured_at")
    ) == to_multiset(
        [
            ("1", 2, 1, parse_timestamp("2023-06-04 23:59"), True, None, False),
            (
                "1",
                1,
                0,
                parse_timestamp("2023-06-06 10:00"),
                False,
                parse_timestamp("2023-06-06 10:00"),
                False,
            ),
            (
                "1",
                1,
                0,
                parse_timestamp("2023-06-13 10:01"),
                False,
                parse_timestamp("2023-06-13 10:00"),
                True,
            ),
            ("2", 1, 0, parse_timestamp("2023-06-05 00:00"), False, None, False),
            ("3", 1, 1, None, False, None, False),
        ]
    )


def test_rate_limited_page_is_recovered_only_by_later_capture_in_same_club(run):
    later_time = "2023-07-10 09:00"
    pages = [
        *[make_activity_page(1, "70", page_error=RATE_LIMIT_MESSAGE)] * 2,
        *(
            make_activity_page(2, "70", later_time),
            make_activity_page(3, "71", later_time, page_error=RATE_LIMIT_MESSAGE),
            make_activity_page(4, "71", later_time),
        ),
        *(
            make_activity_page(5, "72", page_error="Not Found"),
            make_activity_page(6, "71", "2023-07-11 08:00", club_id="2"),
        ),
    ]
    report_df = run(activities.rate_limit_report, raw_activity=pages)
    assert to_multiset(report_df) == to_multiset(
        [("1", 5, 2, 1, 2, 1, parse_timestamp(later_time)), ("2", 1, 0, 0, 0, 0, None)]
    )


def test_leaderboard_coverage_includes_html_pages_and_uncaptured_clubs(run):
    two_week_challenge = replace(
        SUMMER_2023,
        first_day=date(2023, 7, 2),
        last_day=date(2023, 7, 16),
        clubs=("1", "2", "3"),
    )
    rows = [
        make_leaderboard_row("7", week_offset=-1, rank_text="100"),
        make_leaderboard_row("7", club_id="9"),
    ]
    pages = [
        make_html_page(1, "2", LEADERBOARD_HTML.format(RIDER_ROW_HTML.format(5))),
        make_html_page(
            2, "2", '<h4 class="empty-results"></h4>', query="?week_offset=-1"
        ),
        make_html_page(3, "1", f"<pre>{RATE_LIMIT_MESSAGE}</pre>"),
    ]
    coverage_df = run(
        leaderboards.leaderboard_coverage,
        two_week_challenge,
        raw_leaderboard=rows,
        raw_page=pages,
    )
    first_week = date(2023, 7, 3)
    second_week = date(2023, 7, 10)
    assert to_multiset(coverage_df.drop("last_captured_at")) == to_multiset(
        [
            *[("1", first_week, "final", True), ("1", second_week, "missing", False)],
            *[
                ("2", first_week, "final", False),
                ("2", second_week, "unfinished", False),
            ],
            *[
                ("3", first_week, "missing", False),
                ("3", second_week, "missing", False),
            ],
        ]
    )


def test_html_leaderboard_sync_overwrites_weeks_and_quarantines_invalid_pages(
    run, store
):
    pages = [
        make_html_page(1, "1", LEADERBOARD_HTML.format(RIDER_ROW_HTML.format(5))),
        make_html_page(
            2,
            "1",
            LEADERBOARD_HTML.format(RIDER_ROW_HTML.format(6)),
            "2023-07-13 08:00",
        ),
        make_html_page(3, "1", LEADERBOARD_HTML[:60], "2023-07-14 08:00"),
        make_html_page(4, "1", f"<pre>{RATE_LIMIT_MESSAGE}</pre>", "2023-07-15 08:00"),
    ]
    stored_rows = [
        {
            "sheet_row": row_index,
            "club_id": "1",
            "leaderboard_week": week,
            "athlete_id": "8",
            "distance": "1",
        }
        for row_index, week in enumerate(
            ["2023-07-10 to 2023-07-16", "2023-07-03 to 2023-07-09"]
        )
    ]
    tables = {
        "stored_leaderboard": stored_rows,
        "raw_member": [make_member_row(1, "7")],
        "teams": [("North", "7")],
    }
    history_df = run(
        sync.leaderboard_pages_sync, store.folder, raw_page=pages, **tables
    )
    assert to_multiset(
        history_df, "athlete_id", "distance", "athlete_team"
    ) == to_multiset([("7", 6000, "North"), ("8", 1, None)])
    quarantined = to_multiset(
        store.read("quarantine/leaderboard_pages"), "page_id", "status"
    )
    assert quarantined == to_multiset([(3, "broken"), (4, "rate_limited")])


def test_stat_pairs_skip_duplicate_failed_and_empty_pages(run):
    stats = {
        "inline_stats": "1:00\nMoving Time\n\n 1:00 \nElapsed Time\nodd",
        "more_stats": "Avg Max\nSpeed 28.3km/h 54.0km/h\nCadence 80\nElapsed Time\n2:00",
    }
    pages = [
        *[make_activity_page(1, **stats)] * 2,
        make_activity_page(2),
        make_activity_page(3, page_error="Not Found", **stats),
    ]
    assert to_multiset(
        run(activities.activity_stat_pairs, raw_activity=pages)
    ) == to_multiset(
        [
            *[
                (1, "Moving Time", "1:00"),
                (1, "Elapsed Time", "2:00"),
                (1, "Average Cadence", "80"),
            ],
            *[(1, "Average Speed", "28.3km/h"), (1, "Max Speed", "54.0km/h")],
        ]
    )
