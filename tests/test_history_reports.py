"""Tests for stored sheet reports using hand-written rows. All cells, including malformed ones, are synthetic."""

from datetime import date
from functools import partial

from clubstats.plans import activities, histories, networks, reports
from tests.samples import to_multiset, sheet

MONDAY = date(2023, 7, 3)


def test_export_candidates_are_numbered_per_family_and_saved(run, store):
    stored_rows = sheet(
        "club_id activity_id activity_type activity_date pace activity_kudos",
        ("1", "9", "Ride", "2023-07-01", "", "1"),
        ("2", "9", "Ride", "2023-07-01", "", "1"),
        ("3", "9", "Ride", "2023-07-01", "", "2"),
        ("1", "10", "Race", "2023-07-01", "", ""),
        ("1", "1", "E-Bike Ride", "tbd", "", ""),
        ("1", "5", "Race", "2023-07-02", "5:00 /km", ""),
        ("1", "6", "Swim", "2023-07-02", "", ""),
        ("1", "7", "", "2023-07-02", "", ""),
    )
    expected_tracks = [
        ("Cycling", 1, "10"),
        ("Cycling", 2, "9"),
        ("Cycling", 3, "1"),
        ("Run/Walk/Hike", 1, "5"),
    ]
    candidates_df = run(
        activities.export_candidates, store.folder, stored_activities=stored_rows
    )
    assert to_multiset(
        candidates_df, "activity_type", "export_order", "activity_id"
    ) == to_multiset([*expected_tracks, ("Cycling", 2, "9")])
    assert to_multiset(store.read("lists/tracks_to_export")) == to_multiset(
        expected_tracks
    )


def test_leaderboard_reconciliation_uses_first_row_per_key(run):
    leaderboard_rows = sheet(
        "club_id leaderboard_date_start athlete_id activities distance",
        ("1", "2023-07-03", "7", "1", "1100"),
        ("1", "2023-07-03", "7", "9", "9"),
        ("1", "2023-07-03", "8", "1", "1100.5"),
        ("1", "2023-07-03", "9", "", ""),
        ("", "2023-07-03", "9", "1", "1"),
    )
    activity_rows = sheet(
        "club_id activity_id athlete_id activity_date distance",
        ("1", "a", "7", "2023-07-09", "1000"),
        ("1", "a", "7", "2023-07-09", "5"),
        ("1", "b", "8", "2023-07-03", "1000"),
        ("1", "c", "9", "2023-07-10", ""),
        ("1", "d", "9", "", "1"),
        ("1", "d", "9", "2023-07-04", "1"),
    )
    reconciliation_df = run(
        histories.leaderboard_reconciliation,
        stored_leaderboard=leaderboard_rows,
        stored_activities=activity_rows,
    )
    assert to_multiset(reconciliation_df) == to_multiset(
        [
            ("1", MONDAY, "7", 1, 1100, 1, 1000, "match"),
            ("1", MONDAY, "8", 1, 1100.5, 1, 1000, "differs"),
            ("1", MONDAY, "9", 0, 0, None, None, "board_only"),
            ("1", date(2023, 7, 10), "9", None, None, 1, 0, "activities_only"),
        ]
    )


def test_key_audit_reports_duplicate_and_missing_keys(run):
    audit_df = run(
        histories.store_key_audit,
        stored_activities=sheet(
            "club_id activity_id distance",
            *(("1", "a", cell) for cell in ("1", "1.0", "1"))
        ),
        stored_members=sheet(
            "club_id athlete_id", ("1", "7"), ("1", "07"), ("1", "\xa0"), ("1", None)
        ),
        stored_leaderboard=sheet(
            "club_id leaderboard_week athlete_id", ("1", "w", "7"), ("1", "", "7")
        ),
    )
    assert to_multiset(audit_df) == to_multiset(
        [
            ("activities", "1", None, "a", "repeated_key", 3, 2, 2),
            ("members", "1", None, None, "missing_key", 2, 1, 4),
            ("leaderboard", "1", None, "7", "missing_key", 1, 1, 3),
        ]
    )


def test_audit_and_import_report_unparseable_cells(run, store):
    tables = {
        "stored_activities": sheet(
            "distance commute", ("1,234.0", "True"), (" ", "maybe")
        ),
        "stored_members": sheet("join_date", ("6/5/2023",), ("2023-06-31",)),
        "stored_leaderboard": sheet("rank_text", ("#N/A",), ("12.0",)),
    }
    invalid_activity_cells = [(2, "distance", "1,234.0"), (3, "commute", "maybe")]
    assert to_multiset(run(histories.store_cell_audit, **tables)) == to_multiset(
        [
            *(("activities", *cell) for cell in invalid_activity_cells),
            *[
                ("members", 3, "join_date", "2023-06-31"),
                ("leaderboard", 2, "rank_text", "#N/A"),
            ],
        ]
    )
    run(histories.activities_store_read, store.folder, **tables)
    assert to_multiset(
        store.read("reports/unreadable_activities_cells")
    ) == to_multiset(invalid_activity_cells)


def test_sheet_rewrite_preserves_row_order_for_duplicate_keys(run):
    join_dates = ("2023-04-04", "2023-03-03", "2023-05-05")
    stored_rows = sheet(
        "club_id athlete_id join_date",
        *(("1", "7", join_date) for join_date in join_dates),
        ("1", "10", "")
    )
    written_df = run(
        partial(histories.members_sheet_write, as_stored=True),
        stored_members=stored_rows[::-1],
    )
    assert to_multiset(written_df, "sheet_row", "join_date") == to_multiset(
        [(2, ""), *enumerate(join_dates, start=3)]
    )


def test_country_standings_count_each_athlete_once_per_week(run):
    stored_rows = sheet(
        "athlete_id leaderboard_date_start activities distance athlete_location_country_code athlete_location_country",
        ("7", "2023-07-03", "1", "10", "xb", "B"),
        ("7", "2023-07-03", "2", "30", "xa", "Aland"),
        ("7", "2023-07-03", "5", "30", "xb", "B"),
        ("8", "2023-07-03", "", "", "xa", "A"),
        ("9", "2023-07-03", "1", "10", "", ""),
        ("9", "2023-07-10", "1", "0", "", ""),
        ("", "2023-07-10", "1", "99", "xa", "A"),
    )
    assert to_multiset(
        run(reports.country_standings, stored_leaderboard=stored_rows)
    ) == to_multiset(
        [
            (MONDAY, "xa", "A", 2, 2, 30, 0.75),
            (MONDAY, None, None, 1, 1, 10, 0.25),
            (date(2023, 7, 10), None, None, 1, 1, 0, None),
        ]
    )


def test_club_networks_link_transitively_by_member_and_ignore_blank_ids(run):
    memberships = [
        ("9", "a"),
        ("9", "a"),
        ("5", "a"),
        ("5", "b"),
        ("10", "b"),
        ("3", "c"),
        ("3", " "),
        ("9", " "),
        ("4", ""),
    ]
    assert to_multiset(
        run(
            networks.club_networks,
            stored_members=sheet("club_id athlete_id", *memberships),
        )
    ) == to_multiset(
        [("9", "10", 3, 2), ("5", "10", 3, 2), ("10", "10", 3, 2), ("3", "3", 1, 1)]
    )
