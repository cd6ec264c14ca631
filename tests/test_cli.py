from datetime import date

import pytest

from clubstats import cli
from tests.samples import (
    to_multiset,
    make_activity_record,
    make_member_row,
    make_activity_page,
    make_settings_ini,
    write_inputs,
)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_options_are_passed_to_job(store, tmp_path, capsys):
    rows = [
        make_activity_record(1, "a", "2024-01-02 10:00"),
        make_activity_record(2, "b"),
        make_activity_record(3, "c", "2024-01-02 10:00", club_id="2"),
    ]
    dir_args = [
        "--data-dir",
        write_inputs(tmp_path, club_activities=rows),
        "--out-dir",
        store.folder,
    ]
    options = "--first-day 2024-01-01 --last-day 2024-01-31 --clubs 1 --activity-types Ride --save-as january"
    cli.main(["activities_by_type_and_window", *dir_args, *options.split()])
    assert to_multiset(store.read("january"), "activity_id") == to_multiset([("a",)])
    assert "2024-01-02 10:00:00" in capsys.readouterr().out


def test_settings_file_configures_clubs_time_zone_and_teams(store, tmp_path):
    settings_path = tmp_path / "challenge.ini"
    settings_path.write_text(
        "[GENERAL]\nDATE_MIN = 2023-07-03\nDATE_MAX = 2023-07-09\nTIMEZONE = Pacific/Honolulu\n"
        "[SOURCE]\nCLUB_IDS = 1\nCLUB_MEMBERS_TEAMS = North: 7, 8; Early Birds: 7\n"
    )
    rows = [make_member_row(1, "7"), make_member_row(2, "8", club_id="2")]
    input_dir = write_inputs(
        tmp_path,
        raw_member=rows,
        raw_activity=[make_activity_page(1)],
        teams=[("Overruled", "7")],
    )
    options = [
        "--data-dir",
        input_dir,
        "--out-dir",
        store.folder,
        "--settings",
        str(settings_path),
    ]

    cli.main(["members_build", *options])
    members = to_multiset(
        store.read("built/members"), "athlete_id", "athlete_team", "join_date"
    )
    assert members == to_multiset([("7", "Early Birds, North", date(2023, 7, 9))])
    for extra_args, expected_count in ([], 0), (["--whole-last-day"], 1):
        cli.main(["activities_build", *options, *extra_args])
        assert store.read("built/activities").count() == expected_count


def test_settings_file_configures_manual_leaderboard_activity_types(store, tmp_path):
    settings_path = tmp_path / "challenge.ini"
    settings_path.write_text(make_settings_ini("1", ACTIVITIES_TYPE="Swim, Hike"))
    rows = [
        make_activity_record(1, "a"),
        make_activity_record(2, "b", activity_type="Swim", athlete_id="8"),
    ]
    input_dir = write_inputs(tmp_path, club_activities=rows)
    command = [
        "weekly_leaderboard",
        "--data-dir",
        input_dir,
        "--out-dir",
        store.folder,
        "--settings",
        str(settings_path),
    ]
    for extra_args, expected_athlete_id in ([], "8"), (
        ["--activity-types", "Ride"],
        "7",
    ):
        cli.main([*command, *extra_args])
        assert to_multiset(
            store.read("built/weekly_leaderboard"), "athlete_id"
        ) == to_multiset([(expected_athlete_id,)])


def test_invalid_settings_fail_before_writing_output(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "challenge_run",
                "--data-dir",
                "unused",
                "--out-dir",
                str(tmp_path),
                "--time-zone",
                "Nowhere/Town",
            ]
        )
    assert "not an IANA time zone" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())
