"""Jobs that derive members, teams and locations from captured member lists."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import clubs, geocoding, locations, members, teams
from clubstats.schemas import MEMBERS
from clubstats.sources.inputs import read_input, read_teams
from clubstats.sources.store import Store


def members_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Build the members table, with country, teams and picture, from each club's latest member snapshot."""
    store = Store(spark, out_dir)
    raw_df = challenge.own_rows(read_input(spark, data_dir, "raw_member"))
    gazetteer_df = read_input(spark, data_dir, "gazetteer")
    teams_df = read_teams(spark, data_dir, challenge)
    members_df = members.build_members(
        raw_df, gazetteer_df, teams_df, challenge.time_zone
    )
    published_df, _ = store.together(
        lambda: store.publish("built/members", members_df, MEMBERS.order),
        lambda: store.quarantine(
            "member_rows", members.get_rejected_member_rows(raw_df), ["capture_id"]
        ),
    )
    return published_df


def members_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Rebuild the member history from all snapshots, recovering first-seen join dates."""
    raw_df = challenge.own_rows(read_input(spark, data_dir, "raw_member"))
    gazetteer_df = read_input(spark, data_dir, "gazetteer")
    teams_df = read_teams(spark, data_dir, challenge)
    history_df = members.replay_members(
        raw_df, gazetteer_df, teams_df, challenge.time_zone
    )
    return Store(spark, out_dir).publish(
        "built/member_history", history_df, MEMBERS.order
    )


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the athlete ID, location and picture URL from each raw member row."""
    return members.parse_profiles(read_input(spark, data_dir, "raw_member"))


def member_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members who joined, left or rejoined between consecutive snapshots of each member list."""
    return members.compute_turnover(read_input(spark, data_dir, "raw_member"))


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods (SCD Type 2) for member name, location and picture, which merges overwrite."""
    return members.build_profile_periods(read_input(spark, data_dir, "raw_member"))


def club_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each club's name, sport and location from its latest captured header."""
    return clubs.describe_clubs(read_input(spark, data_dir, "raw_member"))


def athlete_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert the team lists into one sorted, comma-separated team value per athlete."""
    return teams.collect_teams_by_athlete(read_input(spark, data_dir, "teams"))


def team_roster(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """List every team with its current members, for checking the assignments."""
    current_df = members.get_latest_snapshots(
        challenge.own_rows(read_input(spark, data_dir, "raw_member"))
    )
    return teams.build_roster(
        members.with_team(current_df, read_teams(spark, data_dir, challenge))
    )


def team_assignment_audit(
    spark: SparkSession, data_dir: str, challenge: Challenge = SUMMER_2023
) -> DataFrame:
    """Find mistyped and former-member IDs in the team lists, and current members without a team."""
    current_df = members.get_latest_snapshots(
        challenge.own_rows(read_input(spark, data_dir, "raw_member"))
    )
    return teams.find_assignment_problems(
        read_teams(spark, data_dir, challenge), current_df
    )


def location_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country of each distinct member location in the gazetteer."""
    return locations.with_country(
        _locations(spark, data_dir), read_input(spark, data_dir, "gazetteer")
    )


def location_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a gazetteer entry and country for misspelt member locations."""
    return locations.suggest_spellings(
        _locations(spark, data_dir), read_input(spark, data_dir, "gazetteer")
    )


def location_free_text_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partial, reordered, misspelt and descriptive member locations to a country."""
    return geocoding.geocode(
        _locations(spark, data_dir), read_input(spark, data_dir, "gazetteer")
    )


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.distinct_locations(read_input(spark, data_dir, "raw_member"))
