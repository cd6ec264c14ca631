"""Memberships, rosters and validation checks derived from team lists (``athlete_team``, ``athlete_ids``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions.text import LIST_SEPARATOR, collapse_whitespace, split_list
from clubstats.operators.ordering import with_row_number
from clubstats.operators.relational import filter_not_null, nulls_last


def get_team_memberships(teams: DataFrame) -> DataFrame:
    """Return the distinct (team, athlete) pairs."""
    return _explode_team_athletes(teams, per=()).distinct()


def collect_teams_by_athlete(teams: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Collect team names into a sorted, delimited string, grouped by athlete and the ``per`` columns."""
    team_names = F.sort_array(F.collect_set("athlete_team"))
    return (
        _explode_team_athletes(teams, per)
        .groupBy(*per, "athlete_id")
        .agg(
            F.array_join(team_names, LIST_SEPARATOR).alias("athlete_team"),
            F.size(team_names).cast("long").alias("team_count"),
        )
    )


def build_roster(members: DataFrame) -> DataFrame:
    """List each team's members, numbered in name order. Athletes in several clubs are deduplicated."""
    athletes = (
        filter_not_null(members, "athlete_team")
        .select("athlete_team", "athlete_name", "athlete_id")
        .distinct()
    )
    memberships = athletes.withColumn(
        "athlete_team", F.explode(F.split("athlete_team", LIST_SEPARATOR))
    )
    sort_order = nulls_last(["athlete_name", "athlete_id"])
    roster = with_row_number(memberships, "roster_pos", ["athlete_team"], sort_order)
    return roster.select("athlete_team", "roster_pos", "athlete_name", "athlete_id")


def find_assignment_problems(teams: DataFrame, members: DataFrame) -> DataFrame:
    """Find athlete IDs in ``teams`` that are malformed or missing from ``members``, and members with no team."""
    member_ids = members.select("athlete_id", F.lit(True).alias("is_member")).distinct()
    joined = get_team_memberships(teams).join(member_ids, "athlete_id", "full")
    problem = (
        F.when(F.col("athlete_team").isNull(), "no_team")
        .when(~F.col("athlete_id").rlike(r"\A[0-9]+\z"), "malformed_id")
        .when(F.col("is_member").isNull(), "not_a_member")
    )
    return filter_not_null(
        joined.select("athlete_team", "athlete_id", problem.alias("problem")), "problem"
    )


def _explode_team_athletes(teams: DataFrame, per: Sequence[str]) -> DataFrame:
    normalized = teams.withColumn("athlete_team", collapse_whitespace("athlete_team"))
    athlete_id = F.explode(split_list(collapse_whitespace("athlete_ids")))
    # Each team is a single row, so repartition after the explode to avoid skew. Callers group by athlete anyway.
    return normalized.select(
        *per, "athlete_team", athlete_id.alias("athlete_id")
    ).repartition(*per, "athlete_id")
