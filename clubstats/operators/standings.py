"""Rankings and totals for a challenge's dashboards."""

from datetime import date

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.challenge import UNBOUNDED_WINDOW, DateWindow
from clubstats.functions.dates import week_start
from clubstats.functions.sports import sport_family
from clubstats.functions.totals import total, sum_rounded_metres
from clubstats.operators.activities import get_latest_activities
from clubstats.operators.leaderboards import (
    BOARD_SIZE,
    UNRANKED_SENTINEL,
    weekly_aggregates,
)
from clubstats.operators.ordering import with_competition_rank
from clubstats.operators.relational import (
    filter_not_null,
    null_safe_join,
    keep_first_per_key,
    lookup_join,
)
from clubstats.operators.teams import get_team_memberships
from clubstats.schemas import COUNTRY_COLUMNS, MEMBERS
from clubstats.sources.storage import checkpoint

ATHLETE_WEEK_KEY = ("club_id", "week_start", "athlete_id")


def with_week_start(activities: DataFrame) -> DataFrame:
    return activities.withColumn("week_start", week_start("activity_date"))


def aggregate_athlete_weeks(club_activities: DataFrame) -> DataFrame:
    """Aggregate activities by club, ``week_start`` and athlete."""
    grouped = filter_not_null(club_activities, *ATHLETE_WEEK_KEY).groupBy(
        *ATHLETE_WEEK_KEY
    )
    return grouped.agg(F.count("*").alias("activities"), *weekly_aggregates())


def rank_club_weeks(club_activities: DataFrame, top: int = BOARD_SIZE) -> DataFrame:
    """Rank athletes by distance per club and week, keeping ranks up to ``top``. Ties share a rank."""
    weekly_totals = (
        filter_not_null(club_activities, "club_id", "athlete_id", "activity_date")
        .withColumn("week_start", week_start("activity_date"))
        .groupBy(*ATHLETE_WEEK_KEY)
        .agg(
            F.max_by("athlete_name", "capture_id").alias("athlete_name"),
            F.count("*").alias("activities"),
            sum_rounded_metres("distance"),
            total("moving_time"),
            total("elevation_gain"),
        )
    )
    # Spark applies the rank limit map-side before the shuffle, so this stays cheap for very large clubs.
    rank = F.rank().over(
        Window.partitionBy("club_id", "week_start").orderBy(F.desc("distance"))
    )
    return (
        weekly_totals.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .select(
            *ATHLETE_WEEK_KEY,
            "athlete_name",
            "rank",
            "activities",
            "distance",
            "moving_time",
            "elevation_gain",
        )
    )


def overall_standings(leaderboard: DataFrame) -> DataFrame:
    """Aggregate weekly leaderboards into one overall ranking per club."""
    week = F.col("leaderboard_date_start")
    weekly_totals = (
        filter_not_null(leaderboard, "athlete_id")
        .groupBy(*MEMBERS.key, week)
        .agg(
            F.bool_or(F.col("rank") == 1).alias("won"),
            F.min("rank").alias("rank"),
            *map(total, ("activities", "moving_time", "distance", "elevation_gain")),
        )
    )
    totals = weekly_totals.groupBy(*MEMBERS.key).agg(
        F.count("*").alias("weeks"),
        F.count_if("won").alias("weeks_won"),
        F.min("rank").alias("best_rank"),
        total("activities"),
        total("moving_time"),
        sum_rounded_metres("distance"),
        total("elevation_gain"),
    )
    ranked = with_competition_rank(totals, "standing", ["club_id"], "distance")
    leaders = ranked.groupBy("club_id").agg(F.max("distance").alias("leading_distance"))
    gap_to_leader = (F.col("leading_distance") - F.col("distance")).alias(
        "behind_leader"
    )
    measures = totals.drop(*MEMBERS.key).columns
    return lookup_join(ranked, leaders, ["club_id"]).select(
        *MEMBERS.key, "standing", *measures, gap_to_leader
    )


def rank_team_weeks(
    activities: DataFrame, teams: DataFrame, window: DateWindow = UNBOUNDED_WINDOW
) -> DataFrame:
    """Rank teams by weekly distance. An athlete in several teams counts in full for each."""
    athlete_weeks = (
        filter_not_null(activities, "athlete_id", "activity_date")
        .filter(window.holds_day_of("activity_date"))
        .groupBy("athlete_id", week_start("activity_date").alias("week_start"))
        .agg(F.count("*").alias("activities"), total("distance"))
    )
    memberships = get_team_memberships(teams)
    team_weeks = (
        null_safe_join(memberships, athlete_weeks, ["athlete_id"])
        .groupBy("athlete_team", "week_start")
        .agg(
            F.count("*").alias("active_athletes"),
            total("activities"),
            sum_rounded_metres("distance"),
        )
    )
    team_sizes = memberships.groupBy("athlete_team").agg(
        F.count("*").alias("team_size")
    )
    ranked = with_competition_rank(
        lookup_join(team_weeks, team_sizes, ["athlete_team"]),
        "standing",
        ["week_start"],
        "distance",
    )
    return ranked.select(
        "athlete_team",
        "week_start",
        "standing",
        "team_size",
        "active_athletes",
        "activities",
        "distance",
        (F.col("distance") / F.col("team_size")).alias("distance_per_member"),
    )


def aggregate_athlete_totals(
    activities: DataFrame,
    window: DateWindow = UNBOUNDED_WINDOW,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the activities within ``window`` by athlete and the ``per`` columns."""
    return (
        filter_not_null(activities, "athlete_id", "activity_date")
        .filter(window.holds_day_of("activity_date"))
        .groupBy("athlete_id", *per)
        .agg(
            F.count("*").alias("activities"),
            total("moving_time"),
            total("distance"),
            F.max("activity_date").alias("last_activity_at"),
        )
    )


def sum_by_team(athlete_totals: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sum the output of :func:`aggregate_athlete_totals` per team in ``memberships``. Inactive teams get zeros."""
    return (
        lookup_join(memberships, athlete_totals, ["athlete_id"])
        .groupBy("athlete_team")
        .agg(
            F.count("activities").alias("active_athletes"),
            *map(total, ("activities", "moving_time", "distance")),
            F.max("last_activity_at").alias("last_activity_at"),
        )
    )


def aggregate_country_weeks(leaderboard: DataFrame) -> DataFrame:
    """Aggregate weekly totals by country.

    Athletes on several clubs' leaderboards are deduplicated per week, keeping the row with the greatest distance.
    """
    code_col, country_col = COUNTRY_COLUMNS
    valid_rows = filter_not_null(
        rename_to_week_start(leaderboard), "athlete_id", "week_start"
    )
    country_weeks = (
        keep_first_per_key(
            valid_rows,
            ["athlete_id", "week_start"],
            F.zeroifnull("distance").desc(),
            "sheet_row",
        )
        .groupBy("week_start", code_col)
        .agg(
            F.min(country_col).alias(country_col),
            F.count("*").alias("athletes"),
            total("activities"),
            total("distance"),
        )
    )
    # Each window partition holds only one row per country.
    week_distance = F.sum("distance").over(Window.partitionBy("week_start"))
    return country_weeks.withColumn(
        "distance_share", F.try_divide("distance", week_distance)
    )


def compute_rank_changes(leaderboard: DataFrame) -> DataFrame:
    """Classify each ranked athlete's week-over-week rank change as up, down, same, back or new."""
    ranked = filter_not_null(
        rename_to_week_start(leaderboard), *ATHLETE_WEEK_KEY
    ).filter(F.col("rank") != UNRANKED_SENTINEL)
    # After deduplication, each window partition holds only one row per week.
    member_window = Window.partitionBy(*MEMBERS.key).orderBy(F.unix_date("week_start"))
    rank_history = keep_first_per_key(ranked, ATHLETE_WEEK_KEY, "sheet_row").select(
        *ATHLETE_WEEK_KEY,
        "rank",
        F.max("rank").over(member_window.rangeBetween(-7, -7)).alias("previous_rank"),
        F.row_number().over(member_window).alias("appearance"),
    )
    rank_gain = F.col("previous_rank").cast("long") - F.col("rank")
    movement = (
        F.when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .when(rank_gain == 0, "same")
        .when(F.col("appearance") > 1, "back")
        .otherwise("new")
    )
    return rank_history.withColumns(
        {"places_gained": rank_gain, "movement": movement}
    ).drop("appearance")


def compute_daily_progress(
    club_activities: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute club totals for every day in the date range, with cumulative and rolling seven-day distances."""
    in_range = DateWindow(first_day, last_day).holds_day_of("activity_date")
    # Group out-of-range activities under a null day so that inactive clubs still appear in the output.
    daily_totals = checkpoint(
        filter_not_null(club_activities, "club_id")
        .groupBy(
            "club_id",
            F.when(in_range, F.to_date("activity_date")).alias("activity_day"),
        )
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("athlete_id").alias("athletes"),
            total("distance"),
        )
    )
    all_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    date_spine = (
        daily_totals.select("club_id").distinct().withColumn("activity_day", all_dates)
    )
    club_window = Window.partitionBy("club_id").orderBy("activity_day")
    return (
        lookup_join(date_spine, daily_totals, ["club_id", "activity_day"])
        .fillna(0)
        .withColumn(
            "total_distance",
            F.sum("distance").over(
                club_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "distance_7_days", F.sum("distance").over(club_window.rowsBetween(-6, 0))
        )
    )


def build_totals_cube(club_activities: DataFrame) -> DataFrame:
    """Aggregate activities by club, sport family and week, including all subtotals.

    A plain cube would count an activity once per club in the cross-club totals. To avoid double counting,
    each activity gets one extra row with a null club, and only family and week are cubed.
    """
    measures = ("moving_time", "distance", "elevation_gain")
    activity_club_pairs = (
        filter_not_null(club_activities, "club_id")
        .select(
            "activity_id", F.explode(F.array("club_id", F.lit(None))).alias("club_id")
        )
        .distinct()
    )
    activities = filter_not_null(
        get_latest_activities(club_activities), "activity_date"
    ).select(
        "activity_id",
        "athlete_id",
        F.coalesce(
            sport_family(F.col("activity_type"), F.col("pace")), "activity_type"
        ).alias("family"),
        week_start("activity_date").alias("week_start"),
        *measures,
    )
    dimensions = ["club_id", "family", "week_start"]
    athlete_totals = (
        null_safe_join(activity_club_pairs, activities, ["activity_id"])
        .groupBy(*dimensions, "athlete_id")
        .agg(F.count("*").alias("activities"), *map(total, measures))
    )
    grouping_sets = [
        dimensions,
        ["club_id", "family"],
        ["club_id", "week_start"],
        ["club_id"],
    ]
    cube = athlete_totals.groupingSets(grouping_sets, *dimensions).agg(
        F.grouping_id().alias("left_out"),
        total("activities"),
        F.count_distinct("athlete_id").alias("athletes"),
        *map(total, measures),
    )
    grouping_level = F.col("left_out").cast("int") + F.when(
        F.col("club_id").isNull(), 4
    ).otherwise(0)
    return cube.select(
        grouping_level.alias("total_level"),
        *dimensions,
        "activities",
        "athletes",
        *measures,
    )


def rename_to_week_start(leaderboard: DataFrame) -> DataFrame:
    return leaderboard.withColumnRenamed("leaderboard_date_start", "week_start")
