"""Engagement metrics: participation, retention, streaks and personal bests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.dates import week_start
from clubstats.operators.ordering import with_preceding_max
from clubstats.operators.relational import filter_not_null, null_safe_join, lookup_join
from clubstats.schemas import MEMBERS
from clubstats.sources.storage import checkpoint


def weekly_participation(members: DataFrame, activities: DataFrame) -> DataFrame:
    """Count total, new and active members per club and week, from the club's first activity to its last."""
    cohorts, week_ranges, active_weeks = _build_engagement_tables(members, activities)
    club_week_key = ["club_id", "week_start"]
    # Members who joined before the club's first week are added to the running total in that week.
    weekly_signups = (
        null_safe_join(cohorts, week_ranges, ["club_id"])
        .withColumn("week_start", F.greatest("cohort_week", "first_week"))
        .groupBy(club_week_key)
        .agg(
            F.sum("cohort_size").alias("added"),
            F.sum(
                F.when(
                    F.col("cohort_week") == F.col("week_start"), F.col("cohort_size")
                )
            ).alias("new_members"),
        )
    )
    active_counts = active_weeks.groupBy(club_week_key).agg(
        F.count("*").alias("active_members")
    )
    calendar = week_ranges.select(
        "club_id", _explode_weeks(F.col("first_week"), F.col("last_week"))
    )
    weekly_counts = lookup_join(
        lookup_join(calendar, weekly_signups, club_week_key),
        active_counts,
        club_week_key,
    ).fillna(0)
    cumulative_window = Window.partitionBy("club_id").orderBy("week_start")
    return weekly_counts.withColumn(
        "members", F.sum("added").over(cumulative_window)
    ).select(
        *club_week_key,
        "members",
        "new_members",
        "active_members",
        F.try_divide("active_members", "members").alias("participation"),
    )


def retention_by_cohort(members: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute the share of each weekly signup cohort that is active, by weeks since joining.

    Members are counted only in weeks within their club's range of recorded activity.
    """
    cohorts, week_ranges, active_weeks = _build_engagement_tables(members, activities)
    group_keys = ["cohort_week", "week_start"]
    observed = (
        null_safe_join(cohorts, week_ranges, ["club_id"])
        .filter(F.col("cohort_week") <= F.col("last_week"))
        .select(
            "*",
            _explode_weeks(F.greatest("cohort_week", "first_week"), F.col("last_week")),
        )
        .groupBy(group_keys)
        .agg(F.sum("cohort_size").alias("observed"))
    )
    counts = lookup_join(
        observed,
        active_weeks.groupBy(group_keys).agg(F.count("*").alias("active")),
        group_keys,
    ).fillna(0)
    return counts.select(
        "cohort_week",
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "observed",
        "active",
        (F.col("active") / F.col("observed")).alias("retention"),
    )


def compute_streaks(activities: DataFrame) -> DataFrame:
    """Compute each athlete's active days, number of consecutive-day streaks, and longest streak (earliest on ties)."""
    active_days = (
        filter_not_null(activities, "athlete_id", "activity_date")
        .select("athlete_id", F.to_date("activity_date").alias("day"))
        .distinct()
    )
    # Gaps and islands: with one row per athlete and day, the date minus its row number is constant within a streak.
    day_number = F.row_number().over(Window.partitionBy("athlete_id").orderBy("day"))
    streaks = (
        active_days.withColumn("run", F.date_sub("day", day_number))
        .groupBy("athlete_id", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    longest_first = F.struct(-F.col("days"), "first_day")
    return streaks.groupBy("athlete_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.min_by("first_day", longest_first).alias("streak_start"),
        F.min_by("last_day", longest_first).alias("streak_end"),
    )


def find_distance_records(activities: DataFrame) -> DataFrame:
    """Return the activities that set a new personal best distance for the athlete in that sport."""
    group_keys = ["athlete_id", "activity_type"]
    valid_activities = (
        filter_not_null(activities, *group_keys, "activity_date")
        .filter(F.col("distance") > 0)
        .select("activity_id", *group_keys, "activity_date", "distance")
    )
    with_previous_best = with_preceding_max(
        valid_activities,
        "previous_best",
        F.col("distance"),
        group_keys,
        ["activity_date", "activity_id"],
    )
    personal_bests = checkpoint(
        with_previous_best.filter(F.col("distance") > F.zeroifnull("previous_best"))
    )
    max_distances = personal_bests.groupBy(group_keys).agg(
        F.max("distance").alias("best")
    )
    is_current = F.col("distance") == F.col("best")
    return (
        lookup_join(personal_bests, max_distances, group_keys)
        .withColumn("is_current", is_current)
        .drop("best")
    )


def _build_engagement_tables(
    members: DataFrame, activities: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return cohort sizes per club, each club's first and last active week, and members' active weeks since joining."""
    member_cohorts = filter_not_null(members, *MEMBERS.key, "join_date").select(
        *MEMBERS.key, week_start("join_date").alias("cohort_week")
    )
    athlete_weeks = checkpoint(
        filter_not_null(activities, "club_id", "activity_date")
        .select(*MEMBERS.key, week_start("activity_date").alias("week_start"))
        .distinct()
    )
    cohorts = member_cohorts.groupBy("club_id", "cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    week_ranges = athlete_weeks.groupBy("club_id").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    active_weeks = null_safe_join(athlete_weeks, member_cohorts, MEMBERS.key).filter(
        F.col("week_start") >= F.col("cohort_week")
    )
    return cohorts, week_ranges, active_weeks


def _explode_weeks(first_week: Column, last_week: Column) -> Column:
    epoch_days = F.sequence(F.unix_date(first_week), F.unix_date(last_week), F.lit(7))
    return F.explode(
        F.transform(epoch_days, lambda day: F.date_from_unix_date(day))
    ).alias("week_start")
