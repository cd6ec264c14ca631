"""Streaming totals over delivered activities, where a correction retracts the previous version.

Spark's keyed state holds each activity's latest version and each athlete's weekly activities (see ``withdrawals``).
A batch therefore receives the changed weeks with all their activities and can reaggregate them without reading
an activity table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.challenge import DateWindow
from clubstats.operators.relational import semi_join
from clubstats.operators.standings import (
    ATHLETE_WEEK_KEY,
    aggregate_athlete_totals,
    aggregate_athlete_weeks,
    sum_by_team,
    with_week_start,
)
from clubstats.operators.teams import get_team_memberships
from clubstats.schemas import ACTIVITIES
from clubstats.sources.storage import stage
from clubstats.sources.store import Store
from clubstats.streaming.jobs import (
    StreamJob,
    get_live_table,
    build_foreach_batch_writer,
)
from clubstats.streaming.withdrawals import aggregate_current_rows, build_changelog


def stream_weekly_totals(deliveries_df: DataFrame, store: Store) -> StreamJob:
    """Maintain totals per club, week and athlete."""
    measures = ["moving_time", "distance", "average_speed", "elevation_gain"]
    activities_df = with_week_start(deliveries_df).select(
        "capture_id", "activity_id", *ATHLETE_WEEK_KEY, *measures
    )
    totals_table = get_live_table(
        store,
        "weekly_totals",
        aggregate_athlete_weeks(activities_df).schema,
        ATHLETE_WEEK_KEY,
        "week_start",
    )

    def process_batch(batch_df: DataFrame) -> None:
        weeks_df = stage(batch_df)
        totals_table.upsert(
            stage(
                aggregate_athlete_weeks(
                    weeks_df.select(*ATHLETE_WEEK_KEY, F.inline("rows"))
                )
            ),
            clear=_find_emptied_weeks(weeks_df),
        )

    changelog_df = build_changelog(activities_df, ACTIVITIES.key, "capture_id")
    return StreamJob(
        build_foreach_batch_writer(
            totals_table.versions.path,
            aggregate_current_rows(changelog_df, ATHLETE_WEEK_KEY),
            process_batch,
        ),
        totals_table.read,
    )


def live_team_totals(
    deliveries_df: DataFrame, teams_df: DataFrame, store: Store, window: DateWindow
) -> StreamJob:
    """Maintain each team's totals for ``window``, deduplicating activities across clubs.

    Teams can be very large, so totals are aggregated from a table of athlete weeks instead of per-team state.
    """
    athlete_key = ["athlete_id"]
    week_key = ["athlete_id", "week_start"]
    measures = ["activity_date", "moving_time", "distance"]
    activities_df = with_week_start(deliveries_df).select(
        "capture_id", "activity_id", *week_key, *measures
    )
    weekly_table = get_live_table(
        store,
        "athlete_weeks",
        aggregate_athlete_totals(activities_df, per=["week_start"]).schema,
        week_key,
        "week_start",
    )
    memberships_df = stage(get_team_memberships(teams_df))

    def aggregate_by_team(weeks_df: DataFrame, members_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("activities", "moving_time", "distance")
        )
        last_activity_at = F.max("last_activity_at").alias("last_activity_at")
        return sum_by_team(
            weeks_df.groupBy(athlete_key).agg(*sums, last_activity_at), members_df
        )

    initial_totals_df = aggregate_by_team(weekly_table.read(), memberships_df)
    totals_table = get_live_table(
        store, "team_totals", initial_totals_df.schema, ["athlete_team"]
    )
    if not totals_table.exists():
        totals_table.replace(initial_totals_df)

    def process_batch(batch_df: DataFrame) -> None:
        weeks_df = stage(batch_df)
        weekly_totals_df = stage(
            aggregate_athlete_totals(
                weeks_df.select(*week_key, F.inline("rows")), per=["week_start"]
            )
        )
        weekly_table.upsert(weekly_totals_df, clear=_find_emptied_weeks(weeks_df))
        affected_teams_df = stage(
            semi_join(
                memberships_df,
                semi_join(memberships_df, weeks_df, athlete_key),
                ["athlete_team"],
            )
        )
        totals_table.upsert(
            stage(
                aggregate_by_team(
                    weekly_table.rows_of(affected_teams_df), affected_teams_df
                )
            )
        )

    changelog_df = build_changelog(activities_df, ["activity_id"], "capture_id").filter(
        window.holds_day_of("activity_date")
    )
    return StreamJob(
        build_foreach_batch_writer(
            totals_table.versions.path,
            aggregate_current_rows(changelog_df, week_key),
            process_batch,
        ),
        totals_table.read,
    )


def _find_emptied_weeks(weeks_df: DataFrame) -> DataFrame:
    """Return the weeks with no activities left. The upsert overwrites the others, so they need no separate delete."""
    return weeks_df.filter(F.size("rows") == 0)
