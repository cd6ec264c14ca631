"""Build the members table and its history from captured member lists.

A *visit* is one capture of a club's full list; all its rows share ``captured_at``. A *snapshot* is the
latest captured record of an athlete within a visit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clubstats.functions import links
from clubstats.functions.dates import to_local_date
from clubstats.functions.markup import get_json_string_field, unescape
from clubstats.functions.text import empty_to_null, trim
from clubstats.operators.clubs import CLUB_COLUMNS, club_header_columns
from clubstats.operators.locations import with_country
from clubstats.operators.relational import (
    conform_to_schema,
    filter_not_null,
    semi_join,
    null_safe_join,
    keep_first_per_key,
    lookup_join,
)
from clubstats.operators.teams import collect_teams_by_athlete
from clubstats.schemas import (
    COUNTRY_COLUMNS,
    MEMBER_SCHEMA,
    MEMBERS,
    select_fields,
    schema,
)

VISIT_KEY = ("club_id", "captured_at")
SNAPSHOT_KEY = (*VISIT_KEY, "athlete_id")
PROFILE_COLUMNS = ("athlete_name", "athlete_location", "athlete_picture")

# Insert-only columns keep the value from when a member was first seen; updatable columns follow later captures.
INSERT_ONLY_COLUMNS = (*CLUB_COLUMNS, "athlete_name", "join_date")
UPDATABLE_COLUMNS = ("athlete_location", *COUNTRY_COLUMNS, "athlete_picture")


def parse_profiles(member_rows: DataFrame) -> DataFrame:
    """Parse the athlete ID, name, location and picture URL of each captured row, dropping duplicates."""
    profiles = _with_profile(_with_athlete_id(member_rows))
    return profiles.select("capture_id", *SNAPSHOT_KEY, *PROFILE_COLUMNS).distinct()


def get_rejected_member_rows(member_rows: DataFrame) -> DataFrame:
    """Return the distinct captured rows that have no athlete ID."""
    return member_rejections(member_rows).distinct()


def member_rejections(member_rows: DataFrame) -> DataFrame:
    """Like :func:`get_rejected_member_rows`, but keep duplicates to avoid a shuffle."""
    rejected = _with_athlete_id(member_rows).filter(F.col("athlete_id").isNull())
    reason = F.lit("no_athlete_id").alias("reason")
    return rejected.select(
        "capture_id", *VISIT_KEY, "athlete_href", "athlete_name", reason
    )


def get_latest_visits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("club_id").agg(F.max("captured_at").alias("captured_at"))


def parse_member_snapshots(member_rows: DataFrame) -> DataFrame:
    """Return one row per visit and athlete. Rows without an ID collapse to one, so the visit is still recorded."""
    snapshots = _with_profile(
        deduplicate_snapshots(_with_athlete_id(member_rows))
    ).withColumns(club_header_columns())
    return snapshots.select(
        "capture_id", *SNAPSHOT_KEY, *CLUB_COLUMNS, *PROFILE_COLUMNS
    )


def deduplicate_snapshots(rows: DataFrame) -> DataFrame:
    """Keep the latest captured row for each visit and athlete."""
    return keep_first_per_key(rows, SNAPSHOT_KEY, F.desc("capture_id"))


def deduplicate_snapshots_by_member(
    snapshots: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Like :func:`deduplicate_snapshots`, but across batches and optionally restricted to ``members``.

    Filtering and deduplication share one shuffle. It colocates each member's rows, so that
    :func:`aggregate_snapshots` reduces them to one row before its own shuffle.
    """
    # The JSON-encoded key is never null, so the window can reuse the join's partitioning.
    member_key = F.to_json(F.array(*MEMBERS.key)).alias("_member")
    visit = F.struct("captured_at")
    rows = filter_not_null(snapshots, "athlete_id").select("*", member_key)
    rows = (
        rows
        if members is None
        else rows.join(members.select(member_key).distinct(), "_member")
    )
    previous_visit = F.lag(visit).over(
        Window.partitionBy("_member").orderBy("captured_at", F.desc("capture_id"))
    )
    return (
        rows.withColumn("_last", ~previous_visit.eqNullSafe(visit))
        .filter("_last")
        .select(snapshots.columns)
    )


def get_latest_snapshots(member_rows: DataFrame) -> DataFrame:
    """Return the athlete snapshots from each club's latest visit."""
    latest_rows = semi_join(member_rows, get_latest_visits(member_rows), VISIT_KEY)
    return filter_not_null(parse_member_snapshots(latest_rows), "athlete_id")


def with_team(rows: DataFrame, teams: DataFrame | None) -> DataFrame:
    """Add each athlete's ``athlete_team``; null for all rows if ``teams`` is None."""
    if teams is None:
        return rows.withColumn("athlete_team", F.lit(None).cast("string"))
    return lookup_join(
        rows, collect_teams_by_athlete(teams).drop("team_count"), ["athlete_id"]
    )


def build_members(
    member_rows: DataFrame,
    gazetteer: DataFrame,
    teams: DataFrame | None = None,
    timezone: str = "UTC",
) -> DataFrame:
    """Build the members table from each club's latest visit. ``join_date`` is the local date of that visit."""
    return snapshots_to_members(
        get_latest_snapshots(member_rows), gazetteer, teams, timezone
    )


def snapshots_to_members(
    snapshots: DataFrame,
    gazetteer: DataFrame,
    teams: DataFrame | None,
    timezone: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each snapshot to a member row, using the local date of its visit as ``join_date``."""
    members = with_team(with_country(snapshots, gazetteer), teams)
    return members.withColumn(
        "join_date", to_local_date("captured_at", timezone)
    ).select(*keep, *MEMBER_SCHEMA.names)


def replay_members(
    member_rows: DataFrame,
    gazetteer: DataFrame,
    teams: DataFrame | None = None,
    timezone: str = "UTC",
) -> DataFrame:
    """Rebuild the member history in one aggregation, equivalent to merging every visit in order."""
    return aggregate_snapshots(
        parse_member_snapshots(member_rows),
        get_latest_visits(member_rows),
        gazetteer,
        teams,
        timezone,
    )


def aggregate_snapshots(
    snapshots: DataFrame,
    latest_visits: DataFrame,
    gazetteer: DataFrame,
    teams: DataFrame | None,
    timezone: str,
) -> DataFrame:
    """Aggregate snapshots to one row per club and athlete. Only members in the latest visit have a team."""

    def last_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col("captured_at"))
        ).alias(name)

    members = (
        with_country(filter_not_null(snapshots, "athlete_id"), gazetteer)
        .withColumn("join_date", to_local_date("captured_at", timezone))
        .groupBy(*MEMBERS.key)
        .agg(
            F.min_by(F.struct(*INSERT_ONLY_COLUMNS), "captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen_at"),
            *map(last_non_null, UPDATABLE_COLUMNS),
        )
    )
    is_current = F.col("last_seen_at") == F.col("captured_at")
    return (
        with_team(lookup_join(members, latest_visits, ["club_id"]), teams)
        .withColumn("athlete_team", F.when(is_current, F.col("athlete_team")))
        .select("*", "first_seen.*")
        .select(MEMBER_SCHEMA.names)
    )


def deduplicate_stored_rows(stored_rows: DataFrame) -> DataFrame:
    """Keep the first sheet row for each member."""
    return keep_first_per_key(stored_rows, MEMBERS.key, "sheet_row").drop("sheet_row")


def find_duplicate_stored_rows(stored_rows: DataFrame) -> DataFrame:
    """Return the rows that :func:`deduplicate_stored_rows` drops, each with its member's ``kept_row``."""
    duplicate_keys = (
        stored_rows.groupBy(*MEMBERS.key)
        .agg(F.min("sheet_row").alias("kept_row"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    duplicates = null_safe_join(stored_rows, duplicate_keys, MEMBERS.key).filter(
        F.col("sheet_row") > F.col("kept_row")
    )
    return duplicates.withColumn("reason", F.lit("repeated_key"))


def merge_members(
    history: DataFrame, batch: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``batch`` into ``history``; both must be unique on the member key plus ``extra_keys``.

    Members are never deleted and join dates never change. An attribute that is null in the batch keeps
    its stored value, except for the team, which only current members have.
    """
    key = [*extra_keys, *MEMBERS.key]
    output_schema = schema(select_fields(history.schema, *extra_keys), MEMBER_SCHEMA)

    def pack_attributes(members: DataFrame, name: str) -> DataFrame:
        return conform_to_schema(members, output_schema).select(
            *key,
            F.struct(*INSERT_ONLY_COLUMNS, *UPDATABLE_COLUMNS, "athlete_team").alias(
                name
            ),
        )

    joined = null_safe_join(
        pack_attributes(history, "stored"), pack_attributes(batch, "fresh"), key, "full"
    )
    first_seen = F.coalesce("stored", "fresh")
    merged_columns = {
        **{name: first_seen[name] for name in INSERT_ONLY_COLUMNS},
        **{
            name: F.coalesce(f"fresh.{name}", f"stored.{name}")
            for name in UPDATABLE_COLUMNS
        },
        "athlete_team": F.col("fresh.athlete_team"),
    }
    return joined.withColumns(merged_columns).select(output_schema.names)


def compute_turnover(member_rows: DataFrame) -> DataFrame:
    """Count each visit's members, and how many joined, returned or left since the previous visit."""
    snapshots = _with_athlete_id(member_rows).select(*SNAPSHOT_KEY).distinct()
    numbered = lookup_join(snapshots, _number_visits(member_rows), VISIT_KEY)
    missed_visits = F.col("visit_no") - F.lag("visit_no").over(_member_window()) - 1
    has_athlete_id = F.col("athlete_id").isNotNull()
    counts = (
        numbered.withColumn("visits_away", missed_visits)
        .groupBy(*VISIT_KEY)
        .agg(
            F.count("athlete_id").alias("members"),
            F.count_if(has_athlete_id & F.col("visits_away").isNull()).alias("joined"),
            F.count_if(has_athlete_id & (F.col("visits_away") > 0)).alias("returned"),
        )
    )
    retained = F.col("members") - F.col("joined") - F.col("returned")
    return counts.withColumn(
        "departed", F.lag("members", default=0).over(_club_window()) - retained
    )


def build_profile_periods(member_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of consecutive visits in which a member had the same name, location and picture."""
    snapshots = filter_not_null(parse_member_snapshots(member_rows), "athlete_id")
    numbered = lookup_join(snapshots, _number_visits(member_rows), VISIT_KEY)
    # Gaps and islands: visit number minus row number is constant across consecutive visits with the same profile.
    profile_window = Window.partitionBy(*MEMBERS.key, *PROFILE_COLUMNS).orderBy(
        "visit_no"
    )
    periods = (
        numbered.withColumn(
            "run", F.col("visit_no") - F.row_number().over(profile_window)
        )
        .groupBy(*MEMBERS.key, *PROFILE_COLUMNS, "run")
        .agg(
            F.min("captured_at").alias("valid_from"),
            F.max_by("next_visit_at", "visit_no").alias("valid_to"),
            F.count("*").alias("visits"),
        )
    )
    return periods.select(
        *MEMBERS.key, "valid_from", "valid_to", *PROFILE_COLUMNS, "visits"
    )


def _with_athlete_id(member_rows: DataFrame) -> DataFrame:
    return member_rows.withColumn("athlete_id", links.athlete_id("athlete_href"))


def _with_profile(member_rows: DataFrame) -> DataFrame:
    return member_rows.withColumn(
        "avatar_props", unescape(F.col("avatar_props"))
    ).withColumns(
        {
            "athlete_location": empty_to_null(trim("athlete_location")),
            "athlete_picture": get_json_string_field(F.col("avatar_props"), "src"),
        }
    )


def _number_visits(member_rows: DataFrame) -> DataFrame:
    visits = member_rows.select(*VISIT_KEY).distinct()
    return visits.withColumns(
        {
            "visit_no": F.row_number().over(_club_window()),
            "next_visit_at": F.lead("captured_at").over(_club_window()),
        }
    )


# In both windows, a partition holds at most one row per collection run, regardless of club size.
def _club_window() -> WindowSpec:
    return Window.partitionBy("club_id").orderBy("captured_at")


def _member_window() -> WindowSpec:
    return Window.partitionBy(*MEMBERS.key).orderBy("captured_at")
