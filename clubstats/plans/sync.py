"""The scheduled run and its steps, which incrementally merge captured data into the three history tables.

The site shows only recent activities and two weeks of leaderboards, so the history tables retain older data.
Each step starts from the store in ``out_dir`` (bootstrapped from the text sheet on the first run), reads only
unprocessed capture files, and atomically overwrites the affected partitions. Nothing is written if there is
no new input. To recover from an interrupted run, rerun it.
"""

import hashlib
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.merging import HistoryMerger
from clubstats.operators import (
    accounting,
    activities,
    audits,
    changes,
    clubs,
    leaderboards,
)
from clubstats.operators.relational import (
    semi_join,
    anti_join,
    require_unique,
    have_same_rows,
    union_datasets,
)
from clubstats.plans.leaderboards import BOARD_ACTIVITY_TYPES, leaderboard_from_pages
from clubstats.schemas import (
    ACTIVITIES,
    ACTIVITY_SCHEMA,
    BOARD_ROW_SCHEMA,
    HISTORY_DATASETS,
    LEADERBOARD,
    MEMBER_SCHEMA,
    MEMBERS,
    TEXT,
    Dataset,
    select_fields,
    schema,
)
from clubstats.sources import sheets
from clubstats.sources.deliveries import InputFileTracker
from clubstats.sources.inputs import read_input, uses_teams_table
from clubstats.sources.storage import Step, background, stage
from clubstats.sources.store import AuditHook, Store

CHANGE_SUMMARY_SCHEMA = schema(
    schema(change_type=TEXT),
    select_fields(MEMBER_SCHEMA, "club_id", "athlete_id", "athlete_name", "join_date"),
    select_fields(BOARD_ROW_SCHEMA, "leaderboard_week", "rank"),
    select_fields(
        ACTIVITY_SCHEMA, "activity_id", "activity_date", "distance", "activity_kudos"
    ),
    select_fields(MEMBER_SCHEMA, "athlete_location", "athlete_team"),
)


def challenge_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    finished_at: datetime | None = None,
    *,
    every_visit: bool = False,
    write_sheets: bool = False,
    count_by_club: bool = False,
    audit: AuditHook | None = None,
) -> DataFrame:
    """Update members, leaderboard and activities, log the run, and summarise the tables per club.

    Members come from each club's latest snapshot or, with ``every_visit``, from all snapshots, including
    late-arriving ones. With ``write_sheets``, the dashboard sheets are overwritten with the updated history
    tables. ``audit`` can block any table from being published (see :class:`Store`).

    The run log is written last, so it contains only completed runs. It records ``finished_at`` (default: now)
    in the challenge's time zone. Its ``observed`` side table has the loaded, rejected and merged row counts;
    ``count_by_club`` adds the side tables described in :func:`run_row_accounting`.
    """
    store = Store(spark, out_dir, audit)
    run = _SyncRun(store, data_dir, challenge, accounting.RunMetrics())
    # The three batches are prepared concurrently, but the history tables are published in order.
    with background(spark) as submit:
        wait_for_leaderboard = submit(lambda: run.sync_leaderboard(every_visit))
        if challenge.load_activities:
            run.sync_activities(after=wait_for_leaderboard)
        wait_for_leaderboard()
    history_dfs = {
        dataset: store.history(dataset, data_dir).drop("sheet_row")
        for dataset in HISTORY_DATASETS
    }
    if write_sheets:
        updated_datasets = (
            dataset
            for dataset in HISTORY_DATASETS
            if challenge.load_activities or dataset is not ACTIVITIES
        )
        store.together(
            *(
                partial(store.write_sheet, dataset, history_dfs[dataset])
                for dataset in updated_datasets
            )
        )

    side_tables = {"observed": run.tally.totals(spark)}
    if count_by_club:
        counts_df = stage(
            challenge.own_rows(accounting.count_by_club(run.fates(), history_dfs))
        )
        side_tables |= {
            "counts": counts_df,
            "totals": accounting.sum_by_dataset(counts_df),
        }
    local_time = (finished_at or datetime.now(UTC)).astimezone(
        ZoneInfo(challenge.time_zone)
    )
    last_execution = F.lit(f"{local_time:%Y-%m-%d %H:%M:%S}").alias("last_execution")
    store.log_run(spark.range(1, numPartitions=1).select(last_execution), side_tables)
    return audits.summarise(
        {dataset.name: df for dataset, df in history_dfs.items()}, by="club_id"
    )


def challenge_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Run the sync, overwrite the three dashboard sheets with the history tables, and summarise their rows."""
    store = Store(spark, out_dir)
    challenge_run(spark, data_dir, store.folder, challenge, write_sheets=True)
    return reduce(
        DataFrame.union,
        (
            sheets.summarize_sheet_rows(store.sheet(dataset), dataset)
            for dataset in HISTORY_DATASETS
        ),
    )


def run_row_accounting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Run the sync and count the loaded member rows, leaderboard rows and pages by club and outcome.

    A row is ``repeated``, ``refused``, ``outside_window``, ``unannounced``, ``merged`` or else ``superseded``. The
    counts and their totals are stored in the run log's ``counts`` and ``totals`` side tables.
    """
    store = Store(spark, out_dir)
    challenge_run(spark, data_dir, store.folder, challenge, count_by_club=True)
    return store.run_log.annex("counts")


def history_changes_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Run the sync and summarise the history rows inserted and deleted since this job last completed.

    Each table update is published with a change log covering all columns; see :func:`history_copies_sync`.
    """
    store = Store(spark, out_dir)

    def init_change_tracking(dataset: Dataset) -> None:
        table = store.started(dataset, data_dir)
        cursor = store.cursor(f"reported_changes/{dataset.name}")
        if table.layout() is None:
            table.replace(table.rows_of())
        if table.changes(cursor.position()) is None:
            cursor.advance(table.versions.number())

    store.together(
        *(partial(init_change_tracking, dataset) for dataset in HISTORY_DATASETS)
    )
    challenge_run(spark, data_dir, store.folder, challenge)
    change_logs = {}
    for dataset in HISTORY_DATASETS:
        table, cursor = store.table_of(dataset), store.cursor(
            f"reported_changes/{dataset.name}"
        )
        reported_version = cursor.position()
        current_version = table.versions.number()
        changes_df = table.changes(reported_version, current_version)
        change_logs[dataset.name] = (
            changes.compute_net_changes(changes_df)
            if current_version > reported_version + 1
            else changes_df
        )
        cursor.advance(current_version)
    return union_datasets(change_logs, CHANGE_SUMMARY_SCHEMA)


def history_copies_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the history tables of the store at ``data_dir`` using its change logs, and summarise the replicas.

    A replica that is new, or older than the retained change logs, gets a full refresh.
    """
    source = Store(spark, data_dir)
    target = Store(spark, out_dir)

    def sync_replica(dataset: Dataset) -> DataFrame:
        source_table = source.table_of(dataset)
        replica = target.table_of(dataset)
        cursor = target.cursor(f"copied_versions/{dataset.name}")
        source_version = source_table.versions.number()
        if (
            changes_df := source_table.changes(cursor.position(), source_version)
        ) is None:
            replica.replace(source_table.read())
        elif source_version > cursor.position():
            # Read the changed keys from the source table: unlike replaying the log, this is idempotent on retry.
            replica.upsert(stage(source_table.held(changes_df)), clear=changes_df)
        cursor.advance(source_version)
        return replica.read()

    replica_dfs = target.together(
        *(partial(sync_replica, dataset) for dataset in HISTORY_DATASETS)
    )
    return audits.summarise(
        {dataset.name: df for dataset, df in zip(HISTORY_DATASETS, replica_dfs)},
        by="club_id",
    )


def members_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Upsert the member history: add new members, refresh attributes, and retain join dates and former members."""
    return _SyncRun(Store(spark, out_dir), data_dir, challenge).sync_members()


def leaderboard_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Update the members, then the leaderboard: replace whole club weeks and join member attributes."""
    return _SyncRun(Store(spark, out_dir), data_dir, challenge).sync_leaderboard()


def leaderboard_pages_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Update the members, then the leaderboard, using leaderboards captured as full HTML pages."""
    store = Store(spark, out_dir)
    run = _SyncRun(store, data_dir, challenge)
    table, leaderboard_df, _ = store.together(
        lambda: run.table(LEADERBOARD),
        lambda: leaderboard_from_pages(spark, data_dir, store.folder, challenge),
        run.sync_members,
    )
    run.update_leaderboard(leaderboard_df)
    return table.read()


def late_joiners_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    activity_types: Sequence[str] | None = BOARD_ACTIVITY_TYPES,
) -> DataFrame:
    """Update the leaderboard, then add unranked rows for active athletes missing from a week's leaderboard.

    Rows added by previous runs of this job are recomputed to reflect late-arriving and corrected activities.
    """
    store = Store(spark, out_dir)
    history_df = leaderboard_sync(spark, data_dir, store.folder, challenge)
    join_keys = [*leaderboards.BOARD_ROW_KEY, "rank"]
    challenge_df = challenge.own_rows(history_df)
    journal = store.journal(
        "state/late_joiner_rows", select_fields(LEADERBOARD.schema, *join_keys)
    )
    previous_unranked_df = semi_join(challenge_df, journal.read(), join_keys)
    listed_df = anti_join(challenge_df, journal.read(), join_keys)

    club_activities_df = activities.get_latest_club_activities(
        challenge.own_rows(read_input(spark, data_dir, "club_activities"))
    )
    clubs_df = clubs.describe_clubs(
        challenge.own_rows(read_input(spark, data_dir, "raw_member"))
    )
    missing_df = leaderboards.build_unranked_rows(
        listed_df,
        club_activities_df,
        clubs_df,
        challenge.window,
        challenge.types_or(activity_types),
    )
    unranked_df = stage(
        leaderboards.with_member_attributes(
            missing_df, store.table_of(MEMBERS).rows_of(challenge.clubs)
        )
    )
    if have_same_rows(previous_unranked_df, unranked_df):
        return history_df
    journal.add(anti_join(unranked_df, journal.read(), join_keys))
    table = store.table_of(LEADERBOARD)
    affected_df = previous_unranked_df.unionByName(unranked_df)
    table.upsert(
        stage(
            semi_join(listed_df, affected_df, LEADERBOARD.key).unionByName(unranked_df)
        ),
        clear=previous_unranked_df,
    )
    return table.read()


def activities_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
) -> DataFrame:
    """Update the activity history from pages referenced in the feed, leaving other rows unchanged."""
    return _SyncRun(Store(spark, out_dir), data_dir, challenge).sync_activities()


def activities_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert already typed input activities into the history table, keyed by club and activity."""
    store = Store(spark, out_dir)

    def load_validated_batch() -> DataFrame:
        club_activities_df = activities.get_latest_club_activities(
            read_input(spark, data_dir, "club_activities")
        )
        require_unique(
            batch_df := stage(club_activities_df.select(ACTIVITY_SCHEMA.names)),
            ACTIVITIES.key,
            "the batch",
        )
        return batch_df

    table, batch_df = store.together(
        lambda: store.started(ACTIVITIES, data_dir), load_validated_batch
    )
    table.upsert(batch_df)
    return table.read()


class _SyncRun(HistoryMerger):
    """Merges unprocessed capture files from ``data_dir``. Each step returns its history table."""

    def __init__(
        self,
        store: Store,
        data_dir: str,
        challenge: Challenge,
        metrics: accounting.RunMetrics | None = None,
    ):
        super().__init__(store, data_dir, challenge, metrics)
        self._loaded: dict[str, DataFrame] = {}

    def sync_members(self, every_visit: bool = False) -> DataFrame:
        lookup_names = [
            "gazetteer",
            *["teams"]
            * uses_teams_table(self.store.spark, self.data_dir, self.challenge),
        ]
        tracker = self._deliveries(
            "member_visits" if every_visit else "members", "raw_member", *lookup_names
        )
        if tracker.changed:
            self.merge_member_rows(
                self._load(tracker, "raw_member"),
                every_visit,
                not tracker.changed.isdisjoint(lookup_names),
            )
            tracker.mark_merged()
        return self.table(MEMBERS).read()

    def sync_leaderboard(self, every_visit: bool = False) -> DataFrame:
        """Update the members, and then the leaderboard if it has new captures or the members have changed."""
        with background(self.store.spark) as submit:
            wait_for_members = submit(lambda: self.sync_members(every_visit))
            tracker = self._deliveries(LEADERBOARD.name, "raw_leaderboard")
            if tracker.changed:
                self.merge_board_rows(
                    self._load(tracker, "raw_leaderboard"), after=wait_for_members
                )
                tracker.mark_merged()
            else:
                wait_for_members()
                self.update_leaderboard()
        return self.table(LEADERBOARD).read()

    def sync_activities(self, after: Step = lambda: None) -> DataFrame:
        tracker = self._deliveries(ACTIVITIES.name, "raw_activity", "raw_feed")
        if tracker.changed:
            self.merge_pages(
                self._load(tracker, "raw_activity"),
                self._load(tracker, "raw_feed"),
                after,
            )
            tracker.mark_merged()
        return self.table(ACTIVITIES).read()

    def fates(self) -> dict[Dataset, DataFrame]:
        """Classify the loaded rows by outcome for each history table merged in this run."""
        input_dfs = self._loaded
        window = self.challenge.window
        time_zone = self.challenge.time_zone
        classifiers = {
            MEMBERS: lambda batch_df: accounting.classify_member_rows(
                input_dfs["raw_member"], batch_df
            ),
            LEADERBOARD: lambda batch_df: accounting.classify_board_rows(
                input_dfs["raw_leaderboard"], batch_df, window, time_zone
            ),
            ACTIVITIES: lambda batch_df: accounting.classify_activity_pages(
                input_dfs["raw_activity"], batch_df, window, feed_activities_df
            ),
        }
        feed_activities_df = self.announced().read()
        return {
            dataset: classifiers[dataset](batch_df)
            for dataset, batch_df in self.tally.batches.items()
        }

    def _deliveries(self, job: str, *input_names: str) -> InputFileTracker:
        """Create a file tracker scoped to the club set, so runs for different clubs can alternate without rereading."""
        clubs_hash = hashlib.sha256(
            repr(sorted(self.challenge.clubs or ())).encode()
        ).hexdigest()[:12]
        return InputFileTracker(
            self.store,
            f"{job}_{clubs_hash}",
            self.challenge.digest,
            self.data_dir,
            *input_names,
        )

    def _load(self, tracker: InputFileTracker, input_name: str) -> DataFrame:
        self._loaded[input_name] = self.challenge.own_rows(tracker.read(input_name))
        return self._loaded[input_name]
