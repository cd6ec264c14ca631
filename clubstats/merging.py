"""Incrementally merge a batch of new captures into a history table. Used interchangeably by batch runs and streams.

Captures can arrive late or split across batches, so journals under ``state/`` record what has been processed. A batch
reads only the journal shards for its clubs, appends its own records, and rewrites only the partitions it changes.
Merges are idempotent: a batch can be retried after a failure at any point.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.challenge import Challenge
from clubstats.operators import activities, feed, leaderboards, members
from clubstats.operators.accounting import RunMetrics
from clubstats.operators.clubs import club_header_columns
from clubstats.operators.relational import (
    filter_not_null,
    semi_join,
    keep_first_per_key,
    anti_join,
    lookup_join_prepartitioned,
    require_unique,
)
from clubstats.schemas import (
    ACTIVITIES,
    ACTIVITY_SCHEMA,
    BOARD_ROW_SCHEMA,
    LEADERBOARD,
    MEMBER_SCHEMA,
    MEMBERS,
    Dataset,
    select_fields,
)
from clubstats.sources import storage
from clubstats.sources.inputs import read_input, read_teams
from clubstats.sources.partitioned import PartitionedTable
from clubstats.sources.storage import HIGH_COMPRESSION_CODEC, Step, at_once, background
from clubstats.sources.store import Store
from clubstats.sources.tables import AppendOnlyTable, read_matching_rows
from clubstats.sources.versions import VersionCursor

CLUB_KEY = ["club_id"]

stage = partial(storage.stage, compression=HIGH_COMPRESSION_CODEC)


class HistoryMerger:
    """Merges batches into ``store`` using one challenge's settings. Rows of other clubs are left unchanged.

    ``data_dir`` contains the gazetteer, the teams and the sheets that seed the history tables. If given, ``metrics``
    records the number of rows loaded, rejected and merged.
    """

    def __init__(
        self,
        store: Store,
        data_dir: str,
        challenge: Challenge,
        metrics: RunMetrics | None = None,
    ) -> None:
        self.store = store
        self.data_dir = data_dir
        self.challenge = challenge
        self.tally = metrics

    def table(self, dataset: Dataset) -> PartitionedTable:
        return self.store.started(dataset, self.data_dir)

    def announced(self) -> AppendOnlyTable:
        """Return the journal of activity keys announced in the feed so far."""
        return self._journal(
            "announcements", select_fields(ACTIVITY_SCHEMA, *ACTIVITIES.key)
        )

    def merge_pages(
        self,
        pages: DataFrame,
        feed_entries: DataFrame | None = None,
        after: Step = at_once,
    ) -> None:
        """Upsert activities whose page is at least as recent as the stored version, once ``after`` completes.

        If ``feed_entries`` is given, a page stays pending until the feed has announced its activity.
        """
        key = ACTIVITIES.key
        version = F.struct(*activities.PAGE_VERSION_COLUMNS)
        version_journal = self._journal(
            "page_stamps",
            select_fields(pages.schema, *key, *activities.PAGE_VERSION_COLUMNS),
        )

        def merge() -> None:
            feed_keys = (
                None
                if feed_entries is None
                else stage(self._announcements(feed_entries))
            )
            candidate_pages = (
                pages if feed_keys is None else self._with_waiting(pages, feed_keys)
            )
            affected_keys = candidate_pages.select(*key, "captured_at")
            # Joining the state reuses the partitioning from deduplication, so pages are shuffled only once.
            stored_versions = read_matching_rows(
                version_journal, affected_keys, key, "captured_at"
            ).select(*key, version.alias("held"))
            latest_pages = activities.get_latest_pages(
                candidate_pages, self.challenge.window
            )
            is_current = F.col("held").isNull() | (version >= F.col("held"))
            if feed_keys is None:
                joined = lookup_join_prepartitioned(
                    latest_pages,
                    stored_versions.groupBy(*key).agg(F.max("held").alias("held")),
                    key,
                )
                updates = stage(
                    activities.pages_to_activities(
                        joined.filter(is_current), *activities.PAGE_VERSION_COLUMNS
                    )
                )
            else:
                updates = self._announced(
                    latest_pages, affected_keys, feed_keys, stored_versions, is_current
                )
            if self.tally:
                self.tally.batches[ACTIVITIES] = updates
            new_versions = self._counted(
                ACTIVITIES, "merged", updates.select(version_journal.schema.names)
            )
            self.store.together(
                lambda: require_unique(updates, key, "the batch"),
                lambda: version_journal.add(new_versions),
            )
            self.table(ACTIVITIES).upsert(updates, after=after)

        self.store.together(
            merge,
            lambda: self.table(ACTIVITIES),
            lambda: self._refuse(
                ACTIVITIES, "activity_pages", pages, activities.page_rejections
            ),
        )

    def merge_board_rows(self, board_rows: DataFrame, after: Step = at_once) -> None:
        """Rewrite the club weeks that have a newer capture, or additional rows from the current capture."""
        hashed = leaderboards.with_source_row_hash(
            self._counted(LEADERBOARD, "loaded", board_rows)
        )
        in_window = leaderboards.filter_weeks_in_window(
            hashed, self.challenge.window, self.challenge.time_zone
        )
        parsed = leaderboards.with_board_columns(in_window).withColumns(
            club_header_columns()
        )
        columns = [*BOARD_ROW_SCHEMA.names, "captured_at", "source_row"]
        incoming, _ = self.store.together(
            lambda: stage(parsed.select(columns)), lambda: self.table(LEADERBOARD)
        )
        capture_journal = self._journal("board_captures", incoming.schema)

        incoming_keys = incoming.select(*LEADERBOARD.key, "captured_at")
        incoming_keys = (
            stage(incoming_keys.distinct())
            if capture_journal.exists()
            else incoming_keys
        )
        combined = read_matching_rows(
            capture_journal, incoming_keys, LEADERBOARD.key, since="captured_at"
        ).union(incoming)
        latest_keys = combined.groupBy(*LEADERBOARD.key).agg(
            F.max("captured_at").alias("captured_at")
        )
        latest_rows = semi_join(
            combined,
            stage(semi_join(latest_keys, incoming_keys, latest_keys.columns)),
            latest_keys.columns,
        )
        weeks, *_ = self.store.together(
            lambda: self._batch(
                LEADERBOARD,
                keep_first_per_key(
                    latest_rows, ["captured_at", "source_row"], "captured_at"
                ),
            ),
            lambda: capture_journal.add(incoming),
            after,
        )
        self.update_leaderboard(weeks)

    def update_leaderboard(self, weeks: DataFrame | None = None) -> None:
        """Replace the club weeks present in ``weeks`` and refresh member attributes across the leaderboard.

        Only the weeks of members in the members change log are refreshed. If the log doesn't go back to the last
        update, as on the first run, all rows for the challenge's clubs are refreshed.
        """
        board_table = self.table(LEADERBOARD)
        member_table = self.table(MEMBERS)
        cursor = self._cursor("attached_members")
        with board_table.versions.lock:
            member_version = member_table.versions.number()
            synced_version = cursor.position()
            if weeks is None and synced_version == member_version:
                return
            weeks, change_log = (
                board_table.read().limit(0) if weeks is None else weeks
            ), member_table.changes(synced_version, member_version)
            if synced_version == member_version:
                stale_rows, current_members = weeks.limit(0), member_table.rows_of(
                    weeks
                )
            elif change_log is None:
                stale_rows, current_members = board_table.rows_of(
                    self.challenge.clubs
                ), member_table.rows_of(self.challenge.clubs)
            else:
                changed_members = self.challenge.own_rows(change_log)
                affected_rows = semi_join(
                    board_table.rows_of(changed_members), changed_members, MEMBERS.key
                )
                affected_weeks = stage(
                    affected_rows.select(*LEADERBOARD.key).distinct()
                )
                clubs = affected_weeks.select(CLUB_KEY).union(weeks.select(CLUB_KEY))
                stale_rows, current_members = board_table.held(
                    affected_weeks
                ), member_table.rows_of(clubs)
            if not self.members_are_settled():
                current_members = members.deduplicate_stored_rows(current_members)
            self._write(
                board_table,
                leaderboards.merge_leaderboard(stale_rows, weeks, current_members),
                of_all_keys=change_log is None,
            )
            cursor.advance(member_version)

    def merge_member_rows(
        self,
        member_rows: DataFrame,
        every_visit: bool = True,
        full_refresh: bool = False,
    ) -> None:
        """Upsert the members affected by ``member_rows``, or all members on a ``full_refresh`` or the first merge.

        With ``every_visit``, all visits are merged as if in order; otherwise only each club's latest list is. In the
        former mode a late row can backdate a join date or retract a location, so each member is re-aggregated from
        all snapshots and the *baseline*: the row stored before the first snapshot. Both modes journal snapshots and
        baselines, so neither undoes the other's results.
        """
        key = MEMBERS.key
        is_initialized = self.members_are_settled()
        full_refresh = full_refresh or not is_initialized

        def get_latest_visit_rows() -> DataFrame:
            """Filter to the latest visits. Staging them gives Spark their size, which avoids shuffling all lists."""
            return semi_join(
                member_rows,
                stage(members.get_latest_visits(member_rows)),
                members.VISIT_KEY,
            )

        table, incoming, _ = self.store.together(
            lambda: self.table(MEMBERS),
            lambda: stage(
                members.parse_member_snapshots(
                    member_rows if every_visit else get_latest_visit_rows()
                )
            ),
            lambda: self._refuse(
                MEMBERS, "member_rows", member_rows, members.member_rejections
            ),
        )

        def filter_affected(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
            challenge_rows = self.challenge.own_rows(rows)
            return (
                challenge_rows
                if full_refresh
                else semi_join(challenge_rows, incoming, join_keys)
            )

        # Snapshots don't depend on challenge settings, so all challenges in a store share these journals.
        baseline_journal = self.store.journal(
            "state/member_origins", MEMBER_SCHEMA, *CLUB_KEY
        )
        snapshot_journal = self.store.journal(
            "state/member_sightings", incoming.schema, *CLUB_KEY
        )
        visit_journal = self.store.journal(
            "state/member_visits",
            select_fields(incoming.schema, *members.VISIT_KEY),
            *CLUB_KEY,
        )

        clubs = self.challenge.clubs if full_refresh else incoming
        read_tasks = (
            partial(read, clubs)
            for read in (
                table.rows_of,
                baseline_journal.read,
                snapshot_journal.read,
                visit_journal.read,
            )
        )
        stored_members, stored_baselines, stored_snapshots, stored_visits = (
            self.store.together(*read_tasks)
        )
        history = (
            stored_members.drop("sheet_row")
            if is_initialized
            else members.deduplicate_stored_rows(stored_members)
        )
        previous_visits = filter_affected(stored_visits, CLUB_KEY)
        without_snapshots = anti_join(
            filter_affected(history, key), filter_affected(stored_snapshots, key), key
        )
        latest_visits = members.get_latest_visits(
            previous_visits.union(incoming.select(*members.VISIT_KEY))
        )
        # Staging avoids recomputing reused DataFrames and lets the small set of latest visits join without a shuffle.
        latest_visits, without_snapshots = self.store.together(
            partial(stage, latest_visits),
            lambda: stage(without_snapshots) if every_visit else without_snapshots,
        )
        baselines = (
            filter_affected(stored_baselines, key)
            .unionByName(without_snapshots)
            .dropDuplicates(key)
        )
        new_visits = anti_join(latest_visits, previous_visits, members.VISIT_KEY)
        stored_visit_rows = read_matching_rows(
            snapshot_journal, latest_visits, members.VISIT_KEY, since="captured_at"
        )

        def merge_latest_visits() -> DataFrame:
            snapshots = members.deduplicate_snapshots(
                stored_visit_rows.union(
                    semi_join(incoming, latest_visits, members.VISIT_KEY)
                )
            )
            batch = members.snapshots_to_members(
                filter_not_null(snapshots, "athlete_id"),
                *self._lookups(),
                keep=["capture_id"],
            )
            return members.merge_members(
                history, self._batch(MEMBERS, batch) if self.tally else batch
            )

        def merge_all_visits() -> DataFrame:
            snapshots = members.deduplicate_snapshots_by_member(
                stored_snapshots.union(incoming), None if full_refresh else incoming
            )
            batch = self._batch(MEMBERS, snapshots) if self.tally else snapshots
            merged = members.merge_members(
                baselines,
                members.aggregate_snapshots(batch, latest_visits, *self._lookups()),
            )
            # Members absent from the batch change only when their club has a newer visit, which clears their team.
            absent_members = anti_join(
                semi_join(
                    filter_not_null(history, "athlete_team"), new_visits, CLUB_KEY
                ),
                incoming,
                key,
            )
            return (
                merged
                if full_refresh
                else merged.unionByName(
                    absent_members.withColumn("athlete_team", F.lit(None))
                )
            )

        def append_to_journals() -> None:
            """Append baselines, then snapshots, before the write so a retry never treats a merged row as a baseline."""
            baseline_journal.add(semi_join(without_snapshots, incoming, key))
            snapshot_journal.add(incoming)

        with background(self.store.spark) as submit:
            wait_for_journals = submit(
                lambda: self.store.together(
                    append_to_journals,
                    lambda: full_refresh and self._report_repeats(stored_members),
                )
            )
            self._write(
                table,
                merge_all_visits() if every_visit else merge_latest_visits(),
                full_refresh,
                after=wait_for_journals,
            )
        # Record visits last so that a retried batch still detects them as new.
        visit_journal.add(new_visits)
        self._cursor("settled_members").advance(1)

    def members_are_settled(self) -> bool:
        """Return whether the initial merge has removed duplicates and stale teams from the imported members."""
        return bool(self._cursor("settled_members").position())

    def _write(
        self,
        table: PartitionedTable,
        rows: DataFrame,
        of_all_keys: bool,
        after: Step = at_once,
    ) -> None:
        """Upsert ``rows``, or overwrite without diffing if they fully replace a newly imported table."""
        if of_all_keys and self.challenge.clubs is None and table.layout() is None:
            table.replace(rows, after)
        else:
            table.upsert(stage(rows), after=after)

    def _report_repeats(self, stored_members: DataFrame) -> None:
        self.store.quarantine(
            "repeated_members",
            members.find_duplicate_stored_rows(stored_members),
            ["sheet_row"],
        )

    def _announcements(self, feed_entries: DataFrame) -> DataFrame:
        return feed.get_announced_activities(
            feed_entries, self.challenge.window, self.challenge.time_zone
        ).distinct()

    def _with_waiting(self, pages: DataFrame, feed_keys: DataFrame) -> DataFrame:
        """Union ``pages`` with the pending pages of activities that are in ``feed_keys`` or now have a valid page."""
        key = ACTIVITIES.key
        pending_journal = self._journal("waiting_pages", pages.schema)
        if not pending_journal.exists():
            return pages
        lookup_keys = stage(
            feed_keys.union(
                activities.filter_pages_in_window(pages, self.challenge.window).select(
                    *key
                )
            )
        )
        return pages.union(stage(read_matching_rows(pending_journal, lookup_keys, key)))

    def _announced(
        self,
        pages: DataFrame,
        affected_keys: DataFrame,
        feed_keys: DataFrame,
        stored_versions: DataFrame,
        is_current: Column,
    ) -> DataFrame:
        """Return staged activities for pages that match ``is_current`` and were announced in ``feed_keys`` or earlier.

        Unannounced pages are journaled as pending, with only their raw text written. ``affected_keys`` is a superset
        of the keys in ``pages`` and is cheaper to read.
        """
        key = ACTIVITIES.key
        announcement_journal = self.announced()
        previous_keys = read_matching_rows(
            announcement_journal, feed_keys.union(affected_keys.select(*key)), key
        )
        previous_keys = (
            stage(previous_keys) if announcement_journal.exists() else previous_keys
        )
        state = stored_versions.unionByName(
            feed_keys.union(previous_keys).withColumn("named", F.lit(True)),
            allowMissingColumns=True,
        )
        state_by_key = state.groupBy(*key).agg(
            F.max("held").alias("held"), F.max("named").alias("named")
        )
        is_unannounced = F.col("named").isNull()
        candidate_pages = lookup_join_prepartitioned(pages, state_by_key, key).filter(
            is_unannounced | is_current
        )
        flagged = candidate_pages.withColumns(
            {
                "waits": is_unannounced,
                "page": F.when(is_unannounced, F.struct(*pages.columns)),
            }
        )
        staged = stage(
            activities.pages_to_activities(
                flagged, *activities.PAGE_VERSION_COLUMNS, "waits", "page"
            )
        )
        self.store.together(
            lambda: announcement_journal.add(anti_join(feed_keys, previous_keys, key)),
            lambda: self._journal("waiting_pages", pages.schema).add(
                staged.filter("waits").select("page.*")
            ),
        )
        return staged.filter(~F.col("waits")).drop("waits", "page")

    def _refuse(
        self,
        dataset: Dataset,
        name: str,
        rows: DataFrame,
        find_rejected: Callable[[DataFrame], DataFrame],
    ) -> None:
        rejected = stage(
            find_rejected(self._counted(dataset, "loaded", rows))
        ).distinct()
        if self.tally:
            rejected = stage(self.tally.counting(dataset, "refused", rejected))
        self.store.quarantine(name, rejected, ["capture_id"])

    def _batch(self, dataset: Dataset, rows: DataFrame) -> DataFrame:
        batch = stage(self._counted(dataset, "merged", rows))
        if self.tally:
            self.tally.batches[dataset] = batch
        return batch

    def _counted(self, dataset: Dataset, metric: str, rows: DataFrame) -> DataFrame:
        return self.tally.counting(dataset, metric, rows) if self.tally else rows

    def _lookups(self) -> tuple[DataFrame, DataFrame, str]:
        """Return the gazetteer and teams lookup tables, and the time zone."""
        spark, data_dir = self.store.spark, self.data_dir
        teams = read_teams(spark, data_dir, self.challenge)
        return read_input(spark, data_dir, "gazetteer"), teams, self.challenge.time_zone

    def _journal(self, name: str, columns: StructType) -> AppendOnlyTable:
        return self.store.journal(
            f"state/{self.challenge.digest}/{name}", columns, *CLUB_KEY
        )

    def _cursor(self, name: str) -> VersionCursor:
        return self.store.cursor(f"{self.challenge.digest}/{name}")
