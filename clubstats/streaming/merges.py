"""Streaming jobs that merge each micro-batch of captures into the history tables.

They update the store's shared history tables, so sheets and scheduled runs see streamed data, and vice versa.
Streams in the same Python process may run concurrently. Stop them before a scheduled run.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.challenge import Challenge
from clubstats.merging import HistoryMerger
from clubstats.operators.audits import outline_histories
from clubstats.schemas import (
    ACTIVITIES,
    BOARD_ROW_SCHEMA,
    HISTORY_DATASETS,
    LEADERBOARD,
    MEMBERS,
)
from clubstats.sources.storage import background, list_folder, generate_temp_path
from clubstats.sources.store import Store
from clubstats.streaming.jobs import StreamJob, build_foreach_batch_writer

CAPTURE_TABLES = ("raw_member", "raw_leaderboard", "raw_feed", "raw_activity")


def merge_captures(
    capture_streams: Mapping[str, DataFrame],
    data_dir: str,
    store: Store,
    challenge: Challenge,
) -> StreamJob:
    """Merge the streams of the four :data:`CAPTURE_TABLES` into all three history tables.

    The streams run as one query with a single checkpoint, so each batch writes members, leaderboard and
    activities in that order, like a scheduled run. A history table with no captures in a batch is skipped,
    except that member changes always propagate to the leaderboard.
    """
    merger = HistoryMerger(store, data_dir, challenge)
    enabled_datasets = [
        dataset
        for dataset in HISTORY_DATASETS
        if challenge.load_activities or dataset is not ACTIVITIES
    ]
    store.together(*(partial(merger.table, dataset) for dataset in enabled_datasets))

    def process_batch(batch_df: DataFrame) -> None:
        # Stage the batch partitioned by source; otherwise every action on it would rescan all four inputs.
        staging_path = generate_temp_path(store.spark, "batch")
        batch_df.write.partitionBy("source").parquet(staging_path)
        batch_sources = {
            name.partition("=")[2] for name in list_folder(store.spark, staging_path)
        }
        staged_df = store.spark.read.schema(batch_df.schema).parquet(staging_path)
        source_dfs = {
            name: staged_df.filter(F.col("source") == name).select(f"{name}.*")
            for name in CAPTURE_TABLES
        }

        def merge_members() -> None:
            if "raw_member" in batch_sources or not merger.members_are_settled():
                merger.merge_member_rows(source_dfs["raw_member"])

        def merge_leaderboard() -> None:
            if "raw_leaderboard" in batch_sources:
                merger.merge_board_rows(
                    source_dfs["raw_leaderboard"], after=wait_for_members
                )
            else:
                wait_for_members()
                merger.update_leaderboard()

        with background(store.spark) as submit:
            wait_for_members = submit(merge_members)
            wait_for_leaderboard = submit(merge_leaderboard)
            if challenge.load_activities and batch_sources & {
                "raw_feed",
                "raw_activity",
            }:
                merger.merge_pages(
                    source_dfs["raw_activity"],
                    source_dfs["raw_feed"],
                    after=wait_for_leaderboard,
                )
            wait_for_leaderboard()

    def read_summary() -> DataFrame:
        return outline_histories(
            {dataset: store.history(dataset, data_dir) for dataset in HISTORY_DATASETS}
        )

    tagged_streams = (
        challenge.own_rows(capture_streams[name]).select(
            F.struct("*").alias(name), F.lit(name).alias("source")
        )
        for name in CAPTURE_TABLES
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return StreamJob(
        build_foreach_batch_writer(
            store.path("live/challenge_run"), combined_df, process_batch
        ),
        read_summary,
    )


def merge_activity_pages(
    pages_df: DataFrame, data_dir: str, store: Store, challenge: Challenge
) -> StreamJob:
    """Parse incoming activity pages and upsert those that are newer than the existing history records."""
    merger = HistoryMerger(store, data_dir, challenge)
    writer = build_foreach_batch_writer(
        store.path(ACTIVITIES.name), challenge.own_rows(pages_df), merger.merge_pages
    )
    return StreamJob(writer, merger.table(ACTIVITIES).read)


def merge_board_rows(
    leaderboard_df: DataFrame, data_dir: str, store: Store, challenge: Challenge
) -> StreamJob:
    """Overwrite a club's leaderboard week when a newer capture arrives; rows from the same capture are added to it."""
    merger = HistoryMerger(store, data_dir, challenge)
    table = merger.table(LEADERBOARD)
    writer = build_foreach_batch_writer(
        store.path(LEADERBOARD.name),
        challenge.own_rows(leaderboard_df),
        merger.merge_board_rows,
    )
    return StreamJob(writer, lambda: table.read().select(BOARD_ROW_SCHEMA.names))


def merge_member_rows(
    members_df: DataFrame, data_dir: str, store: Store, challenge: Challenge
) -> StreamJob:
    """Merge incoming member rows into the history table and propagate changes to the leaderboard, if it exists."""
    merger = HistoryMerger(store, data_dir, challenge)

    def process_batch(batch_df: DataFrame) -> None:
        merger.merge_member_rows(batch_df)
        if store.table_of(LEADERBOARD).exists():
            merger.update_leaderboard()

    writer = build_foreach_batch_writer(
        store.path(MEMBERS.name), challenge.own_rows(members_df), process_batch
    )
    return StreamJob(writer, merger.table(MEMBERS).read)
