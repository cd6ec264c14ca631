"""Import, export and audit jobs for the string-typed sheets and the typed history tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.operators import audits
from clubstats.operators.activities import get_latest_club_activities
from clubstats.plans import configured, sync
from clubstats.schemas import ACTIVITIES, ACTIVITY_SCHEMA, LEADERBOARD, MEMBERS, Dataset
from clubstats.sources import csv_files, sheets
from clubstats.sources.inputs import read_input, read_sheet, read_typed_sheet
from clubstats.sources.storage import get_folder_size
from clubstats.sources.store import Store

SYNC_JOBS = {
    MEMBERS: sync.members_sync,
    LEADERBOARD: sync.leaderboard_sync,
    ACTIVITIES: sync.activities_sync,
}


def activities_store_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the string-typed activity sheet as a typed table, reporting unparseable cells."""
    return Store(spark, out_dir).import_sheet(
        ACTIVITIES, read_sheet(spark, data_dir, ACTIVITIES)
    )


def members_store_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the string-typed member sheet as a typed table, reporting unparseable cells."""
    return Store(spark, out_dir).import_sheet(
        MEMBERS, read_sheet(spark, data_dir, MEMBERS)
    )


def leaderboard_store_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the string-typed leaderboard sheet as a typed table, reporting unparseable cells."""
    return Store(spark, out_dir).import_sheet(
        LEADERBOARD, read_sheet(spark, data_dir, LEADERBOARD)
    )


def leaderboard_files_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a directory of leaderboard CSV files with differing schemas and short rows as one typed table."""
    return Store(spark, out_dir).import_sheet(
        LEADERBOARD, csv_files.read_sheet_files(spark, data_dir, LEADERBOARD)
    )


def activities_sheet_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard activity sheet with the latest activities as sorted, numbered rows of strings."""
    club_activities = get_latest_club_activities(
        read_input(spark, data_dir, "club_activities")
    )
    return Store(spark, out_dir).write_sheet(ACTIVITIES, club_activities)


def activity_history_sheet_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    as_stored: bool = False,
) -> DataFrame:
    """Sync the activity history (unless ``as_stored`` is set) and overwrite its dashboard sheet."""
    return _sync_and_write_sheet(
        Store(spark, out_dir), data_dir, ACTIVITIES, challenge, as_stored
    )


def members_sheet_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    as_stored: bool = False,
) -> DataFrame:
    """Sync the member history (unless ``as_stored`` is set) and overwrite its dashboard sheet."""
    return _sync_and_write_sheet(
        Store(spark, out_dir), data_dir, MEMBERS, challenge, as_stored
    )


def leaderboard_sheet_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenge: Challenge = SUMMER_2023,
    as_stored: bool = False,
) -> DataFrame:
    """Sync the leaderboard history (unless ``as_stored`` is set) and overwrite its dashboard sheet."""
    return _sync_and_write_sheet(
        Store(spark, out_dir), data_dir, LEADERBOARD, challenge, as_stored
    )


def activities_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest activities as CSV files that other tools can read back losslessly."""
    path = Store(spark, out_dir).path("exports/activities")
    club_activities = get_latest_club_activities(
        read_input(spark, data_dir, "club_activities")
    )
    csv_files.export_csv(club_activities.select(ACTIVITY_SCHEMA.names), path)
    return csv_files.read_export(spark, path, ACTIVITY_SCHEMA)


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing keys in the three sheets before they cause row fan-out in a merge."""
    validated_sheets = (
        sheets.validate_sheet(read_sheet(spark, data_dir, dataset), dataset)
        for dataset in (ACTIVITIES, MEMBERS, LEADERBOARD)
    )
    return audits.key_problems(*validated_sheets)


def store_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable cells in the three sheets so they can be fixed before an import converts them to null."""
    unparseable_cells = (
        sheets.find_unparseable_cells(
            read_sheet(spark, data_dir, dataset), dataset
        ).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset in (ACTIVITIES, MEMBERS, LEADERBOARD)
    )
    return reduce(DataFrame.union, unparseable_cells)


def leaderboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the site's weekly totals with the stored activities to detect private or missed activities."""
    leaderboard = read_typed_sheet(spark, data_dir, LEADERBOARD)
    return audits.reconcile(leaderboard, read_typed_sheet(spark, data_dir, ACTIVITIES))


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List superseded paths in the store at ``data_dir``, which new readers no longer need, for retention cleanup."""
    path_sizes = [
        (path, get_folder_size(spark, path))
        for path in Store(spark, data_dir).superseded()
    ]
    return spark.createDataFrame(path_sizes, "path string, bytes long")


def store_query(
    spark: SparkSession, data_dir: str, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run SQL against the catalog views of the store at ``data_dir``, such as ``SELECT * FROM members``."""
    store = Store(spark, data_dir)
    previous_database = spark.catalog.currentDatabase()
    if not store.register_names():
        raise FileNotFoundError(f"nothing has been published in {data_dir}")
    configured.name_challenge_histories(store)
    spark.catalog.setCurrentDatabase(store.catalog.database)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _sync_and_write_sheet(
    store: Store, data_dir: str, dataset: Dataset, challenge: Challenge, as_stored: bool
) -> DataFrame:
    if as_stored:
        return store.write_sheet(dataset, store.history(dataset, data_dir))
    return store.write_sheet(
        dataset, SYNC_JOBS[dataset](store.spark, data_dir, store.folder, challenge)
    )
