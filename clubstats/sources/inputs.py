"""Readers for the input tables, each stored as a Parquet file or folder named after the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.challenge import Challenge
from clubstats.functions.text import LIST_SEPARATOR
from clubstats.operators import settings
from clubstats.schemas import INPUT_SCHEMAS, Dataset, select_fields, schema
from clubstats.sources.layouts import resolve_declared_columns
from clubstats.sources.sheets import parse_sheet
from clubstats.sources.storage import list_folder


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of captures or settings with its declared schema."""
    return read_files(spark, table_name, [input_path(data_dir, table_name)])


def read_files(spark: SparkSession, table_name: str, paths: Sequence[str]) -> DataFrame:
    """Read input files with the table's declared schema. Leaderboards may also use page headers as column names."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(*paths)
    if table_name == "raw_leaderboard" and df.inputFiles():
        merged_schema = spark.read.parquet(*paths, mergeSchema=True).schema
        if extra_columns := [
            name
            for name in merged_schema.names
            if name.lower() not in INPUT_SCHEMAS[table_name].names
        ]:
            read_schema = schema(
                INPUT_SCHEMAS[table_name], select_fields(merged_schema, *extra_columns)
            )
            return (
                spark.read.schema(read_schema)
                .parquet(*paths)
                .select(resolve_declared_columns(read_schema))
            )
    return df


def uses_teams_table(spark: SparkSession, data_dir: str, challenge: Challenge) -> bool:
    return challenge.teams is None and "teams.parquet" in list_folder(spark, data_dir)


def read_teams(spark: SparkSession, data_dir: str, challenge: Challenge) -> DataFrame:
    """Return the challenge's configured teams, falling back to the teams table if it exists."""
    if uses_teams_table(spark, data_dir, challenge):
        return read_input(spark, data_dir, "teams")
    return spark.createDataFrame(
        list((challenge.teams or {}).items()), INPUT_SCHEMAS["teams"]
    )


def read_settings_file(spark: SparkSession, path: str) -> Challenge:
    """Parse a single INI file into a ``Challenge``. Raises ``ValueError`` if the settings are invalid."""
    config_df = (
        spark.read.text(path, wholetext=True)
        .toDF("config_text")
        .withColumn("config_id", F.lit(0))
    )
    config_rows = settings.read_settings(config_df).take(2)
    if len(config_rows) != 1:
        raise ValueError(f"{path} is not a single settings file")
    config = config_rows[0]
    if config.problems:
        raise ValueError(f"invalid settings in {path}: {', '.join(config.problems)}")
    teams = dict(
        settings.team_lists(config_df).select("athlete_team", "athlete_ids").collect()
    )
    return Challenge(
        config.date_min,
        config.date_max,
        config.time_zone,
        tuple(config.club_ids),
        config.load_activities,
        teams or None,
        activity_types=(
            None
            if config.activity_types is None
            else tuple(config.activity_types.split(LIST_SEPARATOR))
        ),
    )


def read_sheet(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a history table's text sheet without enforcing a schema, so its columns can be validated."""
    return spark.read.parquet(f"{data_dir}/stored_{dataset.name}.parquet")


def read_typed_sheet(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a history table's text sheet and parse it into typed rows, keeping ``sheet_row``."""
    return parse_sheet(read_sheet(spark, data_dir, dataset), dataset)
