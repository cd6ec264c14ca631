"""Captured activity pages as they land: JSON lines in folders named ``capture_date=YYYY-MM-DD``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.functions.markup import is_single_json_value
from clubstats.operators.relational import (
    filter_not_null,
    keep_first_per_key,
    anti_join,
)
from clubstats.schemas import DATE, INPUT_SCHEMAS, TEXT, schema
from clubstats.sources.storage import list_folder

PARTITION_PREFIX = "capture_date="
PAGE_SCHEMA = INPUT_SCHEMAS["raw_activity"]
REQUIRED_COLUMNS = ("capture_id", "club_id", "activity_id", "captured_at")


def read_capture_lines(
    spark: SparkSession, landing_dir: str, capture_dates: Sequence[date] | None = None
) -> DataFrame:
    """Parse the given date partitions into page columns, with a ``damage`` reason and raw text for corrupt lines."""
    prefixes = (
        PARTITION_PREFIX
        if capture_dates is None
        else tuple(f"{PARTITION_PREFIX}{day}" for day in capture_dates)
    )
    partition_dirs = [
        f"{landing_dir}/{name}"
        for name in list_folder(spark, landing_dir)
        if name.startswith(prefixes)
    ]
    lines_df = (
        spark.read.text(partition_dirs)
        if partition_dirs
        else spark.read.text(landing_dir).filter(F.lit(False))
    )
    file_path = F.col("_metadata.file_path")
    options = {"columnNameOfCorruptRecord": "unparsed", "allowSingleQuotes": "false"}
    parsed_df = lines_df.select(
        F.substring(F.substring_index(file_path, PARTITION_PREFIX, -1), 1, 10)
        .cast(DATE)
        .alias("capture_date"),
        file_path.alias("file_name"),
        "value",
        F.inline_outer(
            F.array(F.from_json("value", schema(PAGE_SCHEMA, unparsed=TEXT), options))
        ),
    )
    is_invalid_json = F.col("unparsed").isNotNull() | ~is_single_json_value(
        F.col("value")
    )
    has_missing_field = F.greatest(*map(F.isnull, REQUIRED_COLUMNS))
    error_reason = F.when(is_invalid_json, "invalid_json").when(
        has_missing_field, "missing_field"
    )
    return parsed_df.select(
        "capture_date",
        "file_name",
        error_reason.alias("damage"),
        F.when(error_reason.isNotNull(), F.col("value")).alias("line"),
        *PAGE_SCHEMA.names,
    )


def get_corrupt_lines(lines_df: DataFrame) -> DataFrame:
    return filter_not_null(lines_df, "damage").select(
        "capture_date", "file_name", "damage", "line"
    )


def append_new_pages(
    lines_df: DataFrame, table_dir: str, capture_dates: Sequence[date] | None = None
) -> None:
    """Append valid pages that are not yet in the raw table, partitioned by capture date.

    Only the IDs for ``capture_dates`` are read from the table. The load is idempotent: a rerun, even
    after a partial failure, appends only the missing pages.
    """
    spark = lines_df.sparkSession
    key_columns = ["capture_date", "capture_id"]
    pages_df = keep_first_per_key(
        lines_df.filter(F.col("damage").isNull()), key_columns, "file_name"
    ).select(*PAGE_SCHEMA.names, "capture_date")
    if list_folder(spark, table_dir):
        existing_df = read_loaded_pages(spark, table_dir)
        if capture_dates is not None:
            existing_df = existing_df.filter(
                F.col("capture_date").isin(list(capture_dates))
            )
        pages_df = anti_join(pages_df, existing_df, key_columns)
    pages_df.hint("rebalance", "capture_date").write.partitionBy(
        "capture_date"
    ).parquet(table_dir, mode="append")


def read_loaded_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schema(PAGE_SCHEMA, capture_date=DATE)).parquet(table_dir)


def count_lines(lines_df: DataFrame) -> DataFrame:
    """Count total, corrupt, loaded and duplicate lines, and loaded error pages, per capture date."""
    is_valid = F.col("damage").isNull()
    capture_counts_df = lines_df.groupBy(
        "capture_date", F.when(is_valid, F.col("capture_id")).alias("capture_id")
    ).agg(
        F.count("*").alias("lines"),
        F.count("damage").alias("damaged"),
        F.bool_or(is_valid & F.col("page_error").isNotNull()).alias("is_error_page"),
    )
    return capture_counts_df.groupBy("capture_date").agg(
        F.sum("lines").alias("lines_read"),
        F.sum("damaged").alias("damaged"),
        F.count("capture_id").alias("loaded"),
        (F.sum("lines") - F.sum("damaged") - F.count("capture_id")).alias("repeated"),
        F.count_if("is_error_page").alias("error_pages"),
    )
