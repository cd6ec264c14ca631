"""Lossless CSV exports, and imports of CSV sheets with varying column layouts."""

import posixpath
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.functions.text import column_name
from clubstats.operators.relational import lookup_join
from clubstats.schemas import TEXT, Dataset, schema
from clubstats.sources.sheets import build_sheet_schema
from clubstats.sources.storage import checkpoint, create_marker, list_folder, rename

# Standard CSV with doubled quotes. Spark's defaults would trim spaces, escape with backslashes, turn
# carriage returns into line feeds and truncate timestamps to milliseconds.
_QUOTING_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_OPTIONS = {
    **_QUOTING_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
ROWS_PER_FILE = 1_000_000
EXPORT_MARKER = "_EXPORT"


def export_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV files to ``path``, replacing any previous export, and return the path.

    Files are staged first, so a failed write leaves the previous export in place. On success, the previous export
    is archived in the sibling directory ``_<name>_versions``. If ``path`` contains something other than an
    export, it is left untouched and ``FileExistsError`` is raised.
    """
    spark, (parent, name) = df.sparkSession, posixpath.split(path.rstrip("/"))
    existing_entries = list_folder(spark, path)
    if existing_entries and not {EXPORT_MARKER, "_published"} & set(existing_entries):
        raise FileExistsError(f"{path} holds something else than an export")
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging_dir, archive_dir = (
        posixpath.join(parent, f"_{name}_versions", f"{prefix}-{version_id}")
        for prefix in ("new", "until")
    )
    df.write.options(
        **_EXPORT_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(staging_dir)
    create_marker(spark, f"{staging_dir}/{EXPORT_MARKER}")
    if name in list_folder(spark, parent or "."):
        rename(spark, path, archive_dir)
    rename(spark, staging_dir, path)
    return path


def read_export(spark: SparkSession, path: str, export_schema: StructType) -> DataFrame:
    """Read the export at ``path``. Empty strings become null; all other values round-trip unchanged."""
    if EXPORT_MARKER not in list_folder(spark, path):
        raise FileNotFoundError(f"nothing has been exported to {path}")
    return (
        spark.read.schema(export_schema)
        .options(**_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_sheet_files(
    spark: SparkSession, input_dir: str, dataset: Dataset
) -> DataFrame:
    """Read all CSV files under ``input_dir`` into one text sheet, matching columns by each file's header.

    Missing columns and missing cells in short rows are null. Cells are read by position and joined
    with their file's header, so the read takes two passes regardless of the number of layouts.
    """
    sheet_schema = build_sheet_schema(dataset)
    file_path = F.col("_metadata.file_path").alias("file")
    headers_df = checkpoint(
        spark.read.text(input_dir, recursiveFileLookup=True)
        .select(
            file_path,
            "value",
            F.monotonically_increasing_id().alias("line"),
            "_metadata.file_block_start",
        )
        .filter((F.col("file_block_start") == 0) & (F.trim("value") != ""))
        .groupBy("file")
        .agg(F.min_by("value", "line").alias("header"))
        .select(
            "file",
            F.transform(
                _split_csv_header("header"), lambda heading: column_name(heading)
            ).alias("headings"),
        )
    )
    max_columns = headers_df.agg(F.max(F.size("headings"))).first()[0] or 1
    positional_schema = schema(**{f"cell_{i}": TEXT for i in range(max_columns)})
    reader = spark.read.options(
        **_QUOTING_OPTIONS, header=True, multiLine=True, recursiveFileLookup=True
    )
    raw_df = reader.csv(input_dir, positional_schema)
    joined_df = lookup_join(
        raw_df.select(file_path, F.array(*positional_schema.names).alias("cells")),
        headers_df,
        ["file"],
    )
    column_exprs = {
        name: F.get("cells", (F.array_position("headings", name) - 1).cast("int"))
        for name in sheet_schema.names
    }
    column_exprs["sheet_row"] = column_exprs["sheet_row"].try_cast("long")
    return joined_df.withColumns(column_exprs).select(sheet_schema.names)


def _split_csv_header(header_column: str) -> Column:
    """Split a CSV header on unquoted commas."""
    return F.split(header_column, ',(?=(?:[^"]*"[^"]*")*[^"]*$)')
