"""Handle schema drift in captured leaderboards, whose Parquet columns vary by club sport and over time."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clubstats.functions.text import LIST_SEPARATOR, empty_to_null
from clubstats.schemas import INPUT_SCHEMAS, TEXT, schema

LEADERBOARD_SCHEMA = INPUT_SCHEMAS["raw_leaderboard"]
# Maps normalized page headers to declared column names where the two differ.
COLUMN_ALIASES = {"rank": "rank_text", "time": "time_text"}
# A stream's schema is fixed at startup, so include the raw page headers alongside the declared columns.
STREAMING_LEADERBOARD_SCHEMA = schema(
    LEADERBOARD_SCHEMA,
    **dict.fromkeys(["Rank", "Time", "Avg. Speed", "Avg. Pace", "Elev. Gain"], TEXT),
)

# Default value for unknown string columns, used to distinguish a column missing from a file from a null value.
_MISSING_COLUMN_SENTINEL = "<column absent from this file>"


def read_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files into the declared schema, adding ``file_name`` and a sorted array of ``unknown`` column names.

    Spark merges the schemas of all files under ``folder``. An unknown non-string column is listed only for
    rows where it is not null.
    """
    merged_schema = spark.read.parquet(
        folder, mergeSchema=True, recursiveFileLookup=True
    ).schema
    unknown_fields = [
        field
        for field in merged_schema
        if _normalize_column_name(field) not in LEADERBOARD_SCHEMA.names
    ]

    def with_sentinel_default(field: StructField) -> StructField:
        needs_default = field in unknown_fields and field.dataType == TEXT
        return (
            StructField(
                field.name,
                TEXT,
                True,
                {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"},
            )
            if needs_default
            else field
        )

    def get_name_if_present(field: StructField) -> Column:
        return F.when(
            ~_quote_column(field).eqNullSafe(
                _MISSING_COLUMN_SENTINEL if field.dataType == TEXT else None
            ),
            field.name,
        )

    df = spark.read.schema(
        StructType(list(map(with_sentinel_default, merged_schema)))
    ).parquet(folder, recursiveFileLookup=True)
    unknown_names = F.array_sort(
        F.array_compact(
            F.array(*map(get_name_if_present, unknown_fields)).cast("array<string>")
        )
    )
    file_name = F.col("_metadata.file_path").alias("file_name")
    return df.select(
        *resolve_declared_columns(merged_schema),
        file_name,
        unknown_names.alias("unknown"),
    )


def resolve_declared_columns(source_schema: StructType) -> list[Column]:
    """Build each declared column by coalescing its matching source columns, or use null if none match.

    Columns match by normalized name, so ``Elev. Gain`` maps to ``elev_gain``.
    """

    def resolve_column(target: StructField) -> Column:
        candidates = (
            _quote_column(field).try_cast(target.dataType)
            for field in source_schema
            if _normalize_column_name(field) == target.name
        )
        return F.coalesce(*candidates, F.lit(None).cast(target.dataType)).alias(
            target.name
        )

    return list(map(resolve_column, LEADERBOARD_SCHEMA))


def unknown_columns(df: DataFrame) -> DataFrame:
    """Count rows per unknown column and file in the output of :func:`read_leaderboards`."""
    exploded_df = df.select(F.explode("unknown").alias("column_name"), "file_name")
    return exploded_df.groupBy("column_name", "file_name").agg(
        F.count("*").alias("row_count")
    )


def with_unknown_column_names(df: DataFrame) -> DataFrame:
    """Select the declared columns from :func:`read_leaderboards` output and add ``unknown_columns``.

    The added column is a delimited string of unknown column names, or null if there are none.
    """
    return df.select(
        *LEADERBOARD_SCHEMA.names,
        empty_to_null(F.array_join("unknown", LIST_SEPARATOR)).alias("unknown_columns"),
    )


def _normalize_column_name(field: StructField) -> str:
    name = re.sub("[^a-z0-9]+", "_", field.name.lower()).strip("_")
    return COLUMN_ALIASES.get(name, name)


def _quote_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")
