"""Validate, parse and format text sheets: history tables stored as strings that may have been edited by hand."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clubstats.functions.dates import sheet_date
from clubstats.functions.text import blank_to_null, has_text, whole_match
from clubstats.functions.units import DECIMAL, finite_or_null
from clubstats.operators.ordering import sort_with_row_number
from clubstats.operators.relational import conform_to_schema, nulls_last
from clubstats.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    Dataset,
    schema,
)

log = logging.getLogger(__name__)

# Maps typed table column names to sheet headers where the two differ.
_COLUMN_ALIASES = {"rank": "rank_text"}
# Enough optional decimal places to format the smallest double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


class SheetSchemaError(ValueError):
    """Raised when a sheet's schema is incompatible with the target dataset."""


def build_sheet_schema(dataset: Dataset) -> StructType:
    """Build a dataset's sheet schema: ``sheet_row`` followed by one string column per field."""
    return schema(
        sheet_row=LONG,
        **{_get_sheet_column_name(name): TEXT for name in dataset.schema.names},
    )


def validate_sheet(sheet_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate a sheet and conform it to the declared schema.

    A column only appears in a sheet once a row has a value for it, so missing columns are filled with nulls.
    Missing key columns or non-string cells indicate the wrong sheet and raise ``SheetSchemaError``.
    """
    expected_schema = build_sheet_schema(dataset)
    if missing_columns := [
        name for name in ("sheet_row", *dataset.key) if name not in sheet_df.columns
    ]:
        if not sheet_df.isEmpty():
            raise SheetSchemaError(
                f"the {dataset.name} sheet lacks the columns {missing_columns}"
            )
    if non_string_columns := [
        name
        for name, dtype in sheet_df.dtypes
        if name in expected_schema.names[1:] and dtype != "string"
    ]:
        if not sheet_df.dropna(how="all", subset=non_string_columns).isEmpty():
            raise SheetSchemaError(
                f"the columns {non_string_columns} of the {dataset.name} sheet are not text"
            )
    if unknown_columns := [
        name for name in sheet_df.columns if name not in expected_schema.names
    ]:
        log.warning(
            "ignoring the unknown columns %s of the %s sheet",
            unknown_columns,
            dataset.name,
        )
    return conform_to_schema(sheet_df, expected_schema)


def parse_sheet(sheet_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a sheet into typed columns, preceded by ``sheet_row``. Blank and unparseable cells become null."""
    return validate_sheet(sheet_df, dataset).select(
        "sheet_row", *_parse_cells(dataset).values()
    )


def find_unparseable_cells(sheet_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row number, column name and text of each non-blank cell that :func:`parse_sheet` cannot parse."""
    errors_df = validate_sheet(sheet_df, dataset).select(
        "sheet_row", _build_parse_errors(dataset).alias("cells")
    )
    return errors_df.select("sheet_row", F.inline_outer("cells")).filter(
        F.col("column_name").isNotNull()
    )


def format_as_sheet(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Format typed rows as strings in the dataset's sort order, numbered from 2 because row 1 is the header.

    Timestamps are truncated to dates and nulls become empty strings. Readers keep the first of any duplicate rows,
    so ties are broken by the existing ``sheet_row``, then by the remaining columns from left to right.
    """
    date_columns = {
        field.name: F.to_date(field.name)
        for field in dataset.schema
        if field.dataType == TIMESTAMP
    }
    truncated_df = conform_to_schema(df, dataset.numbered_schema).withColumns(
        date_columns
    )
    sort_columns = dict.fromkeys([*dataset.order, *truncated_df.columns])
    numbered_df = sort_with_row_number(
        truncated_df, "sheet_row", nulls_last(list(sort_columns)), start=2
    )
    formatted_columns = [
        F.coalesce(_format_cell(F.col(field.name), field.dataType), F.lit("")).alias(
            _get_sheet_column_name(field.name)
        )
        for field in dataset.schema
    ]
    return numbered_df.select("sheet_row", *formatted_columns)


def summarize_sheet_rows(sheet_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the IDs, first date, distance and non-empty cell count for each row of a written sheet."""

    def get_column_or_null(name: str) -> Column:
        return F.col(name) if name in sheet_df.columns else F.lit(None).cast(TEXT)

    return sheet_df.select(
        F.lit(dataset.name.capitalize()).alias("sheet"),
        "sheet_row",
        "club_id",
        "athlete_id",
        F.col(dataset.date_column).alias("date_text"),
        get_column_or_null("activity_id").alias("activity_id"),
        get_column_or_null("distance").try_cast(DOUBLE).alias("distance"),
        F.size(F.array_remove(F.array(*sheet_df.drop("sheet_row").columns), "")).alias(
            "filled_cells"
        ),
    )


def _get_sheet_column_name(name: str) -> str:
    return _COLUMN_ALIASES.get(name, name)


_CELL_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    TEXT: blank_to_null,
    BOOLEAN: lambda cell: whole_match(F.lower(cell), "true|false").cast("boolean"),
    INT: lambda cell: whole_match(cell, "-?[0-9]+", then=r"(?:\.0+)?").try_cast("int"),
    DOUBLE: lambda cell: finite_or_null(
        whole_match(cell, f"-?{DECIMAL}").cast("double")
    ),
    DATE: lambda cell: sheet_date(cell).cast("date"),
    TIMESTAMP: sheet_date,
}


@cache
def _parse_cells(dataset: Dataset) -> dict[str, Column]:
    return {
        field.name: _CELL_PARSERS[field.dataType](
            F.col(_get_sheet_column_name(field.name))
        ).alias(field.name)
        for field in dataset.schema
    }


@cache
def _build_parse_errors(dataset: Dataset) -> Column:
    def build_error(name: str) -> Column:
        header = _get_sheet_column_name(name)
        error = F.struct(
            F.lit(header).alias("column_name"), F.col(header).alias("cell_text")
        )
        return F.when(has_text(header) & _parse_cells(dataset)[name].isNull(), error)

    return F.array(
        *(build_error(field.name) for field in dataset.schema if field.dataType != TEXT)
    )


def _format_cell(value: Column, data_type: DataType) -> Column:
    if data_type == BOOLEAN:
        return F.upper(value.cast("string"))
    if data_type == DOUBLE:
        text = finite_or_null(value).cast("string")
        plain_decimal = F.call_function(
            "format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        return F.when(text.contains("E"), plain_decimal).otherwise(text)
    return value.cast("string")
