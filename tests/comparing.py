"""Helpers for comparing results regardless of row order, with a tolerance for floating-point summation order."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_executed_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
