"""Skew-tolerant joins and deduplication by key.

Key comparisons are null-safe throughout, because the history tables have rows without IDs. A null-safe
join also reshuffles both sides, which is the plan shape that adaptive query execution needs in order to
split a skewed partition. No broadcast hints are used; Spark broadcasts a side only if it is small enough.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.sources.storage import stage

PAIRS_PER_TASK = 500_000
# Salt buckets are hash-partitioned across tasks, and several small ones balance better than one large one.
SLICES_PER_TASK = 8


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique for a merge or lookup has duplicates."""


def conform_to_schema(rows: DataFrame, columns: StructType) -> DataFrame:
    """Select and cast the declared ``columns``, filling those missing from ``rows`` with null."""
    source_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: (
            F.col(field.name) if field.name in source_types else F.lit(None)
        ).cast(field.dataType)
        for field in columns
        if source_types.get(field.name) != field.dataType
    }
    return rows.withColumns(casts).select(columns.names)


def union_datasets(tables: Mapping[str, DataFrame], columns: StructType) -> DataFrame:
    """Union the tables after :func:`conform_to_schema`, with the table name as a leading ``dataset`` column."""
    tagged_tables = (
        conform_to_schema(rows, columns).select(F.lit(name).alias("dataset"), "*")
        for name, rows in tables.items()
    )
    return reduce(DataFrame.union, tagged_tables)


def nulls_last(column_names: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in column_names]


def sort_nulls_last(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return rows.orderBy(nulls_last(column_names))


def filter_not_null(rows: DataFrame, *column_names: str) -> DataFrame:
    """Keep rows where all named columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(
        reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))
    )


def with_column_no_pushdown(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column and block pushdown of later filters on it.

    Spark would inline the expression into every predicate that it pushes down; it can't push through a
    generator, so the value is passed through one.
    """
    return rows.withColumn(output_col, value).withColumn(
        output_col, F.explode_outer(F.array(output_col))
    )


def keep_first_per_key(
    rows: DataFrame, key: Sequence[Column | str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order``.

    Spark runs this as a partial top-1 before the shuffle, so each map task emits one row per key
    regardless of skew, and columns that the caller doesn't use are pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping one copy of the key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_table``, which must have one row per key; its columns are null for unmatched rows."""
    return null_safe_join(rows, lookup_table, key, "left")


def lookup_join_prepartitioned(
    rows: DataFrame, lookup_table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like :func:`lookup_join`, for input with few rows per key, just partitioned by ``key`` in a window or grouping.

    A plain equi-join reuses that partitioning, so only rows with a null in their key use the null-safe join.
    """
    key_not_null = reduce(operator.and_, (F.col(name).isNotNull() for name in key))
    null_key_rows = lookup_join(
        rows.filter(~key_not_null), lookup_table.filter(~key_not_null), key
    )
    return null_key_rows.unionByName(
        rows.filter(key_not_null).join(lookup_table, list(key), "left")
    )


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``."""
    return null_safe_join(rows, other.select(*key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't occur in ``other``."""
    return null_safe_join(rows, other.select(*key).distinct(), key, "left_anti")


def upsert_by_key(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``history``, replacing all existing rows with a matching key."""
    return batch.unionByName(anti_join(history, batch, key))


def many_to_many_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[Column | str],
) -> DataFrame:
    """Salted inner :func:`null_safe_join` for staged tables that both have duplicate keys.

    Spark sizes a join's tasks by their input; this targets about :data:`PAIRS_PER_TASK` output rows per task.
    Rows of a skewed key are hashed by ``salt_by`` into buckets, and the matching rows of ``other`` are replicated
    to each bucket. The result can then be written without a shuffle.
    """
    key_counts = null_safe_join(
        rows.groupBy(*key).count(),
        other.groupBy(*key).agg(F.count("*").alias("partners")),
        key,
    )
    tasks_per_key = stage(
        key_counts.select(
            *key, (F.col("count") * F.col("partners") / PAIRS_PER_TASK).alias("tasks")
        )
    )
    num_partitions = tasks_per_key.agg(F.ceil(F.sum("tasks"))).first()[0] or 1
    skewed_keys = stage(
        tasks_per_key.filter(F.col("tasks") > 1).select(
            *key, F.ceil("tasks").alias("_slices")
        )
    )

    num_buckets = F.coalesce(F.col("_slices") * SLICES_PER_TASK, F.lit(1))
    salted = lookup_join(rows, skewed_keys, key).withColumn(
        "_slice", F.pmod(F.xxhash64(*salt_by), num_buckets)
    )
    replicated = lookup_join(other, skewed_keys, key).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # The JSON-encoded key is never null, so a plain equi-join works and preserves the partition count.
    salted_key = F.to_json(F.struct(*key, "_slice"))
    salted, replicated = (
        side.withColumn("_slice", salted_key).repartition(num_partitions, "_slice")
        for side in (salted, replicated)
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop(*key, "_slices"), "_slice")
        .drop("_slice")
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables are equal as multisets, using two sums of 64-bit hashes to avoid a shuffle."""
    row_json = F.to_json(F.struct(*left.columns)).alias("row")
    signed_rows = left.select(row_json, F.lit(1).alias("sign")).union(
        right.select(row_json, F.lit(-1))
    )
    checksum_diffs = (
        F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(20)") * F.col("sign"))
        for seed in range(2)
    )
    return not any(signed_rows.agg(*checksum_diffs).first())


def require_unique(rows: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise :class:`DuplicateKeyError`, naming one offending key, if any key is duplicated."""
    duplicate = rows.groupBy(*key).count().filter(F.col("count") > 1).first()
    if duplicate:
        example_key = {name: duplicate[name] for name in key}
        raise DuplicateKeyError(
            f"{dataset_name} has {duplicate['count']} rows with the key {example_key}"
        )
