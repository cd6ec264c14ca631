"""Skew-tolerant row numbers, ranks, running aggregates and medians.

A window function processes each group in a single task, which fails when a club holds a third of the
rows. Here rows are range-partitioned by (group, order), so a large group spans many partitions. Each
partition is scanned independently and combined with an aggregate of the group's preceding partitions.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.operators.relational import filter_not_null, lookup_join, nulls_last
from clubstats.sources.storage import checkpoint, stage

SortOrder = Sequence[Column | str]


def with_preceding_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows; 0 for its first row."""

    def add(carry: Column, local: Column) -> Column:
        return F.zeroifnull(carry) + F.zeroifnull(local)

    return _with_preceding_aggregate(
        rows, output_col, F.sum, add, value, group_by, order_by
    )


def with_preceding_max(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows; null for its first row."""
    return _with_preceding_aggregate(
        rows, output_col, F.max, F.greatest, value, group_by, order_by
    )


def with_previous_row(
    rows: DataFrame,
    output_col: str,
    columns: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` and ``columns`` values; ``order_by`` must have no ties."""
    return with_preceding_max(
        rows, output_col, F.struct(*order_by, *columns), group_by, order_by
    )


def with_row_number(
    rows: DataFrame, output_col: str, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Number each group's rows from 1."""
    return with_preceding_sum(
        rows, output_col, F.lit(1), group_by, order_by
    ).withColumn(output_col, F.col(output_col) + 1)


def sort_with_row_number(
    rows: DataFrame, output_col: str, order_by: SortOrder, start: int = 1
) -> DataFrame:
    """Sort the table globally and add consecutive row numbers, using a single sort."""
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(rows.orderBy(*order_by).withColumns(position_columns))
    # Collects one row per shuffle partition. IDs are consecutive within a partition, so an offset gives row numbers.
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    offset = F.get(F.lit(np.array(offsets, dtype=np.int64)), "_slice")
    return partitioned.withColumn(output_col, F.col("_id") + offset).drop(
        *position_columns
    )


def with_competition_rank(
    rows: DataFrame, output_col: str, group_by: Sequence[str], score_col: str
) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows in the group with a greater ``score_col``."""
    return _with_rank(
        rows, output_col, group_by, [score_col], [F.desc(score_col)], step=F.count("*")
    )


def with_dense_rank(
    rows: DataFrame, output_col: str, group_by: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based dense rank of ``rank_by`` within each group, nulls last."""
    return _with_rank(
        rows, output_col, group_by, rank_by, nulls_last(rank_by), step=F.lit(1)
    )


def exact_medians(
    rows: DataFrame, output_col: str, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each group, averaging the two middle values for an even count."""
    # A quantile sketch with at most 0.01% error bounds the median. Clamping values to those bounds
    # preserves the median and leaves only 2% of them to be sorted.
    non_null = filter_not_null(rows, value_col).select(*group_by, value_col)
    bounds = F.percentile_approx(value_col, [0.49, 0.51], 10_000)
    sketches = stage(
        non_null.groupBy(*group_by).agg(
            F.count("*").alias("_size"), bounds.alias("_ends")
        )
    )
    clamped = F.least(
        F.greatest(value_col, F.get("_ends", 0)), F.get("_ends", 1)
    ).alias(value_col)
    value_counts = (
        lookup_join(non_null, sketches, group_by)
        .groupBy(*group_by, "_size", clamped)
        .agg(F.count("*").alias("_copies"))
    )

    cumulative_counts = with_preceding_sum(
        value_counts, "_before", F.col("_copies"), group_by, [value_col]
    )
    spans_midpoint = F.col("_size").between(
        2 * F.col("_before"), 2 * (F.col("_before") + F.col("_copies"))
    )
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy(*group_by)
        .agg(F.avg(value_col).alias(output_col))
    )


def _with_rank(
    rows: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    rank_by: Sequence[str],
    order_by: SortOrder,
    step: Column,
) -> DataFrame:
    # Rank distinct values so that many ties, such as all inactive athletes, don't skew a single partition.
    rows = checkpoint(rows)
    distinct_values = rows.groupBy(*group_by, *rank_by).agg(step.alias("_step"))
    ranks = with_preceding_sum(
        distinct_values, output_col, F.col("_step"), group_by, order_by
    )
    return lookup_join(
        rows,
        ranks.select(*group_by, *rank_by, (F.col(output_col) + 1).alias(output_col)),
        [*group_by, *rank_by],
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    group_by: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep the partitioning stable across both reads.
    partitioned = checkpoint(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_key = [*group_by, "_slice"]

    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_aggregates = (
        partitioned.groupBy(*partition_key)
        .agg(aggregate(value).alias("_summary"))
        .select(
            *partition_key,
            aggregate(F.col("_summary")).over(preceding_partitions).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggregates = partitioned.withColumn(
        "_local", aggregate(value).over(preceding_rows)
    )
    # The broadcast has at most one row per shuffle partition: only a partition's first group can have preceding ones.
    return (
        lookup_join(local_aggregates, F.broadcast(carry_aggregates), partition_key)
        .withColumn(output_col, combine(F.col("_carried"), F.col("_local")))
        .drop("_slice", "_carried", "_local")
    )
