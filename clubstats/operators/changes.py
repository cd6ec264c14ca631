"""Change data capture (CDC): logs of the rows an update removed and added, for consumers that replicate a table.

Rows are compared on all columns with null-safe equality. Strings must match exactly, and doubles are rounded to six
decimals to ignore floating-point noise from unit conversions. An updated row is logged as one removal and one addition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.schemas import DOUBLE

CHANGE_TYPE = "change_type"
ADDED, REMOVED = "added", "removed"
DECIMALS = 6


def build_overwrite_log(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a change log that removes every row of ``old_df`` and adds every row of ``new_df``."""
    removed, added = (
        df.select(F.lit(change_type).alias(CHANGE_TYPE), *new_df.columns)
        for change_type, df in ((REMOVED, old_df), (ADDED, new_df))
    )
    return removed.union(added)


def compute_net_changes(change_log: DataFrame) -> DataFrame:
    """Cancel matching removed and added rows one for one. The remaining rows keep their unrounded values."""
    columns = change_log.drop(CHANGE_TYPE).columns
    net_count = F.col("_net")
    double_columns = [
        name for name in columns if change_log.schema[name].dataType == DOUBLE
    ]
    exact_values = F.struct(_change_sign().alias("_sign"), *double_columns)
    retained_values = F.when(F.sum(_change_sign()) > 0, F.max(exact_values)).otherwise(
        F.min(exact_values)
    )
    grouped = change_log.groupBy(_comparison_columns(change_log, columns)).agg(
        F.sum(_change_sign()).alias("_net"), retained_values.alias("_exact")
    )
    return (
        grouped.filter(net_count != 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(net_count))))
        .withColumns({name: F.col("_exact")[name] for name in double_columns})
        .select(
            F.when(net_count > 0, ADDED).otherwise(REMOVED).alias(CHANGE_TYPE), *columns
        )
    )


def find_changed_groups(change_log: DataFrame, group_column: str) -> DataFrame:
    """Return the ``group_column`` values with net changes, using two sums of 64-bit hashes to avoid shuffling rows."""
    hash_inputs = [
        expr
        for column in _comparison_columns(
            change_log, change_log.drop(CHANGE_TYPE).columns
        )
        for expr in (column.isNull(), column)
    ]
    checksum_mismatches = (
        F.sum(
            F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20)") * _change_sign()
        )
        != 0
        for seed in range(2)
    )
    return (
        change_log.groupBy(group_column)
        .agg(F.greatest(*checksum_mismatches).alias("_changed"))
        .filter("_changed")
        .select(group_column)
    )


def apply_changes(df: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply ``change_log`` to ``df`` and return the resulting rows."""
    combined_log = change_log.select(CHANGE_TYPE, *df.columns).union(
        df.select(F.lit(ADDED), "*")
    )
    return (
        compute_net_changes(combined_log)
        .filter(F.col(CHANGE_TYPE) == ADDED)
        .drop(CHANGE_TYPE)
    )


def _change_sign() -> Column:
    return F.when(F.col(CHANGE_TYPE) == ADDED, 1).otherwise(-1)


def _comparison_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    double_columns = {field.name for field in df.schema if field.dataType == DOUBLE}
    return [
        F.round(name, DECIMALS).alias(name) if name in double_columns else F.col(name)
        for name in columns
    ]
