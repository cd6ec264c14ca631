"""Hash sharding by a key such as club or challenge, used to separate unrelated rows in tables and journals."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS_SETTING = "spark.clubstats.table.shards"
DEFAULT_SHARDS = 4

# Shard key values as a sequence or a DataFrame, or None to select all.
ShardKeyValues = Sequence[str | int] | DataFrame | None


def get_shard_count(spark: SparkSession) -> int:
    return int(spark.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))


def compute_shard_id(shard_key: str, num_shards: int) -> Column:
    """Hash the ``shard_key`` column to a shard ID. Nulls map to shard 0."""
    return (
        F.zeroifnull(F.crc32(F.col(shard_key).cast("string").cast("binary")))
        % num_shards
    )


def collect_shard_ids(
    shard_values: ShardKeyValues, shard_key: str, num_shards: int
) -> set[int]:
    """Return the shard IDs for ``shard_values``. A DataFrame supplies the values in its ``shard_key`` column."""
    if shard_values is None:
        return set(range(num_shards))
    if isinstance(shard_values, DataFrame):
        return {
            shard_id
            for (shard_id,) in shard_values.select(
                compute_shard_id(shard_key, num_shards)
            )
            .distinct()
            .collect()
        }
    return {zlib.crc32(str(value).encode()) % num_shards for value in shard_values}
