"""A Bloom filter built from DataFrame operations, used to exclude non-matching documents before a join.

Deduplication affects only a minority of documents, but a plain join would shuffle the text of all of them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.operators.relational import conform_to_schema
from clubstats.sources.storage import stage

MAX_BYTES_SETTING = "spark.clubstats.sieve.maxBytes"
DEFAULT_MAX_BYTES = 64 << 20
BYTES_PER_KEY = 2
BITS_SET_PER_KEY = 4
WORDS_PER_BLOCK = 16


def mark_bloom_matches(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a ``maybe`` flag that is true for every row whose key is in ``keys_df``, with about 0.5% false positives.

    The size of the broadcast filter is capped by :data:`MAX_BYTES_SETTING`. If there are more keys than fit, the
    false positive rate rises. This costs time but does not change results, as callers check flagged rows exactly.
    """
    key_hash = F.xxhash64(*key_cols)
    max_bytes = int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    keys_df = conform_to_schema(keys_df, df.select(*key_cols).schema.toNullable())
    hashes = stage(keys_df.select(key_hash.alias("hash")).distinct())
    num_blocks = max(
        1, min(max_bytes, hashes.count() * BYTES_PER_KEY) // (8 * WORDS_PER_BLOCK)
    )

    block, word, bits = _bloom_position(F.col("hash"), num_blocks)
    words = [
        F.zeroifnull(F.bit_or(F.when(F.col("word") == i, F.col("bits"))))
        for i in range(WORDS_PER_BLOCK)
    ]
    positions = hashes.select(
        block.alias("_block"), word.alias("word"), bits.alias("bits")
    )
    bitmap = positions.groupBy("_block").agg(F.array(*words).alias("_words"))

    block, word, bits = _bloom_position(F.col("_hash"), num_blocks)
    probed = df.withColumn("_hash", key_hash).join(
        F.broadcast(bitmap), block == F.col("_block"), "left"
    )
    might_contain = F.get("_words", word).bitwiseAND(bits).eqNullSafe(bits)
    return probed.withColumn("maybe", might_contain).drop("_hash", "_block", "_words")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``."""
    return mark_bloom_matches(df, keys_df, key_cols).filter("maybe").drop("maybe")


def _bloom_position(key_hash: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Map a hash to its block index, the word index within that block, and the bit mask within that word."""

    def extract_field(shift: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, extract_field(6 * probe, 64))
        for probe in range(BITS_SET_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return (
        extract_field(32, num_blocks),
        extract_field(6 * BITS_SET_PER_KEY, WORDS_PER_BLOCK),
        mask,
    )
