"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, then groups of two or more by the hash of a short prefix. Only documents
that collide on both are normalised and hashed in full. All others are known to be unique, and go from the
scan to the result without being fully hashed or shuffled.

Texts are duplicates if they are identical after lower-casing A to Z; null equals empty. The largest
``doc_id`` in each group is kept, and a null id only if the group has no other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.documents import wrap_rows, lower_ascii, tie_breaker, unwrap_rows
from clubstats.llm.sieve import mark_bloom_matches
from clubstats.operators.relational import semi_join, keep_first_per_key, lookup_join
from clubstats.sources.storage import stage

PREFIX_CHARS = 64


def normalise_text(text: Column | str = "text") -> Column:
    """Normalise text for comparison: replace null with an empty string and lower-case A to Z."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, keep: Sequence[str] | None = None
) -> DataFrame:
    """Annotate every row with ``keep_id`` (the id retained for its text), ``group_size`` and ``kept``.

    These overwrite columns of the same name. Rows with the same id and text each count towards ``group_size``
    and are marked identically. Empty input gives empty output. ``keep`` lists the columns to pass through, by
    default all. If it excludes ``text``, no text is shuffled, regardless of the number of duplicates.
    """
    passthrough = F.struct(
        *(F.col("row")[name].alias(name) for name in keep or docs.columns)
    )
    projection = {"doc_id": F.col("row.doc_id"), "row": passthrough}
    unique, candidates = (
        df.withColumns(projection)
        for df in _split_unique_and_candidates(docs, prefix_chars)
    )
    groups = candidates.groupBy("full_hash").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(candidates, groups, ["full_hash"]).select(
        "row", "doc_id", "keep_id", "group_size"
    )
    marked = grouped.union(unique.select("row", "doc_id", "doc_id", F.lit(1)))
    return unwrap_rows(
        marked.withColumn("kept", F.equal_null("doc_id", "keep_id")),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return exactly one unchanged row per distinct text, even if entire rows are duplicated.

    Each duplicate group shuffles one row per map task, regardless of its size.
    """
    unique, candidates = _split_unique_and_candidates(docs, prefix_chars)
    deduplicated = keep_first_per_key(
        candidates, ["full_hash"], F.desc_nulls_last("row.doc_id"), tie_breaker()
    )
    return unwrap_rows(unique.union(deduplicated.select("row")))


def _split_unique_and_candidates(
    docs: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the wrapped rows proven unique by length or prefix, and the remaining ones with their ``full_hash``."""
    prefix = normalise_text(F.substring("text", 1, prefix_chars))
    wrapped = wrap_rows(
        docs,
        length=F.zeroifnull(F.octet_length("text")),
        prefix_hash=F.xxhash64(prefix),
    )
    signatures = stage(wrapped.drop("row"))
    same_length = semi_join(
        signatures, _find_duplicate_keys(signatures, "length"), ["length"]
    )
    candidate_keys = _find_duplicate_keys(same_length, "length", "prefix_hash")

    bloom_marked = mark_bloom_matches(
        wrapped, candidate_keys, ["length", "prefix_hash"]
    )
    full_hash = F.unhex(F.sha2(normalise_text("row.text"), 256)).alias("full_hash")
    return bloom_marked.filter(~F.col("maybe")).select("row"), bloom_marked.filter(
        "maybe"
    ).select("row", full_hash)


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1)
