"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques from rounding
algorithms", 2002).

Documents are linked when their fingerprints are within a small Hamming distance, and each connected component
is a group. Exact duplicates share a fingerprint, which is searched only once. The search is exact: see
:mod:`clubstats.llm.gray_index`.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.documents import (
    wrap_rows,
    document_key,
    sanitise_text,
    tie_breaker,
    unwrap_rows,
)
from clubstats.llm.gray_index import find_spanning_edges
from clubstats.llm.sieve import mark_bloom_matches
from clubstats.operators.graphs import connected_components
from clubstats.operators.relational import keep_first_per_key, anti_join, lookup_join
from clubstats.sources.storage import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
VOTES_PER_STEP = 1 << 16


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is treated
    as a single shingle. A null, empty or blank text has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(sanitise_text(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` of every row.

    ``component_id`` is the smallest ``doc_id`` in the component, and is null only if all its ids are null. Texts
    without words are linked like any other. Duplicate rows are preserved, and empty input gives empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, breaking ties by content.

    Documents without near-duplicates are not shuffled, except for Bloom filter false positives.
    """
    duplicates = stage(
        _assign_groups(docs, shingle_words, max_distance)
        .filter(F.col("group_size") > 1)
        .select("doc", "first")
    )
    rows = mark_bloom_matches(wrap_rows(docs, doc=document_key()), duplicates, ["doc"])
    retained = anti_join(
        rows.filter("maybe"), duplicates.filter(F.col("doc") != F.col("first")), ["doc"]
    )
    return unwrap_rows(
        rows.filter(~F.col("maybe")).unionByName(
            keep_first_per_key(retained, ["doc"], tie_breaker())
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each ``doc`` with its ``fingerprint``, the ``first`` document of its group and the ``group_size``."""
    doc_fingerprints = stage(
        docs.select(
            document_key().alias("doc"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    labelled = lookup_join(distinct_fingerprints, components, ["fingerprint"]).filter(
        "component IS NOT NULL OR rows > 1"
    )
    labelled = stage(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("rows").alias("group_size")
    )
    group_lookup = lookup_join(
        labelled.select("fingerprint", "component"), groups, ["component"]
    )
    singleton_defaults = {
        "first": F.coalesce("first", "doc"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return lookup_join(doc_fingerprints, group_lookup, ["fingerprint"]).withColumns(
        singleton_defaults
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
