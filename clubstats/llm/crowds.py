"""Partition seed occurrences into bounded *tiles*, so that each probe is paired with all its candidate sources.

A *probe* is an occurrence flagged ``loose``. The occurrences in a group are hashed into pages, and each page of probes
is paired with each page of all occurrences. For a *hot seed*, such as one in a very common line, that would be
quadratic. However, a passage is longer than the line and has a few matching words at both ends. So a hot seed's
occurrences are grouped by these *endings*, and a probe only joins the groups of its endings outside the most frequent
span that is too short for a passage (prefix filtering). Occurrences that share only the line are never paired. No
source is missed, however frequent a seed is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import to_list_array
from clubstats.llm.chaining import PassageConfig
from clubstats.llm.holders import (
    hash_endings,
    select_probe_endings,
    extract_context_words,
)
from clubstats.llm.seeds import unpack_word_codes
from clubstats.llm.sieve import apply_bloom_filter
from clubstats.operators.relational import semi_join, null_safe_join, anti_join
from clubstats.sources.storage import stage

# A seed with more pages of probes than this is hot. Up to this limit, replicating rows is cheaper than counting endings.
CROWD_PAGES = 4

PAGE_COUNT_COLUMNS = ("loose_pages", "pages")


def page_counts(page_size: int) -> list[Column]:
    """Return aggregates for the number of pages filled by a group's ``loose`` occurrences and by all of them."""
    counts = F.count_if("loose"), F.count("*")
    return [
        F.greatest(F.ceil(count / page_size), F.lit(1)).alias(name)
        for count, name in zip(counts, PAGE_COUNT_COLUMNS)
    ]


def build_tiles(occurrences: DataFrame, group_col: str) -> DataFrame:
    """Replicate occurrences into one ``tile`` per group and pair of pages (see :data:`PAGE_COUNT_COLUMNS`).

    Within a tile, ``loose`` marks the probes of one page and ``offered`` the candidate sources of the other.
    """
    is_probe, pair = F.col("loose"), F.col("pair")
    probe_page, source_page = (
        F.pmod(F.xxhash64("doc", "at"), count_col) for count_col in PAGE_COUNT_COLUMNS
    )
    probe_pages, source_pages = (
        F.sequence(F.lit(0), F.col(count_col) - 1) for count_col in PAGE_COUNT_COLUMNS
    )
    probe_pairs = F.transform(
        F.filter(source_pages, lambda _: is_probe),
        lambda page: F.array(probe_page, page),
    )
    pairs = F.array_union(
        probe_pairs, F.transform(probe_pages, lambda page: F.array(page, source_page))
    )
    tile_cols = {
        "tile": F.xxhash64(group_col, pair),
        "loose": is_probe & (pair[0] == probe_page),
        "offered": pair[1] == source_page,
    }
    return (
        occurrences.withColumn("pair", F.explode(pairs))
        .withColumns(tile_cols)
        .select("doc", "at", "codes", *tile_cols)
    )


def build_tiles_by_endings(
    hot_occurrences: DataFrame, config: PassageConfig, page_size: int
) -> DataFrame:
    """Build tiles for the occurrences (``doc``, ``seed``, ``at``, ``loose`` and context ``codes``) of hot seeds.

    If occurrences share so many endings that grouping by ending would replicate more rows than grouping by seed, as
    in filled-in forms, fall back to grouping by seed, but only for the occurrences that belong to some ending group.
    """
    occurrences = stage(
        hot_occurrences.select(
            "doc",
            "seed",
            "at",
            "loose",
            "codes",
            F.monotonically_increasing_id().alias("place"),
        )
    )
    members = stage(_build_group_members(occurrences, config))
    distinct_members = members.groupBy("seed", "place").agg(
        F.max("loose").alias("loose")
    )
    groupings = members, stage(distinct_members.withColumn("group", F.col("seed")))

    sizes = [
        stage(
            df.groupBy("seed", "group").agg(
                *page_counts(page_size), _tiled_row_count(page_size)
            )
        )
        for df in groupings
    ]
    cost_diff = (
        sizes[0]
        .union(sizes[1].withColumn("copies", -F.col("copies")))
        .groupBy("seed")
        .sum("copies")
    )
    fallback_seeds = stage(cost_diff.filter(F.col("sum(copies)") > 0).select("seed"))
    selected_groups = anti_join(sizes[0], fallback_seeds, ["seed"]), semi_join(
        sizes[1], fallback_seeds, ["seed"]
    )
    paged = DataFrame.unionByName(
        *(
            null_safe_join(df, groups, ["seed", "group"])
            for df, groups in zip(groupings, selected_groups)
        )
    )
    return build_tiles(
        apply_bloom_filter(occurrences, members, ["place"])
        .drop("seed", "loose")
        .join(paged, "place"),
        "group",
    )


def _tiled_row_count(page_size: int) -> Column:
    """Return an aggregate for the number of rows that :func:`build_tiles` produces for a group."""
    n_probe_pages, n_source_pages = page_counts(page_size)
    return (
        F.count("*") * n_probe_pages + F.count_if("loose") * (n_source_pages - 1)
    ).alias("copies")


def _build_group_members(occurrences: DataFrame, config: PassageConfig) -> DataFrame:
    """Return the members (``place``) of each probed seed-and-ending ``group``; ``loose`` marks those that probe it."""
    endings = occurrences.select(
        "seed",
        "place",
        "loose",
        F.posexplode(_ending_hashes(config)).alias("step", "ending"),
    )
    endings = endings.filter(F.col("ending").isNotNull()).withColumn(
        "group", F.xxhash64("seed", "ending")
    )
    counts = stage(endings.groupBy("group").count().filter(F.col("count") > 1))
    shared = stage(
        null_safe_join(
            apply_bloom_filter(endings.drop("ending"), counts, ["group"]),
            counts,
            ["group"],
        )
    )

    ending_list = F.collect_list(F.struct("step", "count", "group")).alias("own")
    probes = (
        shared.filter("loose")
        .groupBy("place")
        .agg(ending_list)
        .select("place", F.explode(_select_probe_groups(config)).alias("group"))
    )
    probes = stage(probes.withColumn("loose", F.lit(True)))
    candidates = (
        semi_join(apply_bloom_filter(shared, probes, ["group"]), probes, ["group"])
        .select("seed", "place", "group")
        .distinct()
    )
    return candidates.join(probes, ["place", "group"], "left").fillna(False, "loose")


def _ending_hashes(config: PassageConfig) -> Column:
    """Hash an occurrence's endings by side and distance from the seed; null outside its text. Hot seeds need 64 bits."""

    @F.arrow_udf("array<long>")
    def compute_hashes(codes: pa.Array, words_before: pa.Array) -> pa.Array:
        words, in_bounds = extract_context_words(
            unpack_word_codes(codes), words_before.to_pylist(), config
        )
        hashes = pa.array(
            hash_endings(words.astype(np.uint64), config).view(np.int64).ravel(),
            mask=~in_bounds.ravel(),
        )
        return to_list_array(hashes, np.arange(len(codes) + 1) * 2 * config.reach)

    return compute_hashes.asNondeterministic()(
        "codes", F.least("at", F.lit(config.reach))
    )


def _select_probe_groups(config: PassageConfig) -> Column:
    """Select, from a probe's shared endings in ``own``, the groups that cover all its candidate sources."""

    @F.arrow_udf("array<long>")
    def select_groups(steps: pa.Array, counts: pa.Array, groups: pa.Array) -> pa.Array:
        selected = []
        for row_steps, row_counts, row_groups in zip(
            *(lists.to_numpy(zero_copy_only=False) for lists in (steps, counts, groups))
        ):
            frequencies = np.bincount(row_steps, row_counts, 2 * config.reach).reshape(
                2, -1
            )
            selected.append(
                np.unique(
                    row_groups[
                        select_probe_endings(frequencies, config).ravel()[row_steps]
                    ]
                )
            )
        return pa.array(selected, pa.list_(pa.int64()))

    return select_groups.asNondeterministic()("own.step", "own.count", "own.group")
