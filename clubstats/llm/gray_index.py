"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share many bits. The index sorts them in that order and stores the
bits common to each run in a parent node as a masked pattern. A search accumulates the distance from the root
down and prunes a subtree once it exceeds the threshold (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).

To distribute the work, the bits are split into blocks. Fingerprints within distance ``k`` differ in at most ``k``
blocks, so they share at least one *bucket* (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007). Each bucket has its own index. The lower levels are *pages* of bounded size, searched
within tasks. The upper levels are DataFrames, searched with joins, so bucket size is not limited.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import positions_within_segments, iter_row_slices
from clubstats.operators.ordering import with_row_number
from clubstats.operators.relational import null_safe_join
from clubstats.sources.storage import stage

PAGE_SIZE = 2048
FAN_OUT_ABOVE_PAGES = 16
FAN_OUT_IN_PAGES = 4
# Maximum number of (probe, node) pairs expanded at a time.
SEARCH_BATCH_SIZE = 1 << 16

BUCKET_COLUMNS = ("table", "key")


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_blocks: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance``.

    The vertices are the distinct ``fingerprint`` values. Each task reduces its matches to a spanning forest,
    which avoids materialising every pair in a dense cluster. ``num_blocks`` and ``page_size`` affect performance,
    not the components. The default block count targets a mean bucket size of at most half a page.
    """
    if not 0 <= max_distance < (num_blocks or 64) <= 64:
        raise ValueError(
            "the distance must be less than the number of blocks, which is 64 at most"
        )
    num_blocks = num_blocks or _choose_block_count(
        fingerprints_df.count(), max_distance, page_size
    )
    pages_df = stage(
        _pages(fingerprints_df, _table_masks(num_blocks, max_distance), page_size)
    )

    members_df = pages_df.select(*BUCKET_COLUMNS, "page", "members")
    pairs_df = null_safe_join(
        _find_candidate_page_pairs(pages_df, max_distance),
        members_df.toDF(*BUCKET_COLUMNS, "a", "probes"),
        [*BUCKET_COLUMNS, "a"],
    )
    cross_page_df = null_safe_join(
        pairs_df,
        members_df.toDF(*BUCKET_COLUMNS, "b", "members"),
        [*BUCKET_COLUMNS, "b"],
    ).select("probes", "members")
    same_page_df = pages_df.filter(F.size("members") > 1).select("members", "members")
    return (
        cross_page_df.union(same_page_df)
        .mapInArrow(
            lambda batches: _search_batches(batches, max_distance), "a long, b long"
        )
        .distinct()
    )


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in the reflected Gray code, offset so that it sorts as a signed integer."""

    def xor_shift(rank: Column, shift: Column) -> Column:
        return rank.bitwiseXOR(F.call_function("shiftrightunsigned", rank, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), fingerprint, xor_shift).bitwiseXOR(
        -(1 << 63)
    )


def _choose_block_count(
    num_fingerprints: int, max_distance: int, page_size: int
) -> int:
    candidates = range(max_distance + 1, min(2 * max_distance + 1, 64) + 1)
    return next(
        (
            n
            for n in candidates
            if num_fingerprints / 2 ** (64 * (n - max_distance) / n) <= page_size / 2
        ),
        candidates[-1],
    )


def _table_masks(num_blocks: int, max_distance: int) -> np.ndarray:
    """Return a bit mask for each combination of blocks that a matching pair may have in common."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    mask_combinations = itertools.combinations(block_masks, num_blocks - max_distance)
    return np.array(list(map(sum, mask_combinations)), np.uint64).astype(np.int64)


def _pages(fingerprints_df: DataFrame, masks: np.ndarray, page_size: int) -> DataFrame:
    """Split each bucket into pages in Gray order, recording the bits set and clear in all members of a page."""
    fingerprint = F.col("fingerprint")
    bucket_keys = F.posexplode(
        F.transform(F.lit(masks), lambda mask: fingerprint.bitwiseAND(mask))
    ).alias(*BUCKET_COLUMNS)
    ranked_df = fingerprints_df.select(
        fingerprint, gray_rank(fingerprint).alias("rank")
    ).select("*", bucket_keys)
    numbered_df = with_row_number(ranked_df, "place", BUCKET_COLUMNS, ["rank"])
    return numbered_df.groupBy(
        *BUCKET_COLUMNS, F.expr(f"(place - 1) div {page_size} AS page")
    ).agg(
        F.sort_array(F.collect_list(F.struct("rank", fingerprint)))[
            "fingerprint"
        ].alias("members"),
        F.bit_and(fingerprint).alias("ones"),
        F.bit_and(F.bitwise_not(fingerprint)).alias("zeros"),
    )


def _find_candidate_page_pairs(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs ``a`` < ``b`` in each bucket that the upper index levels cannot prune."""
    last_page = pages_df.agg(F.zeroifnull(F.max("page"))).first()[0]
    spans = itertools.takewhile(
        lambda span: span <= last_page,
        (FAN_OUT_ABOVE_PAGES**n for n in itertools.count()),
    )
    pairs_df = pages_df.filter(F.col("page") == 1).selectExpr(
        *BUCKET_COLUMNS, "0L AS a", "0L AS b"
    )
    for span in reversed(list(spans)):
        nodes_df = pages_df.groupBy(
            *BUCKET_COLUMNS, F.expr(f"page div {span} AS node")
        ).agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros"))
        children_df = nodes_df.selectExpr(
            *BUCKET_COLUMNS,
            f"node div {FAN_OUT_ABOVE_PAGES}",
            "struct(node, ones, zeros)",
        )
        pairs_df = null_safe_join(
            pairs_df,
            children_df.toDF(*BUCKET_COLUMNS, "a", "x"),
            [*BUCKET_COLUMNS, "a"],
        )
        pairs_df = null_safe_join(
            pairs_df,
            children_df.toDF(*BUCKET_COLUMNS, "b", "y"),
            [*BUCKET_COLUMNS, "b"],
        )
        candidates_df = pairs_df.filter(
            f"x.node <= y.node AND bit_count(x.ones & y.zeros | x.zeros & y.ones) <= {max_distance}"
        )
        pairs_df = stage(
            candidates_df.selectExpr(*BUCKET_COLUMNS, "x.node AS a", "y.node AS b")
        )
    return pairs_df.filter("a < b")


class _TreeLevel(NamedTuple):
    """One tree level: the bits each node fixes beyond its parent, and each parent's first child and child count."""

    mask: np.ndarray
    pattern: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _search_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = sum(
            pc.list_value_length(column).to_numpy() for column in batch.columns
        )
        yield from (
            _build_spanning_forest(batch[row_slice], max_distance)
            for row_slice in iter_row_slices(8 * row_sizes)
        )


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches between each row's ``probes`` and ``members``."""
    probes, members = (
        batch[name].flatten().to_numpy().view(np.uint64)
        for name in ("probes", "members")
    )
    levels = _build_tree_levels(
        members, pc.list_value_length(batch["members"]).to_numpy()
    )
    page_ids = pc.list_parent_indices(batch["probes"]).to_numpy()
    vertices, vertex_ids = np.unique(
        np.concatenate([probes, members]), return_inverse=True
    )
    roots = np.arange(len(vertices))
    distance_budget = np.full(len(probes), max_distance, np.int16)
    for probe_ids, member_ids in _search_subtrees(
        levels, probes, np.arange(len(probes)), page_ids, distance_budget
    ):
        _union_sets(roots, vertex_ids[probe_ids], vertex_ids[len(probes) + member_ids])
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    return pa.record_batch(
        {
            "a": vertices[roots[non_roots]].view(np.int64),
            "b": vertices[non_roots].view(np.int64),
        }
    )


def _build_tree_levels(members: np.ndarray, page_sizes: np.ndarray) -> list[_TreeLevel]:
    """Build one tree per page and return the levels, ordered from the roots down to the members."""
    ones, zeros, levels = members, ~members, []
    while len(ones) > len(page_sizes):
        first_child = np.flatnonzero(
            positions_within_segments(page_sizes) % FAN_OUT_IN_PAGES == 0
        )
        child_counts = np.diff(first_child, append=len(ones))
        shared_ones = np.bitwise_and.reduceat(ones, first_child)
        shared_zeros = np.bitwise_and.reduceat(zeros, first_child)
        levels.insert(
            0,
            _TreeLevel(
                (ones | zeros) & ~np.repeat(shared_ones | shared_zeros, child_counts),
                ones,
                first_child,
                child_counts,
            ),
        )
        ones = shared_ones
        zeros = shared_zeros
        page_sizes = -(-page_sizes // FAN_OUT_IN_PAGES)
    return [_TreeLevel(ones | zeros, ones, np.arange(len(ones)), page_sizes), *levels]


def _search_subtrees(
    levels: list[_TreeLevel],
    probes: np.ndarray,
    probe_ids: np.ndarray,
    parent_ids: np.ndarray,
    distance_budget: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probe, member) index pairs under each parent that differ in at most ``distance_budget`` more bits."""
    level, *lower_levels = levels
    for start in range(0, len(probe_ids), SEARCH_BATCH_SIZE):
        batch_slice = slice(start, start + SEARCH_BATCH_SIZE)
        child_counts = level.count[parent_ids[batch_slice]]
        child_probe_ids = np.repeat(probe_ids[batch_slice], child_counts)
        child_ids = np.repeat(
            level.first[parent_ids[batch_slice]], child_counts
        ) + positions_within_segments(child_counts)
        distances = np.bitwise_count(
            (probes[child_probe_ids] ^ level.pattern[child_ids]) & level.mask[child_ids]
        )
        remaining_budget = (
            np.repeat(distance_budget[batch_slice], child_counts) - distances
        )
        in_budget = remaining_budget >= 0
        if lower_levels:
            yield from _search_subtrees(
                lower_levels,
                probes,
                child_probe_ids[in_budget],
                child_ids[in_budget],
                remaining_budget[in_budget],
            )
        else:
            yield child_probe_ids[in_budget], child_ids[in_budget]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a`` and ``b`` in place. Paths must be fully compressed on entry and remain so on exit."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
