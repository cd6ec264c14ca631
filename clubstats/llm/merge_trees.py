"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree holds ``rank * width + i`` for the pair that starts at symbol ``i``, and each
internal node holds the minimum of its subtree. The root therefore identifies the leftmost pair with the lowest
rank. A merge updates three leaves, so a word of ``n`` bytes takes ``O(n log n)`` steps. Updates are vectorised
across words by storing their trees as the rows of one array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clubstats.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    positions_within_segments,
)

# Sentinel that pads both ends of a word and replaces symbols merged into their left neighbour.
GAP = -1
# Below this many words, array overhead outweighs the gain from vectorising, so the rest are merged one at a time.
MIN_VECTORISED_ROWS = 8
# Any large odd number.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Merges:
    """Merge rules stored as a sparse hash table from ``pairs`` to ``ranks``; ``merged`` maps a rank to its new symbol."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from (left, right, merged) symbol triples in priority order."""
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        num_slots = 4 << len(rules).bit_length()
        # Linear probing: insert keys in home-slot order, each into the first free slot at or after its home slot.
        order = np.argsort(_hash_slot(keys, num_slots))
        slots = np.maximum.accumulate(
            _hash_slot(keys, num_slots)[order] - np.arange(len(keys))
        ) + np.arange(len(keys))
        pairs = np.full(num_slots + len(rules), GAP, np.int64)
        ranks = np.full(num_slots + len(rules), len(rules), np.int32)
        pairs[slots], ranks[slots] = keys[order], order
        return cls(pairs, ranks, merged)

    @property
    def never(self) -> int:
        """Sentinel rank for pairs that have no merge rule."""
        return len(self.merged)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = _hash_slot(keys, len(self.pairs) - self.never)
        pending = np.flatnonzero(keys >= 0)
        while len(pending):
            stored_keys = self.pairs[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != GAP)]
            slots[pending] += 1
        return np.where(keys >= 0, self.ranks[slots], np.int64(self.never)).reshape(
            left.shape
        )

    def rank_of(self, left: int, right: int) -> int:
        key = left << 32 | right
        slot = _hash_slot(key, len(self.pairs) - self.never)
        while self.pairs.item(slot) not in (key, GAP):
            slot += 1
        return self.ranks.item(slot)


def _hash_slot(keys: np.ndarray | int, num_slots: int) -> np.ndarray | int:
    return (keys * _HASH_MULTIPLIER >> 40) & (num_slots - 1)


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, merges: Merges
) -> pa.ListArray:
    """Apply merges to each word until no mergeable pair remains. ``symbols`` holds the concatenated words."""
    word_ids = np.repeat(np.arange(len(lengths)), lengths)
    columns = positions_within_segments(lengths) + 1
    depths = np.ceil(np.log2(lengths + 2)).astype(int)
    merged = np.empty_like(symbols)
    for depth in np.unique(depths):
        word_mask = depths == depth
        symbol_mask = word_mask[word_ids]
        cells = (np.cumsum(word_mask) - 1)[word_ids[symbol_mask]], columns[symbol_mask]
        grid = np.full((word_mask.sum(), 1 << depth), GAP, symbols.dtype)
        grid[cells] = symbols[symbol_mask]
        _merge_rows(grid, merges)
        merged[symbol_mask] = grid[cells]
    is_token = merged != GAP
    return to_list_array(
        merged[is_token],
        lengths_to_offsets(np.bincount(word_ids[is_token], minlength=len(lengths))),
    )


class _RankTrees:
    """One min segment tree per row of ``ranks``. The row width must be a power of two."""

    def __init__(self, ranks: np.ndarray):
        num_rows, self.width = ranks.shape
        levels = [ranks * self.width + np.arange(self.width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self.nodes = np.hstack([np.zeros((num_rows, 1), np.int64), *levels]).ravel()
        self.heights = np.arange(len(levels))[:, None]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest rank in each row and its leftmost position."""
        return np.divmod(self.nodes[rows * 2 * self.width + 1], self.width)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as the running minimum of the leaf and the path's siblings."""
        row_offsets = rows * 2 * self.width
        path = (positions + self.width) >> self.heights
        leaf_and_siblings = np.concatenate(
            [
                [ranks * self.width + positions],
                self.nodes[row_offsets + (path[:-1] ^ 1)],
            ]
        )
        self.nodes[row_offsets + path] = np.minimum.accumulate(leaf_and_siblings)


def _merge_rows(grid: np.ndarray, merges: Merges) -> None:
    num_rows, width = grid.shape
    trees = _RankTrees(merges.rank(grid, np.roll(grid, -1, axis=1)))
    symbols = grid.reshape(-1)
    prev_index = np.arange(-1, grid.size - 1)
    next_index = np.arange(1, grid.size + 1)
    active_rows = np.arange(num_rows)
    while len(active_rows) >= MIN_VECTORISED_ROWS:
        ranks, positions = trees.lowest(active_rows)
        can_merge = ranks < merges.never
        active_rows = active_rows[can_merge]
        left = active_rows * width + positions[can_merge]
        before, right = prev_index[left], next_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = merges.merged[ranks[can_merge]], GAP
        next_index[left], prev_index[after] = after, left
        trees.update(active_rows, right % width, merges.never)
        trees.update(
            active_rows, left % width, merges.rank(symbols[left], symbols[after])
        )
        trees.update(
            active_rows, before % width, merges.rank(symbols[before], symbols[left])
        )
    for row in active_rows.tolist():
        tree = trees.nodes.reshape(num_rows, -1)[row]
        _merge_single_row(
            *map(memoryview, (tree, symbols, prev_index, next_index)),
            row * width,
            merges,
        )


def _merge_single_row(
    tree: memoryview,
    symbols: memoryview,
    prev_index: memoryview,
    next_index: memoryview,
    row_offset: int,
    merges: Merges,
) -> None:
    width = len(tree) // 2
    while (best_merge := divmod(tree[1], width))[0] < merges.never:
        left = row_offset + best_merge[1]
        right = next_index[left]
        symbols[left], symbols[right] = merges.merged.item(best_merge[0]), GAP
        next_index[left], prev_index[next_index[right]] = next_index[right], left
        for changed_index in (right, left, prev_index[left]):
            node = width + changed_index - row_offset
            min_value = (
                merges.rank_of(
                    symbols[changed_index], symbols[next_index[changed_index]]
                )
                * width
                + changed_index
                - row_offset
            )
            while node and tree[node] != min_value:
                tree[node], min_value, node = (
                    min_value,
                    min(min_value, tree[node ^ 1]),
                    node // 2,
                )
