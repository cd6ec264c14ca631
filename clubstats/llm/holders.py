"""Find the first earlier occurrence of a seed that shares a passage around it.

Aligning every pair of occurrences would take quadratic time for a common line. An inverted index and a lower bound
on the edit distance first prune candidates that cannot share a passage through the seed. The rest are aligned in order.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import cached_property

import numpy as np

from clubstats.llm.chaining import (
    EDIT_PENALTY,
    Anchor,
    PassageConfig,
    Span,
    align_chain,
    chain_anchors,
    kmers,
)

OCCURRENCES_PER_STEP = 512
# Any large odd number.
_HASH_BASE = np.uint32(0x9E3779B1)
# Hashes that collide in a slot are treated as equal, which can only add false-positive candidates.
_HASH_SLOTS = 1 << 16
_SIDES = np.arange(2, dtype=np.uint32)[:, None]


def extract_context_words(
    codes: list[np.ndarray], seed_offsets: list[int], config: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words around each seed occurrence, indexed by side and distance, and a mask of in-bounds positions."""
    words = np.zeros((len(codes), 2, config.reach), np.uint32)
    lengths = []
    for context, word_codes, seed_offset in zip(words, codes, seed_offsets):
        right_context = word_codes[seed_offset + config.seed_words :]
        context[0, :seed_offset], context[1, : len(right_context)] = (
            word_codes[:seed_offset][::-1],
            right_context,
        )
        lengths.append((seed_offset, len(right_context)))
    return words, np.arange(config.reach) < np.array(lengths)[..., None]


def hash_endings(words: np.ndarray, config: PassageConfig) -> np.ndarray:
    """Hash the last few words (the *ending*) of each extension outwards from the seed.

    An alignment only extends past an edit if at least that many words match, so both of its ends match exactly.
    """
    endings = (words + _SIDES) * _HASH_BASE
    for lag in range(1, min(EDIT_PENALTY, config.seed_words)):
        endings[..., lag:] = (endings[..., lag:] + words[..., :-lag]) * _HASH_BASE
    return endings


def select_probe_endings(counts: np.ndarray, config: PassageConfig) -> np.ndarray:
    """Return a mask of the endings to look up for one occurrence, given their posting ``counts``.

    A passage must have an end outside any shorter window around the seed, so the window with the most postings
    can be skipped.
    """
    min_extension = config.min_words - config.seed_words
    probe_mask = counts > 0
    suffix_sums = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, :min_extension]
    left_skip = (suffix_sums[0] + suffix_sums[1, ::-1]).argmin()
    probe_mask[0, :left_skip] = probe_mask[1, : min_extension - 1 - left_skip] = False
    return probe_mask


def find_nearest_anchors(
    words: list[int], source_words: list[int], kmer_length: int, shift: int
) -> list[Anchor]:
    """Anchor each shared k-mer to the source match nearest its position plus ``shift``, taking the earlier on ties."""
    positions_by_kmer = defaultdict(list)
    for y, kmer in enumerate(kmers(source_words, kmer_length)):
        positions_by_kmer[kmer].append(y)

    def find_nearest(ys: list[int], target: int) -> int:
        idx = bisect_left(ys, target, hi=len(ys) - 1)
        return (
            ys[idx - 1] if idx and target - ys[idx - 1] <= ys[idx] - target else ys[idx]
        )

    return [
        (x, find_nearest(ys, x + shift))
        for x, ys in enumerate(map(positions_by_kmer.get, kmers(words, kmer_length)))
        if ys
    ]


class SeedOccurrences:
    """Occurrences of one seed, each given as its surrounding word codes and the seed's offset within them.

    Only occurrences flagged in ``offered`` can be sources. Arrays are indexed by occurrence, side and distance
    from the seed.
    """

    def __init__(
        self,
        codes: list[np.ndarray],
        seed_offsets: list[int],
        offered: np.ndarray,
        config: PassageConfig,
    ):
        self.codes = codes
        self.before = seed_offsets
        self.rule = config
        self.words, self.inside = extract_context_words(codes, seed_offsets, config)
        self.endings = hash_endings(self.words, config)
        postings = (
            self.endings.astype(np.int64) << 31 | np.arange(len(codes))[:, None, None]
        )
        postings = np.sort(postings[self.inside & offered[:, None, None]])
        self.index = postings[np.diff(postings, prepend=-1) != 0]
        # Cache successful alignments, since duplicates and repetitive text give many occurrences the same context.
        self.found: dict[tuple[bytes, int, int], Span] = {}

    def first_passage(
        self, occurrence: int, source_limit: int
    ) -> tuple[int, Span] | None:
        """Return the first source below ``source_limit`` sharing a passage around the seed, and the passage's span."""
        candidates = self._sharing_an_ending(occurrence, source_limit)
        for start in range(0, len(candidates), OCCURRENCES_PER_STEP):
            for source in self._close_enough(
                occurrence, candidates[start : start + OCCURRENCES_PER_STEP]
            ).tolist():
                cache_key = (
                    self.codes[occurrence].tobytes(),
                    self.before[occurrence],
                    source,
                )
                if span := self.found.get(cache_key) or self._passage(
                    occurrence, source
                ):
                    self.found[cache_key] = span
                    return source, span
        return None

    def _sharing_an_ending(self, occurrence: int, source_limit: int) -> np.ndarray:
        keys = self.endings[occurrence].astype(np.int64) << 31
        low = self.index.searchsorted(keys)
        high = self.index.searchsorted(keys | source_limit)
        probe_mask = select_probe_endings(
            (high - low) * self.inside[occurrence], self.rule
        )
        is_candidate = np.zeros(source_limit, bool)
        for start, end in set(zip(low[probe_mask].tolist(), high[probe_mask].tolist())):
            is_candidate[self.index[start:end] & 0x7FFFFFFF] = True
        return np.flatnonzero(is_candidate)

    def _close_enough(self, occurrence: int, sources: np.ndarray) -> np.ndarray:
        """Filter ``sources`` using a lower bound on the edit distance.

        Each of the next ``n`` words on a side that is missing from the source's next ``n`` costs at least one edit.
        """
        config, reach = self.rule, self.rule.reach
        distances = self._nearest(occurrence, self._occurrences[occurrence]).take(
            self._occurrences[sources]
        )
        has_min_overlap = (distances < reach).sum(
            axis=(1, 2)
        ) + config.seed_words >= config.min_identity * config.min_words
        sources = sources[has_min_overlap]
        distances = distances[has_min_overlap]
        if not len(sources):
            return sources
        min_edits = np.zeros((len(sources), 2, reach + 1))
        min_edits[..., 1:] = (
            1
            - _distance_histogram(np.maximum(distances, np.arange(reach)))[..., :reach]
        ).cumsum(axis=2)

        ending_distances = self._nearest(occurrence, self.endings[occurrence] >> 16)
        shared_counts = _distance_histogram(
            ending_distances[self.endings[sources] >> 16]
        )[:, _SIDES, ending_distances[self.endings[occurrence] >> 16]]
        slack = (1 - config.min_identity) * (
            np.arange(reach + 1) + config.seed_words / 2
        ) - config.min_identity * min_edits
        slack[..., 1:][(shared_counts == 0) | ~self.inside[occurrence]] = -np.inf
        max_right_slack = np.maximum.accumulate(slack[:, 1, ::-1], axis=1)[:, ::-1]
        min_right_length = np.maximum(
            config.min_words - config.seed_words - np.arange(reach + 1), 0
        )
        return sources[
            (slack[:, 0] + max_right_slack[:, min_right_length]).max(axis=1) > -1e-9
        ]

    def _nearest(self, occurrence: int, slots: np.ndarray) -> np.ndarray:
        """Return each hash slot's minimum distance from the seed in ``occurrence``, or ``reach`` if it is absent."""
        distances = np.full(
            _HASH_SLOTS, self.rule.reach, np.min_scalar_type(self.rule.reach)
        )
        np.minimum.at(
            distances,
            slots[self.inside[occurrence]],
            self.inside[occurrence].nonzero()[1].astype(distances.dtype),
        )
        return distances

    @cached_property
    def _occurrences(self) -> np.ndarray:
        """Hash slot of each context word, keyed by the word, its side and its repeat index on that side."""
        order = self.words.argsort(axis=2, kind="stable")
        positions = np.arange(self.rule.reach, dtype=np.uint32)
        sorted_words = np.take_along_axis(self.words, order, axis=2)
        repeat_index = positions - np.maximum.accumulate(
            positions * (sorted_words != np.roll(sorted_words, 1, axis=2)), axis=2
        )
        slots = np.empty(order.shape, np.uint16)
        np.put_along_axis(
            slots,
            order,
            (sorted_words + 2 * repeat_index + _SIDES) * _HASH_BASE >> 16,
            axis=2,
        )
        return slots

    def _passage(self, occurrence: int, source: int) -> Span | None:
        """Align two occurrences by chaining their shared k-mers, each anchored nearest to the seed's diagonal."""
        config = self.rule
        seed_offset = self.before[occurrence]
        shift = self.before[source] - self.before[occurrence]
        words = self.codes[occurrence].tolist()
        source_words = self.codes[source].tolist()
        anchors = find_nearest_anchors(words, source_words, config.seed_words, shift)
        # In repetitive text the chains may miss the seed, so also try extending the seed on its own.
        for chain in (
            *(
                candidate
                for candidate in chain_anchors(anchors)
                if candidate[0][0] <= seed_offset <= candidate[-1][0]
            ),
            [(seed_offset, seed_offset + shift)],
        ):
            for span in align_chain(chain, words, source_words, config.reach, config):
                if (
                    config.accepts(span)
                    and span[0] <= seed_offset <= span[1] - config.seed_words
                ):
                    return span
        return None


def _distance_histogram(distances: np.ndarray) -> np.ndarray:
    """Count each distance from 0 to ``reach`` inclusive, per occurrence and side."""
    num_occurrences, num_sides, reach = distances.shape
    bins = distances + (reach + 1) * np.arange(num_occurrences * num_sides).reshape(
        num_occurrences, num_sides, 1
    )
    return np.bincount(
        bins.ravel(), minlength=num_occurrences * num_sides * (reach + 1)
    ).reshape(num_occurrences, num_sides, -1)
