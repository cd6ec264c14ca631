"""Collinear chaining of seed matches between two documents, and alignment along a chain.

An *anchor* ``(x, y)`` is a seed match that starts at word ``x`` of a document and at word ``y`` of its source.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import add, sub

Anchor = tuple[int, int]
Span = tuple[int, int, int, int, int]

# Chain score per anchor. Each word between anchors, in either document, costs 1.
ANCHOR_GAIN = 80
# Cost of one edit when extending a passage, measured in matched words.
EDIT_PENALTY = 3
EXTENSION_DROP = 12


@dataclass(frozen=True)
class PassageConfig:
    """Matching thresholds: a passage has at least ``min_words``, and a ``min_identity`` fraction needs no edit.

    Seeds are ``seed_words`` long, with at least one in every ``window`` positions. An alignment may extend
    ``margin`` words beyond the outermost seeds of its chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 12
    margin: int = 80

    def __post_init__(self):
        if self.min_words < self.seed_words + 2 * self.window:
            raise ValueError("a passage must be long enough for two seeds")

    @property
    def reach(self) -> int:
        """The number of words to search on each side of a single seed for a passage that contains it."""
        return max(self.margin, self.min_words)

    @property
    def narrow_gap(self) -> int:
        """The number of edits that ``min_words`` matching words allow. Gaps up to this size never end a passage."""
        return int(self.min_words * (1 - self.min_identity) / self.min_identity)

    def accepts(self, span: Span) -> bool:
        start, end, source_start, source_end, edits = span
        max_length = max(end - start, source_end - source_start)
        return (
            end - start >= self.min_words
            and max_length - edits >= self.min_identity * max_length
        )


def kmers(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[start:] for start in range(length)))


def chain_anchors(anchors: Sequence[Anchor]) -> list[list[Anchor]]:
    """Partition anchors into chains that advance in both documents. Anchors must be sorted, with distinct ``x``.

    The gap cost separates into one term per anchor, so the best predecessor is a prefix maximum over ``y``,
    which a Fenwick tree gives in logarithmic time. Chains are extracted greedily, highest score first.
    """
    y_ranks = {
        y: rank for rank, y in enumerate(sorted({y for _, y in anchors}), start=1)
    }
    tree = [(0, -1)] * (len(y_ranks) + 1)
    scores, predecessors = [], []
    for i, (x, y) in enumerate(anchors):
        best, node = (x + y, -1), y_ranks[y] - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        scores.append(best[0] - x - y + ANCHOR_GAIN)
        predecessors.append(best[1])
        entry = (best[0] + ANCHOR_GAIN, i)
        node = y_ranks[y]
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    chains, visited = [], {-1}
    for i in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Anchor],
    words: list[int],
    source: list[int],
    max_extension: int,
    config: PassageConfig = PassageConfig(),
) -> Iterator[Span]:
    """Yield the aligned spans along a chain as (start, end, source start, source end, word edits).

    Gaps between anchors are aligned with the fewest edits, and each segment is extended by up to ``max_extension``
    words at both ends, as long as matches outweigh edits. A wide gap is treated as original text, so it separates
    two segments that ``config`` accepts. Any other segment is merged, across gaps of any width, with the fewest
    preceding segments that form a passage, and likewise with the fewest following ones.
    """
    # Each segment's start and end positions in both documents, with the chain's cumulative edits at each.
    starts, ends = [], []
    for x, y in chain:
        end, source_end, edits = ends[-1] if ends else (x, y, 0)
        if x < end or y < source_end:
            continue
        gap_edits = _edit_distance(words[end:x], source[source_end:y])
        if not ends or gap_edits > config.narrow_gap:
            starts.append((x, y, edits + gap_edits))
            ends.append(None)
        end = _advance_diagonal(words, source, x, x - y)
        ends[-1] = end, end - x + y, edits + gap_edits

    for i, ((x, y, _), (end, source_end, _)) in enumerate(zip(starts, ends)):
        left = _extend_alignment(
            words[max(x - max_extension, 0) : x][::-1],
            source[max(y - max_extension, 0) : y][::-1],
        )
        right = _extend_alignment(
            words[end : end + max_extension],
            source[source_end : source_end + max_extension],
        )
        starts[i], ends[i] = tuple(map(sub, starts[i], left)), tuple(
            map(add, ends[i], right)
        )

    def build_span(first: int, last: int) -> Span:
        (start, source_start, edits_before), (end, source_end, edits) = (
            starts[first],
            ends[last],
        )
        return start, end, source_start, source_end, edits - edits_before

    for i in range(len(starts)):
        yield build_span(i, i)
        if not config.accepts(build_span(i, i)):
            yield from islice(
                filter(
                    config.accepts,
                    (build_span(first, i) for first in reversed(range(i))),
                ),
                1,
            )
            yield from islice(
                filter(
                    config.accepts,
                    (build_span(i, last) for last in range(i + 1, len(starts))),
                ),
                1,
            )


def _edit_distance(a: list[int], b: list[int]) -> int:
    """Compute edit distance with the bit-vector algorithm (Myers, 1999), which is fast even for wide gaps."""
    match_masks = {}
    for i, word in enumerate(a):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in b:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_alignment(a: list[int], b: list[int]) -> tuple[int, int, int]:
    """Return the lengths of the two best-aligning prefixes and their edit count."""
    # Edits only improve the score if one is followed by EDIT_PENALTY matching words, which is rare outside a passage.
    prefix_len = _advance_diagonal(a, b, 0, 0)
    if set(kmers(a[prefix_len:], EDIT_PENALTY)).isdisjoint(
        kmers(b[prefix_len:], EDIT_PENALTY)
    ):
        return prefix_len, prefix_len, 0
    return _extend_past_edits(a, b)


def _extend_past_edits(a: list[int], b: list[int]) -> tuple[int, int, int]:
    best_score, best_extension = 0, (0, 0, 0)
    for edits, wavefront in enumerate(_iter_wavefronts(a, b)):
        matched, a_len, b_len = max(
            (min(pos, pos - diagonal), pos, pos - diagonal)
            for diagonal, pos in wavefront.items()
        )
        score = matched - EDIT_PENALTY * edits
        if score > best_score:
            best_score = score
            best_extension = (a_len, b_len, edits)
        if (
            score < best_score - EXTENSION_DROP
            or min(len(a), len(b)) - EDIT_PENALTY * (edits + 1) <= best_score
        ):
            break
    return best_extension


def _iter_wavefronts(a: list[int], b: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest position in ``a`` that a prefix alignment reaches on each diagonal, for 0, 1, 2, ... edits."""
    wavefront = {0: _advance_diagonal(a, b, 0, 0)}
    while True:
        yield wavefront
        next_wavefront = {}
        for diagonal in range(
            max(min(wavefront) - 1, -len(b)), min(max(wavefront) + 1, len(a)) + 1
        ):
            pos = max(
                wavefront.get(diagonal, -1) + 1,
                wavefront.get(diagonal - 1, -1) + 1,
                wavefront.get(diagonal + 1, 0),
            )
            next_wavefront[diagonal] = _advance_diagonal(
                a, b, min(pos, len(a), len(b) + diagonal), diagonal
            )
        wavefront = next_wavefront


def _advance_diagonal(a: list[int], b: list[int], pos: int, diagonal: int) -> int:
    limit = min(len(a), len(b) + diagonal)
    while pos < limit and a[pos] == b[pos - diagonal]:
        pos += 1
    return pos
