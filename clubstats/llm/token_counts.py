"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of whole pre-tokens. Each node stores the character
and token counts of its subtree. The character counts locate the leaves that an edit overlaps, plus those of the
character on either side, since a pre-token boundary depends on both neighbours. Only these leaves are
re-encoded, and the delta is propagated to their ancestors. The root holds the exact token count.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    iter_text_slices,
)
from clubstats.llm.bpe import BytePairTokenizer, split_into_chunks
from clubstats.llm.documents import sanitise_text

# Each edit replaces ``length`` code points from ``start``, a zero-based offset into the text before any edits.
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
TOKEN_COUNTS_SCHEMA = "doc_id long, text string, tree binary, n_tokens long, previous_tokens long, recoded_chars long"

LEAF_CHUNKS = 8
# Leaves are split when insertions grow them beyond this many chunks.
MAX_LEAF_CHUNKS = 4 * LEAF_CHUNKS
CHARS, TOKENS = 0, 1

# Text that runs longer than this without a space is also split where a word is followed by one of these delimiters.
LONG_CHUNK_BYTES = 64
WORD_DELIMITERS = '\t\n\r"(),-./:;=!?[]{}\u3000、。，！？；：「」（）'


def count_tokens(
    docs: DataFrame, tokenizer: BytePairTokenizer, edits: Column | str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and the ``tree`` to store for :func:`apply_edits`.

    Null or empty text has zero tokens. Duplicate rows are preserved, and empty input gives empty output. Initial
    ``edits`` can be applied in the same pass.
    """
    return apply_edits(
        docs.withColumn("tree", F.lit(None)),
        tokenizer,
        F.lit(None) if edits is None else edits,
    )


def apply_edits(
    token_counts: DataFrame, tokenizer: BytePairTokenizer, edits: Column | str = "edits"
) -> DataFrame:
    """Apply each row's edits (see :data:`EDITS_SCHEMA`) to the output of :func:`count_tokens` or of this function.

    Returns the updated ``text``, ``tree`` and ``n_tokens``, plus ``previous_tokens`` and ``recoded_chars``, the
    number of re-encoded characters. Missing trees are built first. Null edits and edits with a null start are
    ignored; a null length or replacement is treated as empty. Edits are applied in order of start, with ties in
    list order, and are clipped to the text remaining after the previous edit.
    """
    edits = (F.col(edits) if isinstance(edits, str) else edits).cast(EDITS_SCHEMA)
    input_df = token_counts.select(
        F.col("doc_id").cast("long"),
        sanitise_text(),
        F.col("tree").cast("binary"),
        edits,
    )

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _edit_batch(batch[row_slice], tokenizer)

    return input_df.toDF("doc_id", "text", "tree", "edits").mapInArrow(
        edit_batches, TOKEN_COUNTS_SCHEMA
    )


class SumTree:
    """Segment tree of character and token counts. Node ``i`` is the sum of nodes ``2 * i`` and ``2 * i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SumTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def read(cls, serialised: bytes) -> "SumTree":
        return cls(np.frombuffer(serialised, "<i4").reshape(-1, 2).copy())

    def total(self, metric: int) -> int:
        return self.nodes.item(1, metric)

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character nearest to ``offset``."""
        offset = max(0, min(offset, self.total(CHARS) - 1))
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + (left_chars := self.nodes.item(node, CHARS)):
                node, start = node + 1, start + left_chars
        return node - self.width, start, start + self.nodes.item(node, CHARS)

    def replace(self, first: int, last: int, prefix_sums: np.ndarray) -> "SumTree":
        """Replace the contents of leaves ``first`` to ``last`` inclusive with the chunks given by ``prefix_sums``."""
        num_chunks = len(prefix_sums) - 1
        num_leaves = last - first + 1
        if num_chunks > num_leaves * MAX_LEAF_CHUNKS:
            before = self.nodes[self.width :][:first]
            after = self.nodes[self.width :][last + 1 :]
            return self.over(
                np.vstack(
                    [before, _leaf_counts(prefix_sums), after[after[:, CHARS] > 0]]
                )
            )
        heights = np.arange(self.width.bit_length())
        for i in range(num_leaves):
            node = self.width + first + i
            leaf = (
                prefix_sums[num_chunks * (i + 1) // num_leaves]
                - prefix_sums[num_chunks * i // num_leaves]
            )
            self.nodes[node >> heights] += leaf - self.nodes[node]
        return self


@dataclass
class _EditRegion:
    """A contiguous range of affected leaves, with its span in the original text and the edits that apply to it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _edit_batch(batch: pa.RecordBatch, tokenizer: BytePairTokenizer) -> pa.RecordBatch:
    initial_sums = _cumulative_counts(
        batch["text"].filter(batch["tree"].is_null()), tokenizer
    )
    trees = [
        SumTree.read(tree) if tree else SumTree.over(_leaf_counts(next(initial_sums)))
        for tree in batch["tree"].to_pylist()
    ]
    texts = batch["text"].to_pylist()
    regions_by_row = [
        _find_affected_regions(*document)
        for document in zip(texts, trees, batch["edits"].to_pylist())
    ]
    edited_spans = [
        [_apply_edits(text, r.start, r.end, r.edits) for r in regions]
        for text, regions in zip(texts, regions_by_row)
    ]
    updated_sums = _cumulative_counts(
        pa.array([span for spans in edited_spans for span in spans], pa.string()),
        tokenizer,
    )

    previous_tokens = [tree.total(TOKENS) for tree in trees]
    for row, regions in enumerate(regions_by_row):
        # Process right to left so that new leaves don't shift the indices of those still to be replaced.
        for region, prefix_sums in reversed(
            list(zip(regions, islice(updated_sums, len(regions))))
        ):
            trees[row] = trees[row].replace(region.first, region.last, prefix_sums)
        texts[row] = _apply_edits(
            texts[row],
            0,
            len(texts[row]),
            [edit for region in regions for edit in region.edits],
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            "tree": pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
            "n_tokens": pa.array([tree.total(TOKENS) for tree in trees], pa.int64()),
            "previous_tokens": pa.array(previous_tokens, pa.int64()),
            "recoded_chars": pa.array(
                [sum(map(len, spans)) for spans in edited_spans], pa.int64()
            ),
        }
    )


def _find_affected_regions(
    text: str, tree: SumTree, edits: list[dict | None] | None
) -> list[_EditRegion]:
    if tree.total(CHARS) != len(text):
        raise ValueError(
            "a stored tree does not belong to its text; set it to null to have it rebuilt"
        )
    regions, end = [], 0
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        first, region_start, _ = tree.locate(start - 1)
        last, _, region_end = tree.locate(end)
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, last, region_start, region_end))
        regions[-1].last, regions[-1].end = last, region_end
        regions[-1].edits.append((start, end, edit["replacement"] or ""))
    return regions


def _apply_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    pieces = []
    for edit_start, edit_end, replacement in edits:
        pieces += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*pieces, text[start:end]])


def _cumulative_counts(
    texts: pa.Array, tokenizer: BytePairTokenizer
) -> Iterator[np.ndarray]:
    """Return the cumulative character and token counts at each text's chunk boundaries."""
    chunks, chunk_offsets = _split_into_short_chunks(texts, tokenizer)
    sizes = pc.utf8_length(chunks), pc.list_value_length(
        tokenizer.encode_chunks(chunks)
    )
    prefix_sums = np.column_stack(
        [lengths_to_offsets(size.to_numpy()) for size in sizes]
    )
    return (prefix_sums[start : end + 1] for start, end in pairwise(chunk_offsets))


def _split_into_short_chunks(
    texts: pa.Array, tokenizer: BytePairTokenizer
) -> tuple[pa.Array, np.ndarray]:
    """Split texts like :func:`split_into_chunks`, but also split Chinese, lists and other text with few spaces."""
    chunks, chunk_offsets = split_into_chunks(texts)
    data, byte_offsets = to_byte_buffer(chunks)
    long_indices = np.flatnonzero(np.diff(byte_offsets) > LONG_CHUNK_BYTES)
    if not len(long_indices) or not (
        delimiters := "".join(filter(tokenizer.ends_words_at, WORD_DELIMITERS))
    ):
        return chunks, chunk_offsets
    word_end_regex = re.compile(rf"\w(?=[{re.escape(delimiters)}])")
    extra_offsets = []
    for start, chunk in zip(
        byte_offsets[long_indices].tolist(), chunks.take(long_indices).to_pylist()
    ):
        ends = [
            0,
            *(
                match.end()
                for match in word_end_regex.finditer(chunk)
                if _is_stable_word_character(match[0])
            ),
        ]
        extra_offsets += accumulate(
            (len(chunk[a:b].encode()) for a, b in pairwise(ends)), initial=start
        )
    merged_offsets = np.union1d(byte_offsets, extra_offsets)
    return from_byte_buffer(data, merged_offsets), np.searchsorted(
        merged_offsets, byte_offsets[chunk_offsets]
    )


def _is_stable_word_character(character: str) -> bool:
    """Return whether the character is alphanumeric in old and new Unicode versions, and after normalisation."""
    is_legacy_alnum = unicodedata.ucd_3_2_0.category(character) in (
        "Lu",
        "Ll",
        "Lo",
        "Nd",
    )
    return (
        is_legacy_alnum and unicodedata.normalize("NFKC", character).lower().isalnum()
    )


def _leaf_counts(prefix_sums: np.ndarray) -> np.ndarray:
    bounds = np.vstack([prefix_sums[:-1:LEAF_CHUNKS], prefix_sums[-1]])
    return bounds[1:] - bounds[:-1]
