"""Exact top-k BM25 search with integer scores: term-at-a-time on short lists, document-at-a-time on long ones.

The inverted index has one posting list per term and *segment*, a size-bounded run of documents, so a term that
occurs in every document does not become a hot key. Spark aggregates the corpus statistics and sends the lists
needed by a block of queries to one task per segment. Each task follows Fontoura et al., "Evaluation strategies
for top-k queries over memory-resident inverted indexes" (2011):

1. Sum a query's short lists into accumulators. The k-th highest score is the initial threshold.
2. Treat the accumulators as one more posting list, with their maximum as its upper bound.
3. Run MaxScore over this list and the long ones, skipping documents whose upper bound is below the threshold.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubstats.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    iter_text_slices,
    iter_group_batches,
)
from clubstats.llm.documents import lower_ascii, sanitise_text
from clubstats.sources.storage import stage

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term whose list holds every document that has terms, with their lengths in ``counts`` and their ``doc_ids``.
ANY_TERM = ""
INDEX_SCHEMA = (
    "segment long, term string, docs array<int>, counts array<int>, doc_ids array<long>"
)

SEGMENT_BYTES = 8 << 20
TERMS_PER_BLOCK = 100_000

# Maps term bytes to their lowercase form and separator bytes to 0.
_TERM_BYTE_TABLE = np.array(
    [
        ord(bytes([n]).lower()) if n > 127 or bytes([n]).isalnum() else 0
        for n in range(256)
    ],
    "u1",
)

# (score, negated document id), so that the greater tuple ranks first.
Hit = tuple[int, float]


@dataclass(frozen=True)
class RankingConfig:
    """Ranking parameters: the number of results (``top``), and BM25's k1 in tenths and b in percent.

    A posting list is short if it covers at most the fraction ``short_share`` of its segment. This setting never
    affects the results.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    short_share: float = 0.1

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1 not negative, and b from 0 to 100 percent"
            )


class PostingList(NamedTuple):
    """Sorted ``docs`` ending in an infinity sentinel. Each scores ``factor`` times its impact, at most ``bound``."""

    bound: int
    factor: int
    docs: list[float]
    impacts: list[int]


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the inverted index, lowercasing ASCII letters. No shuffle is needed, and the result can be persisted.

    Every row, including duplicates, is indexed in full as one document. Null texts and texts without terms are
    skipped. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in iter_text_slices(batch["text"], segment_bytes):
                yield from _build_segment_postings(
                    batch[row_slice].sort_by("doc_id"), batch["row"][row_slice.start]
                )

    rows = docs.select(
        F.col("doc_id").cast("long"), sanitise_text(), F.monotonically_increasing_id()
    )
    return rows.toDF("doc_id", "text", "row").mapInArrow(index_partition, INDEX_SCHEMA)


def rank_documents(
    index: DataFrame,
    queries: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top hits for each query (``item_id``, ``text``).

    With N documents and L terms in total, a term with document frequency df has the IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))). Each occurrence of the term in a query adds this weight times its BM25
    term frequency saturation in millionths, rounded down.

    Only positive scores are returned, so a null or empty query, or an empty index, gives no rows. Ties are broken
    by ascending ``doc_id``, nulls last. The distinct texts of one ``item_id``, even a null one, form a single query.
    """
    query_terms = stage(_count_query_terms(queries))
    block = F.pmod(
        F.xxhash64("item_id"), F.lit(query_terms.count() // terms_per_block + 1)
    )
    term_queries = F.collect_list(F.struct("item_id", "repeats")).alias("askers")
    block_terms = query_terms.groupBy(block.alias("block"), "term").agg(term_queries)
    required_terms = stage(
        block_terms.union(
            block_terms.select("block", F.lit(ANY_TERM), F.array()).distinct()
        )
    )

    posting_lists = stage(index.join(required_terms, "term", "left_semi"))
    doc_lengths = posting_lists.filter(F.col("term") == ANY_TERM).select(
        F.explode("counts").alias("terms")
    )
    num_docs, total_terms = doc_lengths.agg(F.count("*"), F.sum("terms")).first()
    idf = F.floor(
        1000 * F.log(F.lit(2.0 * num_docs + 2) / (2 * F.sum(F.size("docs")) + 1))
    )
    weighted_terms = required_terms.join(
        posting_lists.groupBy("term").agg(idf.alias("weight")), "term"
    )
    scoring_terms = stage(
        weighted_terms.filter((F.col("weight") > 0) | (F.col("term") == ANY_TERM))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segments in groupby(
            iter_group_batches(batches, "block", "segment"),
            lambda batch: batch["block"][0],
        ):
            # Hits, and therefore thresholds, carry over between segments within a task.
            top_hits: dict[int | None, list[Hit]] = defaultdict(list)
            for segment in segments:
                _search_segment(segment, top_hits, ranking, num_docs, total_terms)
            yield _hits_to_batch(top_hits)

    partitioned = (
        posting_lists.join(scoring_terms, "term")
        .repartition("block", "segment")
        .sortWithinPartitions("block", "segment", "term")
    )
    hits = partitioned.mapInArrow(
        search_partition, "item_id long, doc_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= ranking.top
    )


def max_score_search(
    posting_lists: Sequence[PostingList],
    threshold: int,
    hits: list[Hit],
    top_k: int,
    tie_breakers: Sequence[float],
) -> int:
    """Update the top-k heap ``hits`` with documents that reach ``threshold``, and return the number visited.

    Lists whose upper bounds sum to less than the threshold are non-essential and generate no candidates. They are
    only probed, by binary search, for candidates from the essential lists that can still reach the threshold.
    The threshold rises as better hits are found.
    """
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    cursors = [0] * len(posting_lists)
    visited = 0
    while (first_essential := bisect_left(cumulative_bounds, threshold)) < len(
        posting_lists
    ):
        doc = min(
            [
                posting_lists[i].docs[cursors[i]]
                for i in range(first_essential, len(posting_lists))
            ]
        )
        if doc == math.inf:
            break
        score, visited = 0, visited + 1
        for i in reversed(range(len(posting_lists))):
            if i < first_essential and score + cumulative_bounds[i] < threshold:
                break
            _, factor, docs, impacts = posting_lists[i]
            cursors[i] = position = bisect_left(docs, doc, cursors[i])
            if docs[position] == doc:
                score += factor * impacts[position]
                cursors[i] += 1
        if score >= threshold:
            (heapq.heappush if len(hits) < top_k else heapq.heappushpop)(
                hits, (score, tie_breakers[doc])
            )
            threshold = max(threshold, hits[0][0]) if len(hits) == top_k else threshold
    return visited


def _count_query_terms(queries: DataFrame) -> DataFrame:
    texts = queries.select(
        F.col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    term = F.explode(
        F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TERM_PATTERN), 0)
    )
    return (
        texts.select("item_id", term.alias("term"))
        .groupBy("item_id", "term")
        .agg(F.count("*").alias("repeats"))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the terms of all texts as one flat array, and the term count of each text."""
    data, offsets = to_byte_buffer(texts)
    delimited = np.insert(_TERM_BYTE_TABLE[data], offsets, 0)
    is_term_byte = delimited != 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    terms = from_byte_buffer(
        delimited[is_term_byte], lengths_to_offsets(boundaries[1::2] - boundaries[::2])
    )
    return terms.dictionary_encode(), np.diff(
        np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))
    )


def _build_segment_postings(
    docs: pa.RecordBatch, segment: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows of one segment, numbering its documents in ``doc_id`` order."""

    def make_batch(
        terms: pa.Array,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
        doc_ids: pa.Array,
    ):
        postings = (
            to_list_array(values.astype(np.int32), offsets)
            for values in (doc_indices, counts)
        )
        columns = [pa.repeat(segment, len(terms)), terms, *postings, doc_ids]
        return pa.record_batch(
            columns, ["segment", "term", "docs", "counts", "doc_ids"]
        )

    terms, doc_lengths = _tokenize(docs["text"])
    doc_ids = docs["doc_id"].filter(doc_lengths > 0)
    doc_lengths = doc_lengths[doc_lengths > 0]
    if not len(doc_ids):
        return
    doc_indices = np.arange(len(doc_ids))
    segment_offsets = lengths_to_offsets([len(doc_ids)])
    yield make_batch(
        pa.array([ANY_TERM]),
        segment_offsets,
        doc_indices,
        doc_lengths,
        to_list_array(doc_ids, segment_offsets),
    )

    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | np.repeat(doc_indices, doc_lengths)
    )
    pair_offsets = run_offsets(occurrences)
    term_doc_pairs = occurrences[pair_offsets[:-1]]
    null_ids = pa.nulls(len(terms.dictionary), pa.list_(pa.int64()))
    yield make_batch(
        terms.dictionary,
        run_offsets(term_doc_pairs >> 32),
        term_doc_pairs & 0xFFFFFFFF,
        np.diff(pair_offsets),
        null_ids,
    )


def _search_segment(
    batch: pa.RecordBatch,
    top_hits: dict[int | None, list[Hit]],
    ranking: RankingConfig,
    num_docs: int,
    total_terms: int,
) -> None:
    """Update ``top_hits`` from one segment's posting lists. The first row of ``batch`` must be :data:`ANY_TERM`."""
    offsets = batch["docs"].offsets.to_numpy()
    offsets = (offsets - offsets[0]).tolist()
    top_k = ranking.top
    b = ranking.b_percent
    docs, counts = (
        batch[name].flatten().to_numpy().astype(np.int64) for name in ("docs", "counts")
    )
    tie_breakers = [
        -math.inf if doc_id is None else -doc_id
        for doc_id in batch["doc_ids"][0].as_py()
    ]
    norms = np.array(
        [
            100 - b + b * doc_length * num_docs // total_terms
            for doc_length in counts[: len(tie_breakers)].tolist()
        ]
    )
    impacts = (
        1_000_000_000 * counts // (1000 * counts + ranking.k1_tenths * norms[docs])
    )

    short_lists = defaultdict(list)
    long_lists = defaultdict(list)
    for row, (weight, term_queries) in enumerate(
        zip(batch["weight"].to_pylist(), batch["askers"].to_pylist())
    ):
        span = slice(offsets[row], offsets[row + 1])
        if span.stop - span.start <= ranking.short_share * len(tie_breakers):
            for query in term_queries:
                short_lists[query["item_id"]].append((weight * query["repeats"], span))
        elif term_queries:
            max_impact = int(impacts[span].max())
            docs_and_impacts = (
                [*docs[span].tolist(), math.inf],
                impacts[span].tolist(),
            )
            for query in term_queries:
                factor = weight * query["repeats"]
                long_lists[query["item_id"]].append(
                    PostingList(factor * max_impact, factor, *docs_and_impacts)
                )

    for item_id in short_lists.keys() | long_lists.keys():
        partial_scores = np.zeros(len(tie_breakers), np.int64)
        hits = top_hits[item_id]
        for factor, span in short_lists[item_id]:
            partial_scores[docs[span]] += factor * impacts[span]
        kth_score = (
            int(np.partition(partial_scores, -top_k)[-top_k])
            if len(partial_scores) >= top_k
            else 0
        )
        threshold = max(1, kth_score, hits[0][0] if len(hits) == top_k else 0)
        candidates = np.flatnonzero(
            partial_scores
            >= max(
                1, threshold - sum(postings.bound for postings in long_lists[item_id])
            )
        )
        accumulator_list = PostingList(
            int(partial_scores.max()),
            1,
            [*candidates.tolist(), math.inf],
            partial_scores[candidates].tolist(),
        )
        max_score_search(
            [accumulator_list, *long_lists[item_id]],
            threshold,
            hits,
            top_k,
            tie_breakers,
        )


def _hits_to_batch(top_hits: dict[int | None, list[Hit]]) -> pa.RecordBatch:
    rows = [
        (item_id, None if math.isinf(negated_id) else -negated_id, score)
        for item_id, hits in top_hits.items()
        for score, negated_id in hits
    ]
    row_type = pa.struct(dict.fromkeys(("item_id", "doc_id", "score"), pa.int64()))
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
