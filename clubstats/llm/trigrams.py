"""A trigram index and Boolean queries for finding the documents that a regular expression could match.

Query construction follows Cox, "Regular expression matching with a trigram index" (2012). A trigram is three UTF-8
bytes, with A to Z lowercased, packed into one integer. Queries may return false positives, but never false negatives.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    run_offsets,
    iter_text_slices,
)
from clubstats.llm.documents import sanitise_text

INDEX_SCHEMA = "segment long, trigram int, keys array<long>"
# Subpatterns that match more strings than this are not enumerated, which can only add candidates.
MAX_SPELLINGS = 12

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of ``parts``, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset["Query | int"]

    @property
    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams if isinstance(part, Query) else {part}
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())

# Result of analysing a subpattern: the exact set of strings it can match, or a query that every match satisfies.
MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return a query satisfied by every text that matches ``pattern`` under ``re.ASCII``. May be :data:`MATCH_ALL`."""
    return _to_query(_analyze_concatenation(syntax.parse(pattern, re.ASCII)))


def document_key() -> Column:
    """Return the document's index key. On a hash collision, both documents are candidates whenever either is."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitise_text())


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build posting lists over the full texts for the given trigrams, or all by default. Null texts have no postings.

    Each list covers one segment, a bounded run of documents, so a common trigram does not become a hot key.
    No shuffle is needed. A stored index of all trigrams can be reused for any pattern.
    """
    selection = slice(None) if trigrams is None else np.array(list(trigrams), np.int64)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(1 << 24, bool)
        trigram_mask[selection] = True
        for batch in filter(len, batches):
            yield from (
                _build_posting_lists(batch[row_slice], trigram_mask)
                for row_slice in iter_text_slices(batch["text"])
            )

    keyed_docs = docs.select(
        document_key(), sanitise_text(), F.monotonically_increasing_id()
    )
    return keyed_docs.toDF("key", "text", "row").mapInArrow(
        index_partition, INDEX_SCHEMA
    )


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return the ``key`` of each document that satisfies any of ``queries``, with the matching query IDs as ``met``."""

    def get_postings(part: Query | int) -> Column:
        if isinstance(part, Query):
            return reduce(
                F.array_intersect if part.needs_all else F.array_union,
                map(get_postings, part.parts),
            )
        return F.coalesce(F.try_element_at("lists", F.lit(part)), F.array())

    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    posting_lists = F.map_from_entries(
        F.collect_list(F.struct("trigram", "keys"))
    ).alias("lists")
    segments = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(posting_lists)
    )
    keys_by_query = F.create_map(
        *(
            expr
            for query_id, query in queries.items()
            for expr in (F.lit(query_id), get_postings(query))
        )
    )
    matches = segments.select(
        F.explode_outer(keys_by_query.cast("map<int, array<long>>")).alias(
            "number", "keys"
        )
    )
    return (
        matches.select("number", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.collect_set("number").alias("met"))
    )


def _build_posting_lists(
    docs: pa.RecordBatch, trigram_mask: np.ndarray
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(docs["text"])
    lowercased = _LOWERCASE_TABLE[data].astype(np.int32)
    trigrams = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
    positions = np.flatnonzero(trigram_mask[trigrams])
    rows = np.searchsorted(offsets, positions, side="right") - 1
    pairs = np.sort(
        (trigrams[positions].astype(np.int64) << 32 | rows)[
            positions + 3 <= offsets[rows + 1]
        ]
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    list_offsets = run_offsets(pairs >> 32)
    keys = to_list_array(docs["key"].take(pairs & 0xFFFFFFFF), list_offsets)
    columns = [
        pa.repeat(docs["row"][0], len(keys)),
        (pairs[list_offsets[:-1]] >> 32).astype(np.int32),
        keys,
    ]
    return pa.record_batch(columns, ["segment", "trigram", "keys"])


def _and_queries(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _or_queries(queries: Iterable[Query]) -> Query:
    operands = frozenset(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in operands
        else next(iter(operands)) if len(operands) == 1 else Query(False, operands)
    )


def _to_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in known
    )
    return _or_queries(Query(True, trigrams) for trigrams in trigram_sets)


def _analyze_concatenation(nodes: Iterable[tuple]) -> MatchInfo:
    """Expand runs of nodes into sets of up to ``MAX_SPELLINGS`` exact strings, and require one match from each set."""
    clauses, exact_set = [], {b""}
    for info in (
        info for opcode, argument in nodes for info in _analyze_node(opcode, argument)
    ):
        if isinstance(info, Query):
            clauses, exact_set = [*clauses, _to_query(exact_set), info], {b""}
            continue
        if len(exact_set) * len(info) > MAX_SPELLINGS:
            clauses, exact_set = [*clauses, _to_query(exact_set)], {b""}
        exact_set = {prefix + suffix for prefix in exact_set for suffix in info}
    return _and_queries([*clauses, _to_query(exact_set)]) if clauses else exact_set


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact_set := set().union(*branches)) <= MAX_SPELLINGS
    ):
        return exact_set
    return _or_queries(map(_to_query, branches))


def _analyze_node(opcode: int, argument) -> list[MatchInfo]:
    """Return the match info for each consecutive part of a regex parse tree node."""
    if opcode is syntax.LITERAL:
        return [{chr(argument).encode(errors="surrogatepass").lower()}]
    if opcode is syntax.RANGE and argument[1] - argument[0] < MAX_SPELLINGS:
        return _analyze_node(
            syntax.IN,
            [(syntax.LITERAL, code) for code in range(argument[0], argument[1] + 1)],
        )
    if opcode is syntax.IN:
        return [
            _analyze_alternation(
                [_analyze_concatenation([member]) for member in argument]
            )
        ]
    if opcode is syntax.BRANCH:
        return [
            _analyze_alternation(
                [_analyze_concatenation(branch) for branch in argument[1]]
            )
        ]
    # Skip groups with the Unicode flag, where non-ASCII letters can match case-insensitively.
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return [_analyze_concatenation(argument[-1])]
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    if opcode in _REPEAT_OPCODES:
        min_repeats = argument[0]
        max_repeats = argument[1]
        inner = _analyze_concatenation(argument[2])
        if (min_repeats, max_repeats) == (0, 1):
            return [_analyze_alternation([inner, {b""}])]
        # Repetitions beyond the third produce no new trigrams.
        copies = [inner] * min(min_repeats, 3)
        return copies if max_repeats == len(copies) else [*copies, MATCH_ALL, *copies]
    return [MATCH_ALL]
