"""Extract terms from text: lowercased words and their prefix stems, written like ``idio*``.

Harmless texts tend to use a loaded word in passing, while abusive ones repeat it. A stem that occurs several
times in a text therefore also yields a separate repeated-stem term, written like ``idiot**``.
"""

import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.llm.arrays import to_byte_buffer, from_byte_buffer, iter_text_slices

STEM_LENGTHS = (4, 5, 6, 7)
INSISTENT_STEM_LENGTH, INSISTENT_TIMES = 5, 3
# Size of the bitmap that filters out most terms before the lexicon join. It does not affect results.
SCREEN_BITS = 1 << 24

_ASCII_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)), np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"


def iter_term_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch for term extraction, then release unused Arrow memory.

    Arrow would otherwise retain that memory, and Spark keeps idle Python workers alive for the rest of the session.
    """
    yield from iter_text_slices(texts)
    pa.default_memory_pool().release_unused()


def term_occurrences(
    texts: pa.Array,
    vocabulary: pa.Array | None = None,
    screen: Callable[[pa.Array], pa.Array] = lambda terms: terms,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices and term IDs of distinct (row, term) pairs, sorted by row, and the vocabulary.

    If no ``vocabulary`` is given, it is built from all terms that pass the ``screen`` filter.
    """
    data, offsets = to_byte_buffer(texts)
    tokens = pc.utf8_split_whitespace(
        from_byte_buffer(_PUNCTUATION_TO_SPACE[data], offsets)
    )
    rows = pc.list_parent_indices(tokens).to_numpy()
    encoded_tokens = tokens.flatten().dictionary_encode()

    words = pc.utf8_trim(pc.utf8_lower(encoded_tokens.dictionary), _UNICODE_PUNCTUATION)
    lengths = pc.utf8_length(words)

    def extract_stems(length: int, suffix: str) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), suffix, ""
        )
        return pc.if_else(pc.greater_equal(lengths, length), stems, None)

    forms = [
        (pc.if_else(pc.greater(lengths, 0), words, None), 1),
        *((extract_stems(n, "*"), 1) for n in STEM_LENGTHS),
    ]
    forms.append((extract_stems(INSISTENT_STEM_LENGTH, "**"), INSISTENT_TIMES))
    if vocabulary is None:
        vocabulary = screen(
            pa.concat_arrays([form for form, _ in forms]).drop_null().unique()
        )

    matches = []
    for form, min_count in forms:
        term_ids = (
            pc.index_in(form, vocabulary)
            .fill_null(-1)
            .to_numpy()[encoded_tokens.indices.to_numpy()]
        )
        pairs = np.sort(rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
        run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        matches.append(
            pairs[run_starts[np.diff(run_starts, append=len(pairs)) >= min_count]]
        )
    pairs = np.sort(np.concatenate(matches))
    return pairs >> 32, pairs & 0xFFFFFFFF, vocabulary


def match_lexicon_terms(docs: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Join each document's ``key`` to the ``lexicon`` row of each ``term`` in its text. The lexicon can be any size."""
    num_bits = SCREEN_BITS
    bit_index = F.crc32(F.col("term").cast("binary")) % num_bits
    bitmap = np.zeros(num_bits // 64, np.int64)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    for word_index, word_bits in (
        lexicon.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).collect()
    ):
        bitmap[word_index] = word_bits

    def prefilter_terms(terms: pa.Array) -> pa.Array:
        bit_indices = (
            np.fromiter(
                map(zlib.crc32, terms.cast(pa.binary()).to_numpy(zero_copy_only=False)),
                np.int64,
            )
            % num_bits
        )
        return terms.filter(bitmap[bit_indices // 64] >> bit_indices % 64 & 1 == 1)

    def extract_candidate_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_term_slices(batch["text"]):
                rows, term_ids, terms = term_occurrences(
                    batch["text"][row_slice], screen=prefilter_terms
                )
                yield pa.record_batch(
                    {
                        key: batch[key][row_slice].take(rows),
                        "term": terms.take(term_ids),
                    }
                )

    output_schema = docs.select(key, F.col("text").alias("term")).schema
    return (
        docs.select(key, "text")
        .mapInArrow(extract_candidate_terms, output_schema)
        .join(lexicon, "term")
    )


def count_terms(
    docs: DataFrame, get_labels: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return each ``term`` with its document frequency (``documents``) and the sum of their labels (``positives``).

    Counts are pre-aggregated within each task, so a word that appears in every document does not become a hot key.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_term_slices(batch["text"]):
                rows, term_ids, terms = term_occurrences(batch["text"][row_slice])
                doc_counts = np.bincount(term_ids, minlength=len(terms))
                positives = np.bincount(
                    term_ids, get_labels(batch[row_slice])[rows], len(terms)
                ).astype(float)
                term_counts = pa.record_batch(
                    {"term": terms, "documents": doc_counts, "positives": positives}
                )
                yield term_counts.filter(doc_counts > 0)

    partial_counts = docs.mapInArrow(
        count_partition_terms, "term string, documents long, positives double"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("positives").alias("positives")
    )
