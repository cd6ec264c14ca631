"""Word hashes and k-mer seeds for detecting duplicate passages in documents."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    translate_and_split,
    iter_text_slices,
)

CODE_DTYPE = np.dtype("<u4")
_PUNCTUATION = string.punctuation.encode()
_WORD_BYTE_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
)
# Any large odd number works as the base.
_HASH_BASE = 0x9E3779B97F4A7C15

Seeds = tuple[np.ndarray, np.ndarray, np.ndarray]


def word_codes(text: Column) -> Column:
    """Hash each word and pack the hashes into a binary value.

    ASCII case is ignored, as is surrounding punctuation unless the word consists only of punctuation.
    """

    @F.arrow_udf("binary")
    def encode_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [codes.tobytes() for codes in _iter_word_codes(texts)], pa.binary()
        )

    return encode_words(text.cast("binary"))


def unpack_word_codes(codes: pa.Array) -> list[np.ndarray]:
    """Unpack the :func:`word_codes` of each row into a NumPy array."""
    return [
        np.frombuffer(packed, CODE_DTYPE)
        for packed in codes.to_numpy(zero_copy_only=False)
    ]


def minimizers(words: Column, kmer_length: int, window: int) -> Column:
    """Return the k-mers of the encoded ``words`` that have the minimum hash among ``window`` consecutive k-mers.

    Identical passages of ``kmer_length + window - 1`` words always share a minimizer. Each result has the hash
    ``seed``, the start position ``at``, and the number of ``windows`` that selected it.
    """

    def select_minimizers(codes: np.ndarray) -> Seeds:
        hashes = _hash_kmers(codes, kmer_length)
        window_counts = np.bincount(_find_window_minima(hashes, window)[1])
        positions = np.flatnonzero(window_counts)
        return hashes[positions], positions, window_counts[positions]

    return _apply_seed_finder(select_minimizers, words)


def find_span_seeds(
    words: Column, positions: Column, span_length: int, kmer_length: int, window: int
) -> Column:
    """Return a seed for each span of ``span_length`` words whose :func:`minimizers` are all at ``positions``."""

    def enumerate_spans(codes: np.ndarray, allowed_positions: pa.Scalar) -> Seeds:
        hashes = _hash_kmers(codes, span_length)
        windows_per_span = span_length - kmer_length - window + 2
        window_starts, min_positions = _find_window_minima(
            _hash_kmers(codes, kmer_length), window
        )
        cumulative_misses = lengths_to_offsets(
            np.bincount(
                window_starts[
                    ~np.isin(min_positions, allowed_positions.values.to_numpy())
                ],
                minlength=len(codes),
            )
        )
        span_starts = np.flatnonzero(
            cumulative_misses[windows_per_span:][: len(hashes)]
            == cumulative_misses[: len(hashes)]
        )
        return hashes[span_starts], span_starts, np.ones_like(span_starts)

    return _apply_seed_finder(enumerate_spans, words, positions)


def _apply_seed_finder(
    find_seeds: Callable[..., Seeds], words: Column, *extra_cols: Column
) -> Column:
    @F.arrow_udf("array<struct<seed: long, at: int, windows: int>>")
    def list_seeds(*columns: pa.Array) -> pa.Array:
        hashes, positions, window_counts = zip(
            *map(find_seeds, unpack_word_codes(columns[0]), *columns[1:])
        )
        fields = [
            np.concatenate(hashes).view(np.int64),
            *(
                np.concatenate(arrays, dtype=np.int32)
                for arrays in (positions, window_counts)
            ),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["seed", "at", "windows"]),
            lengths_to_offsets(list(map(len, positions))),
        )

    # Marked non-deterministic only to stop Spark from re-evaluating the UDF to check whether the array is empty.
    return list_seeds.asNondeterministic()(words, *extra_cols)


def _hash_kmers(codes: np.ndarray, kmer_length: int) -> np.ndarray:
    """Compute a polynomial hash of each k-mer."""
    if len(codes) < kmer_length:
        return np.empty(0, np.uint64)
    return np.correlate(
        codes.astype(np.uint64), np.cumprod(np.full(kmer_length, _HASH_BASE, np.uint64))
    )


def _find_window_minima(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's start and the position of its minimum hash, with one pair per tied minimum."""
    num_windows = max(len(hashes) - window + 1, 0)
    windows = np.ndarray(
        (window, num_windows), hashes.dtype, hashes, strides=(hashes.itemsize,) * 2
    )
    offsets, starts = np.divmod(
        np.flatnonzero(windows == windows.min(axis=0)), max(num_windows, 1)
    )
    return starts, starts + offsets


def _iter_word_codes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word codes of each text, hashing each distinct word only once per slice of texts."""
    for row_slice in iter_text_slices(texts):
        words, lengths = translate_and_split(texts[row_slice], _WORD_BYTE_TABLE)
        stripped_words = [
            word.strip(_PUNCTUATION) or word
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        codes = np.fromiter(map(xxhash.xxh32_intdigest, stripped_words), CODE_DTYPE)[
            words.indices.to_numpy()
        ]
        yield from (
            codes[start:end]
            for start, end in pairwise(lengths_to_offsets(lengths).tolist())
        )
