"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of input bytes a task processes at a time. A slice may exceed this by one row.
SLICE_BYTES = 4 << 20


def iter_row_slices(
    row_bytes: np.ndarray, target_bytes: int | None = None
) -> Iterator[slice]:
    """Split a batch into row slices by byte size so that memory usage is independent of Spark's batch size."""
    slice_ids = np.cumsum(row_bytes, dtype=np.int64) // (target_bytes or SLICE_BYTES)
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(row_bytes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_slices(
    texts: pa.Array, target_bytes: int | None = None
) -> Iterator[slice]:
    return iter_row_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the value offsets into that buffer."""
    values = texts.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_group_batches(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the numeric ``key`` columns into one batch per key. Each group must fit in memory."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key]
            for start, end in pairwise(run_offsets(*columns)):
                yield [values[start] for values in columns], batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def translate_and_split(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Map the bytes of each text through ``translation_table`` and split on spaces.

    Returns all tokens in order as a dictionary-encoded array, and the token count for each text.
    """
    data, offsets = to_byte_buffer(texts)
    translated = data.tobytes().translate(translation_table)
    in_token = np.frombuffer(b"".join([b" ", translated, b" "]), np.uint8) != ord(" ")
    is_boundary = in_token[1:] != in_token[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_token[1:])
    ends = np.flatnonzero(is_boundary & in_token[:-1])
    tokens = from_byte_buffer(
        translated.translate(None, b" "), lengths_to_offsets(ends - starts), pa.binary()
    )
    return tokens.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))
