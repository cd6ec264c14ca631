"""Byte-level BPE encoding and decoding of documents, without a shuffle.

Each task splits its texts into *chunks* at pre-token boundaries and encodes each distinct chunk once.
Normalisation and pre-tokenisation follow the tokenizer file and are run by the ``tokenizers`` package, so
that the Unicode tables match. The merges are applied by :mod:`clubstats.llm.merge_trees`.

Token ids are stored as contiguous little-endian unsigned 32-bit integers, which training loaders can memory-map.
"""

import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clubstats.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from clubstats.llm.documents import sanitise_text
from clubstats.llm.merge_trees import Merges, merge_words

TOKEN_ID_DTYPE = np.dtype("<u4")
# Size limit of the per-task cache of chunks and their token ids. Entries are never evicted.
MEMORY_BYTES = 32 << 20
# The cache is stored in pages of about this size, so an append copies at most one page.
PAGE_BYTES = 1 << 20
# Encoding and decoding need tens of times the text size in memory, so tasks process this much at a time, plus one row.
CODEC_SLICE_BYTES = 512 << 10

# Byte-level vocabularies represent these bytes as their Latin-1 characters, and the rest as U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file.

    Added tokens are recognised in the input. No special tokens are inserted, and there is no truncation or
    padding. Raises ``ValueError`` if the file configures anything other than plain byte-level BPE.
    """

    def __init__(self, path: str):
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        config = json.loads(hf_tokenizer.to_str())
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if not (_is_plain_byte_level(config) and self._splits_at_spaces()):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer that splits at spaces"
            )

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        self._merges = Merges.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in config["model"]["merges"]]
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(_CHAR_TO_BYTE)) + 1), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )

        # Without a decoder, tokens are emitted verbatim and separated by spaces.
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._pages = [
            pa.record_batch(
                {
                    "chunk": pa.array([], pa.string()),
                    "ids": pa.array([], pa.list_(pa.int32())),
                }
            )
        ]

    @classmethod
    def named(cls, name: str, directory: str | None = None) -> "BytePairTokenizer":
        """Load the file ``name`` from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(os.path.join(directory or os.environ["TOKENIZER_DIR"], name))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, chunk_offsets = split_into_chunks(texts)
        ids = self.encode_chunks(chunks)
        return to_list_array(ids.values, ids.offsets.to_numpy()[chunk_offsets])

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk from :func:`split_into_chunks`."""
        distinct = chunks.dictionary_encode()
        cache = pa.Table.from_batches(self._pages)
        # Arrow rehashes the second argument on every call, so pass the small set of current chunks there.
        match_indices = pc.index_in(cache["chunk"], distinct.dictionary)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct.dictionary)), hits)
        new_chunks = distinct.dictionary.take(misses)
        new_ids = self._encode_anew(new_chunks)
        if cache.nbytes + new_chunks.nbytes + new_ids.nbytes <= MEMORY_BYTES:
            self._remember(pa.record_batch([new_chunks, new_ids], cache.schema))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            distinct.indices
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._spellings.take(
            np.minimum(ids.values.to_numpy(), len(self._spellings) - 1)
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes.drop_null(), valid_offsets[ids.offsets.to_numpy()]
            ),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def ends_words_at(self, delimiter: str) -> bool:
        """Return whether splitting a text between a letter or digit and ``delimiter`` preserves its tokens."""
        samples = [
            (word, delimiter + rest)
            for word in ("It's", "12", "字")
            for rest in ("", "a", "3", " ", delimiter)
        ]
        is_boundary = all(
            self._pre_tokens(a + b) == self._pre_tokens(a) + self._pre_tokens(b)
            for a, b in samples
        )
        return is_boundary and not any(delimiter in token for token in self._added)

    def _remember(self, entries: pa.RecordBatch) -> None:
        if self._pages[-1].nbytes < PAGE_BYTES:
            self._pages[-1] = pa.concat_batches([self._pages[-1], entries])
        else:
            self._pages.append(entries)

    def _encode_anew(self, chunks: pa.Array) -> pa.ListArray:
        piece_to_index = defaultdict(
            itertools.count(len(self._added)).__next__,
            zip(self._added.values(), itertools.count()),
        )
        piece_indices, offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            piece_indices += map(piece_to_index.__getitem__, self._pre_tokens(chunk))
            offsets.append(len(piece_indices))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        piece_ids = pa.concat_arrays(
            [added_ids, self._merge(list(piece_to_index)[len(added_ids) :])]
        )
        ids = piece_ids.take(np.array(piece_indices, np.int64))
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _pre_tokens(self, text: str) -> list[str | int]:
        """Return the pre-tokens in the byte-level alphabet, with added tokens replaced by their ids."""
        pieces = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                pieces.append(self._added[part])
            elif part:
                part = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                pieces += [
                    piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return pieces

    def _merge(self, words: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._inner_ids[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        return merge_words(symbols, lengths, self._merges)

    def _splits_at_spaces(self) -> bool:
        chunks = ["It's", " 12", "  o'clock,", " -", " \nend. "]
        return self._pre_tokens("".join(chunks)) == [
            piece for chunk in chunks for piece in self._pre_tokens(chunk)
        ]


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that follow a non-whitespace character.

    Returns all chunks and their offsets: the index of each text's first chunk, followed by the chunk count.
    """
    data, offsets = to_byte_buffer(texts)
    spaces = np.flatnonzero(data[1:] == 0x20) + 1
    prev_bytes = data[spaces - 1]
    maybe_whitespace = (prev_bytes <= 0x20) | (
        (prev_bytes >= 0x80) & np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~maybe_whitespace]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)


def encode_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns, ``n_tokens`` and packed ``token_ids``.

    Null or empty text has no tokens. Duplicate rows are preserved, and empty input gives empty output. If
    ``decode`` is set, the ids are decoded back to text in the same pass and returned as ``decoded``.
    """
    output_ddl = "n_tokens long, token_ids binary" + ", decoded string" * decode
    passthrough_cols, schema = _resolve_output_schema(docs, keep, output_ddl)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *columns, texts in _iter_codec_slices(batches):
            ids = tokenizer.encode(texts)
            columns += [pc.list_value_length(ids).cast(pa.int64()), _packed(ids)]
            yield pa.record_batch(
                columns + ([tokenizer.decode(ids)] if decode else []), schema.names
            )

    return docs.select(*passthrough_cols, sanitise_text()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(
    encoded: DataFrame, tokenizer: BytePairTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``text`` decoded from its ``token_ids`` (empty for null)."""
    passthrough_cols, schema = _resolve_output_schema(encoded, keep, "text string")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *columns, packed in _iter_codec_slices(batches):
            yield pa.record_batch(
                [*columns, tokenizer.decode(_unpack_token_ids(packed))], schema.names
            )

    return encoded.select(
        *passthrough_cols, F.coalesce("token_ids", F.lit(b""))
    ).mapInArrow(decode_batches, schema)


def token_ids_to_array(token_ids: Column | str = "token_ids") -> Column:
    """Unpack binary token ids into an array of longs."""
    big_endian = F.regexp_replace(F.hex(token_ids), "(..)(..)(..)(..)", "$4$3$2$1")
    return F.transform(
        F.regexp_extract_all(big_endian, F.lit(".{8}"), 0),
        lambda id_: F.conv(id_, 16, 10).cast("long"),
    )


def _resolve_output_schema(
    rows: DataFrame, keep: Sequence[str], output_ddl: str
) -> tuple[list[str], StructType]:
    """Return the ``keep`` columns that no output column overwrites, and the result schema."""
    output_fields = StructType.fromDDL(output_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in output_fields.names
    ]
    return passthrough_cols, StructType(
        [*rows.select(*passthrough_cols).schema, *output_fields]
    )


def _iter_codec_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield the columns of each batch in slices, sized by the bytes in the last column.

    Arrow's pool retains freed memory, including that of the worker's earlier tasks, until explicitly released.
    """
    for batch in batches:
        for row_slice in iter_text_slices(batch.columns[-1], CODEC_SLICE_BYTES):
            yield batch[row_slice].columns
            pa.default_memory_pool().release_unused()


def _packed(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy().astype(np.int64) * TOKEN_ID_DTYPE.itemsize
    return from_byte_buffer(
        ids.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets, pa.binary()
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = to_byte_buffer(packed)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("token_ids does not hold whole 32-bit ids")
    return to_list_array(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if all(char in _CHAR_TO_BYTE for char in token)
        else token.encode()
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    return (
        model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
        and (config["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
