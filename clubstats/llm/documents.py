"""Column expressions shared by all document operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null join key for documents that distinguishes different texts with the same id.

    The key sorts by ``doc_id``, nulls last.
    """
    doc_id = F.col("doc_id")
    content_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    )


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the working ``columns``, to avoid name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unwrap_rows(wrapped: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo :func:`wrap_rows`. The ``extra_cols`` overwrite columns of the same name or are appended."""
    original_cols = wrapped.schema["row"].dataType.names
    projection = [
        name.lower() if name.lower() in extra_cols else F.col("row")[name].alias(name)
        for name in original_cols
    ]
    return wrapped.select(
        *projection,
        *(name for name in extra_cols if name not in map(str.lower, original_cols))
    )


def tie_breaker() -> Column:
    """Return a deterministic sort key for rows from :func:`wrap_rows`, based only on their values."""
    return F.xxhash64(F.col("row").cast("string"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
