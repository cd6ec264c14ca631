"""Format-preserving pseudonymisation of PII using native column expressions, with no Python UDFs or shuffles.

A value that passes its format's validation is parsed into digits, permuted by a keyed Feistel network, and
rendered in the same layout, so a card number becomes another valid card number and a date another date.
Equal values get the same pseudonym in all documents, regardless of separators, distinct values never collide,
and the mapping can be reversed with the key. Matches that fail validation are left unchanged.

As with any permutation, a value from a very small domain may happen to map to itself.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.documents import wrap_rows, let, unwrap_rows
from clubstats.llm.personal_formats import (
    FORMATS,
    DIGIT_GROUP_RUN,
    OTHER_LETTER,
    PiiFormat,
)
from clubstats.operators.relational import with_column_no_pushdown

FEISTEL_ROUNDS = 10

# A match must not be part of a longer Latin word, a decimal number or a longer dotted sequence. It may be adjacent
# to other scripts, an underscore, a time of day or a telephone extension.
_BEFORE = r"(?<![A-Za-zÀ-ÖØ-öø-ɏ\d])(?<!\d\.)"
_AFTER = r"(?:(?![A-Za-zÀ-ÖØ-öø-ɏ\d]|\.\d)|(?=T\d\d:|x\d))"
_PSEUDONYMS_SCHEMA = "array<struct<kind: string, value: string>>"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the PII in the full ``text`` of every row with pseudonyms.

    Adds ``pseudonyms``, the ``kind`` and new ``value`` of each replacement in text order. Addresses with letters
    from a script that can't be permuted are listed in ``exposed`` instead, for the caller to drop. Both columns
    overwrite existing ones of the same name. A null text stays null and has no entries. Duplicate rows are
    preserved, and empty input gives empty output.
    A digest of the key appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    rows = with_column_no_pushdown(
        wrap_rows(docs),
        "found",
        _rewritten(F.col("row.text"), key, formats, direction=1),
    )
    return unwrap_rows(rows.select("row", "found.*"), "text", "pseudonyms", "exposed")


def depseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymise` in the ``text`` of every row.

    A date is restored to the same day, in the layout inferred from its pseudonym. ``11/12/1950`` and ``May 4, 1950``
    don't reveal whether the original was unpadded, day-first or abbreviated. A card number directly after another
    four-digit group is not restored if that group and the pseudonym form a valid number (a one-in-ten chance).
    """
    return docs.withColumn(
        "text", _rewritten(F.col("text"), key, formats, direction=-1)["text"]
    )


def feistel_permute(
    digits: Column, key: str, tweak: Column, direction: int = 1
) -> Column:
    """Apply a keyed, radix-preserving permutation to an array of (digit, radix); ``direction=-1`` inverts it.

    The even and odd positions form the two Feistel halves. Each round adds a keyed hash of one half to every
    digit of the other half, modulo that digit's radix.
    """
    if not key:
        raise ValueError("the key is empty")
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(values: Column, round_index: Column) -> Column:
        def shift_half(other_half: Column) -> Column:
            def shift_digit(value: Column, position: Column) -> Column:
                digest = F.sha2(
                    F.concat_ws(
                        "|",
                        key_digest,
                        tweak,
                        F.size(values),
                        round_index,
                        position,
                        other_half,
                    ),
                    256,
                )
                shift = F.conv(digest.substr(1, 15), 16, 10).cast("long")
                shifted = F.pmod(
                    value + direction * shift, F.get(digits, position)["radix"]
                )
                return F.when((position + round_index) % 2 == 0, shifted).otherwise(
                    value
                )

            return F.transform(values, shift_digit)

        return let(
            F.array_join(
                F.filter(values, lambda _, position: (position + round_index) % 2 == 1),
                ",",
            ),
            shift_half,
        )

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), digits["digit"], apply_round
    )


def _rewritten(
    text: Column, key: str, formats: Sequence[PiiFormat], direction: int
) -> Column:
    value_pattern = f"(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"
    pattern = f"{_BEFORE}(?:{DIGIT_GROUP_RUN}{_AFTER}|{value_pattern})"
    start_pattern = f"{_BEFORE}(?=({value_pattern}))"

    def build_result(matches: Column) -> Column:
        segments = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.concat_ws("", gap, match["text"]),
        )
        replacements = F.flatten(matches["found"])
        return F.struct(
            F.when(F.size(replacements) > 0, F.array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(
                replacements, lambda entry: ~entry["value"].rlike(OTHER_LETTER)
            ).alias("pseudonyms"),
            F.filter(
                replacements, lambda entry: entry["value"].rlike(OTHER_LETTER)
            ).alias("exposed"),
        )

    def rewrite_match(match: Column) -> Column:
        return _scan_and_replace(
            match,
            start_pattern,
            lambda value: _replace_match(value, key, formats, direction),
        )

    # Cheap pre-filter: every format contains a digit or an at sign, and most texts have neither.
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return let(F.transform(candidates, rewrite_match), build_result)


def _scan_and_replace(
    match: Column, start_pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Replace non-overlapping values in a match from left to right, returning the new ``text`` and values ``found``.

    An invalid match may contain a valid value, so every position where ``start_pattern`` matches is tried.
    """
    # Prepend a space so that a value at position 0 isn't mistaken for the text before the first value.
    padded = F.concat(F.lit(" "), match)
    segments = F.split(padded, start_pattern)
    values = F.regexp_extract_all(padded, F.lit(start_pattern), 1)

    def make_state(text: Column, chars_to_skip: Column, replacements: Column) -> Column:
        return F.struct(
            text.alias("text"),
            chars_to_skip.alias("covered"),
            replacements.cast(_PSEUDONYMS_SCHEMA).alias("found"),
        )

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        value, segment = candidate[0], candidate[1]

        def update_state(replacement: Column) -> Column:
            is_replaced = replacement["kind"].isNotNull()
            chars_to_skip = F.when(is_replaced, F.length(value)).otherwise(
                acc["covered"]
            )
            text = F.concat_ws(
                "",
                acc["text"],
                F.when(is_replaced, replacement["value"]),
                F.substr(segment, chars_to_skip + 1),
            )
            replacements = F.when(
                is_replaced, F.array_append(acc["found"], replacement)
            ).otherwise(acc["found"])
            return make_state(
                text,
                F.greatest(chars_to_skip - F.length(segment), F.lit(0)),
                replacements,
            )

        return let(F.when(acc["covered"] == 0, let(value, replace)), update_state)

    candidates = F.zip_with(
        values,
        F.slice(segments, 2, F.size(values)),
        lambda value, segment: F.array(value, segment),
    )
    return F.aggregate(
        candidates,
        make_state(F.substr(segments[0], F.lit(2)), F.lit(0), F.array()),
        merge_candidate,
    )


def _replace_match(
    match: Column, key: str, formats: Sequence[PiiFormat], direction: int
) -> Column:
    """Return the ``kind`` and new ``value`` of a match, or a null kind and the unchanged match if it is invalid."""

    def make_entry(kind: Column | str | None, value: Column) -> Column:
        return F.struct(F.lit(kind).cast("string").alias("kind"), value.alias("value"))

    def permute_value(parsed: Column) -> Column:
        kind, digits = parsed["kind"], parsed["value"]

        def format_digits(new_digits: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(kind == fmt.kind, fmt.write(match, new_digits))
                    for fmt in formats
                )
            )

        value = let(feistel_permute(digits, key, kind, direction), format_digits)
        return F.when(digits.isNotNull(), make_entry(kind, value)).otherwise(
            make_entry(None, match)
        )

    parse_attempts = (
        F.when(
            match.rlike(f"^(?:{fmt.pattern})$"), make_entry(fmt.kind, fmt.read(match))
        )
        for fmt in formats
    )
    return let(F.coalesce(*parse_attempts), permute_value)
