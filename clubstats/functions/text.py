"""String cleaning, splitting and regex helpers. Whitespace is Unicode-aware and includes non-breaking spaces."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LIST_SEPARATOR = ", "

# Maps accented Latin letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def trim(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def squeeze(text: ColumnOrName) -> Column:
    """Collapse whitespace and trim."""
    return F.trim(collapse_whitespace(text))


def tidy_lines(text: ColumnOrName) -> Column:
    """Trim each line and drop empty lines. Only line feeds are treated as line separators."""
    return F.regexp_replace(trim(text), r"(?U)(?<!\s)\s*\n\s*", "\n")


def first_line(text: ColumnOrName) -> Column:
    return F.substring_index(text, "\n", 1)


def has_text(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a non-whitespace character. Null input returns null."""
    return F.ltrim(text, F.lit(WHITESPACE)) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column) -> Column:
    """Replace empty and whitespace-only strings with null. Other values are left untrimmed."""
    return F.when(has_text(text), text)


def remove_prefix(text: Column, prefix: Column) -> Column:
    """Remove a literal ``prefix`` once, if ``text`` starts with it."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.length(prefix) + 1)
    ).otherwise(text)


def without_accents(text: ColumnOrName) -> Column:
    translated = F.translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")


def split_list(text: ColumnOrName) -> Column:
    """Split a list like ``12, 34`` into its non-empty elements, without trimming them."""
    return F.array_remove(F.split(text, LIST_SEPARATOR), "")


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return the first match of ``pattern``, or null. Unlike ``regexp_substr``, this evaluates the regex only once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def whole_match(text: ColumnOrName, pattern: str, then: str = "") -> Column:
    """Match the entire trimmed text against ``pattern`` followed by the suffix pattern ``then``.

    Returns the match without the suffix, or null if the text does not match.
    """
    return regexp_extract_or_null(text, rf"(?U)\A\s*+({pattern}){then}\s*+\z", 1)


def column_name(heading: ColumnOrName) -> Column:
    """Convert a table heading to a snake_case column name, e.g. ``Elev. Gain`` to ``elev_gain``."""
    return F.btrim(F.regexp_replace(F.lower(heading), "[^a-z0-9]+", "_"), F.lit("_"))


def fingerprint(*cols: ColumnOrName) -> Column:
    """Compute a SHA-256 digest of ``cols`` to avoid shuffling wide text columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))
