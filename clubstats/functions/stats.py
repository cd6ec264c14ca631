"""Parse the two stat blocks of an activity page into label-value pairs.

Both blocks are normalised into a single *stat list*: a string in which each label is followed by its
value on the next line. Labels are marked by a leading space, which trimmed values never have. Unlike a
map, the string allows duplicate labels, and lookups are faster than in an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.functions.text import ColumnOrName, first_line

# Labels in the expandable block: those with a single value, and those with an average and a maximum.
_SINGLE_VALUE_LABELS = (
    "Elevation|Steps|Calories|Temperature|Carbon Saved|Elapsed Time|Moving Time"
)
_PAIRED_VALUE_LABELS = "Speed|Heart Rate|Cadence|Power"

# Captures the rest of the current line, or else the next non-blank line, trimmed.
_VALUE_PATTERN = r"\s*+(.*\S)"


def parse_stats(inline_stats: ColumnOrName, more_stats: ColumnOrName) -> Column:
    """Combine the inline block (value line, then label line) and the expandable block into a stat list.

    In the expandable block, a known label has its value on the same line or below it; other lines are
    dropped as boilerplate. A paired label becomes ``Average X`` and, if there is a second value, ``Max X``.
    """
    inline = F.regexp_replace(
        inline_stats, rf"(?dU)(?>{_VALUE_PATTERN}){_VALUE_PATTERN}|(?s:.+)", "\n $2\n$1"
    )
    label_pattern = rf"\s*+({_SINGLE_VALUE_LABELS}|{_PAIRED_VALUE_LABELS})(?= |\s*\n)"
    expandable = F.regexp_replace(
        more_stats, rf"(?dU){label_pattern}{_VALUE_PATTERN}|\s*+.*", "\n $1\n$2"
    )
    expandable = F.regexp_replace(
        expandable,
        rf"(?dU)\n ({_PAIRED_VALUE_LABELS})\n(.*?\S)\s* ([0-9].*)",
        "\n Average $1\n$2\n Max $1\n$3",
    )
    expandable = F.regexp_replace(
        expandable, rf"\n ({_PAIRED_VALUE_LABELS})\n", "\n Average $1\n"
    )
    return F.concat_ws("", inline, expandable)


def stat_labels(stats: ColumnOrName) -> Column:
    """Return the distinct labels in a stat list."""
    return F.array_distinct(F.regexp_extract_all(stats, F.lit(r"(?d)\n (.+)"), 1))


def stat_value(stats: ColumnOrName, label: Column | str) -> Column:
    """Return the last value for ``label`` (a string literal or a column), or null if the label is missing."""
    label_line = F.concat(F.lit("\n "), F.lit(label), F.lit("\n"))
    after_label = F.call_function("substring_index", stats, label_line, F.lit(-1))
    return F.when(F.contains(stats, label_line), first_line(after_label))
