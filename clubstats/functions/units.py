"""Parse displayed quantities and durations into numeric values in standard units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.functions.text import ColumnOrName, regexp_extract_or_null, trim

DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
METRES_PER_KM = 1000
KMH_PER_METRE_PER_SECOND = 3.6


def finite_or_null(number: Column) -> Column:
    """Replace infinities and NaN with null.

    Using a lambda evaluates ``number`` only once. It also excludes a wide projection from whole-stage
    codegen, which would produce a single method too large for the JVM to compile and run twice as slowly.
    """
    return F.get(
        F.filter(F.array(number), lambda value: F.abs(value) < float("inf")), 0
    )


def remove_commas(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","))


def quantity(text: ColumnOrName, unit: str = "") -> Column:
    """Parse the number from text like ``1,050 W``. Returns null if the unit does not match ``unit``."""
    return finite_or_null(
        regexp_extract_or_null(
            remove_commas(text), rf"(?U)\A{DECIMAL}(?=\s*{unit}\z)"
        ).cast("double")
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse a digits-only string as an int."""
    return regexp_extract_or_null(text, r"\A[0-9]+\z").try_cast("int")


def parse_km_to_metres(text: ColumnOrName) -> Column:
    return finite_or_null(quantity(text, "km") * METRES_PER_KM)


def metres(text: ColumnOrName) -> Column:
    """Parse a distance in ``km`` or ``m`` (used for swims) into metres."""
    return F.coalesce(parse_km_to_metres(text), quantity(text, "m"))


def metres_per_second(text: ColumnOrName) -> Column:
    """Parse a speed in ``km/h`` into metres per second."""
    return quantity(text, "km/h") / KMH_PER_METRE_PER_SECOND


def degrees(text: ColumnOrName) -> Column:
    """Parse the leading signed integer of a temperature."""
    return finite_or_null(regexp_extract_or_null(text, r"\A-?[0-9]+").cast("double"))


def duration_seconds(text: ColumnOrName) -> Column:
    """Parse ``45s``, ``62:03`` or ``1:02:03`` into integer seconds."""
    duration_text = regexp_extract_or_null(
        text, r"\A[0-9]+(?:(?=s\z)|(?::[0-9]+){1,2}\z)"
    )
    return _parse_clock_seconds(duration_text).try_cast("int")


def hours_minutes_seconds(text: ColumnOrName) -> Column:
    """Parse ``12h 34m``, ``12h`` or ``34m`` into seconds."""
    matched = regexp_extract_or_null(
        text, r"(?U)\A(?:[0-9]+\s*h(?:\s*[0-9]+\s*m)?|[0-9]+\s*m)\z"
    )
    hours, minutes = (
        F.coalesce(
            regexp_extract_or_null(matched, rf"(?U)[0-9]+(?=\s*{unit})").cast("double"),
            F.lit(0.0),
        )
        for unit in "hm"
    )
    return F.when(matched.isNotNull(), finite_or_null(hours * 3600 + minutes * 60))


def pace_seconds_per_km(text: ColumnOrName) -> Column:
    """Parse a pace like ``5:12 /km`` or ``2:05 /100m`` (used for swims) into seconds per kilometre."""
    pace = trim(text)
    duration_text = regexp_extract_or_null(
        pace, r"(?U)\A[0-9]+(?::[0-9]+){0,2}(?=\s*/(?:km|100m)\z)"
    )
    return finite_or_null(
        _parse_clock_seconds(duration_text)
        * F.when(pace.endswith("/100m"), 10).otherwise(1)
    )


def _parse_clock_seconds(duration_text: Column) -> Column:
    parts = F.split(F.concat(F.lit("0:0:"), duration_text), ":").cast("array<double>")
    return (
        F.element_at(parts, -3) * 3600
        + F.element_at(parts, -2) * 60
        + F.element_at(parts, -1)
    )
