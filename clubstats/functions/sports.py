"""Activity types and their mapping to sport families."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLING = "Cycling"
ON_FOOT = "Run/Walk/Hike"

# Activity types in each family. A race can belong to either family.
CYCLING_TYPES = ("Ride", "E-Bike Ride", "Mountain Bike Ride", "E-Mountain Bike Ride")
ON_FOOT_TYPES = ("Run", "Trail Run", "Walk", "Hike")
RACE = "Race"


def type_family(activity_type: Column) -> Column:
    """Map an activity type to its sport family, or null for races and other sports."""
    return F.when(activity_type.isin(*CYCLING_TYPES), CYCLING).when(
        activity_type.isin(*ON_FOOT_TYPES), ON_FOOT
    )


def sport_family(activity_type: Column, pace: Column) -> Column:
    """Like :func:`type_family`, but classify a race as on foot if it has a pace and as cycling otherwise."""
    race_family = F.when(pace.isNull(), CYCLING).otherwise(ON_FOOT)
    return F.when(activity_type == RACE, race_family).otherwise(
        type_family(activity_type)
    )


def has_activity_type(activity_types: Sequence[str] | None) -> Column:
    """Check whether ``activity_type`` is in ``activity_types``. ``None`` matches all rows, including null types."""
    return (
        F.lit(True)
        if activity_types is None
        else F.col("activity_type").isin(list(activity_types))
    )
