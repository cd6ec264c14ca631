"""Approximate aggregations using mergeable sketches, for low-latency dashboards."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions.dates import week_start
from clubstats.functions.text import trim
from clubstats.operators.relational import filter_not_null

# 2**14 registers give a standard error of 0.8%; small sets are counted exactly.
HLL_PRECISION = 14
# Maximum quantile rank error, as a fraction of a sport's activity count.
QUANTILE_ERROR = 0.0005
# Locations tracked per potentially frequent location. Keeps the count error within 5% of the threshold.
TRACKED_PER_FREQUENT_PLACE = 45
# Maximum number of items that Spark's approx_top_k can track.
MAX_TRACKED_PLACES = 1_000_000


def build_athlete_sketches(activities: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active athletes per club and week."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("athlete_id"), HLL_PRECISION)
    return (
        filter_not_null(activities, "club_id", "athlete_id", "activity_date")
        .groupBy("club_id", week_start("activity_date").alias("week_start"))
        .agg(sketch.alias("sketch"))
    )


def estimate_active_athletes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct athletes per club and week. A null club or week marks a total over that dimension."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("club_id", "week_start").agg(estimate.alias("athletes"))


def estimate_distance_quantiles(
    activities: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the given distance percentiles for each activity type."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "distance", fractions, math.ceil(1 / QUANTILE_ERROR)
    )
    quantiles_by_type = (
        filter_not_null(activities, "activity_type")
        .filter(F.col("distance") > 0)
        .groupBy("activity_type")
        .agg(F.count("*").alias("activities"), quantiles.alias("distances"))
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "distances")
    ).alias("percentile", "distance")
    return quantiles_by_type.select("*", exploded).select(
        "activity_type", "percentile", "activities", "distance"
    )


def estimate_frequent_locations(
    activities: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the start locations whose estimated share of activities is at least ``min_share``.

    The sketch is sized from ``min_share``. Raises ``ValueError`` if the required size exceeds Spark's limit.
    """
    if not min_share >= TRACKED_PER_FREQUENT_PLACE / MAX_TRACKED_PLACES:
        raise ValueError(
            f"a share of {min_share} is too small for a sketch; count the places exactly"
        )
    locations = activities.select(trim("activity_location").alias("place")).filter(
        F.col("place") != ""
    )
    top_k, max_tracked = (
        F.lit(math.ceil(factor / min_share))
        for factor in (2, TRACKED_PER_FREQUENT_PLACE)
    )
    summary = locations.agg(
        F.call_function("approx_top_k", "place", top_k, max_tracked).alias("places"),
        F.count("*").alias("total_activities"),
    )
    location_counts = summary.select(
        F.inline("places").alias("activity_location", "activities"), "total_activities"
    )
    return location_counts.filter(
        F.col("activities") >= min_share * F.col("total_activities")
    )
