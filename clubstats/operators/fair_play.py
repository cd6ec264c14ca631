"""Detect activities that would distort a challenge: duplicate recordings, speed outliers and later edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.dates import epoch_micros
from clubstats.operators.activities import PAGE_VERSION_COLUMNS, parse_pages
from clubstats.operators.ordering import exact_medians, with_previous_row
from clubstats.operators.relational import filter_not_null, null_safe_join, lookup_join
from clubstats.schemas import ACTIVITIES
from clubstats.sources.storage import checkpoint, stage

MICROS_PER_SECOND = 1_000_000
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
TRACKED_FIELDS = (
    "activity_date",
    "activity_name",
    "activity_type",
    "distance",
    "moving_time",
)


def find_overlapping_activities(activities: DataFrame) -> DataFrame:
    """Return pairs of an athlete's activities that overlap for at least half of the shorter one.

    This holds if and only if the shorter activity's midpoint lies within the longer one, so it is computed
    as a binned range join. Each activity is assigned to the one or two bins it intersects on a time grid
    sized to its duration, and midpoints are probed against the grids the athlete uses. Only activities
    that are close in time are compared.
    """
    start = F.col("start")
    end = F.col("end")
    duration = F.col("length")
    has_start_time = F.col("activity_date") != F.to_date("activity_date").cast(
        "timestamp_ntz"
    )
    intervals = checkpoint(
        filter_not_null(activities, "athlete_id")
        .filter((F.col("elapsed_time") > 0) & has_start_time)
        .select(
            "athlete_id",
            "activity_id",
            "activity_device",
            epoch_micros(F.col("activity_date")).alias("start"),
            (F.col("elapsed_time").cast("long") * MICROS_PER_SECOND).alias("length"),
        )
        .withColumns({"end": start + duration, "grid": F.ceil(F.log(4.0, duration))})
    )

    def to_time_bin(timestamp: Column) -> Column:
        return F.floor(timestamp / F.pow(4, "grid"))

    interval = F.struct("length", "activity_id", "start", "end", "activity_device")
    binned = intervals.select(
        "athlete_id",
        "grid",
        F.explode(F.sequence(to_time_bin(start), to_time_bin(end))).alias("cell"),
        interval.alias("longer"),
    )
    # Bin width grows fourfold from one grid to the next, so an athlete uses at most 17 grids.
    grids = intervals.groupBy("athlete_id").agg(F.collect_set("grid").alias("grids"))
    probes = (
        lookup_join(intervals, grids, ["athlete_id"])
        .withColumn(
            "grid", F.explode(F.filter("grids", lambda grid: grid >= F.col("grid")))
        )
        .select(
            "athlete_id",
            "grid",
            to_time_bin((start + end) / 2).alias("cell"),
            interval.alias("shorter"),
        )
    )

    overlap = F.least("shorter.end", "longer.end") - F.greatest(
        "shorter.start", "longer.start"
    )
    pairs = null_safe_join(probes, binned, ["athlete_id", "grid", "cell"]).filter(
        (F.col("shorter") < F.col("longer")) & (2 * overlap >= F.col("shorter.length"))
    )
    sort_keys = [
        F.struct(f"{side}.start", f"{side}.activity_id")
        for side in ("shorter", "longer")
    ]
    same_device = F.col("shorter.activity_device") == F.col("longer.activity_device")
    return pairs.select(
        F.least(*sort_keys)["activity_id"].alias("first_activity_id"),
        F.greatest(*sort_keys)["activity_id"].alias("second_activity_id"),
        "athlete_id",
        F.floor(overlap / MICROS_PER_SECOND).alias("overlap_seconds"),
        same_device.eqNullSafe(True).alias("same_device"),
    )


def find_speed_outliers(activities: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return activities whose speed has a MAD-based z-score above ``threshold`` within their activity type."""
    group_cols = ["activity_type"]
    speeds = checkpoint(
        filter_not_null(activities, "activity_type")
        .filter((F.col("distance") > 0) & (F.col("moving_time") > 0))
        .select(
            "activity_id",
            "athlete_id",
            *group_cols,
            F.try_divide("distance", "moving_time").alias("speed"),
        )
    )
    medians = stage(exact_medians(speeds, "median_speed", "speed", group_cols))
    deviation = F.col("speed") - F.col("median_speed")
    with_median = lookup_join(speeds, medians, group_cols)
    mad_by_type = stage(
        exact_medians(
            with_median.withColumn("deviation", F.abs(deviation)),
            "spread",
            "deviation",
            group_cols,
        )
    )
    scored = lookup_join(with_median, mad_by_type, group_cols).withColumn(
        "score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("spread"))
    )
    return scored.filter(F.col("score") > threshold).drop("spread")


def edits(pages: DataFrame) -> DataFrame:
    """Return the captures in which a tracked field changed since the previous capture of the same activity."""
    captures = (
        parse_pages(pages)
        .select(*ACTIVITIES.key, *PAGE_VERSION_COLUMNS, *TRACKED_FIELDS)
        .withColumn("distance", F.round("distance"))
        .distinct()
    )
    with_previous = with_previous_row(
        captures, "before", TRACKED_FIELDS, ACTIVITIES.key, PAGE_VERSION_COLUMNS
    )
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name)
        for name in TRACKED_FIELDS
    )
    diffs = filter_not_null(with_previous, "before").select(
        "capture_id",
        F.col("before.capture_id").alias("previous_capture_id"),
        *ACTIVITIES.key,
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        (F.col("distance") - F.col("before.distance")).alias("distance_change"),
    )
    return diffs.filter(F.col("changed_fields") != "")
