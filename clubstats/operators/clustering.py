"""K-means whose result depends on the rows alone, not on their order, partitions or the size of the cluster.

Centres are seeded as in k-means++, with a hash of each row in place of a random number, and coordinates are added up
as integers. Several starts share each pass over the rows, and the tightest one wins. Only centres reach the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 60
# The search ends when no centre moves further than this.
TOLERANCE = 0.01
# Coordinates count in these fractions of 1, which suits standardised ones.
PRECISION = 1_000_000


def fit_centroids(
    rows: DataFrame, coordinates: Sequence[Column], identity: str, clusters: int
) -> Centroids:
    """The centres of so many ``clusters`` of the rows, or of fewer if there aren't as many distinct points.

    ``identity`` tells the rows apart. They are read in each pass, so store a costly plan first. Coordinates must be
    finite numbers.
    """
    points = rows.select(
        F.xxhash64(identity).alias("identity"), F.array(*coordinates).alias("point")
    )
    starts = _init_centroids(points, clusters)
    if not any(starts):
        return []
    for _ in range(MAX_ITERATIONS):
        before, (starts, explained) = starts, _update_centroids(points, starts)
        if max(map(math.dist, sum(before, []), sum(starts, []))) <= TOLERANCE:
            break
    return starts[explained.index(max(explained))]


def nearest_centroid(point: str, centres: Centroids) -> Column:
    """The number, from 0, of the centre nearest to the array column ``point``; the first of equally near ones."""
    distances = _squared_distances_sql(point, centres)
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _squared_distances_sql(point: str, centres: Centroids) -> str:
    """As SQL, since each pass has new centres and building their terms as columns takes longer than a small pass."""
    terms = (
        (f"pow(`{point}`[{axis}] - ({at!r}D), 2)" for axis, at in enumerate(centre))
        for centre in centres
    )
    return f"array({', '.join(map(' + '.join, terms))})"


def _init_centroids(points: DataFrame, clusters: int) -> list[Centroids]:
    """Each further centre wins a race in which a point's speed is its squared distance to those so far."""

    def winner(start: int, centres: Centroids) -> Column:
        chance = (
            F.shiftrightunsigned(
                F.xxhash64("identity", F.lit(start), F.lit(len(centres))), 12
            )
            + 0.5
        ) / 2**52
        speed = (
            F.array_min(F.expr(_squared_distances_sql("point", centres)))
            if centres
            else F.lit(1.0)
        )
        return F.min(F.when(speed > 0, F.struct(-F.log(chance) / speed, "point")))[
            "point"
        ]

    starts = [[] for _ in range(NUM_INITIALIZATIONS)]
    for _ in range(clusters):
        won = points.agg(*(winner(*start) for start in enumerate(starts))).first()
        starts = [
            centres if point is None else [*centres, point]
            for centres, point in zip(starts, won)
        ]
    return starts


def _update_centroids(
    points: DataFrame, starts: list[Centroids]
) -> tuple[list[Centroids], list[float]]:
    """Each centre at the mean of its points, and for each start the sum of squares that these means explain."""
    chosen = F.posexplode(
        F.array(*(nearest_centroid("point", centres) for centres in starts))
    ).alias("start", "number")
    sums = (
        F.sum(F.rint(F.col("point")[axis] * PRECISION).cast("long"))
        for axis in range(len(starts[0][0]))
    )
    totals = (
        points.select("point", chosen)
        .groupBy("start", "number")
        .agg(F.count("*"), *sums)
    )
    moved = [list(centres) for centres in starts]
    explained = [0.0] * len(starts)
    for start, number, count, *axes in sorted(totals.collect()):
        moved[start][number] = [total / count / PRECISION for total in axes]
        explained[start] += count * math.hypot(*moved[start][number]) ** 2
    return moved, explained
