"""Undirected graph algorithms on edge lists with endpoint columns ``a`` and ``b``.

Every step is an aggregation or a join that Spark can split across tasks, so node degree is not limited.
Iterative algorithms run to convergence and stage their intermediate state in shared storage.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.operators.relational import null_safe_join, anti_join, lookup_join
from clubstats.sources.storage import generate_temp_path, stage

TILE_SIZE = 512
HOPS_PER_ITERATION = 4
CONVERGENCE_CHECK_INTERVAL = 8


def generate_pairs(
    df: DataFrame, group_cols: Sequence[str], item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` of the distinct ``item_col`` values in each group.

    Use this only when the pairs themselves are the required output. Large groups are split into tiles and
    joined tile by tile, so the work is spread across tasks and no task holds an entire group.
    """
    group_sizes = df.groupBy(*group_cols).count().filter(F.col("count") > 1)
    num_tiles = F.ceil(F.col("count") / tile_size)
    tiled = null_safe_join(df, group_sizes, group_cols).withColumn(
        "own", F.pmod(F.xxhash64(item_col), num_tiles)
    )
    upper_tiles = F.explode(F.sequence("own", num_tiles - 1))
    lower_tiles = F.explode(F.sequence(F.lit(0), "own"))
    left = tiled.select(*group_cols, "own", upper_tiles, item_col).toDF(
        *group_cols, "tile_x", "tile_y", "x"
    )
    right = tiled.select(*group_cols, lower_tiles, "own", item_col).toDF(
        *group_cols, "tile_x", "tile_y", "y"
    )
    # Distinct tiles are joined only once, so only a tile joined to itself produces mirrored pairs.
    pairs = (
        left.hint("merge")
        .join(right, [*group_cols, "tile_x", "tile_y"])
        .filter("tile_x < tile_y OR x < y")
    )
    return pairs.select(
        *group_cols, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(F.inline(both_directions), *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node in its ``component``.

    Each iteration contracts every node into its lowest-hash neighbour. This shrinks any graph, even a long
    chain, by a constant factor on average, so the number of iterations is logarithmic (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = stage(edges.select("a", "b"))
    label_mappings = []
    for seed in itertools.count():
        candidates = [
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        ]
        mapping = (
            remaining_edges.select(
                F.explode(F.array("a", "b")).alias("node"),
                F.least(*candidates).alias("lowest"),
            )
            .groupBy("node")
            .agg(F.min("lowest")["node"].alias("label"))
        )
        label_mappings.append(mapping)
        remaining_edges = stage(_contract_edges(remaining_edges, mapping))
        if remaining_edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = lookup_join(mapping, labels.toDF("label", "final"), ["label"])
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    labels = stage(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"]).drop("label")


def shortest_path_lengths(
    edges: DataFrame, sources: DataFrame, hops_per_iteration: int = HOPS_PER_ITERATION
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` from any non-isolated ``node`` in ``sources``.

    Each iteration expands several hops in one query plan, which shuffles the edges only once. Edges into
    visited nodes are then pruned, so fully explored components add no further cost.
    """
    staging_dir = generate_temp_path(edges.sparkSession, "hops")
    # A zero-cost self-loop keeps a node in the result for the remaining hops of the iteration.
    weighted_edges = symmetrize_edges(edges.select("a", "b")).selectExpr(
        "a", "inline(array((b, 1 AS cost), (a AS b, 0 AS cost)))"
    )
    remaining_edges = stage(weighted_edges.distinct().toDF("node", "neighbour", "cost"))
    frontier = sources.select("node").distinct().withColumn("hops", F.lit(0))
    for iteration in itertools.count(1):
        for _ in range(hops_per_iteration):
            by_neighbour = null_safe_join(remaining_edges, frontier, ["node"]).groupBy(
                F.col("neighbour").alias("node")
            )
            frontier = by_neighbour.agg(
                F.min(F.col("hops") + F.col("cost")).alias("hops")
            )
        visited = stage(frontier, f"{staging_dir}/{iteration}")
        frontier = visited.filter(F.col("hops") == iteration * hops_per_iteration)
        if frontier.isEmpty():
            return edges.sparkSession.read.schema(visited.schema).parquet(
                staging_dir, recursiveFileLookup=True
            )
        remaining_edges = stage(
            anti_join(remaining_edges, visited.toDF("neighbour", "hops"), ["neighbour"])
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node``, its total edge ``weight`` and its ``rank``.

    Ranks sum to 1, and each is within the relative ``tolerance`` of the exact solution. The graph is
    undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies, which
    cuts the number of iterations by two thirds.
    """
    directed_edges = symmetrize_edges(stage(edges.select("a", "b", "weight")))
    nodes = stage(directed_edges.groupBy("a").agg(F.sum("weight").alias("node_weight")))
    normalized_edges = lookup_join(directed_edges, nodes, ["a"]).select(
        "a", "b", (F.col("weight") / F.col("node_weight")).alias("share")
    )
    # A self-loop with a null share passes each node's own scores through the same aggregation.
    transitions = stage(normalized_edges.union(nodes.select("a", "a", F.lit(None))))

    # Scores are ranks times the number of nodes. A residual of r * (1 - damping) at every node bounds
    # the relative error of every score by r.
    scores = nodes.select("a", F.lit(1.0).alias("score"), F.lit(1.0).alias("previous"))
    residual = math.inf
    accelerations = _chebyshev_weights(damping)
    while residual > tolerance * (1 - damping):
        for acceleration in itertools.islice(accelerations, CONVERGENCE_CHECK_INTERVAL):
            scores = _page_rank_step(scores, transitions, damping, acceleration)
        scores = stage(scores)
        residual = scores.agg(F.zeroifnull(F.max("residual"))).first()[0]

    rank = F.col("previous") / nodes.count()
    ranked = scores.join(nodes, "a")
    return ranked.select(
        F.col("a").alias("node"),
        F.col("node_weight").alias("weight"),
        rank.alias("rank"),
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"label_{endpoint}"), [endpoint]
        )
    label_cols = ("label_a", "label_b")
    cross_label_edges = edges.filter(F.col("label_a") != F.col("label_b"))
    return cross_label_edges.select(
        F.least(*label_cols).alias("a"), F.greatest(*label_cols).alias("b")
    ).distinct()


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, damping: float, acceleration: float
) -> DataFrame:
    """Run one PageRank iteration. ``residual`` applies to ``previous`` and excludes floating-point noise."""
    aggregated = (
        null_safe_join(transitions, scores, ["a"])
        .groupBy("b")
        .agg(
            F.expr(f"{1 - damping}d + {damping}d * sum(share * score) AS target"),
            F.expr("max(score) FILTER (WHERE share IS NULL) AS score"),
            F.expr("max(previous) FILTER (WHERE share IS NULL) AS previous"),
        )
    )
    return aggregated.selectExpr(
        "b AS a",
        f"previous + {acceleration}d * (target - previous) AS score",
        "score AS previous",
        "abs(target - score) - 1e-12 * abs(score) AS residual",
    )
