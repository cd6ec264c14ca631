import numpy as np
import pytest
from pyspark.sql import functions as F

from clubstats.operators.clustering import fit_centroids, nearest_centroid
from clubstats.sources.storage import checkpoint
from tests.samples import make_df

POINT_SCHEMA = "id long, x double, y double"


def fit_point_centres(df, num_clusters: int) -> list[list[float]]:
    return fit_centroids(checkpoint(df), [F.col("x"), F.col("y")], "id", num_clusters)


def test_centroids_match_cluster_means_regardless_of_partitioning(spark):
    clusters = np.random.default_rng(1).normal(
        [[[-2, 0]], [[0, 2]], [[2, -1]]], 0.2, (3, 100, 2)
    )
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [
            (point_id, *point)
            for point_id, point in enumerate(clusters.reshape(-1, 2).tolist())
        ],
    )
    centroids = fit_point_centres(points_df.coalesce(1), 3)
    assert np.array(sorted(centroids)) == pytest.approx(clusters.mean(axis=1), abs=1e-6)
    assert fit_point_centres(points_df.repartition(7), 3) == centroids


def test_fewer_distinct_points_than_clusters(spark):
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [(point_id, float(point_id % 2), 0.0) for point_id in range(10)],
    )
    assert sorted(fit_point_centres(points_df, 4)) == [[0, 0], [1, 0]]
    assert fit_point_centres(points_df.limit(0), 4) == []
    midpoint_df = points_df.select(F.lit([0.5, 0.0]).alias("point"))
    assert (
        midpoint_df.select(
            nearest_centroid("point", [[-9.0, 1e-7], [1.0, 0.0], [0.0, 0.0]])
        ).first()[0]
        == 1
    )
