"""Cluster validity metrics.

The functions take `assignments`: one row per point and clustering (`grouping`), with its cluster
(`group`) and coordinates (`z`). A few clusterings of a few clusters each share the same passes.
"""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    pandas_udf,
    struct,
    var_pop,
    xxhash64,
)

from tenderlake.operators.centres import (
    distance_to_centroid,
    centroid_agg,
    squared_distances,
)
from tenderlake.operators.ordering import top_per_group

CELLS_PER_CLUSTER = 256
_CLUSTER_KEY = ["grouping", "group"]


class CompactnessMetrics(NamedTuple):
    """Metrics for one clustering. A lower Davies-Bouldin index means better separated clusters."""

    groups: int
    smallest_group: int
    inertia: float
    davies_bouldin: float


def compute_compactness(
    assignments: DataFrame, dimensions: int
) -> dict[int, CompactnessMetrics]:
    """Evaluate each clustering by the distances from its points to their cluster centroids."""
    centroids_df = assignments.groupBy(*_CLUSTER_KEY).agg(
        centroid_agg(dimensions).alias("centre")
    )
    distance = distance_to_centroid(dimensions)
    stats_df = (
        assignments.join(broadcast(centroids_df), _CLUSTER_KEY)
        .groupBy(*_CLUSTER_KEY, "centre")
        .agg(
            F.count("*").alias("members"),
            avg(distance).alias("spread"),
            F.sum(distance**2).alias("inertia"),
        )
    )
    return {
        clustering: _summarize_clusters(stats)
        for clustering, stats in stats_df.toArrow().to_pandas().groupby("grouping")
    }


def adjusted_rand(overlaps: Mapping[tuple, int]) -> float:
    """Compute the adjusted Rand index of two clusterings from their contingency table."""
    first_sizes, second_sizes = Counter(), Counter()
    for (in_first, in_second), count in overlaps.items():
        first_sizes[in_first] += count
        second_sizes[in_second] += count
    in_both, in_first, in_second = (
        sum(math.comb(size, 2) for size in sizes.values())
        for sizes in (overlaps, first_sizes, second_sizes)
    )
    if in_both == in_first == in_second:
        return 1.0
    num_pairs = math.comb(first_sizes.total(), 2)
    chance_term = in_first * in_second
    return (
        2
        * (in_both * num_pairs - chance_term)
        / ((in_first + in_second) * num_pairs - 2 * chance_term)
    )


def with_silhouette(
    assignments: DataFrame,
    key: str,
    dimensions: int,
    max_cells: int = CELLS_PER_CLUSTER,
) -> DataFrame:
    """Add each point's Euclidean `silhouette` in linear time. Requires at least two clusters.

    The exact value needs all pairwise distances. Instead, each cluster's points are summarised in
    up to `max_cells` cells, and the mean distance to a cell is estimated from its mean and variance.
    The result is exact for clusters with no more points than cells.
    """
    sc = assignments.sparkSession.sparkContext
    sample_df = top_per_group(
        assignments, _CLUSTER_KEY, [xxhash64(key), key], max_cells
    )
    anchors = sc.broadcast(_collect_cluster_arrays(sample_df, "z"))

    @pandas_udf("int")
    def nearest_anchor(batch: pd.DataFrame) -> pd.Series:
        anchor_ids = np.zeros(len(batch), np.int32)
        points = np.stack(batch["z"].to_numpy())
        for cluster, indices in batch.groupby(_CLUSTER_KEY).indices.items():
            anchor_ids[indices] = squared_distances(
                points[indices], *anchors.value[cluster]
            ).argmin(axis=1)
        return pd.Series(anchor_ids)

    point_struct = struct(*_CLUSTER_KEY, "z")
    cell_stats_df = assignments.groupBy(
        *_CLUSTER_KEY, nearest_anchor(point_struct)
    ).agg(
        F.count("*").alias("size"),
        centroid_agg(dimensions).alias("mean"),
        sum(var_pop(col("z")[axis]) for axis in range(dimensions)).alias("variance"),
    )
    cells = sc.broadcast(
        _collect_cluster_arrays(cell_stats_df, "size", "mean", "variance")
    )

    @pandas_udf("double")
    def silhouette(batch: pd.DataFrame) -> pd.Series:
        scores = np.zeros(len(batch))
        points = np.stack(batch["z"].to_numpy())
        for cluster, indices in batch.groupby(_CLUSTER_KEY).indices.items():
            other_clusters = [
                other
                for other in cells.value
                if other[0] == cluster[0] and other != cluster
            ]
            scores[indices] = _compute_silhouettes(
                points[indices],
                cells.value[cluster],
                map(cells.value.get, other_clusters),
            )
        return pd.Series(scores)

    return assignments.withColumn("silhouette", silhouette(point_struct))


def _summarize_clusters(stats: pd.DataFrame) -> CompactnessMetrics:
    centroids = np.stack(stats["centre"].to_numpy())
    spreads = stats["spread"].to_numpy()
    separation = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    similarity = (spreads[:, None] + spreads) / np.where(
        separation > 0, separation, np.inf
    )
    return CompactnessMetrics(
        len(stats),
        int(stats["members"].min()),
        float(stats["inertia"].sum()),
        float(similarity.max(axis=1).mean()),
    )


def _collect_cluster_arrays(
    df: DataFrame, *columns: str
) -> dict[tuple, list[np.ndarray]]:
    """Collect `columns` as per-cluster arrays; expects at most `CELLS_PER_CLUSTER` rows each."""
    grouped = (
        df.select(*_CLUSTER_KEY, *columns).toArrow().to_pandas().groupby(_CLUSTER_KEY)
    )
    return {
        cluster: [np.stack(pdf[name].to_numpy()) for name in columns]
        for cluster, pdf in grouped
    }


def _compute_silhouettes(
    points: np.ndarray, own_cells: list[np.ndarray], other_cells
) -> np.ndarray:
    num_other_points = own_cells[0].sum() - 1
    if not num_other_points:
        return np.zeros(len(points))
    intra_dist = (
        _mean_distances(points, *own_cells) * (num_other_points + 1) / num_other_points
    )
    inter_dist = np.min(
        [_mean_distances(points, *cells) for cells in other_cells], axis=0
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(points)), where=max_dist > 0
    )


def _mean_distances(
    points: np.ndarray, sizes: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Estimate each point's mean distance to a cluster from bias-corrected RMS distances per cell.

    The correction is the second-order Taylor term of the square root, assuming a spherical cell.
    """
    sq_distances = squared_distances(points, means)
    mean_square = sq_distances + variances
    variance_ratio = np.divide(
        variances, mean_square, out=np.zeros_like(sq_distances), where=mean_square > 0
    )
    correction = variance_ratio * (2 - variance_ratio) / (4 * points.shape[1])
    return (np.sqrt(mean_square) * (1 - correction)) @ sizes / sizes.sum()
