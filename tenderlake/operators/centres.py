"""Centroid and distance helpers. A point is an array of doubles in the column `z`."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_min, expr


def centroid_agg(dimensions: int) -> Column:
    """Return an aggregate expression that computes a group's centroid."""
    return expr(f"array({', '.join(f'avg(z[{axis}])' for axis in range(dimensions))})")


def distance_to_centroid(dimensions: int) -> Column:
    """Return the Euclidean distance between the `z` and `centre` columns."""
    return expr(_distance_sql(dimensions))


def nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the nearest centroid's `distance` and `index` as a struct; lower indices win ties."""
    arrays = (
        f"array({', '.join(f'{float(value)!r}D' for value in centroid)})"
        for centroid in centroids
    )
    candidate = (
        f"struct({_distance_sql(len(centroids[0]))} AS distance, place AS index)"
    )
    candidates = (
        f"transform(array({', '.join(arrays)}), (centre, place) -> {candidate})"
    )
    return array_min(expr(candidates))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the (points x centroids) matrix of squared distances, for use inside tasks."""
    sq_distances = points @ (-2 * centroids.T)
    sq_distances += (centroids**2).sum(axis=1)
    sq_distances += np.einsum("ij,ij->i", points, points)[:, None]
    return np.maximum(sq_distances, 0.0, out=sq_distances)


def _distance_sql(dimensions: int) -> str:
    squared_diffs = (
        f"pow(z[{axis}] - centre[{axis}], 2)" for axis in range(dimensions)
    )
    return f"sqrt({' + '.join(squared_diffs)})"
