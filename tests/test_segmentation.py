"""Test clustering and its metrics against NumPy reference calculations on the full dataset."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenderlake.operators.cluster_validity import with_silhouette
from tenderlake.operators.kmeans import fit_best_kmeans
from tenderlake.plans.curated.star import open_star
from tenderlake.plans.suppliers import features, profiles
from tenderlake.plans.suppliers.dashboard import DASHBOARD_FOLDER
from tenderlake.plans.suppliers.matrix import VARIABLES, SupplierMatrix
from tenderlake.sources.scratch import create_local_df
from tests.compare import assert_same_rows, run_reference_query

POINTS_SCHEMA = "id bigint, grouping int, group int, z array<double>"


def build_matrix(spark, folder):
    return SupplierMatrix.of(
        features.build_supplier_features(open_star(spark, folder), "supplier_size")
    )


@pytest.fixture(scope="module")
def known(sample_dir):
    """Return supplier IDs, feature vectors and rule-based profiles from the reference SQL."""
    z_scores = run_reference_query("supplier_matrix", sample_dir).to_pandas()
    points = z_scores.pivot(index="supplier_id", columns="variable", values="z")[
        list(VARIABLES)
    ]
    rule_profiles = (
        run_reference_query("rule_profiles", sample_dir)
        .to_pandas()
        .set_index("supplier_id")["profile"]
    )
    return list(points.index), points.to_numpy(), rule_profiles[points.index].to_numpy()


def pairwise_distances(points, others):
    return np.linalg.norm(points[:, None] - others, axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def reassign_labels(points, labels):
    return np.unique(labels)[
        pairwise_distances(points, compute_centroids(points, labels)).argmin(axis=1)
    ]


def distances_to_own_centroid(points, labels):
    assigned_centroids = compute_centroids(points, labels)[
        np.unique(labels, return_inverse=True)[1]
    ]
    return np.linalg.norm(points - assigned_centroids, axis=1)


def reassign_until_converged(points, labels):
    for iteration in itertools.count(1):
        labels, previous_labels = reassign_labels(points, labels), labels
        if (labels == previous_labels).all():
            return labels, iteration


def davies_bouldin(points, labels):
    centroids = compute_centroids(points, labels)
    distances = distances_to_own_centroid(points, labels)
    scatter = np.array(
        [distances[labels == label].mean() for label in np.unique(labels)]
    )
    separation = pairwise_distances(centroids, centroids) + np.diag(
        [np.inf] * len(centroids)
    )
    return ((scatter[:, None] + scatter) / separation).max(axis=1).mean()


def reference_silhouettes(points, labels):
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances, in_cluster = np.linalg.norm(points - point, axis=1), labels == label
        intra_dist = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if in_cluster.sum() > 1
            else 0.0
        )
    return np.array(scores)


def reference_adjusted_rand_index(labels_a, labels_b):
    pair_indices = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        (labels[:, None] == labels)[pair_indices] for labels in (labels_a, labels_b)
    )
    expected_index = same_in_a.mean() * same_in_b.mean()
    max_index = (same_in_a.mean() + same_in_b.mean()) / 2
    return ((same_in_a & same_in_b).mean() - expected_index) / (
        max_index - expected_index
    )


def column_by_supplier(df, supplier_ids, column):
    return df.toPandas().set_index("supplier_id")[column][supplier_ids].to_numpy()


def test_silhouettes_of_large_clusters_are_within_tolerance(spark):
    rng = np.random.default_rng(2)
    labels = np.repeat([0, 1, 2, 3], [2500, 1200, 400, 1])
    points = (
        rng.standard_t(5, (len(labels), 7)) * [2, 1, 1, 1, 0.5, 0.5, 0]
        + labels[:, None]
    )
    points[:800] = points[0]
    rows = zip(itertools.count(), itertools.repeat(0), labels.tolist(), points.tolist())
    actual = (
        with_silhouette(create_local_df(spark, rows, POINTS_SCHEMA), "id", 7)
        .orderBy("id")
        .toPandas()
    )
    errors = actual["silhouette"] - reference_silhouettes(points, labels)
    assert (errors.abs() <= 0.05).mean() >= 0.99
    assert errors.groupby(labels).mean().abs().max() <= 0.01


def test_kmeans_uses_all_points_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    labels = rng.choice(3, 4000, p=[0.7, 0.25, 0.05])
    points = rng.normal(size=(len(labels), 2)) + 30 * labels[:, None]
    rows = zip(itertools.count(), itertools.repeat(0), labels.tolist(), points.tolist())
    points_df = create_local_df(spark, rows, POINTS_SCHEMA)
    for input_df in (points_df, points_df.repartition(3, "group")):
        (solution,) = fit_best_kmeans(input_df, "id", [3], [42], starts=5).values()
        assert solution.centres == pytest.approx(compute_centroids(points, labels))
        assert solution.sizes.tolist() == np.bincount(labels).tolist()
        assert solution.inertia == pytest.approx(
            (distances_to_own_centroid(points, labels) ** 2).sum()
        )


def test_kmeans_seeding_finds_small_outlier_cluster_in_large_dataset(spark):
    z_expr = "array(IF(id < 3, 1e4, 0) + sin(id), IF(id % 2 = 0, 50, 0) + cos(id))"
    points_df = spark.range(100_000).selectExpr("id", f"{z_expr} AS z")
    (solution,) = fit_best_kmeans(points_df, "id", [3], [42], starts=1).values()
    assert sorted(solution.sizes) == [3, 49_998, 49_999]


def test_chi_square_of_profile_and_supplier_size(spark):
    cell_counts = {
        ("niche", "Grande"): 10,
        ("niche", "Mediana"): 20,
        ("focused", "Grande"): 20,
        ("focused", "Pequeña"): 10,
        ("focused", "pequeña"): 7,
        ("generalist", None): 3,
    }
    rows = [
        cell
        for cell, supplier_count in cell_counts.items()
        for _ in range(supplier_count)
    ]
    suppliers_df = create_local_df(spark, rows, "profile string, supplier_size string")
    chi_square = 2 * (25 / 15 + 100 / 10 + 25 / 5)
    expected = (
        60,
        chi_square,
        2,
        math.exp(-chi_square / 2),
        math.sqrt(chi_square / 60),
    )
    assert_same_rows(
        profiles.compute_size_chi_square(suppliers_df).collect(), [expected]
    )
    single_profile_df = profiles.compute_size_chi_square(
        suppliers_df.where(col("profile") == "niche")
    )
    assert single_profile_df.collect() == [(30, None, None, None, None)]
