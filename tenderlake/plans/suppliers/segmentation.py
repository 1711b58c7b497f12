"""Cluster established suppliers into four behaviour profiles and evaluate the choice of k."""

import logging
from collections import defaultdict
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tenderlake.operators.centres import centroid_agg, nearest_centroid
from tenderlake.operators.cluster_validity import (
    CELLS_PER_CLUSTER,
    adjusted_rand,
    compute_compactness,
    with_silhouette,
)
from tenderlake.operators.kmeans import MAX_ITERATIONS, fit_best_kmeans
from tenderlake.plans.suppliers.matrix import DIMENSIONS, VARIABLES, SupplierMatrix
from tenderlake.session import run_concurrently
from tenderlake.sources.scratch import materialize, create_local_df

log = logging.getLogger(__name__)

PROFILES = ("generalist", "focused", "niche", "no_awards")
PROFILE_TABLE = "supplier_profiles"
SEED = 42
STABILITY_SEEDS = (1, 2, 3)
NUM_RESTARTS = 20
CLUSTER_COUNTS = range(2, 9)

# Rules are applied to the centroids in this order, so names do not depend on k-means cluster IDs.
# The remaining cluster is 'focused'.
_NAMING_RULES = (
    ("generalist", max, "lines"),
    ("no_awards", min, "success"),
    ("niche", min, "rivals"),
)


def rule_based_profile() -> Column:
    """Derive a deterministic profile from fixed thresholds, without clustering."""
    return (
        when(col("lines_won") == 0, "no_awards")
        .when(col("segments") >= 5, "generalist")
        .when(col("mean_rivals") < 1, "niche")
        .otherwise("focused")
    )


def name_clusters(centroids: np.ndarray) -> dict[str, np.ndarray]:
    """Map each profile name to one of the four cluster centroids."""
    unnamed, named = list(range(len(centroids))), {}
    for profile, selector, variable in _NAMING_RULES:
        cluster_id = selector(unnamed, key=centroids[:, VARIABLES.index(variable)].item)
        unnamed.remove(cluster_id)
        named[profile] = centroids[cluster_id]
    return named | {"focused": centroids[unnamed[0]]}


def cluster_profiles(matrix: SupplierMatrix) -> DataFrame:
    """Build the profile table with each established supplier's k-means profile and key metrics."""
    suppliers, k = matrix.established, len(PROFILES)
    log.info(
        "clustering %d suppliers, without %d occasional ones",
        matrix.size,
        matrix.occasional,
    )
    if _count_distinct_points(suppliers) >= k:
        model = fit_best_kmeans(suppliers, "supplier_id", [k], [SEED], NUM_RESTARTS)[
            k, SEED
        ]
        centroids = name_clusters(model.centres)
    else:
        centroids = {}
    raw = {name: col("raw")[i] for i, name in enumerate(VARIABLES)}
    return assign_profiles(suppliers, centroids).select(
        "supplier_id",
        "profile",
        "supplier_size",
        "lines_offered",
        "segments",
        raw["institutions"].cast("bigint").alias("institutions"),
        raw["success"].alias("success_rate"),
        "mean_rivals",
        raw["ticket"].alias("ticket"),
        "awarded_amount",
    )


def compute_profile_centroids(members: DataFrame) -> dict[str, list[float]]:
    """Return the centroid of each non-empty profile."""
    return dict(members.groupBy("profile").agg(centroid_agg(DIMENSIONS)).collect())


def assign_profiles(suppliers: DataFrame, centroids: dict) -> DataFrame:
    """Set `profile` and `distance` from the nearest centroid, breaking ties alphabetically.

    Returns an empty DataFrame if there are no centroids.
    """
    names = sorted(centroids)
    if not names:
        return suppliers.withColumns({"profile": lit(""), "distance": lit(0.0)}).limit(
            0
        )
    assigned = suppliers.withColumn(
        "nearest", nearest_centroid([centroids[name] for name in names])
    )
    return assigned.withColumns(
        {
            "profile": get(lit(names), "nearest.index"),
            "distance": col("nearest.distance"),
        }
    )


def refine_profiles(
    members: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Reassign suppliers to the nearest centroid until convergence, preserving profile names.

    Each iteration is one aggregation over the materialized suppliers. Assignments are expressions
    of the latest centroids, so iterations write nothing and the lineage does not grow.
    """
    initial = members.select(
        "supplier_id", "z", "profile", col("profile").alias("start_profile")
    )
    initial = materialize(initial)
    current, centroids, iterations, changed = (
        initial,
        compute_profile_centroids(initial),
        0,
        True,
    )
    previous_centroids = None
    while centroids and changed and iterations < max_iterations:
        previous = (
            assign_profiles(initial, previous_centroids)
            if previous_centroids
            else initial
        )
        current = assign_profiles(
            previous.withColumnRenamed("profile", "before"), centroids
        )
        cluster_stats = (
            current.groupBy("profile")
            .agg(centroid_agg(DIMENSIONS), count_if(col("profile") != col("before")))
            .collect()
        )
        previous_centroids, centroids = centroids, {
            profile: mean for profile, mean, _ in cluster_stats
        }
        iterations = iterations + 1
        changed = any(num_changed for _, _, num_changed in cluster_stats)

    centroid_distances = [
        when(col("profile") == profile, nearest_centroid([centroid])["distance"])
        for profile, centroid in centroids.items()
    ]
    return current.select(
        "supplier_id",
        "start_profile",
        "profile",
        coalesce(*centroid_distances, lit(0.0)).alias("distance"),
        lit(iterations).alias("rounds"),
    )


def compare_cluster_counts(
    matrix: SupplierMatrix, resolution: int = CELLS_PER_CLUSTER
) -> DataFrame:
    """Return the centroids and cluster quality metrics for each candidate k."""
    suppliers = matrix.established.select("supplier_id", "z")
    spark = suppliers.sparkSession
    distinct_count = _count_distinct_points(suppliers)
    schema = (
        "k int, centres array<array<double>>, inertia double, smallest_group bigint, "
        "davies_bouldin double, silhouette double, stability double"
    )
    k_values = [k for k in CLUSTER_COUNTS if k < distinct_count]
    if not k_values:
        return create_local_df(spark, [], schema)
    models = fit_best_kmeans(
        suppliers, "supplier_id", k_values, [SEED, *STABILITY_SEEDS], NUM_RESTARTS
    )

    def assign_clusters(k: int) -> Column:
        label, *other_labels = (
            nearest_centroid(models[k, seed].centres)["index"]
            for seed in (SEED, *STABILITY_SEEDS)
        )
        return struct(
            lit(k).alias("grouping"),
            label.alias("group"),
            array(*other_labels).alias("others"),
        )

    members = materialize(
        suppliers.select("*", inline(array(*map(assign_clusters, k_values))))
    )
    compactness, silhouettes, stability = run_concurrently(
        spark,
        lambda: compute_compactness(members, DIMENSIONS),
        lambda: _compute_mean_silhouettes(members, resolution),
        lambda: _compute_stability(members),
    )
    rows = [
        (
            k,
            models[k, SEED].centres.tolist(),
            models[k, SEED].inertia,
            compactness[k].smallest_group,
            compactness[k].davies_bouldin,
            silhouettes[k],
            stability[k],
        )
        for k in k_values
    ]
    return create_local_df(spark, rows, schema)


def _count_distinct_points(suppliers: DataFrame) -> int:
    return suppliers.select("z").distinct().count()


def _compute_mean_silhouettes(members: DataFrame, resolution: int) -> dict[int, float]:
    scored = with_silhouette(members, "supplier_id", DIMENSIONS, resolution)
    return dict(scored.groupBy("grouping").avg("silhouette").collect())


def _compute_stability(members: DataFrame) -> dict[int, float]:
    """Return the mean adjusted Rand index against the other seeds' clusterings for each k."""
    pairs = members.select(
        "grouping", "group", posexplode("others").alias("seed", "other")
    )
    contingency = defaultdict(lambda: defaultdict(dict))
    for num_clusters, label, seed, other_label, count in (
        pairs.groupBy(*pairs.columns).count().collect()
    ):
        contingency[num_clusters][seed][label, other_label] = count
    return {
        k: fmean(map(adjusted_rand, by_seed.values()))
        for k, by_seed in contingency.items()
    }
