"""k-means with multiple restarts that share each pass over the data.

Choosing k with a stability check takes 560 runs, and MLlib would scan the points for every
iteration of every run. Here one pass updates all unconverged runs: tasks compute partial sums per
run and cluster, and Spark aggregates them. Initialization samples from all points, also in shared
passes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, xxhash64

from tenderlake.operators.centres import squared_distances
from tenderlake.operators.ordering import top_per_group
from tenderlake.operators.trees import mix
from tenderlake.sources.scratch import checkpoint

SEEDING_ROUNDS = 3
SAMPLES_PER_ROUND = 256
MAX_ITERATIONS = 300
# Convergence thresholds on the squared centroid shift. The best runs continue to FINAL_TOLERANCE.
TOLERANCE = 1e-4
FINAL_TOLERANCE = 1e-6
_CANDIDATE_SCHEMA = "seed long, urge double, z array<double>"


class Run(NamedTuple):
    """Identifier of a single k-means restart."""

    k: int
    seed: int
    start: int


class KMeansSolution(NamedTuple):
    """Centroids with their cluster sizes and inertia (sum of squared distances)."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def fit_best_kmeans(
    points_df: DataFrame,
    key: str,
    k_values: Sequence[int],
    seeds: Sequence[int],
    starts: int,
) -> dict[tuple[int, int], KMeansSolution]:
    """Return the lowest-inertia solution per (k, seed), preferring those with no empty cluster.

    `points_df` must have a unique `key` and at least max(k_values) distinct points in `z`. Sampling
    is derived from the key, so the result does not depend on row order or partitioning.
    """
    vectors_df = checkpoint(points_df.select("z", xxhash64(key).alias("lot")))
    active_centroids = _init_centroids(vectors_df, k_values, seeds, starts)
    solutions: dict[Run, KMeansSolution] = {}
    next_centroids: dict[Run, np.ndarray] = {}
    for _ in range(MAX_ITERATIONS):
        for run, sums in zip(
            active_centroids,
            _aggregate_cluster_sums(vectors_df, list(active_centroids.values())),
            strict=True,
        ):
            solutions[run] = KMeansSolution(
                active_centroids[run], sums[:, 0], float(sums[:, 1].sum())
            )
            next_centroids[run] = _update_centroids(sums, active_centroids[run])
        best_runs = _select_best_runs(solutions)
        active_centroids = {
            run: next_centroids[run]
            for run, solution in solutions.items()
            if ((next_centroids[run] - solution.centres) ** 2).sum()
            > (FINAL_TOLERANCE if run in best_runs else TOLERANCE)
        }
        if not active_centroids:
            break
    return {(run.k, run.seed): solutions[run] for run in best_runs}


def _select_best_runs(solutions: dict[Run, KMeansSolution]) -> set[Run]:
    def sort_key(run: Run) -> tuple:
        # Compare in single precision so that rounding noise does not reorder equally good runs.
        return not solutions[run].sizes.all(), np.float32(solutions[run].inertia), run

    worst_to_best = sorted(solutions, key=sort_key, reverse=True)
    return set({(run.k, run.seed): run for run in worst_to_best}.values())


def _init_centroids(
    vectors_df: DataFrame, k_values: Sequence[int], seeds: Sequence[int], starts: int
) -> dict[Run, np.ndarray]:
    """Initialize centroids by clustering weighted candidates (k-means||, Bahmani et al., 2012)."""
    candidates = _sample_candidates(vectors_df, seeds)
    centroids = {}
    for seed, sums in zip(
        seeds, _aggregate_cluster_sums(vectors_df, candidates), strict=True
    ):
        sums = sums[sums[:, 0] > 0]
        weights = sums[:, 0]
        means = sums[:, 2:] / sums[:, :1]
        for k, start in product(k_values, range(starts)):
            initial_centroids = _kmeans_plus_plus(
                means, weights, k, np.random.default_rng([seed, k, start])
            )
            centroids[Run(k, seed, start)] = _run_local_kmeans(
                means, weights, initial_centroids
            )
    return centroids


def _sample_candidates(vectors_df: DataFrame, seeds: Sequence[int]) -> list[np.ndarray]:
    """Sample candidates per seed in rounds, weighted by squared distance to earlier candidates."""
    distinct_df = vectors_df.groupBy("z").agg(
        count("*").alias("count"), F.min("lot").alias("lot")
    )
    candidates: dict[int, np.ndarray] = {}

    def sample_partition(
        batches: Iterator[pa.RecordBatch], round_idx: int
    ) -> Iterator[pa.RecordBatch]:
        for batch, seed in ((batch, seed) for batch in batches for seed in seeds):
            sq_distances = (
                squared_distances(_batch_to_points(batch), candidates[seed]).min(axis=1)
                if round_idx
                else 1.0
            )
            uniform = (
                mix(mix(batch["lot"].to_numpy().view("u8"), seed), round_idx) + 1.0
            ) / 2**64
            # Weighted sampling without replacement: rank by weight / exponential variate.
            priority = batch["count"].to_numpy() * sq_distances / -np.log(uniform)
            top_idx = np.argsort(-priority)[:SAMPLES_PER_ROUND]
            yield pa.record_batch(
                {
                    "seed": np.full(len(top_idx), seed),
                    "urge": priority[top_idx],
                    "z": batch["z"].take(top_idx),
                }
            )

    for round_idx in range(SEEDING_ROUNDS):
        sampled_df = distinct_df.mapInArrow(
            partial(sample_partition, round_idx=round_idx), _CANDIDATE_SCHEMA
        )
        rows = top_per_group(
            sampled_df, ["seed"], [desc("urge")], SAMPLES_PER_ROUND
        ).collect()
        for seed in seeds:
            new_points = [row.z for row in rows if row.seed == seed]
            candidates[seed] = np.unique(
                [*candidates.get(seed, ()), *new_points], axis=0
            )
    return [candidates[seed] for seed in seeds]


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centroids that tend to be far apart (k-means++, Arthur and Vassilvitskii, 2007)."""
    centroids, sampling_weights = [], weights
    while len(centroids) < k:
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(points, np.array(centroids)).min(
            axis=1
        )
    return np.array(centroids)


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        centroids, previous = (
            _update_centroids(
                _compute_cluster_sums(points, centroids, weights[:, None]), centroids
            ),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return centroids[np.lexsort(centroids.T)]


def _batch_to_points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["z"].flatten().to_numpy().reshape(len(batch), -1)


def _aggregate_cluster_sums(
    vectors_df: DataFrame, run_centroids: list[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate `_compute_cluster_sums` over all points for every run in a single Spark job."""
    dimensions = run_centroids[0].shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((sum(map(len, run_centroids)), 2 + dimensions))
        for batch in batches:
            points = _batch_to_points(batch)
            total += np.vstack(
                [
                    _compute_cluster_sums(points, centroids)
                    for centroids in run_centroids
                ]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = vectors_df.mapInArrow(sum_partition, "cell bigint, value double")
    sums_table = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    total = sums_table["value"].to_numpy().reshape(-1, 2 + dimensions)
    return np.split(
        total, np.cumsum([len(centroids) for centroids in run_centroids])[:-1]
    )


def _compute_cluster_sums(
    points: np.ndarray, centroids: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the weighted count, inertia and coordinate sums of each centroid's assigned points."""
    sq_distances = squared_distances(points, centroids)
    assignments = np.eye(len(centroids))[sq_distances.argmin(axis=1)] * weights
    inertias = np.einsum("ij,ij->j", assignments, sq_distances)
    return np.column_stack([assignments.sum(axis=0), inertias, assignments.T @ points])


def _update_centroids(sums: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the cluster means, leaving the centroids of empty clusters unchanged."""
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
    )
