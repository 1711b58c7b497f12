"""Approximate nearest neighbour search using multiprobe p-stable LSH (Lv et al., 2007)."""

import heapq
import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    exists,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from tenderlake.llm.arrays import concat_ranges, find_run_offsets
from tenderlake.llm.exact_search import exact_top_k_materialized
from tenderlake.llm.vectors import SearchGrid, Vectors, VectorTable, top_k_indices
from tenderlake.sources.scratch import create_local_df

log = logging.getLogger(__name__)

# The slot width starts at this multiple of the median neighbour distance, then increases by the
# growth factor until the target recall is reached within the probe limit.
_WIDTH_PER_DISTANCE = 2.5
_WIDTH_GROWTH_FACTOR = 1.2
_MIN_WIDTH = 1e-3
_HASH_BATCH_ROWS = 1024
_PROBE_BATCH_QUERIES = 64


@dataclass(frozen=True)
class ProbeSettings:
    """LSH index size and the target recall used to tune it on `sample_queries` queries."""

    tables: int = 32
    hashes: int = 12
    max_probes: int = 128
    target_recall: float = 0.96
    sample_queries: int = 200
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.target_recall <= 1:
            raise ValueError("the target recall must lie above 0 and be at most 1")


def approximate_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: ProbeSettings = ProbeSettings(),
    grid: SearchGrid = SearchGrid(),
) -> DataFrame:
    """Return the approximate top `k` matches by inner product for each query.

    Both inputs need `vec_id` and `embedding`; the output has `query_id`, `rank`, `vec_id` and
    `score`. Each shard indexes all its rows in hash tables. A query probes its own bucket, then
    perturbed buckets in order of likelihood. Candidates from all tables are merged and ranked by
    their exact double-precision score. The slot width and probe count are tuned by comparing a
    bounded sample of the queries against a brute-force search of the full corpus.

    Zero vectors are excluded. A query with fewer than `k` candidates in a shard falls back to a
    full scan of that shard. Self-matches, ties, nulls, duplicate ids, extra columns and empty
    inputs are handled as in `exact_top_k`.
    """
    query_table = VectorTable.of(_drop_zero_vectors(queries))
    corpus_table = VectorTable.of(_drop_zero_vectors(corpus))
    model = fit_lsh(query_table, corpus_table, k, settings, grid)
    return grid.search(
        query_table, corpus_table, k, partial(_probe_shard, hashing=model, k=k)
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact matches retrieved, or None if there are no exact matches."""
    hits_df = exact_df.join(
        approximate_df.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits_df.agg(try_divide(count("hit"), count("*"))).first()[0]


@dataclass(frozen=True)
class LshModel:
    """Hashes unit-sphere vectors by quantizing Gaussian projections into slots of size `width`.

    Corpus vectors are divided by the maximum norm (`longest`) and augmented with one component to
    reach unit length; queries are normalised. The nearest augmented vector then has the largest
    inner product.
    """

    settings: ProbeSettings
    dimensions: int
    longest: float
    width: float = 1.0
    probes: int = 1

    def row_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each corpus vector in each hash table."""
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return self._keys(self._positions(np.column_stack([scaled, extra_component])))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per query and table, by estimated success probability."""
        augmented = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        positions = self._positions(augmented)
        weights = self._draws[2]
        boundary_order = np.argsort(
            np.concatenate([positions % 1, 1 - positions % 1], axis=2)
        )
        # Keys are linear in the slot indices, so crossing a boundary adds or subtracts one weight.
        key_deltas = np.take_along_axis(
            np.hstack([-weights, weights])[None], boundary_order, axis=2
        )
        return self._keys(positions)[:, :, None] + key_deltas @ self._crossings

    @cached_property
    def _draws(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.settings.seed)
        shape = (self.settings.tables, self.settings.hashes)
        directions = rng.standard_normal((self.dimensions + 1, *shape))
        weights, salts = (
            rng.integers(1 << 62, size=size) for size in (shape, shape[0])
        )
        return directions, rng.random(shape), weights, salts

    @cached_property
    def _crossings(self) -> np.ndarray:
        perturbations = list(
            islice(generate_perturbations(self.settings.hashes), self.probes)
        )
        crossings = np.zeros(
            (2 * self.settings.hashes, len(perturbations)), np.int64, order="F"
        )
        for probe, boundaries in enumerate(perturbations):
            crossings[list(boundaries), probe] = 1
        return crossings

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        directions, shifts, *_ = self._draws
        return np.tensordot(augmented, directions, 1) / self.width + shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        *_, weights, salts = self._draws
        return (
            np.einsum("vth,th->vt", np.floor(positions).astype(np.int64), weights)
            + salts
        )


def generate_perturbations(num_hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries to cross, ordered by expected sum of squared distances.

    A query has two boundaries per hash, indexed nearest first. No set contains both boundaries of
    the same hash.
    """
    ranks = np.arange(1, num_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = [*near_costs, *(1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    yield ()
    heap = [(costs[0], (0,))]
    while heap:
        total_cost, perturbation = heapq.heappop(heap)
        if not any(
            len(costs) - 1 - boundary in perturbation for boundary in perturbation
        ):
            yield perturbation
        *prefix, last = perturbation
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (total_cost + costs[last + 1] - costs[last], (*prefix, last + 1))
            )
            heapq.heappush(
                heap, (total_cost + costs[last + 1], (*perturbation, last + 1))
            )


def fit_lsh(
    queries: VectorTable,
    corpus: VectorTable,
    k: int,
    settings: ProbeSettings,
    grid: SearchGrid,
) -> LshModel:
    """Find a narrow slot width and the fewest probes that reach the target recall on a sample.

    Only the sampled queries and the `k` exact neighbours of each are collected to the driver.
    """
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
    max_norm = corpus.rows.agg(sqrt(F.max(squared_norm))).first()[0] or 1.0
    model = LshModel(settings, max(queries.dimensions, corpus.dimensions), max_norm)
    sample_df = queries.rows.orderBy(xxhash64("vec_id"), "vec_id").limit(
        settings.sample_queries
    )
    sample = replace(
        queries, rows=sample_df, count=min(queries.count, settings.sample_queries)
    )
    ground_truth = exact_top_k_materialized(sample, corpus, k, grid).toArrow()
    if not len(ground_truth):
        return model

    neighbour_ids_df = create_local_df(
        sample_df.sparkSession, zip(ground_truth["vec_id"].to_pylist()), "vec_id long"
    )
    neighbours_df = corpus.rows.join(broadcast(neighbour_ids_df), "vec_id", "left_semi")
    query_vecs, neighbour_vecs = (
        Vectors.of(df.toArrow(), model.dimensions) for df in (sample_df, neighbours_df)
    )
    query_idx = query_vecs.ids.searchsorted(ground_truth["query_id"])
    neighbour_idx = neighbour_vecs.ids.searchsorted(ground_truth["vec_id"])
    cosines = ground_truth["score"].to_numpy() / (
        np.linalg.norm(query_vecs.matrix, axis=1)[query_idx] * max_norm
    )
    median_distance = np.sqrt(max(0.0, 2 - 2 * np.median(cosines)))
    width = max(_MIN_WIDTH, _WIDTH_PER_DISTANCE * median_distance)
    while True:
        trial = replace(model, width=width, probes=settings.max_probes)
        probe_keys = trial.probe_keys(query_vecs.matrix)
        row_keys = trial.row_keys(neighbour_vecs.matrix)
        hits = np.zeros((len(ground_truth), probe_keys.shape[2]), bool)
        for table in range(settings.tables):
            hits |= probe_keys[query_idx, table] == row_keys[neighbour_idx, table, None]
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= settings.target_recall:
            probes = int(recalls.searchsorted(settings.target_recall)) + 1
            log.info(
                "%d probes at width %.3g: recall %.3f",
                probes,
                width,
                recalls[probes - 1],
            )
            return replace(trial, probes=probes)
        width *= _WIDTH_GROWTH_FACTOR


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    cast_df = vectors.select("vec_id", col("embedding").cast("array<double>"))
    return cast_df.where(exists("embedding", lambda x: x != 0))


def _probe_shard(
    block: Vectors, shard: Vectors, hashing: LshModel, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    chunks = np.array_split(shard.matrix, -(-len(shard.ids) // _HASH_BATCH_ROWS))
    keys = np.concatenate([hashing.row_keys(chunk) for chunk in chunks]).ravel()
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    buckets = pd.Index(keys[order[offsets[:-1]]])
    sizes = np.diff(offsets)
    row_idx = order // hashing.settings.tables

    for batch_start in range(0, len(block.ids), _PROBE_BATCH_QUERIES):
        probe_keys = hashing.probe_keys(
            block.matrix[batch_start : batch_start + _PROBE_BATCH_QUERIES]
        )
        bucket_idx = buckets.get_indexer(probe_keys.ravel()).reshape(
            len(probe_keys), -1
        )
        for query_idx, probed_buckets in enumerate(bucket_idx, start=batch_start):
            non_empty = probed_buckets[probed_buckets >= 0]
            hits = np.zeros(len(shard.ids), bool)
            not_self = shard.ids != block.ids[query_idx]
            hits[row_idx[concat_ranges(offsets[non_empty], sizes[non_empty])]] = True
            candidates = np.flatnonzero(hits & not_self)
            if len(candidates) < k:
                candidates = np.flatnonzero(not_self)
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum(
                "rd,d->r", shard.matrix.take(candidates, 0), block.matrix[query_idx]
            )
            top_idx = (
                top_k_indices(scores[None], k)[0] if len(candidates) else candidates
            )
            yield shard.ids[candidates[top_idx]], scores[top_idx]
