"""Exact top-k search by inner product."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tenderlake.llm.vectors import SearchGrid, Vectors, VectorTable, top_k_indices

# Each tile of the score matrix uses 4 MiB.
_TILE_QUERIES = 128
_TILE_ROWS = 4096


def exact_top_k(
    queries: DataFrame, corpus: DataFrame, k: int, grid: SearchGrid = SearchGrid()
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

    Both inputs must have `vec_id` and `embedding` columns. Each query block is scored against every
    corpus shard using tiled matrix multiplication. Partial selection keeps only the top rows of
    each tile, and per-shard results are merged by tree reduction. Integer vectors get exact integer
    scores as long as they fit in 64 bits; all other scores are doubles.

    Self-matches are excluded by id, and ties go to the smaller `vec_id`. If there are fewer than
    `k` other rows, all are returned. Shorter vectors are zero-padded. See `VectorTable.of` for how
    nulls, duplicate ids and extra columns are handled. Returns no rows if either input is empty.
    """
    return exact_top_k_materialized(
        VectorTable.of(queries), VectorTable.of(corpus), k, grid
    )


def exact_top_k_materialized(
    queries: VectorTable, corpus: VectorTable, k: int, grid: SearchGrid
) -> DataFrame:
    """Run the `exact_top_k` search on inputs that are already materialized."""
    return grid.search(queries, corpus, k, partial(_scan_shard, k=k))


def _scan_shard(
    block: Vectors, shard: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    score_type = np.result_type(block.matrix, shard.matrix)
    queries, rows = _cast_for_exact_matmul(block.matrix, shard.matrix)
    for query_start in range(0, len(queries), _TILE_QUERIES):
        query_slice = slice(query_start, query_start + _TILE_QUERIES)
        ids, scores = [], []
        for row_start in range(0, len(rows), _TILE_ROWS):
            tile = queries[query_slice] @ rows[row_start : row_start + _TILE_ROWS].T
            # Take k + 1 because the results may include a self-match.
            tile_indices = top_k_indices(tile, k + 1)
            ids.append(shard.ids[row_start + tile_indices])
            scores.append(np.take_along_axis(tile, tile_indices, axis=1))
        ids = np.hstack(ids)
        scores = np.hstack(scores).astype(score_type)
        for row, top_indices in enumerate(top_k_indices(scores, k + 1)):
            neighbors = top_indices[
                ids[row, top_indices] != block.ids[query_start + row]
            ]
            yield ids[row, neighbors], scores[row, neighbors]


def _cast_for_exact_matmul(
    queries: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to doubles if sums stay below 2**53: much faster than integer matmul and still exact."""
    doubles = queries.astype(float, copy=False), rows.astype(float, copy=False)
    max_abs_sum = (
        np.prod([np.abs(matrix).max(initial=0) for matrix in doubles]) * rows.shape[1]
    )
    return doubles if max_abs_sum < 2**53 else (queries, rows)
