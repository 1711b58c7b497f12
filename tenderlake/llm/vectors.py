"""Distributed top-k vector search: run query blocks against corpus shards and merge the results."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tenderlake.llm.arrays import from_lists, lengths_to_offsets, to_lists, to_structs
from tenderlake.llm.batches import store


class Vectors(NamedTuple):
    """Ids in ascending order and a matrix with the corresponding vector in each row."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "Vectors":
        """Build from an Arrow table, zero-padding vectors shorter than `dimensions`."""
        table = table.sort_by("vec_id")
        offsets, values = from_lists(table["embedding"].combine_chunks())
        matrix = np.zeros(
            (len(table), dimensions), np.int64 if values.dtype.kind == "i" else float
        )
        matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
        return cls(table["vec_id"].to_numpy(), matrix)


# Takes a query block and a shard; yields the ids and scores of each query's top matches, in order.
ShardSearch = Callable[[Vectors, Vectors], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class VectorTable:
    """A materialized, searchable table of `vec_id` and `embedding`."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "VectorTable":
        """Filter out null ids, null vectors and vectors with a null or non-finite component.

        Rows are deduplicated by id, keeping the greatest vector. Extra columns are ignored.
        """
        is_finite = forall(
            "embedding", lambda x: F.abs(x.cast("double")) < float("inf")
        )
        valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
        by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
        deduped_df = store(by_id.agg(F.max("embedding").alias("embedding")))
        count, dimensions = deduped_df.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        return cls(deduped_df, count, dimensions or 0)

    @property
    def is_integral(self) -> bool:
        """Whether the components are integers."""
        return isinstance(
            self.rows.schema["embedding"].dataType.elementType, IntegralType
        )


@dataclass(frozen=True)
class SearchGrid:
    """Partitions a search so that each task holds one query block and one corpus shard.

    Both sides are hash-partitioned by id, so duplicate vectors do not cause skew, and neither side
    is broadcast. Per-shard results are merged `fan_in` at a time.
    """

    shard_rows: int = 16_384
    block_queries: int = 16_384
    fan_in: int = 64

    def search(
        self,
        queries: VectorTable,
        corpus: VectorTable,
        k: int,
        search_shard: ShardSearch,
    ) -> DataFrame:
        """Return each query's global top `k` matches as `query_id`, `rank`, `vec_id`, `score`."""
        if k < 1 or self.fan_in < 2:
            raise ValueError("k must be at least 1, and the fan-in at least 2")
        num_blocks = max(1, -(-queries.count // self.block_queries))
        num_shards = max(1, -(-corpus.count // self.shard_rows))
        dimensions = max(queries.dimensions, corpus.dimensions)
        score_type = "long" if queries.is_integral and corpus.is_integral else "double"

        def search_cell(cell_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
            query_vectors = Vectors.of(block, dimensions)
            shard_vectors = Vectors.of(shard, dimensions)
            empty_result = shard_vectors.ids[:0], np.empty(
                0, np.result_type(query_vectors.matrix, shard_vectors.matrix)
            )
            results = (
                list(search_shard(query_vectors, shard_vectors))
                if len(block) and len(shard)
                else []
            )
            ids, scores = map(np.concatenate, zip(empty_result, *results, strict=True))
            # Invert the ids so that a descending struct sort breaks score ties by lowest id.
            matches = to_structs(score=scores, inverted_id=~ids)
            lengths = np.array([len(ids) for ids, _ in results], np.int64)
            return pa.table(
                {
                    "query_id": query_vectors.ids[: len(results)],
                    "shard": pa.repeat(cell_key[1], len(results)),
                    "best": to_lists(lengths_to_offsets(lengths), matches),
                }
            )

        query_groups = _replicate_to_cells(
            queries.rows, "block", num_blocks, "shard", num_shards
        ).groupBy("block", "shard")
        corpus_groups = _replicate_to_cells(
            corpus.rows, "shard", num_shards, "block", num_blocks
        ).groupBy("block", "shard")
        match_type = f"struct<score: {score_type}, inverted_id: long>"
        cells = query_groups.cogroup(corpus_groups)
        matches_df = cells.applyInArrow(
            search_cell, f"query_id long, shard int, best array<{match_type}>"
        )
        return _explode_ranked_matches(self._merge(matches_df, num_shards, k), k)

    def _merge(self, matches_df: DataFrame, num_shards: int, k: int) -> DataFrame:
        top_k = _top_k_matches(flatten(collect_list("best")), k)
        while num_shards > 1:
            parent_shard = expr(f"shard DIV {self.fan_in}").alias("shard")
            matches_df = matches_df.groupBy("query_id", parent_shard).agg(
                top_k.alias("best")
            )
            num_shards = -(-num_shards // self.fan_in)
        return matches_df


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's top `k` scores; lower indices win ties."""
    k = min(k, scores.shape[1])
    thresholds = np.partition(scores, -k, axis=1)[:, [-k]]
    selected = scores >= thresholds
    excess_ties = np.count_nonzero(selected, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        selected[
            row, np.flatnonzero(scores[row] == thresholds[row])[-excess_ties[row] :]
        ] = False
    return np.flatnonzero(selected).reshape(-1, k) % scores.shape[1]


def _replicate_to_cells(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    return df.select(
        col("vec_id").alias("vec_id"),
        col("embedding").alias("embedding"),
        pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _top_k_matches(matches: Column, k: int) -> Column:
    return F.slice(sort_array(matches, asc=False), 1, k)


def _explode_ranked_matches(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_matches = posexplode(_top_k_matches(col("best"), k)).alias("place", "match")
    return matches_df.select("query_id", ranked_matches).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        bitwise_not("match.inverted_id").alias("vec_id"),
        "match.score",
    )
