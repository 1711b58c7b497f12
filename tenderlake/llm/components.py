"""Connected components by distributed union-find."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, xxhash64

from tenderlake.llm.batches import store
from tenderlake.operators.joins import lookup_join

EDGES_PER_PARTITION = 250_000
EDGE_SCHEMA = "id long, root long"


def connected_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Given (`id`, `root`) edges, return each `id` with its component's minimum id as `root`.

    The root itself has no output row. Each iteration splits the edges into partitions of about
    `edges_per_partition`, runs union-find on each, and then points every edge at its root's root.
    These are the small-star and large-star steps of Kiveris et al. (2014), so the iteration count
    is logarithmic in component size. Edges are partitioned by their larger endpoint, which spreads
    a component of any size across all partitions.
    """
    endpoints = [greatest("id", "root").alias("id"), least("id", "root").alias("root")]
    materialized = forest = store(
        links.filter(col("id") != col("root")).select(*endpoints).distinct()
    )
    while num_partitions := -(-materialized.count() // edges_per_partition):
        partitioned = forest.groupBy(pmod(xxhash64("id"), lit(num_partitions)))
        materialized = store(partitioned.applyInArrow(_union_find, EDGE_SCHEMA))
        if num_partitions == 1 or _has_converged(materialized):
            break
        min_roots = materialized.groupBy(col("id").alias("root")).agg(
            F.min("root").alias("lower")
        )
        with_grandparents = lookup_join(materialized, min_roots, ["root"])
        forest = with_grandparents.select("id", coalesce("lower", "root").alias("root"))
    return materialized


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column by joining on `id`. An isolated node is its own component."""
    with_roots = df.join(components, "id", "left")
    return with_roots.withColumn("component", coalesce("root", "id")).drop("root")


def _union_find(links: pa.Table) -> pa.Table:
    """Run vectorized union-find: attach each root to a smaller one, then compress paths."""
    ids, endpoints = np.unique(
        [links["id"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(ids)))
    return pa.table({"id": ids[non_roots], "root": ids[parent[non_roots]]})


def _has_converged(forest: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    node_ids = forest.select("id").union(forest.select("root").distinct())
    return node_ids.groupBy("id").count().filter(col("count") > 1).isEmpty()
