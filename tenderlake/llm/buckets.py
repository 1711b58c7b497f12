"""Co-locate items that share a hash bucket without materializing candidate pairs.

Each bucket is split into blocks with bounded row count and byte size. A cell is the largest unit a
task holds in memory: either one block compared with itself, or a left block compared with a right
block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenderlake.llm.arrays import (
    balanced_slices,
    from_blobs,
    lengths_to_offsets,
    find_run_offsets,
    to_blobs,
)
from tenderlake.llm.batches import Batches, BatchTask, map_batches, store
from tenderlake.llm.minhash import BAND_SHIFT
from tenderlake.operators.joins import lookup_join

_CELL_KEY = ("bucket", "left", "right")
_BOTH_SIDES, _LEFT_SIDE, _RIGHT_SIDE = range(3)
# Process small cells a few at a time so their shingles stay in the CPU cache.
_SLICES_PER_BLOCK = 16


@dataclass(frozen=True)
class TaskLimits:
    """Approximate per-task memory limits. They affect the execution plan, never the result."""

    slot_entries: int = 1_000_000
    block_items: int = 1024
    block_bytes: int = 2 << 20

    def weight(self, payload: Column | str) -> Column:
        """Return an item's share of a block in bytes, capped at one full block."""
        size = least(octet_length(payload), lit(self.block_bytes))
        return greatest(size, lit(self.block_bytes // self.block_items))

    def blocks(self, total_weight: Column) -> Column:
        """Return the number of blocks needed to hold `total_weight`."""
        return ceil(total_weight / self.block_bytes).cast("int")


def find_shared_buckets(
    items: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_bands: int,
    limits: TaskLimits,
) -> DataFrame:
    """Return `bucket` and `id` for members of non-singleton buckets. Expects materialized `items`.

    Nearly all buckets are singletons, so entries are shuffled to hash slots as packed arrays and
    only collisions are expanded into rows. Each batch routes at most one entry per bucket to that
    bucket's slot. The rest are known collisions, so they are flagged by bitwise inversion and
    distributed evenly across slots.
    """
    num_slots = max(1, -(-items.count() * num_bands // limits.slot_entries))

    def pack_by_slot(batches: Batches) -> Batches:
        for batch in batches:
            buckets = bucket_fn(batch).ravel()
            ids = np.repeat(batch["id"].to_numpy(), num_bands)
            bucket_order = np.argsort(buckets)
            bucket_offsets = find_run_offsets(buckets[bucket_order])
            first_indices = bucket_order[bucket_offsets[:-1]]
            bucket_sizes = np.diff(bucket_offsets)
            slot_ids, entries = ids % num_slots, ~buckets
            slot_ids[first_indices] = buckets[first_indices] % num_slots
            entries[first_indices[bucket_sizes == 1]] ^= -1
            slot_order = np.argsort(
                slot_ids.astype(np.min_scalar_type(num_slots)), kind="stable"
            )
            offsets = find_run_offsets(slot_ids[slot_order])
            yield pa.record_batch(
                {
                    "slot": slot_ids[slot_order[offsets[:-1]]],
                    "entries": to_blobs(offsets, entries[slot_order]),
                    "ids": to_blobs(offsets, ids[slot_order]),
                }
            )

    def drop_singletons(slot: pa.Table) -> pa.Table:
        entries, ids = (
            from_blobs(slot[c].combine_chunks(), "i8")[1] for c in ("entries", "ids")
        )
        buckets = np.maximum(entries, ~entries)
        is_shared = (entries < 0) | pd.Series(buckets).duplicated(keep=False).to_numpy()
        return pa.table({"bucket": buckets[is_shared], "id": ids[is_shared]})

    packed_entries = map_batches(
        items, pack_by_slot, "slot long, entries binary, ids binary"
    )
    return store(
        packed_entries.groupBy("slot").applyInArrow(
            drop_singletons, "bucket long, id long"
        )
    )


def merge_buckets(
    members: DataFrame, weights: DataFrame, limits: TaskLimits
) -> DataFrame:
    """Merge buckets with the same minimum item id, adding `weight`, `blocks` and `bands`.

    Near duplicates collide in many bands and would otherwise be shuffled once per band. `bands` is
    a bitmask of the bands that place the item in the merged bucket.
    """
    min_ids = members.groupBy("bucket").agg(F.min("id").alias("smallest"))
    grouped = lookup_join(members, min_ids, ["bucket"], "inner").groupBy(
        "smallest", "id"
    )
    band_mask = expr(
        f"bit_or(shiftleft(1L, int(shiftright(bucket, {BAND_SHIFT})))) AS bands"
    )
    merged = store(
        grouped.agg(band_mask)
        .withColumnRenamed("smallest", "bucket")
        .join(weights, "id")
    )
    block_counts = merged.groupBy("bucket").agg(
        limits.blocks(F.sum("weight")).alias("blocks")
    )
    return store(lookup_join(merged, block_counts, ["bucket"], "inner"))


def assign_block_cells(members: DataFrame) -> DataFrame:
    """Assign members to one cell per block, replicating a bucket's minimum id to all its blocks."""
    is_min_id = col("id") == col("bucket")
    all_block_ids = _all_block_ids("blocks")
    block_ids = when(is_min_id, all_block_ids).otherwise(array(_block_id("blocks")))
    assignments = members.withColumn("left", explode(block_ids))
    return assignments.withColumns({"right": col("left"), "side": lit(_BOTH_SIDES)})


def assign_all_pairs_cells(members: DataFrame) -> DataFrame:
    """Assign members to cells so that every pair in a bucket is compared exactly once."""
    own_block = _block_id("blocks")
    other_block = col("other")
    side = (
        when(own_block == other_block, _BOTH_SIDES)
        .when(own_block < other_block, _LEFT_SIDE)
        .otherwise(_RIGHT_SIDE)
    )
    return members.withColumn("other", _explode_block_ids("blocks")).withColumns(
        {
            "left": least(own_block, other_block),
            "right": greatest(own_block, other_block),
            "side": side,
        }
    )


def against_buckets(
    probes: DataFrame, members: DataFrame, probe_blocks_col: str
) -> DataFrame:
    """Assign cells so that each of a small set of probes is compared with its entire bucket.

    `probe_blocks_col` names the column holding the number of blocks the probes need.
    """
    left_side = probes.withColumns(
        {
            "left": _block_id(probe_blocks_col),
            "right": _explode_block_ids("blocks"),
            "side": lit(_LEFT_SIDE),
        }
    )
    right_side = members.withColumns(
        {
            "left": _explode_block_ids(probe_blocks_col),
            "right": _block_id("blocks"),
            "side": lit(_RIGHT_SIDE),
        }
    )
    return left_side.unionByName(right_side)


def map_cells(
    assignments: DataFrame,
    payloads: DataFrame,
    task: BatchTask,
    schema: str,
    limits: TaskLimits,
) -> DataFrame:
    """Join cell assignments to their payloads and run `task` on small batches of complete cells."""
    partitioned = (
        assignments.join(payloads, "id")
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "side")
    )
    return map_batches(
        partitioned, lambda batches: task(_rebatch_by_cell(batches, limits)), schema
    )


def meetings(cells: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield each row index, the later row indices to compare it with, and its cell's slice."""
    sides = cells["side"].to_numpy()
    for start, stop in pairwise(_cell_offsets(cells).tolist()):
        right_start = start + int(sides[start:stop].searchsorted(_RIGHT_SIDE))
        for row in range(start, right_start):
            first_candidate = right_start if sides[row] == _LEFT_SIDE else row + 1
            if first_candidate < stop:
                yield row, np.arange(first_candidate, stop), slice(start, stop)


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("id", "bucket"), col(num_blocks_col)).cast("int")


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _explode_block_ids(num_blocks_col: str) -> Column:
    return explode(_all_block_ids(num_blocks_col))


def _cell_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(*(batch[name].to_numpy() for name in _CELL_KEY))


def _rebatch_by_cell(batches: Batches, limits: TaskLimits) -> Batches:
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        cell_starts = _cell_offsets(rows)[:-1]
        weight_offsets = lengths_to_offsets(rows["weight"].to_numpy())[cell_starts]
        for chunk in balanced_slices(
            weight_offsets, limits.block_bytes // _SLICES_PER_BLOCK
        ):
            yield rows[cell_starts[chunk.start] : cell_starts[chunk.stop]]
        carryover = [rows[cell_starts[-1] :]]
    yield from carryover
