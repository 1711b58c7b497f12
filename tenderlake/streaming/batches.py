"""Micro-batch processing with `foreachBatch`, and the keyed tables that handlers upsert into.

Data can arrive arbitrarily late in this domain, so no watermark could expire state. State is
therefore kept in tables, which batch jobs can also read, rather than in the state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tenderlake.operators.joins import lookup_join
from tenderlake.operators.latest import get_latest_records
from tenderlake.sources.published import PartitionedTable
from tenderlake.sources.warehouse import Warehouse

MAX_LAYERS = 16
BUCKETS_SETTING = "spark.tenderlake.stateBuckets"
DEFAULT_BUCKETS = 8


def process_available_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
) -> None:
    """Process all data that has arrived since the last run. An interrupted batch is replayed."""
    writer = stream.writeStream.foreachBatch(handler).trigger(availableNow=True)
    query = writer.option(
        "checkpointLocation", warehouse.folder(f"_streams/{name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class UpsertTable:
    """A table that keeps the latest row per key, making upserts idempotent and order-independent.

    Rows are bucketed by the first key column and sorted. Each batch appends a delta layer to the
    buckets it touches and compacts any of them that have `MAX_LAYERS` layers; no other bucket is
    read or rewritten. `spark.tenderlake.stateBuckets` fixes the bucket count on the first write.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, keys: Sequence[str]
    ):
        bucketed_schema = StructType([*schema, StructField("bucket", StringType())])
        self._table = PartitionedTable(
            warehouse.spark, warehouse.folder(name), bucketed_schema, "bucket"
        )
        self._keys = keys
        if self._table.exists and "buckets" not in self._table.notes:
            raise ValueError(
                f"{self._table.path} has no buckets; replay into a new warehouse"
            )
        configured_buckets = int(
            warehouse.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._buckets = self._table.notes.get("buckets", configured_buckets)
        self._bucket = pmod(xxhash64(keys[0]), lit(self._buckets)).cast("string")

    def versions(self, keys_df: DataFrame) -> DataFrame:
        """Return all row versions whose first key is in `keys_df`, which should be materialized."""
        buckets = self._buckets_of(keys_df) if self._table.exists else ()
        rows = self._table.read(buckets).drop("bucket")
        join_key = self._keys[:1]
        return lookup_join(rows, keys_df.select(*join_key), join_key, "semi").select(
            *rows.columns
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._table.read().drop("bucket")
        if all(len(layers) == 1 for layers in self._table.folders.values()):
            return versions
        return get_latest_records(versions, self._keys).select(*versions.columns)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update rows by key."""
        full_buckets = {
            name
            for name, layers in self._table.folders.items()
            if len(layers) >= MAX_LAYERS
        }
        if to_compact := full_buckets and full_buckets & self._buckets_of(rows):
            rows = self._table.read(to_compact).drop("bucket").unionByName(rows)
        changes = get_latest_records(rows, self._keys).withColumn(
            "bucket", self._bucket
        )
        sorted_changes = changes.sortWithinPartitions("bucket", *self._keys)
        self._table.write(
            sorted_changes, to_compact, {"buckets": self._buckets}, rebalance=False
        )

    def _buckets_of(self, rows: DataFrame) -> set[str]:
        return {bucket for (bucket,) in rows.select(self._bucket).distinct().collect()}
