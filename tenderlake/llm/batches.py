"""Helpers for processing text in size-bounded Arrow batches and materializing step results."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from tenderlake.llm.arrays import balanced_slices, from_blobs
from tenderlake.session import configure
from tenderlake.sources.scratch import materialize

BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
BatchTask = Callable[[Batches], Batches]


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the full sanitized text, dropping other columns to avoid name clashes."""
    return documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def document_key() -> Column:
    """Build a key that identifies and sorts documents despite duplicate or null ids (nulls last)."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text"),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if its scan would leave at least half the cores idle.

    Parquet row groups are not splittable, so a table with few row groups is read by few tasks. A
    table with many files is returned unchanged, without triggering a job or a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > num_cores:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return df if 2 * non_empty_partitions > num_cores else df.repartition(num_cores)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the user has configured a size."""
    conf = configure(spark).conf
    if not conf.get(_ARROW_BATCH_BYTES, None):
        # Leave headroom, because Spark ends a batch only after the row that exceeds the limit.
        conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES * 15 // 16)


def map_batches(df: DataFrame, func: BatchTask, schema: str) -> DataFrame:
    """Apply `func` to size-bounded batches with `mapInArrow`."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(df: DataFrame, func: BatchTask, schema: str) -> DataFrame:
    """Like `map_batches`, but cap batches at `BATCH_BYTES` plus one text regardless of config."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in balanced_slices(from_blobs(batch["text"])[0], BATCH_BYTES):
                yield batch[row_slice]

    return map_batches(df, lambda batches: func(split_batches(batches)), schema)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up the shuffle files it no longer needs.

    Peak shuffle disk usage across steps is then that of the largest shuffle, not the sum of all.
    """
    conf = configure(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
