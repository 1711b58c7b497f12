"""Ranks and running totals over groups that are too large for a window.

A window sorts each group in a single task. Here the rows are range-partitioned into slices that are
processed independently, then adjusted using an offsets table with one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
)

from tenderlake.operators.joins import null_safe_join, key_hash
from tenderlake.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def group_window(keys: Sequence[str], near: bool = False) -> WindowSpec:
    """Return a window over `keys`, with their hash first so the sort compares numbers, not text."""
    return Window.partitionBy(key_hash(keys, near), *keys)


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the window's frame to the entire partition, reusing its sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered in a `rank` column.

    For limits below 1000, Spark applies the group limit before the shuffle, so skew is harmless.
    """
    rank = row_number().over(group_window(keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows overall, numbered in a `rank` column."""
    # Each task keeps only its top rows, and only `limit` rows reach the unpartitioned window.
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    position_col: str = "position",
    size_col: str = "group_rows",
) -> DataFrame:
    """Add the 1-based row number within each group and the group's row count.

    Rows that tie on `order_by` land in the same slice, so the ordering should end in a unique key.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sliced_df = _materialize_slices(
        sorted_df.withColumn("_row", monotonically_increasing_id())
    )
    slice_stats_df = sliced_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_row").alias("_first_row")
    )
    return _with_offsets(sliced_df, slice_stats_df, keys, ["_rows"]).select(
        *df.columns,
        (col("_rows_before") + col("_row") - col("_first_row") + 1).alias(position_col),
        col("_rows_total").alias(size_col),
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, amount_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive running total `<amount>_through` and its sum `<amount>_total`.

    `order_by` must be unique within a group, so aggregate ties into a single row first.
    """
    sliced_df = _materialize_slices(df.repartitionByRange(*keys, *order_by))
    slice_stats_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _with_offsets(sliced_df, slice_stats_df, keys, amount_cols).select(
        *df.columns,
        *(
            (col(f"{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_through"
            )
            for name in amount_cols
        ),
        *(f"{name}_total" for name in amount_cols),
    )


def share_of_total(amount_col: str, *keys: str) -> Column:
    """Divide an amount by its group's total. Intended for summaries with few rows per group."""
    return try_divide(amount_col, F.sum(amount_col).over(Window.partitionBy(*keys)))


def _materialize_slices(partitioned_df: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same slices.
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def _with_offsets(
    sliced_df: DataFrame,
    slice_stats_df: DataFrame,
    keys: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys)
    preceding_window = window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = slice_stats_df.withColumns(
        {
            f"{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in amount_cols
        }
        | {f"{name}_total": F.sum(name).over(window) for name in amount_cols}
    ).drop(*amount_cols)
    # A single group has one offset per shuffle partition, which is safe to broadcast. With
    # multiple groups, the materialized size determines the join strategy.
    offsets_df = materialize(offsets_df) if keys else broadcast(offsets_df)
    return null_safe_join(sliced_df, offsets_df, [*keys, "_slice"], "inner")
