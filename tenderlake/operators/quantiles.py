"""Exact, linearly interpolated quantiles for groups of any size.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. Here
regular groups are sorted with a window, while hot groups avoid a full sort: a histogram locates the
narrow buckets containing the target ranks, and only their distinct values are ranked. That ranking
is distributed if even a single bucket is too large for one task.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    percentile,
    row_number,
    sequence,
    when,
)

from tenderlake.operators.hot_groups import get_max_group_rows, split_hot_groups
from tenderlake.operators.joins import repartition_by_keys, null_safe_join
from tenderlake.operators.ordering import (
    group_window,
    with_running_totals,
    with_unbounded_frame,
)
from tenderlake.sources.scratch import materialize

# Doubles span about 1455 units on a natural log scale, which bounds each group's histogram size.
_BUCKETS_PER_LOG = 512
_LOG_RANGE = 750.0


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return the value `count` and one quantile column per entry in `levels` for each group.

    Nulls are ignored and all-null groups are omitted; without keys, the result has exactly one
    row. The input is scanned several times and should be materialized.
    """
    values_df = df.select(*keys, col(value_col).cast("double").alias("_value"))
    values_df = values_df.filter(col("_value").isNotNull())
    if not keys:
        return _aggregate_quantiles(
            _rank_near_levels(values_df, keys, levels), keys, levels
        )
    regular_df, hot_df = split_hot_groups(values_df, keys)
    result_df = _aggregate_quantiles(_rank_all(regular_df, keys), keys, levels)
    if hot_df is not None:
        result_df = result_df.unionByName(
            _aggregate_quantiles(_rank_near_levels(hot_df, keys, levels), keys, levels)
        )
    return result_df


def compute_cumulative_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    last_step: int,
) -> DataFrame:
    """Compute quantiles per group and `step`, counting each row from its `since` to `last_step`.

    Only the histogram and the few rows in the target buckets are replicated across steps.
    """
    values_df = df.select(*keys, "since", col(value_col).cast("double").alias("_value"))
    bucketed_df = values_df.filter("_value IS NOT NULL").withColumn(
        "_bucket", log_bucket(col("_value"))
    )
    histogram_df = (
        _histogram(bucketed_df, [*keys, "since"])
        .withColumn("step", explode(sequence("since", lit(last_step))))
        .groupBy(*keys, "step", "_bucket")
        .agg(
            F.sum("count").alias("count"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )

    def join_bucket_values(buckets_df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(bucketed_df, buckets_df, [*keys, "_bucket"], "inner")
        return joined_df.filter(col("since") <= col("step"))

    group_keys = [*keys, "step"]
    return _aggregate_quantiles(
        _rank_in_buckets(histogram_df, join_bucket_values, group_keys, levels),
        group_keys,
        levels,
    )


def compute_day_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute quantiles and any extra aggregates from a `count` per integer value of `days`.

    The date range bounds each group's cardinality, so Spark's built-in percentile is safe here.
    """
    percentiles = percentile("days", list(levels.values()), col("count"))
    return (
        counts_df.filter(col("days").isNotNull())
        .groupBy(*keys)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("count"),
            *(percentiles[index].alias(name) for index, name in enumerate(levels)),
            *extra_aggs,
        )
    )


def interpolate(lower: Column, upper: Column, fraction: Column | float) -> Column:
    """Interpolate linearly between adjacent values, returning the exact value if they are equal."""
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def _rank_all(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's 0-based rank range, `_first` to `_last`, and its group's `_size`."""
    window = group_window(keys).orderBy("_value")
    ranked_df = repartition_by_keys(values_df, keys).withColumns(
        {
            "_first": row_number().over(window) - 1,
            "_size": count("*").over(with_unbounded_frame(window)),
        }
    )
    return ranked_df.withColumn("_last", col("_first"))


def _rank_near_levels(
    values_df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Rank like `_rank_all`, but only the distinct values in buckets containing a target rank."""
    bucketed_df = values_df.withColumn("_bucket", log_bucket(col("_value")))

    def join_bucket_values(buckets_df: DataFrame) -> DataFrame:
        return null_safe_join(bucketed_df, buckets_df, [*keys, "_bucket"], "inner")

    return _rank_in_buckets(
        _histogram(bucketed_df, keys), join_bucket_values, keys, levels
    )


def _histogram(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bucketed_df.groupBy(*keys, "_bucket").agg(
        count("*").alias("count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _rank_in_buckets(
    histogram_df: DataFrame,
    join_bucket_values: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    levels: Mapping[str, float],
) -> DataFrame:
    """Find the buckets containing a target rank and rank their values from `join_bucket_values`."""
    bucket_keys = [*keys, "_bucket"]
    window = Window.partitionBy(*keys)
    histogram_df = histogram_df.withColumn("_size", F.sum("count").over(window))
    exceeds_row_limit = col("count") > get_max_group_rows(histogram_df.sparkSession)
    is_hot_bucket = exceeds_row_limit & (col("_low") < col("_high"))
    target_buckets_df = materialize(
        _with_ranks(histogram_df, F.sum("count").over(window.orderBy("_bucket")))
        .filter(_covers_any_quantile(levels))
        .select(
            *bucket_keys,
            col("_first").alias("_below"),
            "_size",
            is_hot_bucket.alias("_crowded"),
        )
    )

    counts_df = (
        join_bucket_values(target_buckets_df)
        .groupBy(*bucket_keys, "_below", "_size", "_value")
        .count()
    )
    if target_buckets_df.filter("_crowded").isEmpty():
        running_window = Window.partitionBy(*bucket_keys).orderBy("_value")
        counts_df = counts_df.withColumn(
            "count_through", F.sum("count").over(running_window)
        )
    else:
        counts_df = with_running_totals(counts_df, bucket_keys, ["_value"], ["count"])
    return _with_ranks(counts_df, col("_below") + col("count_through"))


def _with_ranks(counts_df: DataFrame, cumulative_count: Column) -> DataFrame:
    ranked_df = counts_df.withColumn("_last", cumulative_count - 1)
    return ranked_df.withColumn("_first", col("_last") - col("count") + 1)


def log_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bucket ID. Buckets are about 0.2 percent wide."""
    magnitude = least(log(F.abs(value)), lit(_LOG_RANGE)) + _LOG_RANGE
    bucket = ceil(magnitude * _BUCKETS_PER_LOG)
    return when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def _quantile_rank(level: float) -> Column:
    return (col("_size") - 1) * float(level)


def _covers_any_quantile(levels: Mapping[str, float]) -> Column:
    ranks = map(_quantile_rank, levels.values())
    first, last = col("_first"), col("_last")
    return reduce(
        or_, ((first <= ceil(rank)) & (last >= floor(rank)) for rank in ranks)
    )


def _aggregate_quantiles(
    ranked_df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    def interpolate_at_rank(rank: Column) -> Column:
        lower = F.max(when(col("_first") <= rank, col("_value")))
        upper = F.min(when(col("_last") >= rank, col("_value")))
        return interpolate(lower, upper, F.max(rank - floor(rank)))

    return (
        ranked_df.filter(_covers_any_quantile(levels))
        .groupBy(*keys)
        .agg(
            coalesce(F.max("_size"), lit(0)).alias("count"),
            *(
                interpolate_at_rank(_quantile_rank(level)).alias(name)
                for name, level in levels.items()
            ),
        )
    )
