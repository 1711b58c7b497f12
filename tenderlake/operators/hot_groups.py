"""Detect hot (skewed) groups that are too large for one task and must be spread across many."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tenderlake.operators.joins import key_hash, union_by_name
from tenderlake.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.tenderlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_LISTED_GROUPS = 500
# Average size of a hash bucket, as a fraction of the hot-group row threshold.
_POOL_FILL = 0.25


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (regular groups, hot groups); the latter is None if no group is hot.

    A group is hot if it exceeds `spark.tenderlake.maxGroupRows` rows, or `max_rows` if that is
    lower. Groups are counted by hash, so a collision can only misclassify a regular group as hot.
    With `max_rows`, most groups are assumed to be tiny. Rows are first counted per hash bucket, then
    per group only in buckets over the threshold, since only those can contain a hot group.
    The input is scanned several times and should be materialized.
    """
    threshold = get_max_group_rows(rows.sparkSession)
    group_hash = xxhash64(*keys)
    candidates_df = rows
    if max_rows:
        threshold = min(threshold, max_rows)
        total_rows = rows.count()
        bucket = pmod(
            group_hash, lit(int(total_rows / (max(threshold, 1) * _POOL_FILL)) + 1)
        )
        hot_buckets = (
            _collect_hot_groups(_find_hot_groups(rows, bucket, threshold))
            if total_rows > threshold
            else []
        )
        if not hot_buckets:
            return rows, None
        if len(hot_buckets) <= MAX_LISTED_GROUPS:
            candidates_df = rows.filter(bucket.isin(hot_buckets))
    hot_groups_df = _find_hot_groups(candidates_df, group_hash, threshold)
    hot_hashes = _collect_hot_groups(hot_groups_df)
    if not hot_hashes:
        return rows, None
    if len(hot_hashes) <= MAX_LISTED_GROUPS:
        is_hot = group_hash.isin(hot_hashes)
        return rows.filter(~is_hot), rows.filter(is_hot)
    hot_groups_df = materialize(hot_groups_df)
    is_hot = group_hash == col("_hot")
    return rows.join(hot_groups_df, is_hot, "anti"), rows.join(
        hot_groups_df, is_hot, "semi"
    )


def can_colocate(keys: Sequence[str], *tables: DataFrame) -> bool:
    """Check whether all rows sharing a `near` key hash across materialized tables fit in one task.

    Joining such tables needs no skew handling, so either side can be aggregated in the join's own
    shuffle. Null keys never match and are not counted.
    """
    keys_df = union_by_name(table.select(*keys) for table in tables).dropna()
    hashes_df = keys_df.select(key_hash(keys, near=True).alias("_hash"))
    return (
        split_hot_groups(
            hashes_df, ["_hash"], get_max_group_rows(hashes_df.sparkSession)
        )[1]
        is None
    )


def _find_hot_groups(rows: DataFrame, group: Column, threshold: int) -> DataFrame:
    return (
        rows.groupBy(group.alias("_hot"))
        .count()
        .filter(col("count") > threshold)
        .select("_hot")
    )


def _collect_hot_groups(hot_groups_df: DataFrame) -> list[int]:
    # Sorting lets take() run as a single job instead of scanning progressively more partitions.
    return [row[0] for row in hot_groups_df.sort("_hot").take(MAX_LISTED_GROUPS + 1)]
