"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, substring, xxhash64


def key_hash(keys: Sequence[str], near: bool = False) -> Column:
    """Return the shuffle hash of `keys`. With `near`, ignore the last byte of the last key.

    This co-locates adjacent keys, such as lines 10 to 19 of a tender. Those rows are similar and
    compress well at any partition count. Ignoring just one byte limits how many keys are co-located.
    """
    if not near:
        return xxhash64(*keys)
    last_key = col(keys[-1]).cast("string").cast("binary")
    return xxhash64(*keys[:-1], substring(last_key, 1, length(last_key) - 1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    near: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table of unknown size on keys that may be skewed in `df`.

    Adaptive query execution broadcasts `lookup_df` if it is small. Otherwise it splits skewed
    partitions, but only if both sides come directly from a shuffle, which a side just aggregated by
    the same keys does not. Adding the key hash to the join condition gives each side its own shuffle
    and a cheap sort prefix. The hash is not a column, so it is not shuffled, and consecutive lookups
    on the same keys reuse one shuffle of `df`. Join keys must have the same types on both sides.
    `near` is passed to `key_hash` and requires `lookup_df` to be unique on the keys.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_keys.items()]
    if near:
        # Spark shuffles by every equi-join key, so match the last key with a range predicate.
        last_key = col(right_keys[keys[-1]])
        key_conditions[-1] = col(keys[-1]).between(last_key, last_key)
    hash_condition = key_hash(keys, near) == key_hash(list(right_keys.values()), near)
    left_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    joined_df = left_df.join(
        lookup_df.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
    )
    return joined_df.drop(*right_keys.values())


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], near: bool = False
) -> DataFrame:
    """Repartition once for all later windows and lookups on `keys`. Assumes no hot groups."""
    return df.repartition(key_hash(keys, near), *(keys[:-1] if near else keys))


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether `lookup_df` has a row with the same keys."""
    keys_df = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def distinct_with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Deduplicate `df` and flag it like `with_match_flag`; `keys` must determine the other columns.

    One aggregation over both sides replaces the join, so there is a single shuffle, and duplicates
    of a hot key are combined map-side.
    """
    tagged_df = df.withColumn("_own", lit(True))
    merged_df = merge_summaries(
        [tagged_df, select_flagged_keys(lookup_df, keys, flag_col)], *keys
    )
    return merged_df.filter("_own").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def select_flagged_keys(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Select `keys` with `flag_col` set to true, dropping null keys because they never match."""
    return df.select(*keys).dropna().withColumn(flag_col, lit(True))


def null_safe_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on grouping keys, treating nulls as equal."""
    key_struct = struct(*keys)
    right_df = other_df.withColumn("_group", key_struct).drop(*keys)
    return df.join(right_df, key_struct == col("_group"), how).drop("_group")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(summaries: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Merge summaries that have one row per group, like a full outer join in a single shuffle."""
    unioned_df = union_by_name(summaries)
    measures = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in measures)
    )
