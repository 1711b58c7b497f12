"""Compare each row with the other rows in its group without a pairwise self-join.

Groups of up to `MAX_PEERS` rows use one shuffle and a window over their sorted values. Larger
groups get the same result from distributed ranks and joins. The input is scanned several times and
should be materialized. Rows with a null key have no peers and get null results. With
`keyless=False` they are dropped, which lets a lookup join on the same keys reuse the shuffle.
Steps that share a shuffle must use the same `near` value (see `key_hash`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tenderlake.operators.hot_groups import split_hot_groups
from tenderlake.operators.joins import (
    repartition_by_keys,
    key_hash,
    lookup_join,
    with_match_flag,
    union_by_name,
)
from tenderlake.operators.ordering import (
    group_window,
    with_row_numbers,
    with_unbounded_frame,
)
from tenderlake.operators.quantiles import interpolate, compute_quantiles
from tenderlake.sources.scratch import materialize

MAX_PEERS = 1_000


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    keyless: bool = True,
    near: bool = False,
) -> DataFrame:
    """Add the group's row count `group_rows` and `group_median`, both including the current row."""
    regular_df, hot_df = split_hot_groups(df.dropna(subset=list(keys)), keys, MAX_PEERS)
    window = with_unbounded_frame(group_window(keys, near).orderBy(value_col))
    values = col("_values")
    lower, upper = (
        get(values, position - 1) for position in _median_positions(F.size(values))
    )
    collected_df = repartition_by_keys(regular_df, keys, near).withColumns(
        {
            "group_rows": count("*").over(window),
            "_values": collect_list(value_col).over(window),
        }
    )
    result_dfs = [
        collected_df.withColumn("group_median", interpolate(lower, upper, 0.5)).drop(
            "_values"
        )
    ]
    if hot_df is not None:
        hot_df = materialize(hot_df)
        sizes_df = hot_df.groupBy(*keys).agg(count("*").alias("group_rows"))
        medians_df = compute_quantiles(
            hot_df, keys, value_col, {"group_median": 0.5}
        ).drop("count")
        result_dfs.append(
            lookup_join(hot_df, sizes_df.join(medians_df, list(keys), "left"), keys)
        )
    return union_by_name(
        [*result_dfs, select_null_key_rows(df, keys)] if keyless else result_dfs
    )


def with_owner_count(
    df: DataFrame, keys: Sequence[str], owner_col: str, near: bool = False
) -> DataFrame:
    """Add `owners`, the group's distinct owner count. Rows with a null key are dropped."""
    regular_df, hot_df = split_hot_groups(df.dropna(subset=list(keys)), keys, MAX_PEERS)
    owner_count = F.size(collect_set(owner_col).over(group_window(keys, near))).cast(
        "long"
    )
    result_dfs = [
        repartition_by_keys(regular_df, keys, near).withColumn("owners", owner_count)
    ]
    if hot_df is not None:
        hot_df = materialize(hot_df)
        owner_counts_df = hot_df.groupBy(*keys).agg(
            count_distinct(owner_col).alias("owners")
        )
        result_dfs.append(lookup_join(hot_df, owner_counts_df, keys))
    return union_by_name(result_dfs)


def with_peer_median(
    df: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    value_col: Column | str,
    keyless: bool = True,
) -> DataFrame:
    """Add `owners`, the group's distinct owner count, and the peer median `rival_median`.

    The peer median is the group's median excluding all rows of the current row's owner. Rows with
    a null owner or value get a null median and do not contribute to the medians of other rows.
    """
    eligible_value = when(
        col(owner_col).isNotNull(),
        col(value_col) if isinstance(value_col, str) else value_col,
    )
    regular_df, hot_df = split_hot_groups(df.dropna(subset=list(keys)), keys, MAX_PEERS)
    result_dfs = [
        _peer_median_from_lists(
            repartition_by_keys(regular_df, keys).withColumn("_value", eligible_value),
            keys,
            owner_col,
        )
    ]
    if keyless:
        result_dfs.append(select_null_key_rows(df, keys))
    if hot_df is not None:
        result_dfs.append(
            _peer_median_from_ranks(
                materialize(hot_df.withColumn("_value", eligible_value)),
                keys,
                owner_col,
            )
        )
    median = when(col("_value").isNotNull(), col("rival_median"))
    return union_by_name(result_dfs).select(
        *df.columns, "owners", median.alias("rival_median")
    )


def with_membership_flags(
    df: DataFrame,
    members_df: DataFrame,
    keys: Sequence[str],
    member_flag: str,
    group_flag: str,
    near: bool = False,
) -> DataFrame:
    """Add two `with_match_flag` columns using a single lookup join.

    `member_flag` matches on all columns of `members_df`, and `group_flag` matches on `keys`.
    Each group's members are joined as an array; only those of hot groups are joined row by row.
    With `near`, for inputs that satisfy `can_colocate`, the aggregation shares the join's shuffle.
    """
    member = struct(*(name for name in members_df.columns if name not in keys))
    non_null_member = when(~_any_null(members_df.columns), member)
    regular_df, hot_df = split_hot_groups(
        members_df.dropna(subset=list(keys)), keys, MAX_PEERS
    )
    member_structs_df = regular_df.select(*keys, non_null_member.alias("_member"))
    groups_df = (
        member_structs_df
        if hot_df is None
        else union_by_name([member_structs_df, hot_df.select(*keys)])
    )
    if near and hot_df is None:
        grouped = repartition_by_keys(groups_df, keys, near).groupBy(
            key_hash(keys, near), *keys
        )
    else:
        grouped = groups_df.groupBy(*keys)
    member_sets_df = grouped.agg(collect_set("_member").alias("_all")).select(
        *keys, "_all"
    )
    joined_df = lookup_join(df, member_sets_df, keys, near=near)
    is_member = coalesce(array_contains("_all", member), lit(False))
    if hot_df is not None:
        joined_df = with_match_flag(
            joined_df, materialize(hot_df), members_df.columns, "_hot"
        )
        is_member |= col("_hot")
    group_exists = col("_all").isNotNull()
    return joined_df.select(
        *df.columns, is_member.alias(member_flag), group_exists.alias(group_flag)
    )


def select_null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any key column. These rows have no peers."""
    return df.filter(_any_null(keys))


def _peer_median_from_lists(
    df: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    # Put the hash after the keys so that the output is sorted by key, which compresses better.
    owner_window = Window.partitionBy(*keys, "_hash", owner_col).orderBy("_value")
    full_window = with_unbounded_frame(
        Window.partitionBy(*keys, "_hash").orderBy("_value")
    )
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    collected_df = hashed_df.withColumns(
        {
            "_own": collect_list("_value").over(with_unbounded_frame(owner_window)),
            "_own_place": row_number().over(owner_window),
        }
    ).withColumns(
        {
            "_all": collect_list("_value").over(full_window),
            "owners": count(when(col("_own_place") == 1, col(owner_col))).over(
                full_window
            ),
        }
    )

    def skip_own_value(index: Column, own_value: Column) -> Column:
        # Advance the index by one for each of the owner's values at or below the candidate.
        return index + (own_value <= get("_all", index)).cast("int")

    def get_peer_value(position: Column) -> Column:
        start = (position - 1).cast("int")
        fast_path = when(F.size("_own") == 1, skip_own_value(start, get("_own", 0)))
        return get(
            "_all", fast_path.otherwise(aggregate("_own", start, skip_own_value))
        )

    peer_count = F.size("_all") - F.size("_own")
    lower, upper = (
        when(peer_count > 0, get_peer_value(position))
        for position in _median_positions(peer_count)
    )
    bounds_df = collected_df.select(
        *df.columns, "owners", lower.alias("_lower"), upper.alias("_upper")
    )
    return bounds_df.withColumn(
        "rival_median", interpolate(col("_lower"), col("_upper"), 0.5)
    )


def _peer_median_from_ranks(
    df: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    values_df = df.filter(col("_value").isNotNull()).select(
        *keys, owner_col, "_value", xxhash64(*df.columns).alias("_tie")
    )
    ranked_df = with_row_numbers(
        values_df, keys, ["_value", "_tie"], "_place", "_size"
    ).drop("_tie")
    # Renumbering by owner makes each owner's rows consecutive, giving their rank within the owner.
    owner_ranked_df = with_row_numbers(
        ranked_df, keys, [owner_col, "_place"], "_owner_place", "_rows"
    )
    owner_ranges_df = owner_ranked_df.groupBy(*keys, owner_col).agg(
        F.min("_owner_place").alias("_start"), count("*").alias("_own")
    )
    peers_below = col("_place") - (col("_owner_place") - col("_start") + 1)
    peer_count = col("_size") - col("_own")
    # The k-th peer is at position k plus the count of the owner's rows with under k peers below.
    positions = [
        F.max(k) + count_if(peers_below < k) for k in _median_positions(peer_count)
    ]
    median_positions_df = (
        lookup_join(owner_ranked_df, owner_ranges_df, [*keys, owner_col], "inner")
        .filter(peer_count > 0)
        .groupBy(*keys, owner_col)
        .agg(array(*positions).alias("_places"))
        .select(*keys, owner_col, explode("_places").alias("_place"))
    )
    medians_df = (
        lookup_join(
            median_positions_df,
            ranked_df.select(*keys, "_place", "_value"),
            [*keys, "_place"],
            "inner",
        )
        .groupBy(*keys, owner_col)
        .agg(interpolate(F.min("_value"), F.max("_value"), 0.5).alias("rival_median"))
    )
    owner_counts_df = df.groupBy(*keys).agg(count_distinct(owner_col).alias("owners"))
    return lookup_join(
        lookup_join(df, owner_counts_df, keys), medians_df, [*keys, owner_col]
    )


def _median_positions(size: Column) -> tuple[Column, Column]:
    """Return the 1-based positions of the two values whose mean is the median."""
    return floor((size + 1) / 2), floor(size / 2) + 1


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))
