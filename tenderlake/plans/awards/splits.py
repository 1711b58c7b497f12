"""Time-based splits of labelled offers, so that evaluation data always follows training data."""

from bisect import bisect_left
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tenderlake.operators.ordering import with_row_numbers
from tenderlake.sources.schemas import OFFER_LINE
from tenderlake.sources.scratch import materialize

TRAIN_PERCENT = 80
NUM_FOLDS = 5
# Sentinel that sorts offers with a null date last.
_MAX_DAY = 2**31 - 1


def split_by_time(
    labelled_offers: DataFrame,
    with_position: bool = True,
    is_materialized: bool = False,
) -> DataFrame:
    """Add each row's chronological `position`, `split` and, for train rows, validation `block`.

    Train rows are divided into blocks 0 to `NUM_FOLDS`, with the remainder in block 0. Fold k
    trains on the blocks before k and validates on block k. `block` is null if there are too few
    rows to fill every block.

    Only `position` requires a global sort. Without it, each row (one per offer line) is compared
    with the last row of every block, which avoids shuffling the full dataset. Set
    `is_materialized` to skip copying an input that is already materialized.
    """
    if with_position:
        df = with_time_position(labelled_offers)
    else:
        df = labelled_offers if is_materialized else materialize(labelled_offers)
    train_count = df.count() * TRAIN_PERCENT // 100
    cutoffs = [
        train_count - i * (train_count // (NUM_FOLDS + 1)) for i in range(NUM_FOLDS + 1)
    ]
    if with_position:
        is_after = {cutoff: col("position") > cutoff for cutoff in cutoffs}
    else:
        is_after = (
            _build_cutoff_conditions(df, cutoffs) if train_count else {0: lit(True)}
        )
    is_train = ~is_after[train_count]
    block_index = sum(is_after[cutoff].cast("long") for cutoff in cutoffs[1:])
    return df.select(
        "*",
        when(is_train, "train").otherwise("test").alias("split"),
        when(is_train & lit(train_count > NUM_FOLDS), block_index).alias("block"),
    )


def with_time_position(offers: DataFrame) -> DataFrame:
    """Add `position`, the 1-based row number in chronological order."""
    return with_row_numbers(
        offers, [], [asc_nulls_last("offered_on"), *OFFER_LINE]
    ).drop("group_rows")


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets as separate DataFrames."""
    return split_df.filter(col("split") == "train"), split_df.filter(
        col("split") == "test"
    )


def summarize_class_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count, class balance and date range of each split."""
    won_share = count_if("won") / count("*")
    return split_df.groupBy("split").agg(
        count("*").alias("row_count"),
        count_if("won").alias("won_count"),
        won_share.alias("won_share"),
        greatest(won_share, 1 - won_share).alias("majority_share"),
        F.min("offered_on").alias("first_offered_on"),
        F.max("offered_on").alias("last_offered_on"),
    )


def summarize_folds(split_df: DataFrame) -> DataFrame:
    """Return row counts, win counts and date bounds for each fold's train and validation sets."""
    block_stats = (
        split_df.filter(col("block").isNotNull())
        .groupBy("block")
        .agg(
            count("*").alias("rows"),
            count_if("won").alias("won"),
            F.min("offered_on").alias("first"),
            F.max("offered_on").alias("last"),
        )
        .withColumn("fold", explode(sequence(lit(1), lit(NUM_FOLDS))))
    )
    is_train = col("block") < col("fold")
    is_validation = col("block") == col("fold")
    return block_stats.groupBy("fold").agg(
        F.sum(when(is_train, col("rows"))).alias("fit_rows"),
        F.sum(when(is_train, col("won"))).alias("fit_won"),
        F.sum(when(is_validation, col("rows"))).alias("check_rows"),
        F.sum(when(is_validation, col("won"))).alias("check_won"),
        F.max(when(is_train, col("last"))).alias("fit_until"),
        F.min(when(is_validation, col("first"))).alias("check_from"),
        F.max(when(is_validation, col("last"))).alias("check_until"),
    )


def _build_cutoff_conditions(
    offers: DataFrame, positions: Collection[int]
) -> dict[int, Column]:
    """Map each chronological position to a predicate that is true for the rows after it.

    `offers` must be materialized. Cumulative daily row counts locate the days that contain the
    positions, so only the rows of those days need to be numbered.
    """
    day = coalesce(unix_date("offered_on"), lit(_MAX_DAY)).alias("day")
    days, counts = zip(*sorted(offers.groupBy(day).count().collect()), strict=True)
    global_ends = list(accumulate(counts))
    day_index_by_pos = {pos: bisect_left(global_ends, pos) for pos in positions}
    day_indices = sorted(set(day_index_by_pos.values()))
    subset_ends = dict(
        zip(day_indices, accumulate(counts[i] for i in day_indices), strict=True)
    )
    subset_to_global = {
        pos - global_ends[i] + subset_ends[i]: pos
        for pos, i in day_index_by_pos.items()
    }

    keys = offers.select(day, *OFFER_LINE).filter(
        col("day").isin([days[i] for i in day_indices])
    )
    cutoff_rows = with_row_numbers(keys, [], keys.columns).filter(
        col("position").isin(list(subset_to_global))
    )
    sort_key = struct(day, *OFFER_LINE)
    return {
        subset_to_global[row.position]: sort_key
        > struct(*(lit(row[key]).alias(key) for key in keys.columns))
        for row in cutoff_rows.collect()
    }
