"""Per-supplier features: bid volume, diversification, wins, competition, pricing and awards."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    nullif,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tenderlake.functions.money import AMOUNT_COLUMNS, PRICE_COLUMNS, reportable
from tenderlake.functions.text import matching_terms
from tenderlake.operators.hot_groups import can_colocate
from tenderlake.operators.joins import (
    lookup_join,
    with_match_flag,
    merge_summaries,
    union_by_name,
)
from tenderlake.operators.ordering import top_per_group
from tenderlake.operators.peers import with_membership_flags, with_group_median
from tenderlake.operators.quantiles import compute_quantiles
from tenderlake.plans.curated.star import StarSchema
from tenderlake.session import run_concurrently
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.scratch import materialize, create_local_df

# Win rates are unreliable with fewer resolved lines, so such suppliers are classed as occasional.
MIN_RESOLVED_LINES = 5
MAX_SEARCH_RESULTS = 50

MEASURES = (
    "lines_offered",
    "tenders",
    "segments",
    "institutions",
    "lines_resolved",
    "lines_won",
    "mean_rivals",
    "median_relative_price",
    "awarded_amount",
)
_BID_KEYS = (*TENDER_LINE, "supplier_id")


def is_established() -> Column:
    """Return a predicate for suppliers with enough resolved lines to be assigned a profile."""
    return col("lines_resolved") >= MIN_RESOLVED_LINES


def compute_bidding_volume(star: StarSchema) -> DataFrame:
    """Compute `lines_offered` and `lines_resolved` per supplier.

    This is much cheaper than computing every measure with `build_supplier_features`.
    """
    awarded_lines = star.award_lines(*TENDER_LINE)
    bids = with_match_flag(
        star.offer_lines(*_BID_KEYS).dropna(), awarded_lines, TENDER_LINE, "resolved"
    )
    return bids.groupBy("supplier_id").agg(*_volume_aggregates())


def build_supplier_features(star: StarSchema, *supplier_columns: str) -> DataFrame:
    """Return one row per bidder with the requested supplier dimension columns, then `MEASURES`."""
    star.keep(
        gather=True,
        fact_offer_lines=[*_BID_KEYS, "product_code", *PRICE_COLUMNS],
        fact_award_lines=[*_BID_KEYS, *AMOUNT_COLUMNS],
    )
    bids, activity = run_concurrently(
        star.spark,
        lambda: materialize(_compute_bid_metrics(star)),
        lambda: materialize(_aggregate_supplier_activity(star)),
    )
    outcomes = bids.groupBy("supplier_id").agg(
        *_volume_aggregates(),
        count_if("won").alias("lines_won"),
        avg("rivals").alias("mean_rivals"),
    )
    median_prices = compute_quantiles(
        bids, ["supplier_id"], "relative_price", {"median_relative_price": 0.5}
    )
    features = outcomes.join(median_prices, "supplier_id", "left").join(
        activity, "supplier_id"
    )
    if supplier_columns:
        features = star.with_supplier(features, *supplier_columns)
    return features.select("supplier_id", *supplier_columns, *MEASURES)


def summarize_measures(suppliers: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact percentiles of each measure."""
    values = materialize(suppliers).unpivot([], MEASURES, "feature", "value")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stats = values.groupBy("feature").agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("deviation"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    feature_names = create_local_df(
        suppliers.sparkSession, zip(MEASURES), "feature string"
    )
    percentiles = compute_quantiles(values, ["feature"], "value", probabilities)
    return merge_summaries([feature_names, stats, percentiles], "feature").select(
        "feature",
        coalesce("count", lit(0)).alias("suppliers"),
        "mean",
        "deviation",
        "minimum",
        *probabilities,
        "maximum",
    )


def summarize_population_split(suppliers: DataFrame) -> DataFrame:
    """Count established and occasional suppliers and compute each group's share of offer lines."""

    def aggregate_population(name: str, condition: Column) -> Column:
        line_count = coalesce(F.sum(when(condition, col("lines_offered"))), lit(0))
        return struct(
            lit(name).alias("population"),
            count_if(condition).alias("suppliers"),
            line_count.alias("lines_offered"),
            try_divide(line_count, F.sum("lines_offered")).alias("line_share"),
        )

    established = is_established()
    populations = array(
        aggregate_population("segmented", established),
        aggregate_population("occasional", ~established),
    )
    return suppliers.agg(populations.alias("populations")).select(inline("populations"))


def search(
    star: StarSchema, terms: Iterable[str], limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """For each term, return the most active established suppliers whose name or ID contains it."""
    suppliers = star.with_supplier(
        compute_bidding_volume(star).filter(is_established()), "supplier_name"
    )
    matches = suppliers.withColumn("term", explode(matching_terms(terms)))
    return top_per_group(
        matches, ["term"], [desc("lines_offered"), "supplier_id"], limit
    ).select("term", "rank", "supplier_id", "supplier_name", "lines_offered")


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("lines_offered"),
        count_if("resolved").alias("lines_resolved"),
    ]


def _compute_bid_metrics(star: StarSchema) -> DataFrame:
    """Compute each bid's outcome, competing bid count and price relative to the line median.

    Comparisons use all bids on the line, including the supplier's own and those with no supplier ID.
    """
    bids = star.offer_lines(*_BID_KEYS, *PRICE_COLUMNS).select(
        *_BID_KEYS, reportable("unit_price").alias("price")
    )
    colocate = can_colocate(TENDER_LINE, bids)
    bids_with_median = with_group_median(
        bids, TENDER_LINE, "price", keyless=False, near=colocate
    )
    flagged_bids = with_membership_flags(
        bids_with_median,
        star.award_lines(*_BID_KEYS),
        TENDER_LINE,
        "won",
        "resolved",
        colocate,
    )
    is_comparable = (col("group_rows") >= 2) & (col("group_median") > 0)
    return flagged_bids.dropna(subset="supplier_id").select(
        "supplier_id",
        "resolved",
        "won",
        (col("group_rows") - 1).alias("rivals"),
        when(is_comparable, col("price") / col("group_median")).alias("relative_price"),
    )


def _aggregate_supplier_activity(star: StarSchema) -> DataFrame:
    """Count the tenders, buyers and segments in each supplier's bids, and sum its awarded amount."""
    bids = star.offer_lines(*_BID_KEYS, "product_code").dropna(subset=list(_BID_KEYS))
    buyers = star.tender_lines("tender_no", "institution_id").distinct()
    # Include the hash that lookup_join partitions by, so deduplication needs no extra shuffle.
    tender_counts = (
        lookup_join(bids.select("supplier_id", "tender_no"), buyers, ["tender_no"])
        .withColumn("_hash", xxhash64("tender_no"))
        .distinct()
        .groupBy("supplier_id")
        .agg(
            count("*").alias("tenders"),
            nullif(count_distinct("institution_id"), lit(0)).alias("institutions"),
        )
    )
    inferred_segment = star.evident_segment()
    looked_up_bids = star.with_product(
        bids.filter(inferred_segment.isNull()), "segment"
    )
    segment_counts = (
        union_by_name(
            [
                bids.filter(inferred_segment.isNotNull()).withColumn(
                    "segment", inferred_segment
                ),
                looked_up_bids,
            ]
        )
        .groupBy("supplier_id")
        .agg(count_distinct("segment").alias("segments"))
    )
    awarded_amounts = (
        star.award_lines("supplier_id", *AMOUNT_COLUMNS)
        .groupBy("supplier_id")
        .agg(F.sum(reportable("line_amount")).alias("awarded_amount"))
    )
    activity = tender_counts.join(segment_counts, "supplier_id").join(
        awarded_amounts, "supplier_id", "left"
    )
    return activity.fillna(0.0, "awarded_amount")
