"""Rank each supplier's rivals by the number of tender lines both bid on.

Regular lines are exploded into bidder pairs, which are aggregated and ranked with a single shuffle
by supplier; only the pairs of skewed suppliers are aggregated separately first. Skewed lines are
never exploded into all pairs. Instead, suppliers are grouped into cohorts by the set of skewed
lines they bid on (the `circle` column). On those lines, members of a cohort tie and rank by ID, so
a few candidates per cohort are enough to find the top rivals, and cohort sizes give the total rival
count. All code paths produce exact results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_get,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tenderlake.operators.hot_groups import get_max_group_rows, split_hot_groups
from tenderlake.operators.joins import lookup_join, union_by_name
from tenderlake.operators.ordering import top_per_group, with_unbounded_frame
from tenderlake.operators.peers import with_membership_flags
from tenderlake.plans.curated.star import StarSchema
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.scratch import materialize

TOP_RIVALS = 10
MAX_PAIRED_BIDDERS = 500
_BID_KEYS = (*TENDER_LINE, "supplier_id")
_PAIR_KEYS = ("supplier_id", "rival_id")
_COUNT_COLUMNS = ("shared_lines", "resolved_lines", "won_lines", "rival_won_lines")


def get_top_rivals(star: StarSchema, limit: int = TOP_RIVALS) -> DataFrame:
    """Return each supplier's top rivals by shared lines, with win counts for both sides."""
    star.keep(fact_award_lines=_BID_KEYS)
    awards = star.award_lines(*_BID_KEYS)
    bids = star.offer_lines(*_BID_KEYS).dropna()
    flagged = with_membership_flags(bids, awards, TENDER_LINE, "won", "resolved")
    # Include the hash that the lookup partitioned by, to deduplicate bids without another shuffle.
    bids = materialize(
        flagged.withColumn("hash", xxhash64(*TENDER_LINE)).distinct().drop("hash")
    )
    regular_bids, skewed_bids = split_hot_groups(bids, TENDER_LINE, MAX_PAIRED_BIDDERS)
    bidders = collect_list(struct("supplier_id", "won")).alias("bidders")
    lines = (
        regular_bids.groupBy(*TENDER_LINE, "resolved").agg(bidders).drop(*TENDER_LINE)
    )
    line_bids = (
        materialize(lines).withColumn("own", explode("bidders")).select("*", "own.*")
    )
    line_bids = lookup_join(
        line_bids.drop("own"),
        _find_skewed_suppliers(line_bids, skewed_bids),
        ["supplier_id"],
    )

    skewed_pairs = _explode_bidder_pairs(line_bids.filter("busy"))
    if skewed_bids is None:
        pair_counts = materialize(_aggregate_pair_counts(skewed_pairs))
        rival_counts = pair_counts.groupBy("supplier_id").agg(
            F.count("*").alias("rivals")
        )
    else:
        pair_counts, rival_counts = _merge_skewed_line_counts(
            skewed_pairs, skewed_bids, limit
        )
    order_by = [desc("shared_lines"), "rival_id"]
    skewed_top_rivals = top_per_group(
        pair_counts, ["supplier_id"], order_by, limit
    ).join(rival_counts, "supplier_id")

    window = Window.partitionBy("supplier_id").orderBy(*order_by)
    ranked = _aggregate_pair_counts(
        _explode_bidder_pairs(line_bids.filter("busy IS NULL")).repartition(
            "supplier_id"
        )
    ).withColumns(
        {
            "rank": row_number().over(window),
            "rivals": F.count("*").over(with_unbounded_frame(window)),
        }
    )
    top_rivals = union_by_name([skewed_top_rivals, ranked.filter(col("rank") <= limit)])
    supplier_names = star.table("dim_suppliers", "supplier_id", "supplier_name")
    enriched = lookup_join(
        top_rivals, supplier_names.toDF("rival_id", "rival_name"), ["rival_id"]
    )
    return enriched.select(
        "supplier_id", "rank", "rival_id", "rival_name", *_COUNT_COLUMNS, "rivals"
    )


def _find_skewed_suppliers(
    line_bids: DataFrame, skewed_bids: DataFrame | None
) -> DataFrame:
    """Find suppliers that have too many bidder pairs for one task or bid on a skewed line."""
    pair_totals = line_bids.groupBy("supplier_id").agg(
        F.sum(size("bidders")).alias("meetings")
    )
    skewed_suppliers = pair_totals.filter(
        col("meetings") > get_max_group_rows(line_bids.sparkSession)
    ).select("supplier_id")
    if skewed_bids is not None:
        skewed_suppliers = skewed_suppliers.union(
            skewed_bids.select("supplier_id")
        ).distinct()
    return materialize(skewed_suppliers.withColumn("busy", lit(True)))


def _explode_bidder_pairs(line_bids: DataFrame) -> DataFrame:
    """Return one row per bid and rival on its line, with a bitmask in `_COUNT_COLUMNS` order."""
    pairs = line_bids.withColumn("rival", explode("bidders")).filter(
        "supplier_id <> rival.supplier_id"
    )
    bitmask = expr("1 + 2 * int(resolved) + 4 * int(won) + 8 * int(rival.won)")
    return pairs.select("supplier_id", "rival.supplier_id", bitmask).toDF(
        *_PAIR_KEYS, "bits"
    )


def _aggregate_pair_counts(pairs: DataFrame) -> DataFrame:
    rival_pairs = pairs.filter(col("supplier_id") != col("rival_id")).fillna(0)
    counts = (
        F.sum(bit_get("bits", lit(i))).alias(name)
        for i, name in enumerate(_COUNT_COLUMNS)
    )
    return rival_pairs.groupBy(*_PAIR_KEYS).agg(*counts)


def _merge_skewed_line_counts(
    pairs: DataFrame, skewed_bids: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pair counts and per-supplier `rivals` totals, including skewed lines."""

    def collect_lines(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct(*TENDER_LINE))))

    def intersection_size(left: str, right: str) -> Column:
        return coalesce(array_size(array_intersect(left, right)), lit(0))

    supplier_lines = materialize(
        skewed_bids.groupBy("supplier_id").agg(
            collect_lines(lit(True)).alias("circle"),
            collect_lines(col("resolved")).alias("resolved"),
            collect_lines(col("won")).alias("won"),
        )
    )
    rival_lines = supplier_lines.drop("resolved").toDF(
        "rival_id", "rival_circle", "rival_won"
    )
    cohorts = (
        supplier_lines.groupBy("circle").count().withColumn("line", explode("circle"))
    )
    cohort_pairs = cohorts.drop("count").join(
        cohorts.toDF("rival_circle", "count", "line"), "line"
    )
    cohort_pairs = materialize(cohort_pairs.drop("line").distinct())
    # Take limit + 1 because a supplier may be among the candidates from its own cohort.
    candidates = top_per_group(
        rival_lines, ["rival_circle"], ["rival_id"], limit + 1
    ).drop("rank")
    order_by = [intersection_size("circle", "rival_circle").desc(), "rival_id"]
    top_candidates = top_per_group(
        cohort_pairs.join(candidates, "rival_circle"), ["circle"], order_by, limit + 1
    )
    candidate_pairs = lookup_join(
        supplier_lines, top_candidates, ["circle"], "inner"
    ).select(*_PAIR_KEYS)

    base_counts = lookup_join(
        _aggregate_pair_counts(union_by_name([pairs, candidate_pairs])),
        supplier_lines,
        ["supplier_id"],
    )
    skewed_counts = {
        "shared_lines": intersection_size("circle", "rival_circle"),
        "resolved_lines": intersection_size("resolved", "rival_circle"),
        "won_lines": intersection_size("won", "rival_circle"),
        "rival_won_lines": intersection_size("circle", "rival_won"),
    }
    pair_counts = materialize(
        lookup_join(base_counts, rival_lines, ["rival_id"]).select(
            *_PAIR_KEYS,
            *((col(name) + count).alias(name) for name, count in skewed_counts.items()),
            (skewed_counts["shared_lines"] == 0).cast("long").alias("more_rivals"),
        )
    )
    cohort_rival_counts = cohort_pairs.groupBy("circle").agg(
        (F.sum("count") - 1).alias("more_rivals")
    )
    by_supplier = union_by_name(
        [pair_counts, lookup_join(supplier_lines, cohort_rival_counts, ["circle"])]
    ).groupBy("supplier_id")
    return pair_counts, by_supplier.agg(F.sum("more_rivals").alias("rivals"))
