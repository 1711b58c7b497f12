"""Exact and approximate offer statistics by product and segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    date_format,
    desc,
    element_at,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    size,
    struct,
    substring,
    trunc,
    when,
    xxhash64,
)

from tenderlake.operators.hot_groups import split_hot_groups
from tenderlake.operators.joins import null_safe_join
from tenderlake.operators.ordering import top_rows
from tenderlake.plans.curated.star import StarSchema
from tenderlake.sources.schemas import TENDER_LINE

LABEL_LENGTH = 40
# Minimum offer count for each popularity bucket.
POPULARITY_BUCKETS = {"1-2": 1, "3-5": 3, "6-25": 6, "25+": 26}
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^14 registers keep the standard error of distinct counts below 1%.
HLL_LG_CONFIG_K = 14

_OFFER_COLUMNS = (*TENDER_LINE, "supplier_id", "product_code")


def get_top_products(star: StarSchema, limit: int) -> DataFrame:
    """Return the top raw product codes by offer count."""
    star.keep(fact_offer_lines=_OFFER_COLUMNS)
    offers = star.offer_lines(*_OFFER_COLUMNS)
    order_by = [desc("count"), asc_nulls_last("product_code")]
    top_codes = top_rows(offers.groupBy("product_code").count(), order_by, limit)
    # Distinct counts are expensive, so compute them only for the top `limit` codes.
    product_stats = (
        null_safe_join(offers, broadcast(top_codes), ["product_code"], "inner")
        .groupBy("rank", "product_code")
        .agg(*_offer_count_aggregates())
    )
    return _with_product_labels(star, product_stats, "rank")


def summarize_products(star: StarSchema) -> DataFrame:
    """Compute the same metrics as `get_top_products` for every product code, without a rank."""
    star.keep(fact_offer_lines=_OFFER_COLUMNS)
    regular_offers, hot_key_offers = split_hot_groups(
        star.offer_lines(*_OFFER_COLUMNS), ["product_code"]
    )
    # Each count_distinct shuffles its own copy of the offers, so use it only for hot keys.
    line_key = when(concat(*TENDER_LINE).isNotNull(), struct(*TENDER_LINE))
    by_code = regular_offers.repartition("product_code").groupBy("product_code")
    product_stats = by_code.agg(
        count("*").alias("offers"),
        size(collect_set(line_key)).cast("long").alias("tender_lines"),
        size(collect_set("supplier_id")).cast("long").alias("suppliers"),
    )
    if hot_key_offers is not None:
        product_stats = product_stats.unionByName(
            hot_key_offers.groupBy("product_code").agg(*_offer_count_aggregates())
        )
    return _with_product_labels(star, product_stats)


def _with_product_labels(
    star: StarSchema, product_stats: DataFrame, *leading_columns: str
) -> DataFrame:
    return star.with_product(
        product_stats, "description", "segment", "segment_name"
    ).select(
        *leading_columns,
        "product_code",
        substring(coalesce("description", "product_code"), 1, LABEL_LENGTH).alias(
            "label"
        ),
        "segment",
        "segment_name",
        "offers",
        "tender_lines",
        "suppliers",
    )


def summarize_by_segment(star: StarSchema) -> DataFrame:
    """Count offers and their distinct lines and suppliers by the offered product's segment."""
    offers = star.with_product(
        star.offer_lines(*_OFFER_COLUMNS), "segment", "segment_name"
    )
    return offers.groupBy("segment", "segment_name").agg(*_offer_count_aggregates())


def popularity_buckets(star: StarSchema) -> DataFrame:
    """Count the product codes in each offer-count bucket."""
    offer_counts = star.offer_lines("product_code").groupBy("product_code").count()
    bucket_index = sum(
        (col("count") >= min_offers).cast("int")
        for min_offers in POPULARITY_BUCKETS.values()
    )
    return (
        offer_counts.groupBy(bucket_index.alias("position"))
        .agg(count("*").alias("products"))
        .withColumn(
            "bucket", element_at(lit(list(POPULARITY_BUCKETS)), col("position"))
        )
        .select("bucket", "position", "products")
    )


def estimate_amount_quantiles(star: StarSchema) -> DataFrame:
    """Compute approximate quantiles of offered amounts, per segment and overall, in one pass."""
    offers = star.with_product(
        star.offer_lines("product_code", "line_amount"), "segment"
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "line_amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        offers.rollup("segment")
        .agg(
            when(grouping("segment") == 1, "all").otherwise("segment").alias("level"),
            count("line_amount").alias("lines"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
        .filter(col("lines") > 0)
        .select("level", "segment", "lines", *probabilities)
    )


def estimate_distinct_counts(star: StarSchema) -> DataFrame:
    """Estimate distinct suppliers and tender lines per segment and month using HyperLogLog.

    Rows with month 'all' are computed by merging the monthly sketches.
    """
    offers = star.with_product(
        star.offer_lines(*_OFFER_COLUMNS, "offered_on"), "segment"
    )
    keys_by_metric = {"suppliers": ["supplier_id"], "tender_lines": TENDER_LINE}
    monthly_sketches = (
        offers.groupBy("segment", trunc("offered_on", "month").alias("first_day"))
        .agg(
            count("*").alias("offers"),
            *(
                _distinct_sketch(*keys).alias(name)
                for name, keys in keys_by_metric.items()
            ),
        )
        .dropna(subset=["segment", "first_day"])
    )
    period_labels = array(date_format("first_day", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("month", explode(period_labels))
        .groupBy("segment", "month")
        .agg(
            F.sum("offers").alias("offers"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
    )


def _offer_count_aggregates() -> list[Column]:
    return [
        count("*").alias("offers"),
        count_distinct(*TENDER_LINE).alias("tender_lines"),
        count_distinct("supplier_id").alias("suppliers"),
    ]


def _distinct_sketch(*keys: str) -> Column:
    keys_not_null = concat(*keys).isNotNull()
    return hll_sketch_agg(when(keys_not_null, xxhash64(*keys)), HLL_LG_CONFIG_K)
