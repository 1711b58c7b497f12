"""Market competition metrics: low-competition segments and the price rank of winning offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, median, size, when

from tenderlake.functions.money import comparable_price
from tenderlake.functions.parsing import product_key
from tenderlake.operators.joins import lookup_join
from tenderlake.operators.ordering import share_of_total, top_per_group
from tenderlake.plans.curated.star import StarSchema
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.scratch import materialize

MIN_SEGMENT_LINES = 100
RANKED_PRICES = 3


def opportunity_map(star: StarSchema, min_lines: int = MIN_SEGMENT_LINES) -> DataFrame:
    """Summarize segments and flag those with high demand and low competition as opportunities.

    Only tenders with at least one recorded offer are included. In other tenders, a line without
    offers indicates missing data rather than a lack of bidders.
    """
    offer_counts = materialize(
        star.offer_lines(*TENDER_LINE).groupBy(*TENDER_LINE).count()
    )
    lines = star.tender_lines(*TENDER_LINE, "product_code")
    eligible_lines = lookup_join(
        lines, offer_counts.select("tender_no").distinct(), ["tender_no"], "semi"
    )
    lines_with_counts = lookup_join(
        eligible_lines, offer_counts, TENDER_LINE, near=True
    ).fillna(0, "count")
    # Where the segment can be inferred from the code, look up one representative code per segment.
    # The remaining codes are looked up individually.
    inferred_segment = star.evident_segment()
    unresolved_code = when(inferred_segment.isNull(), col("product_code"))
    products = lines_with_counts.groupBy(
        inferred_segment.alias("evident"), unresolved_code.alias("doubtful")
    ).agg(
        F.min(product_key("product_code")).cast("string").alias("product_code"),
        count("*").alias("lines"),
        F.sum("count").alias("offers"),
        count_if(col("count") == 0).alias("unanswered"),
    )
    segments = (
        star.with_product(products, "segment", "segment_name")
        .filter(col("segment").isNotNull())
        .groupBy("segment", "segment_name")
        .agg(
            F.sum("lines").alias("lines_published"),
            (F.sum("offers") / F.sum("lines")).alias("offers_per_line"),
            (F.sum("unanswered") / F.sum("lines")).alias("share_without_offers"),
        )
        .filter(col("lines_published") >= min_lines)
    )
    # Segment codes have two digits, so the unpartitioned window holds at most 100 rows.
    global_window = Window.partitionBy()
    return segments.withColumns(
        {
            "median_lines": median("lines_published").over(global_window),
            "median_offers": median("offers_per_line").over(global_window),
        }
    ).withColumn(
        "opportunity",
        (col("lines_published") >= col("median_lines"))
        & (col("offers_per_line") <= col("median_offers")),
    )


def count_winners_by_price_rank(
    offers: DataFrame, awards: DataFrame, *group_keys: str
) -> DataFrame:
    """Count winning offers by price rank on lines with at least two priced offers.

    Ranks are capped at 4, so only each line's three lowest prices are needed, avoiding a full sort.
    """
    priced_offers = offers.select(
        *group_keys, *TENDER_LINE, "supplier_id", comparable_price().alias("price")
    )
    priced_offers = materialize(priced_offers).filter(col("price").isNotNull())
    lowest_prices = (
        top_per_group(priced_offers, TENDER_LINE, ["price"], RANKED_PRICES)
        .groupBy(*TENDER_LINE)
        .agg(collect_list("price").alias("lowest"))
        .filter(size("lowest") >= 2)
    )
    join_keys = [*TENDER_LINE, "supplier_id"]
    winning_offers = lookup_join(
        priced_offers, awards.select(*join_keys).distinct(), join_keys, "semi"
    )
    price_rank = 1 + size(F.filter("lowest", lambda price: price < col("price")))
    return (
        lookup_join(winning_offers, lowest_prices, TENDER_LINE, "inner")
        .groupBy(*group_keys, price_rank.alias("position"))
        .agg(count("*").alias("winners"))
        .withColumn("share", share_of_total("winners", *group_keys))
    )
