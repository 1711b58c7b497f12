"""Market size metrics for buyers, tenders and offers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    trunc,
    try_divide,
)

from tenderlake.operators.joins import with_match_flag, merge_summaries, union_by_name
from tenderlake.operators.ordering import with_row_numbers, top_rows
from tenderlake.operators.quantiles import compute_quantiles
from tenderlake.plans.curated.star import StarSchema
from tenderlake.sources.schemas import TENDER_LINE

BREAKDOWNS = {"supplier_size": "dim_suppliers", "procedure_type": "fact_tender_lines"}


def totals(star: StarSchema) -> DataFrame:
    """Return a one-row summary of active buyers, date ranges, awards and lines without offers."""
    lines = star.tender_lines(*TENDER_LINE, "institution_id", "published_on")
    no_offer_count = count_if(~col("has_offers"))
    tender_stats = with_match_flag(
        lines, star.offer_lines(*TENDER_LINE), TENDER_LINE, "has_offers"
    ).agg(
        count_distinct("institution_id").alias("active_institutions"),
        F.min("published_on").alias("first_published_on"),
        F.max("published_on").alias("last_published_on"),
        count("*").alias("tender_lines"),
        no_offer_count.alias("lines_without_offers"),
        F.round(try_divide(100 * no_offer_count, count("*")), 1).alias(
            "percent_without_offers"
        ),
    )
    award_stats = star.award_lines("awarded_on").agg(
        count("*").alias("awards"),
        F.min("awarded_on").alias("first_awarded_on"),
        F.max("awarded_on").alias("last_awarded_on"),
    )
    return merge_summaries([tender_stats, award_stats])


def institution_activity(star: StarSchema) -> DataFrame:
    """Summarize each buyer's tenders per active month, awards, and awarded suppliers and products."""
    # A tender has one publication date, so the monthly distinct counts sum to the distinct total.
    tender_stats = (
        star.tender_lines("institution_id", "tender_no", "published_on")
        .groupBy("institution_id", trunc("published_on", "month").alias("month"))
        .agg(count_distinct("tender_no").alias("published"))
        .filter(col("month").isNotNull())
        .groupBy("institution_id")
        .agg(
            count("*").alias("active_months"),
            F.sum("published").alias("tenders"),
            F.round(avg("published"), 2).alias("tenders_per_month"),
        )
    )
    award_stats = (
        star.award_lines("institution_id", "supplier_id", "product_code")
        .groupBy("institution_id")
        .agg(
            count("*").alias("awards"),
            count_distinct("supplier_id").alias("suppliers"),
            count_distinct("product_code").alias("products"),
        )
    )
    buyers = merge_summaries([tender_stats, award_stats], "institution_id")
    buyers_with_names = star.with_institution(buyers, "institution_name")
    return buyers_with_names.select(
        "institution_id", "institution_name", *buyers.columns[1:]
    )


def offer_sizes(star: StarSchema) -> DataFrame:
    """Return a one-row summary of lines per offer and line amounts (range, mean, exact median)."""
    star.keep(fact_offer_lines=["offer_no", "line_amount"])
    lines = star.offer_lines("offer_no", "line_amount")
    line_count_stats = (
        lines.groupBy("offer_no")
        .count()
        .agg(
            count("*").alias("offers"),
            F.min("count").alias("min_lines"),
            F.max("count").alias("max_lines"),
            avg("count").alias("mean_lines"),
        )
    )
    amount_stats = lines.agg(
        F.min("line_amount").alias("min_amount"),
        F.max("line_amount").alias("max_amount"),
        avg("line_amount").alias("mean_amount"),
    )
    median = compute_quantiles(lines, [], "line_amount", {"median_amount": 0.5}).drop(
        "count"
    )
    return merge_summaries([line_count_stats, amount_stats, median])


def count_by_category(star: StarSchema) -> DataFrame:
    """Count registered suppliers by size and tender lines by procedure type."""
    categories = union_by_name(
        star.table(table, column).toDF("category").withColumn("breakdown", lit(column))
        for column, table in BREAKDOWNS.items()
    )
    return categories.groupBy("breakdown", "category").agg(
        count("*").alias("row_count")
    )


def rank_categories(star: StarSchema) -> DataFrame:
    """Rank the `count_by_category` results by descending count within each breakdown."""
    counts = count_by_category(star)
    ranked = with_row_numbers(
        counts, ["breakdown"], [desc("row_count"), asc_nulls_last("category")]
    )
    return ranked.select(*counts.columns, col("position").cast("int").alias("rank"))


def get_largest_tenders(star: StarSchema, since: date, limit: int) -> DataFrame:
    """Return the top tenders by estimated amount. A multi-currency tender has several estimates."""
    tender_columns = ["tender_no", "tender_title", "published_on", "estimated_amount"]
    tenders = (
        star.tender_lines(*tender_columns)
        .filter(col("published_on") >= since)
        .groupBy(*tender_columns)
        .agg(count("*").alias("lines"))
    )
    order_by = [desc_nulls_last("estimated_amount"), "tender_no"]
    return top_rows(tenders, order_by, limit).select("rank", *tender_columns, "lines")
