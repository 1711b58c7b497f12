"""Entry points for the market-wide reports. `data_dir` is an export or warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.money import PRICE_COLUMNS
from tenderlake.plans.curated.star import open_star
from tenderlake.plans.market import competition, overview, report, supply
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.warehouse import Warehouse

LARGEST_TENDERS_SINCE = date(2024, 1, 1)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of buyers, date ranges, awards and lines without offers."""
    return overview.totals(open_star(spark, data_dir))


def institution_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer's tenders per month, awards, and distinct suppliers and products."""
    return overview.institution_activity(open_star(spark, data_dir))


def offer_size_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines per offer and the range, mean and median of offered amounts."""
    return overview.offer_sizes(open_star(spark, data_dir))


def size_and_procedure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered suppliers by size and tender lines by procedure type."""
    return overview.rank_categories(open_star(spark, data_dir))


def largest_tenders(
    spark: SparkSession,
    data_dir: str,
    since: date = LARGEST_TENDERS_SINCE,
    limit: int = 10,
) -> DataFrame:
    """Return the top tenders by estimated amount, published on or after `since`."""
    return overview.get_largest_tenders(open_star(spark, data_dir), since, limit)


def market_opportunity_map(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the opportunity map, which flags segments with high demand and low competition."""
    segments = competition.opportunity_map(open_star(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish("opportunity_map", segments)


def market_report_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Publish the market report and return the entries of its five ranked tables.

    If `table` is given, return only its entries, ordered by rank. Valid values are buyers,
    products, segments, supplier_size and procedure_type.
    """
    if table not in (None, *report.RANKINGS):
        raise ValueError(f"the table must be one of {', '.join(report.RANKINGS)}")
    entries = report.build_report(
        open_star(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return entries.filter(entries.report == table).orderBy("rank") if table else entries


def market_winner_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winning offers by price rank across the market to show how often the cheapest wins."""
    star = open_star(spark, data_dir)
    return competition.count_winners_by_price_rank(
        star.offer_lines(*TENDER_LINE, "supplier_id", *PRICE_COLUMNS),
        star.award_lines(*TENDER_LINE, "supplier_id"),
    )


def top_offered_products(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top product codes by offer count, with distinct line and supplier counts."""
    return supply.get_top_products(open_star(spark, data_dir), limit)


def offers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and their distinct tender lines and suppliers per segment, over all time."""
    return supply.summarize_by_segment(open_star(spark, data_dir))


def product_popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product codes in each offer-count bucket."""
    return supply.popularity_buckets(open_star(spark, data_dir))


def approx_offer_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of offered amounts, per segment and overall."""
    return supply.estimate_amount_quantiles(open_star(spark, data_dir))


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bidders and lines with offers per segment, by month and over all time."""
    return supply.estimate_distinct_counts(open_star(spark, data_dir))
