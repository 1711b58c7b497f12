"""Entry points for the demand dashboard.

`data_dir` points to an export or a warehouse. Panels cover the last `months` months and include all
segments unless `segment` is specified.
"""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans.curated.star import open_star
from tenderlake.plans.demand import activity, parties, prices
from tenderlake.plans.demand.dashboard import build_dashboard
from tenderlake.plans.demand.window import DEFAULT_MONTHS, DemandWindow
from tenderlake.sources.warehouse import Warehouse


def segment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product segments by published line count for the dashboard's segment selector."""
    return activity.rank_segments_by_volume(open_star(spark, data_dir))


def demand_dashboard_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the nine default panels, plus headline KPIs for windows of 1 to 24 months."""
    return build_dashboard(open_star(spark, data_dir), Warehouse(spark, warehouse_dir))


def segment_window_lines(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return the recently published tender lines used by every panel, with their segment."""
    return activity.get_window_lines(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_kpis(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return headline KPIs: tender count, awarded amount, bidder count and offers per line."""
    return activity.compute_kpis(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_award_times(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return quartiles of the days from publication to award."""
    return activity.compute_award_lag_quartiles(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return monthly counts of published and awarded tenders."""
    return activity.monthly_activity(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_latest_tenders(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return the 30 latest tenders per segment, with buyer, dates, budget and status."""
    return activity.latest_tenders(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_offers_per_line(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return the distribution of tender lines by offer count, from 1 to 8+."""
    return activity.offers_per_line(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_top_buyers(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return each segment's top 20 buyers by tender count, with median days to award."""
    return parties.top_buyers(DemandWindow(open_star(spark, data_dir), months, segment))


def segment_top_suppliers(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return each segment's top 15 suppliers by awarded amount."""
    return parties.top_suppliers(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_amount_by_size(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return awarded amounts by supplier size, with the share won by SMEs."""
    return parties.amount_by_size(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_price_ratios(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return the median ratios of awarded and offered prices to the buyer's estimate."""
    return prices.compute_median_price_ratios(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_award_ratio_lines(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return each award's price-to-estimate ratio as a drill-down for the ratio panels."""
    return prices.get_award_ratio_lines(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_price_ratio_histogram(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return a histogram of awarded price relative to estimated price, in 10% bins."""
    return prices.price_ratio_histogram(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_product_prices(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return median estimated, offered and awarded prices of the 15 most tendered products."""
    return prices.product_prices(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )


def segment_winner_price_rank(
    spark: SparkSession,
    data_dir: str,
    months: int = DEFAULT_MONTHS,
    segment: int | None = None,
) -> DataFrame:
    """Return the distribution of winning offers by price rank within their tender line."""
    return prices.winner_price_rank(
        DemandWindow(open_star(spark, data_dir), months, segment)
    )
