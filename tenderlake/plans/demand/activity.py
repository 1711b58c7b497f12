"""Demand panels for tender volume, competition and time to award."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    desc,
    least,
    lit,
    row_number,
    trunc,
    when,
)

from tenderlake.functions.money import AMOUNT_COLUMNS, CURRENCY_COLUMNS, reportable
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.ordering import share_of_total, top_per_group
from tenderlake.operators.quantiles import compute_day_quantiles
from tenderlake.plans.curated.star import StarSchema
from tenderlake.plans.demand.window import DemandWindow
from tenderlake.sources.schemas import TENDER_LINE

LATEST_TENDERS = 30
MAX_OFFER_COUNT_BUCKET = 8
AWARD_DATES = ("published_on", "awarded_on")
TENDER_DETAILS = (
    "tender_title",
    "published_on",
    "opens_on",
    "estimated_amount",
    "tender_status",
)


def rank_segments_by_volume(star: StarSchema) -> DataFrame:
    """Rank catalogued segments by their all-time tender line count."""
    lines = star.tender_lines("product_code", "published_on")
    segments = (
        star.with_product(lines, "segment", "segment_name")
        .groupBy("segment", "segment_name")
        .agg(count("*").alias("lines"), F.max("published_on").alias("newest"))
    )
    # Segment codes have two digits, so these unpartitioned windows process at most 100 rows.
    return (
        segments.withColumn(
            "latest_published_on", F.max("newest").over(Window.partitionBy())
        )
        .filter(col("segment_name").isNotNull())
        .withColumn("rank", row_number().over(Window.orderBy(desc("lines"), "segment")))
        .select("segment", "segment_name", "lines", "rank", "latest_published_on")
    )


def get_window_lines(window: DemandWindow) -> DataFrame:
    """Return the tender lines in the window, with the window start date."""
    lines = window.lines("segment_name", "published_on", "window_end")
    window_start = add_months("window_end", -window.months)
    return lines.withColumn("window_start", window_start).drop("window_end")


def compute_kpis(window: DemandWindow) -> DataFrame:
    """Compute tender count, awarded amount, bidder count and offers per line for each segment.

    Offers per line is averaged over lines with at least one offer.
    """
    lines = window.stored_lines()
    tender_counts = lines.groupBy("segment").agg(
        count_distinct("tender_no").alias("tenders")
    )
    award_totals = (
        window.awards(lines, *AMOUNT_COLUMNS)
        .groupBy("segment")
        .agg(F.sum(reportable("line_amount")).alias("awarded_amount"))
    )
    offer_stats = (
        window.offers(lines, "supplier_id")
        .groupBy("segment")
        .agg(
            count_distinct("supplier_id").alias("suppliers"),
            (count("*") / count_distinct(*TENDER_LINE)).alias("offers_per_line"),
        )
    )
    kpis = tender_counts.join(award_totals, "segment", "left").join(
        offer_stats, "segment", "left"
    )
    return kpis.fillna(0, "suppliers")


def count_awards_by_lag(awards: DataFrame, *keys: str) -> DataFrame:
    """Count awards by `keys` and `days` since publication, excluding null and negative lags."""
    lag_days = datediff("awarded_on", "published_on")
    return awards.filter(lag_days >= 0).groupBy(*keys, lag_days.alias("days")).count()


def compute_award_lag_quartiles(window: DemandWindow) -> DataFrame:
    """Compute quartiles of the days from publication to award for each segment."""
    lines = window.stored_lines("published_on")
    quartiles = compute_day_quantiles(
        count_awards_by_lag(window.all_awards(*AWARD_DATES), "segment"),
        ["segment"],
        {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75},
    ).withColumnRenamed("count", "awards")
    return (
        lines.select("segment")
        .distinct()
        .join(quartiles, "segment", "left")
        .fillna(0, "awards")
    )


def monthly_activity(window: DemandWindow) -> DataFrame:
    """Count published and awarded tenders by segment and month."""
    lines = window.stored_lines("published_on")
    events_by_kind = {"published": lines, "awarded": window.all_awards("awarded_on")}
    monthly_events = union_by_name(
        df.select(
            "segment",
            lit(kind).alias("kind"),
            trunc(f"{kind}_on", "month").alias("month"),
            "tender_no",
        )
        for kind, df in events_by_kind.items()
    )
    return monthly_events.groupBy("segment", "kind", "month").agg(
        count_distinct("tender_no").alias("tenders")
    )


def latest_tenders(window: DemandWindow, limit: int = LATEST_TENDERS) -> DataFrame:
    """Return the first line of each segment's latest tenders from registered buyers."""
    lines = window.lines("institution_id", *TENDER_DETAILS, *CURRENCY_COLUMNS)
    first_lines = top_per_group(
        lines, ["segment", "tender_no"], [asc_nulls_last("line_no")], 1
    )
    tenders = window.star.with_institution(first_lines, "institution_name", how="inner")
    return top_per_group(
        tenders, ["segment"], [desc("published_on"), "tender_no"], limit
    ).select(
        "segment",
        "rank",
        "tender_no",
        "tender_title",
        "institution_name",
        "published_on",
        "opens_on",
        reportable("estimated_amount").alias("estimated_amount"),
        "tender_status",
    )


def offers_per_line(window: DemandWindow) -> DataFrame:
    """Build a histogram of offers per line for each segment, with an open-ended last bucket."""
    offer_counts = window.all_offers().groupBy("segment", *TENDER_LINE).count()
    bucket = least("count", lit(MAX_OFFER_COUNT_BUCKET)).cast("int").alias("offers")
    histogram = offer_counts.groupBy("segment", bucket).agg(count("*").alias("lines"))
    suffix = when(col("offers") == MAX_OFFER_COUNT_BUCKET, "+").otherwise("")
    return histogram.select(
        "segment",
        "offers",
        concat(col("offers").cast("string"), suffix).alias("label"),
        "lines",
        share_of_total("lines", "segment").alias("share"),
    )
