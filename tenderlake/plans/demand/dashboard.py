"""Precompute all demand dashboard tables.

The 1- to 24-month windows are nested, so each line is tagged once with the shortest window that
contains it. Partial aggregates per tag are then summed, instead of computing each metric 24 times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
)

from tenderlake.functions.money import AMOUNT_COLUMNS, PRICE_COLUMNS, reportable
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.quantiles import (
    compute_day_quantiles,
    compute_cumulative_quantiles,
)
from tenderlake.plans.curated.star import StarSchema
from tenderlake.plans.demand import activity, parties, prices
from tenderlake.plans.demand.window import (
    DEFAULT_MONTHS,
    LINE_ATTRIBUTES,
    DemandWindow,
    min_window_months,
)
from tenderlake.session import map_concurrently
from tenderlake.sources.published import new_release
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.scratch import materialize
from tenderlake.sources.warehouse import Warehouse

MAX_WINDOW_MONTHS = 24
DASHBOARD_FOLDER = "demand_dashboard"
HEADLINE_TABLE = "headline"

PANELS = {
    "segment_product_prices": prices.product_prices,
    "segment_winner_price_rank": prices.winner_price_rank,
    "segment_price_ratio_histogram": prices.price_ratio_histogram,
    "segment_top_buyers": parties.top_buyers,
    "segment_top_suppliers": parties.top_suppliers,
    "segment_amount_by_size": parties.amount_by_size,
    "segment_monthly_activity": activity.monthly_activity,
    "segment_latest_tenders": activity.latest_tenders,
    "segment_offers_per_line": activity.offers_per_line,
}
_LINE_COLUMNS = (
    "institution_id",
    "product_code",
    *activity.TENDER_DETAILS,
    *PRICE_COLUMNS,
)


def build_dashboard(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Publish the headline KPIs and default panels in one release and return the KPIs."""
    star.keep(
        fact_tender_lines=[*TENDER_LINE, *_LINE_COLUMNS],
        fact_offer_lines=[*TENDER_LINE, "supplier_id", *PRICE_COLUMNS],
        fact_award_lines=[
            *TENDER_LINE,
            "supplier_id",
            "awarded_on",
            *PRICE_COLUMNS,
            *AMOUNT_COLUMNS,
        ],
        dim_products=["product_code", "description", "segment", "segment_name"],
        dim_institutions=["institution_id", "institution_name"],
        dim_suppliers=["supplier_id", "supplier_name", "supplier_size"],
    )
    max_window = DemandWindow(star, MAX_WINDOW_MONTHS)
    max_window.stored_lines(*_LINE_COLUMNS, "window_end", "estimated_price")
    max_window.keep(
        offers=[
            "published_on",
            "product_code",
            "window_end",
            "supplier_id",
            *PRICE_COLUMNS,
        ],
        awards=[
            *LINE_ATTRIBUTES,
            "supplier_id",
            "awarded_on",
            "line_amount",
            *PRICE_COLUMNS,
        ],
    )
    default_window = max_window.shortened(DEFAULT_MONTHS)

    with new_release(star.spark, warehouse.folder(DASHBOARD_FOLDER)) as release:

        def write_table(name: str) -> DataFrame:
            if name == HEADLINE_TABLE:
                return release.write(name, headline(max_window))
            return release.write(name, PANELS[name](default_window))

        return map_concurrently(star.spark, write_table, [HEADLINE_TABLE, *PANELS])[0]


def headline(window: DemandWindow) -> DataFrame:
    """Compute each segment's headline KPIs for every window length up to `window.months`."""
    date_columns = ("published_on", "window_end")
    min_months = min_window_months()
    lines = window.stored_lines(*date_columns, "estimated_price").withColumn(
        "since", min_months
    )
    offers = window.all_offers(*date_columns, "supplier_id").withColumn(
        "since", min_months
    )
    awards = window.all_awards(*date_columns, "awarded_on", *AMOUNT_COLUMNS).withColumn(
        "since", min_months
    )
    grain = ["segment", "months"]

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn("months", explode(sequence("since", lit(window.months))))

    partial_aggregates = [
        _count_new_keys_by_window(lines, "tender_no", "tenders"),
        _count_new_keys_by_window(offers, "supplier_id", "suppliers"),
        offers.groupBy("segment", "since").agg(
            count("*").alias("offers"), count_distinct(*TENDER_LINE).alias("contested")
        ),
        awards.groupBy("segment", "since").agg(
            F.sum(reportable("line_amount")).alias("amount")
        ),
    ]
    totals = (
        explode_windows(union_by_name(partial_aggregates))
        .groupBy(*grain)
        .agg(
            F.sum("tenders").alias("tenders"),
            F.sum("amount").alias("awarded_amount"),
            coalesce(F.sum("suppliers"), lit(0)).alias("suppliers"),
            (F.sum("offers") / F.sum("contested")).alias("offers_per_line"),
        )
    )
    ratios = prices.compute_award_ratios(window, *date_columns).select(
        "segment", min_months.alias("since"), "ratio"
    )
    median_ratios = compute_cumulative_quantiles(
        materialize(ratios), ["segment"], "ratio", {"award_ratio": 0.5}, window.months
    ).withColumnRenamed("step", "months")
    lag_counts = explode_windows(
        activity.count_awards_by_lag(awards, "segment", "since")
    )
    median_lags = compute_day_quantiles(lag_counts, grain, {"median_days": 0.5})
    return totals.join(median_ratios.drop("count"), grain, "left").join(
        median_lags.drop("count"), grain, "left"
    )


def _count_new_keys_by_window(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Count each segment's distinct keys by the shortest window in which they appear."""
    first_seen = df.groupBy("segment", key).agg(F.min("since").alias("since"))
    return first_seen.groupBy("segment", "since").agg(count(key).alias(output_column))
