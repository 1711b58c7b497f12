"""Demand panels for buyers and winning suppliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from tenderlake.functions.money import AMOUNT_COLUMNS, reportable
from tenderlake.operators.joins import null_safe_join
from tenderlake.operators.ordering import share_of_total, top_per_group
from tenderlake.operators.quantiles import compute_day_quantiles
from tenderlake.plans.demand.activity import AWARD_DATES, count_awards_by_lag
from tenderlake.plans.demand.window import DemandWindow
from tenderlake.sources.schemas import SUPPLIER_SIZES

TOP_BUYERS = 20
TOP_SUPPLIERS = 15


def top_buyers(window: DemandWindow, limit: int = TOP_BUYERS) -> DataFrame:
    """Return each segment's top registered buyers by tender count, with median days to award.

    Buyers are grouped by name.
    """
    buyer_keys = ["segment", "institution_name"]
    lines = window.star.with_institution(
        window.stored_lines("institution_id", "published_on"),
        "institution_name",
        how="inner",
    )
    tender_counts = lines.groupBy(*buyer_keys).agg(
        count_distinct("tender_no").alias("tenders")
    )
    order_by = [desc("tenders"), asc_nulls_last("institution_name")]
    awards = window.all_awards("institution_id", *AWARD_DATES)
    lag_counts = count_awards_by_lag(awards, "segment", "institution_id")
    buyer_lag_counts = window.star.with_institution(
        lag_counts, "institution_name", how="inner"
    )
    median_lags = compute_day_quantiles(
        buyer_lag_counts, buyer_keys, {"median_days": 0.5}
    )
    return null_safe_join(
        top_per_group(tender_counts, ["segment"], order_by, limit),
        median_lags,
        buyer_keys,
    ).select("segment", "rank", "institution_name", "tenders", "median_days")


def top_suppliers(window: DemandWindow, limit: int = TOP_SUPPLIERS) -> DataFrame:
    """Return each segment's top registered suppliers by awarded amount.

    Suppliers are grouped by name and size.
    """
    supplier_keys = ["supplier_name", "supplier_size"]
    totals = (
        _get_registered_supplier_awards(window, *supplier_keys)
        .groupBy("segment", *supplier_keys)
        .agg(
            count_distinct("tender_no").alias("tenders_won"),
            F.sum(reportable("line_amount")).alias("amount"),
        )
    )
    order_by = [desc_nulls_last("amount"), *map(asc_nulls_last, supplier_keys)]
    return top_per_group(totals, ["segment"], order_by, limit).select(
        "segment", "rank", *supplier_keys, "tenders_won", "amount"
    )


def amount_by_size(window: DemandWindow) -> DataFrame:
    """Sum awarded amounts by segment and supplier size, with each segment's SME share."""
    totals_by_size = (
        _get_registered_supplier_awards(window, "supplier_size")
        .filter(col("supplier_size").isin(*SUPPLIER_SIZES))
        .groupBy("segment", "supplier_size")
        .agg(
            F.sum(reportable("line_amount")).alias("amount"),
            count_distinct("supplier_id").alias("suppliers"),
        )
    )
    segment_window = Window.partitionBy("segment")
    sme_amount = when(col("supplier_size") != SUPPLIER_SIZES[-1], col("amount"))
    sme_total = coalesce(F.sum(sme_amount).over(segment_window), lit(0.0))
    return totals_by_size.withColumns(
        {
            "share": share_of_total("amount", "segment"),
            "sme_share": try_divide(sme_total, F.sum("amount").over(segment_window)),
        }
    )


def _get_registered_supplier_awards(window: DemandWindow, *columns: str) -> DataFrame:
    awards = window.all_awards("supplier_id", *AMOUNT_COLUMNS)
    return window.star.with_supplier(awards, *columns, how="inner")
