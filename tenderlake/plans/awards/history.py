"""Point-in-time supplier history, as of the start of each day the supplier made an offer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tenderlake.operators.joins import (
    lookup_join,
    distinct_with_match_flag,
    union_by_name,
)
from tenderlake.plans.curated.star import StarSchema

SUPPLIER_DAY_KEY = ("supplier_id", "offered_on")
HISTORY_COLUMNS = ("prior_offers", "prior_wins", "prior_success_rate", "prior_products")


def build_daily_history(star: StarSchema, with_products: bool = True) -> DataFrame:
    """Count offers, wins and distinct products from strictly earlier days, per supplier and day.

    Events are pre-aggregated by day, so even the largest supplier's window partition has at most
    one row per calendar day. Each product is counted on the day it is first offered, which turns
    the running distinct count into a running sum.
    """
    outcomes = distinct_with_match_flag(
        _select_dated_offers(star),
        star.award_lines("offer_no", "supplier_id"),
        ["offer_no", "supplier_id"],
        "won",
    )
    events = outcomes.select(
        *SUPPLIER_DAY_KEY, lit(1).alias("offers"), col("won").cast("int").alias("wins")
    )
    if with_products:
        events = union_by_name([events, _get_first_product_offers(star)])
    metrics = [name for name in events.columns if name not in SUPPLIER_DAY_KEY]
    prior_days_window = (
        Window.partitionBy("supplier_id")
        .orderBy("offered_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = events.groupBy(*SUPPLIER_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    prior_totals = (
        F.sum(name).over(prior_days_window).alias(f"prior_{name}") for name in metrics
    )
    history = daily_totals.select(*SUPPLIER_DAY_KEY, *prior_totals).fillna(0)
    return history.withColumn(
        "prior_success_rate", try_divide("prior_wins", "prior_offers")
    )


def build_offer_history(star: StarSchema) -> DataFrame:
    """Return each offer that has a supplier and date, with the supplier's history before that day."""
    star.keep(fact_offer_lines=["offer_no", *SUPPLIER_DAY_KEY, "product_code"])
    offers = lookup_join(
        _select_dated_offers(star).distinct(),
        build_daily_history(star),
        SUPPLIER_DAY_KEY,
        "inner",
    )
    return offers.select("offer_no", *SUPPLIER_DAY_KEY, *HISTORY_COLUMNS)


def _select_dated_offers(star: StarSchema) -> DataFrame:
    """Select the header columns of offers with a supplier and date, one row per offer line."""
    return star.offer_lines("offer_no", *SUPPLIER_DAY_KEY).dropna()


def _get_first_product_offers(star: StarSchema) -> DataFrame:
    return (
        star.offer_lines(*SUPPLIER_DAY_KEY, "product_code")
        .dropna()
        .groupBy("supplier_id", "product_code")
        .agg(F.min("offered_on").alias("offered_on"))
        .select(*SUPPLIER_DAY_KEY, lit(1).alias("products"))
    )
