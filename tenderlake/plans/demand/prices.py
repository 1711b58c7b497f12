"""Demand panels comparing offered and awarded prices with the buyer's estimate and each other.

The panels use medians of per-line ratios because a few outlier prices are off by a factor of 1,000.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    when,
)

from tenderlake.functions.money import PRICE_COLUMNS, comparable_price
from tenderlake.operators.joins import union_by_name
from tenderlake.operators.ordering import top_per_group
from tenderlake.operators.quantiles import compute_quantiles
from tenderlake.plans.demand.window import DemandWindow
from tenderlake.plans.market.competition import count_winners_by_price_rank
from tenderlake.sources.schemas import AWARD_LINE, TENDER_LINE
from tenderlake.sources.scratch import materialize

TOP_PRODUCTS = 15
MAX_RATIO_BIN = 19
# Prevents floating-point error from putting a ratio on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9


def compute_award_ratios(window: DemandWindow, *columns: str) -> DataFrame:
    """Return the window's awards with `ratio` (awarded / estimated price), dropping null ratios."""
    return _with_ratio(window.all_awards("estimated_price", *PRICE_COLUMNS, *columns))


def get_award_ratio_lines(window: DemandWindow) -> DataFrame:
    """Return the detail rows for the ratio panels: one per award with a non-null price ratio."""
    return compute_award_ratios(window, "offer_no").select(
        "segment",
        *AWARD_LINE,
        "estimated_price",
        col("unit_price").alias("price"),
        "ratio",
    )


def compute_median_price_ratios(window: DemandWindow) -> DataFrame:
    """Compute each segment's median award-to-estimate and offer-to-estimate price ratios."""
    lines = window.stored_lines("estimated_price")
    ratios = {
        "award_ratio": compute_award_ratios(window),
        "offer_ratio": _with_ratio(
            window.all_offers("estimated_price", *PRICE_COLUMNS)
        ),
    }
    medians = _compute_medians_by_kind(ratios, ["segment"], col("ratio"))
    return (
        lines.select("segment")
        .distinct()
        .join(medians, "segment", "left")
        .select(
            "segment", *ratios, coalesce("award_ratio_count", lit(0)).alias("awards")
        )
    )


def price_ratio_histogram(window: DemandWindow) -> DataFrame:
    """Count each segment's awards by deviation from the estimated price, in 10% bins."""
    bin_index = floor(least(10 * col("ratio") + _EDGE_TOLERANCE, lit(MAX_RATIO_BIN)))
    return (
        compute_award_ratios(window)
        .groupBy("segment", (10 * bin_index - 100).cast("int").alias("from_percent"))
        .agg(count("*").alias("awards"))
    )


def product_prices(window: DemandWindow, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return median estimated, offered and awarded prices of each segment's most tendered products."""
    product_keys = ["segment", "product_code"]
    lines = window.stored_lines("product_code", *PRICE_COLUMNS)
    tender_counts = (
        lines.filter(col("unit_price") > 0)
        .groupBy(*product_keys)
        .agg(count_distinct("tender_no").alias("tenders"))
    )
    # Select the top products first to avoid computing medians for the rest.
    top_products = materialize(
        top_per_group(
            tender_counts, ["segment"], [desc("tenders"), "product_code"], limit
        )
    )
    price_sources = {
        "estimated": lines,
        "offered": window.all_offers("product_code", *PRICE_COLUMNS),
        "awarded": window.all_awards("product_code", *PRICE_COLUMNS),
    }
    prices = {
        kind: df.join(top_products, product_keys, "semi")
        for kind, df in price_sources.items()
    }
    return (
        window.star.with_product(top_products, "description")
        .join(
            _compute_medians_by_kind(prices, product_keys, comparable_price()),
            product_keys,
            "left",
        )
        .select(
            "segment",
            "rank",
            "product_code",
            coalesce("description", "product_code").alias("product"),
            "tenders",
            *prices,
            (col("awarded") / col("estimated") - 1).alias("change"),
        )
    )


def winner_price_rank(window: DemandWindow) -> DataFrame:
    """Count each segment's winning offers by price rank: cheapest, second, third or higher."""
    offers = window.all_offers("supplier_id", *PRICE_COLUMNS)
    awards = window.star.award_lines(*TENDER_LINE, "supplier_id")
    return count_winners_by_price_rank(offers, awards, "segment")


def _with_ratio(df: DataFrame) -> DataFrame:
    ratios = df.withColumn("ratio", comparable_price() / col("estimated_price"))
    return ratios.filter(col("ratio").isNotNull())


def _compute_medians_by_kind(
    dfs_by_kind: dict[str, DataFrame], keys: list[str], value: Column
) -> DataFrame:
    """Compute the median (`<kind>`) and count (`<kind>_count`) per group for each DataFrame."""
    values = union_by_name(
        df.select(*keys, lit(kind).alias("kind"), value.alias("value"))
        for kind, df in dfs_by_kind.items()
    )
    medians = compute_quantiles(
        materialize(values), [*keys, "kind"], "value", {"median": 0.5}
    )
    return medians.groupBy(*keys).agg(
        *(
            F.max(when(col("kind") == kind, col(column))).alias(output_column)
            for kind in dfs_by_kind
            for column, output_column in (("median", kind), ("count", f"{kind}_count"))
        )
    )
