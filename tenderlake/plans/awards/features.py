"""Feature engineering for the award model's training and scoring sets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, unix_date

from tenderlake.functions.calendar import DECISION_DAYS
from tenderlake.functions.money import PRICE_COLUMNS
from tenderlake.operators.hot_groups import can_colocate
from tenderlake.operators.joins import lookup_join, with_match_flag, union_by_name
from tenderlake.operators.peers import with_membership_flags
from tenderlake.plans.awards.history import (
    HISTORY_COLUMNS,
    SUPPLIER_DAY_KEY,
    build_daily_history,
)
from tenderlake.plans.curated.facts import budget_ratio
from tenderlake.plans.curated.star import StarSchema
from tenderlake.sources.schemas import AWARD_LINE, OFFER_LINE, TENDER_LINE

CATEGORICAL_FEATURES = ("supplier_size", "procedure_type")
NUMERIC_FEATURES = (
    "awarded_suppliers",
    "prior_success_rate",
    "budget_ratio",
    "prior_products",
    "requested_quantity",
    "offered_quantity",
    "bidders",
    "relative_price",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

ID_COLUMNS = (*OFFER_LINE, "tender_no", "supplier_id")
# Input columns of `label_candidates`, `filter_open_offers` and `baseline_score`, respectively.
OUTCOME_COLUMNS = ("won", "decided")
LINE_STATE_COLUMNS = ("awarded", "opens_on")
BASELINE_INPUTS = ("prior_offers", "prior_wins", "bidders")
# Tender line details shown to bidders.
LINE_DETAIL_COLUMNS = ("tender_title", "description", "tender_status", "published_on")

# Attributes read directly from a fact table, mapped to their source column names.
_OFFER_COLUMN_MAP = {"offered_quantity": "quantity"} | {
    name: name for name in ("bidders", "relative_price", "line_amount", *PRICE_COLUMNS)
}
_LINE_COLUMN_MAP = {"requested_quantity": "quantity", "budget": "line_amount"} | {
    name: name
    for name in (
        "procedure_type",
        "institution_id",
        *LINE_STATE_COLUMNS,
        *LINE_DETAIL_COLUMNS,
    )
}
_FEATURE_DEPENDENCIES = {
    "awarded_suppliers": ["institution_id"],
    "budget_ratio": ["budget", "line_amount"],
}
_WINNER_KEY = (*AWARD_LINE, "supplier_id")
_NULL_DAY_SENTINEL = -(2**31)


def build_candidates(star: StarSchema, *attributes: str) -> DataFrame:
    """Return IDs, `offered_on` and the requested attributes for offer lines on known tender lines.

    Only the tables needed for those attributes are joined. Unmatched lookups yield null.
    """
    return _build_candidates(star, attributes, None)


def build_open_candidates(star: StarSchema, today: date, *attributes: str) -> DataFrame:
    """Return the candidates that pass `filter_open_offers`, comparing offers on open lines only."""
    return _build_candidates(star, attributes, today)


def with_prior_counts(offers: DataFrame, star: StarSchema) -> DataFrame:
    """Add `prior_offers` and `prior_wins`, counted over all offers, to the given candidates."""
    return _with_history(offers, star, with_products=False, with_size=False)


def _build_candidates(
    star: StarSchema, attributes: Sequence[str], open_on: date | None
) -> DataFrame:
    required = set(attributes).union(
        *(_FEATURE_DEPENDENCIES.get(name, ()) for name in attributes)
    )
    offer_mapping = {
        name: source for name, source in _OFFER_COLUMN_MAP.items() if name in required
    }
    line_mapping = {
        name: source for name, source in _LINE_COLUMN_MAP.items() if name in required
    }
    offer_columns = [*ID_COLUMNS, "offered_on", *offer_mapping.values()]
    with_history = not required.isdisjoint(HISTORY_COLUMNS)
    with_products = "prior_products" in required
    with_outcome = not required.isdisjoint(OUTCOME_COLUMNS)
    reused_columns = {}
    try_colocate = (
        with_outcome and "bidders" in required and "relative_price" not in required
    )
    if with_history or try_colocate:
        reused_columns["fact_offer_lines"] = offer_columns + (
            ["product_code"] if with_products else []
        )
    if with_history or with_outcome:
        reused_columns["fact_award_lines"] = [
            *_WINNER_KEY,
            *required.intersection(["institution_id"]),
        ]
    star.keep(gather=try_colocate, **reused_columns)
    # Price comparison partitions by tender line; without it, adjacent lines can stay colocated.
    colocate = try_colocate and can_colocate(
        TENDER_LINE, star.offer_lines(*TENDER_LINE)
    )

    # Join line-level attributes to the tender lines, which have fewer rows and columns. The offers
    # are then shuffled twice: by tender line, and by supplier and day.
    lines = star.tender_lines(
        *TENDER_LINE, *line_mapping.values(), *(LINE_STATE_COLUMNS if open_on else ())
    )
    lines = (filter_open_offers(lines, open_on) if open_on else lines).toDF(
        *TENDER_LINE, *line_mapping
    )
    if with_outcome:
        lines = with_match_flag(
            lines, star.award_lines("tender_no"), ["tender_no"], "decided"
        )
    if "awarded_suppliers" in required:
        lines = star.with_institution(lines, "awarded_suppliers")
    df = star.offers_on(lines, *offer_columns, selective=bool(open_on), near=colocate)
    df = df.withColumnsRenamed({source: name for name, source in offer_mapping.items()})
    if "budget_ratio" in required:
        df = df.withColumn("budget_ratio", budget_ratio())
    if with_outcome:
        df = with_membership_flags(
            df, star.award_lines(*_WINNER_KEY), TENDER_LINE, "won", "resolved", colocate
        )
    if with_history:
        df = _with_history(df, star, with_products, "supplier_size" in required)
    elif "supplier_size" in required:
        df = star.with_supplier(df, "supplier_size")
    return df.select(*ID_COLUMNS, "offered_on", *attributes)


def _with_history(
    offers: DataFrame, star: StarSchema, with_products: bool, with_size: bool
) -> DataFrame:
    history = build_daily_history(star, with_products)
    if not with_size:
        return lookup_join(offers, history, SUPPLIER_DAY_KEY)
    # Offers with a null date have no history but still need `supplier_size`.
    supplier_sizes = star.table("dim_suppliers", "supplier_id", "supplier_size")
    day = coalesce(unix_date("offered_on"), lit(_NULL_DAY_SENTINEL))
    lookup = union_by_name(
        [star.with_supplier(history, "supplier_size"), supplier_sizes]
    ).withColumn("day", day)
    return lookup_join(
        offers.withColumn("day", day), lookup.drop("offered_on"), ["supplier_id", "day"]
    )


def label_candidates(offers: DataFrame, today: date) -> DataFrame:
    """Return the candidates with a known outcome, labelled by `won`. Requires `OUTCOME_COLUMNS`.

    An unawarded offer counts as lost only once its tender has an award, or has been undecided for
    so long that it was probably abandoned. Until then it has no label.
    """
    is_abandoned = datediff(lit(today), "offered_on") > DECISION_DAYS
    return offers.filter(col("decided") | is_abandoned).drop("decided")


def filter_open_offers(offers: DataFrame, today: date) -> DataFrame:
    """Keep rows for unawarded lines whose bidding closed within the last `DECISION_DAYS` days.

    The competition features are not final until bidding closes.
    """
    in_decision_window = datediff(lit(today), "opens_on").between(0, DECISION_DAYS)
    return offers.filter(~col("awarded") & in_decision_window).drop(*LINE_STATE_COLUMNS)


def baseline_score() -> Column:
    """Return a heuristic win probability: the smoothed success rate divided by the bidder count.

    Uses a single division of integers so that equal fractions produce identical doubles.
    """
    wins, offers = (coalesce(name, lit(0)) for name in ("prior_wins", "prior_offers"))
    return (wins + 1) / ((offers + 2) * greatest("bidders", lit(1)))
