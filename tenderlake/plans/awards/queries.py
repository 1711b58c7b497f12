"""Entry points for the award model. `data_dir` points to an export or a warehouse.

`today` is the as-of date used to classify offers as lost or open. Reports on open offers use the
heuristic baseline score unless `predictions_dir` points to a warehouse with published predictions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.calendar import DEFAULT_TODAY
from tenderlake.plans.awards import splits
from tenderlake.plans.awards.features import (
    BASELINE_INPUTS,
    FEATURES,
    ID_COLUMNS,
    OUTCOME_COLUMNS,
    baseline_score,
    build_candidates,
    label_candidates,
    build_open_candidates,
    with_prior_counts,
)
from tenderlake.plans.awards.history import build_offer_history
from tenderlake.plans.curated.star import StarSchema, filter_by_supplier, open_star
from tenderlake.sources.schemas import OFFER_LINE
from tenderlake.sources.scratch import materialize
from tenderlake.sources.warehouse import Warehouse, open_staging

REPLAY_MONTH = "202606"


def offer_history_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with its supplier's history from strictly earlier days."""
    return build_offer_history(open_star(spark, data_dir))


def training_set(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the ten features and the label for every offer line with a known outcome."""
    offers = _load_labelled_offers(spark, data_dir, today, *FEATURES)
    return offers.select(*OFFER_LINE, "offered_on", *FEATURES, "won")


def pending_set(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the ten features for offers awaiting a decision."""
    offers = build_open_candidates(open_star(spark, data_dir), today, *FEATURES)
    return offers.select(*ID_COLUMNS, *FEATURES)


def chronological_split(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Split labelled offers chronologically into train (oldest 80 percent) and test sets."""
    return splits.split_by_time(_load_labelled_offers(spark, data_dir, today)).drop(
        "block"
    )


def split_class_balance(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Summarize the row count, date range, class balance and majority baseline of each split."""
    return splits.summarize_class_balance(_load_split_offers(spark, data_dir, today))


def expanding_time_folds(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Summarize the five expanding-window cross-validation folds."""
    return splits.summarize_folds(_load_split_offers(spark, data_dir, today))


def _load_labelled_offers(
    spark: SparkSession, data_dir: str, today: date, *attributes: str
) -> DataFrame:
    offers = build_candidates(open_star(spark, data_dir), *attributes, *OUTCOME_COLUMNS)
    return label_candidates(offers, today).drop("tender_no", "supplier_id")


def _load_split_offers(
    spark: SparkSession, data_dir: str, today: date, *attributes: str
) -> DataFrame:
    return splits.split_by_time(
        _load_labelled_offers(spark, data_dir, today, *attributes), with_position=False
    )


def _join_offer_details(predictions: DataFrame, details: DataFrame) -> DataFrame:
    probabilities = predictions.select(*OFFER_LINE, "probability")
    return materialize(details.drop("offered_on").join(probabilities, list(OFFER_LINE)))
