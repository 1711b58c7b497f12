from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from tenderlake.plans.awards import splits
from tenderlake.plans.awards.features import NUMERIC_FEATURES
from tenderlake.sources.scratch import create_local_df
from tests.compare import assert_same_rows, run_reference_query

LABELLED_SCHEMA = ", ".join(
    [
        "offer_no string, line_no string, offered_on date, won boolean",
        "supplier_size string, procedure_type string",
        *(f"{name} double" for name in NUMERIC_FEATURES),
    ]
)


def pairwise_auc(labels, scores):
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def assert_beats_fewest_bidders(predictions, folder):
    keys = ["offer_no", "line_no", "won"]
    test_split = (
        run_reference_query("chronological_split", folder)
        .to_pandas()
        .query("split == 'test'")
    )
    test_set = test_split[keys].merge(
        run_reference_query("training_set", folder).to_pandas()
    )
    scored = test_set.merge(predictions.toPandas(), on=keys, validate="one_to_one")
    assert len(scored) == len(test_set) == predictions.count()
    assert scored.probability.between(0, 1).all()
    assert (scored.predicted == (scored.probability > 0.5)).all()
    assert pairwise_auc(scored.won, scored.probability) > pairwise_auc(
        scored.won, -scored.bidders
    )
    return scored


@pytest.mark.parametrize("blocks", [[None] * 7, [0, 0, 1, 2, 3, 4, 5, None, None]])
def test_folds_require_six_training_rows(spark, blocks):
    offers = [(f"F{i}", "1", None, True, *[None] * 10) for i in range(len(blocks))]
    split_df = splits.split_by_time(create_local_df(spark, offers, LABELLED_SCHEMA))
    assert [row.block for row in split_df.orderBy("position").collect()] == blocks


@pytest.mark.parametrize(
    "size, days", [(0, 1), (1, 1), (7, 3), (50, 1), (50, 3), (101, 20)]
)
def test_split_is_unchanged_without_position_column(strained_spark, size, days):
    dates = [None, *(date(2026, 1, day) for day in range(1, days))]
    offers = [
        (f"F{i // 2}", "1" if i % 2 else None, dates[i % days], True, *[None] * 10)
        for i in range(size)
    ]
    df = create_local_df(strained_spark, offers, LABELLED_SCHEMA)
    assert_same_rows(
        splits.split_by_time(df, with_position=False).collect(),
        splits.split_by_time(df).drop("position").collect(),
    )
