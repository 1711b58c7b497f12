"""Test approximate aggregations against exact results."""

import pandas as pd
import pytest

from tenderlake.plans.market import queries
from tests.compare import run_reference_query


@pytest.fixture(params=["sample_dir", "dirty_dir", "empty_dir"])
def export(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, export):
    offers = (
        run_reference_query("offered_products", export)
        .to_pandas()
        .dropna(subset="line_amount")
    )
    groups = {
        ("segment", None if pd.isna(segment) else segment): amounts
        for segment, amounts in offers.groupby("segment", dropna=False)["line_amount"]
    }
    if groups:
        groups["all", None] = offers["line_amount"]
    rows = queries.approx_offer_amount_quantiles(spark, export).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row.level, row.segment]
        assert row.lines == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (amounts < estimate).sum() <= (quantile + 0.002) * len(amounts) + 1
            assert (amounts <= estimate).sum() >= (quantile - 0.002) * len(amounts) - 1


def test_approx_segment_reach_is_within_five_percent(spark, export):
    offers = run_reference_query("offered_products", export).to_pandas()
    offers = offers.dropna(subset=["segment", "offered_on"])
    months = [day.strftime("%Y-%m") for day in offers["offered_on"]]
    groups = {
        key: group
        for month_labels in (months, "all")
        for key, group in offers.assign(month=month_labels).groupby(
            ["segment", "month"]
        )
    }
    rows = queries.approx_segment_reach(spark, export).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.segment, row.month]
        line_count = len(group[["tender_no", "line_no"]].dropna().drop_duplicates())
        assert row.offers == len(group)
        assert row.suppliers == pytest.approx(group["supplier_id"].nunique(), rel=0.05)
        assert row.tender_lines == pytest.approx(line_count, rel=0.05)
