"""Tests on small synthetic datasets with hand-calculated expected results."""

import re

import pytest

from tenderlake.plans.awards.queries import pending_set, training_set
from tenderlake.plans.curated import facts
from tenderlake.plans.curated.queries import fact_offer_lines
from tenderlake.plans.market.queries import (
    market_report_build,
    market_winner_price_rank,
)
from tenderlake.plans.market.report import RANKINGS, REPORT_FOLDER, SUMMARIES
from tenderlake.plans.suppliers.queries import supplier_rivals
from tenderlake.sources.published import get_current_release
from tests import made_up
from tests.compare import assert_same_rows

# Tender, offer, supplier, offer date and unit price. The as-of date is 30 September 2026.
OFFERS = [
    ("decided", "A1", "A", "2026-09-01", "10"),
    ("decided", "A2", "A", "2026-09-01", "40"),
    ("decided", "B1", "B", "2026-09-01", "20"),
    ("decided", "C1", "C", "2026-09-01", "20"),
    ("decided", "D1", "D", "2026-09-01", "30"),
    ("open", "A3", "A", "2026-07-02", "8"),
    ("open", "B2", "B", "2026-07-01", "2"),
]
WINNERS = [("C1", "C"), ("D1", "D")]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    def build_table(name, columns, records):
        defaults = {
            "line_no": "1",
            "quantity": "1",
            "currency": "CRC",
            "opens_on": "2026-09-02",
        }
        rows = (
            defaults | {"tender_no": "decided"} | dict(zip(columns, row))
            for row in records
        )
        return {
            name: [
                made_up.make_staging_row(name, "202609", **fields) for fields in rows
            ]
        }

    offer_columns = ("tender_no", "offer_no", "supplier_id", "offered_on", "unit_price")
    tables = (
        build_table("stg_tenders", offer_columns[:1], OFFERS)
        | build_table("stg_tender_lines", offer_columns[:1], OFFERS)
        | build_table("stg_offers", offer_columns, OFFERS)
        | build_table("stg_offer_lines", offer_columns, OFFERS)
        | build_table("stg_awards", (), [()])
        | build_table("stg_award_lines", offer_columns[1:3], WINNERS)
    )
    return made_up.write_export(tmp_path_factory.mktemp("worked"), tables)


def test_unawarded_offer_is_labeled_lost_after_tender_decision_or_ninety_days(
    spark, export
):
    labels = dict(training_set(spark, export).select("offer_no", "won").collect())
    assert labels == {
        "A1": False,
        "A2": False,
        "B1": False,
        "C1": True,
        "D1": True,
        "B2": False,
    }


def test_relative_price_uses_median_of_other_suppliers(spark, export):
    actual = dict(
        fact_offer_lines(spark, export).select("offer_no", "relative_price").collect()
    )
    expected = {
        "A1": 10 / 20,
        "A2": 40 / 20,
        "B1": 20 / 25,
        "C1": 20 / 25,
        "D1": 30 / 20,
    }
    assert actual == pytest.approx(expected | {"A3": 8 / 2, "B2": 2 / 8})


def test_tied_prices_share_a_rank_and_skip_the_next_rank(spark, export):
    assert_same_rows(
        market_winner_price_rank(spark, export).collect(), [(2, 1, 0.5), (4, 1, 0.5)]
    )


def test_supplier_rivals_counts_line_with_multiple_offers_once(spark, export):
    assert sorted(supplier_rivals(spark, export, supplier_id="A").collect()) == [
        ("A", 1, "B", None, 2, 1, 0, 0, 3),
        ("A", 2, "C", None, 1, 1, 0, 1, 3),
        ("A", 3, "D", None, 1, 1, 0, 1, 3),
    ]


def test_pending_set_computes_competition_only_for_open_lines(
    spark, export, monkeypatch, capsys
):
    def count_shuffles(df):
        df.explain("formatted")
        return len(re.findall(r"\(\d+\) Exchange", capsys.readouterr().out))

    def spy_with_competition(offers_df):
        compared_offers.append(sorted(row.offer_no for row in offers_df.collect()))
        return original_with_competition(offers_df)

    compared_offers = []
    original_with_competition = facts.with_competition
    monkeypatch.setattr(facts, "with_competition", spy_with_competition)
    pending_df = pending_set(spark, export)
    assert compared_offers == [["A3", "B2"]]
    assert dict(pending_df.select("offer_no", "relative_price").collect()) == {
        "A3": 4,
        "B2": 0.25,
    }
    assert count_shuffles(pending_df) < count_shuffles(training_set(spark, export))


def test_market_report_writes_all_tables_and_returns_requested_one_sorted(
    spark, export, tmp_path
):
    products_df = market_report_build(spark, export, str(tmp_path), table="products")
    assert products_df.collect() == [("products", 1, None, None, 7, 4)]
    release = get_current_release(spark, str(tmp_path / REPORT_FOLDER))
    counts = {name: release.read(name).count() for name in (*RANKINGS, *SUMMARIES)}
    assert counts == dict.fromkeys(counts, 1) | {
        "supplier_size": 0,
        "curated_null_profile": 69,
    }
