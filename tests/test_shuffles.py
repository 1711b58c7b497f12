"""Test how often jobs shuffle their large tables when broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter, GroupedData

from tenderlake.catalog import discover_entry_points
from tenderlake.operators.hot_groups import can_colocate, split_hot_groups
from tenderlake.operators.joins import lookup_join
from tenderlake.operators.peers import with_owner_count
from tenderlake.operators.quantiles import compute_quantiles
from tenderlake.plans.curated.star import DerivedStar
from tenderlake.sources.scratch import create_local_df


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def shuffles_of(spark, dirty_dir, monkeypatch):
    """Provide a job runner that returns a function counting shuffles with all given columns."""
    session = spark.newSession()
    shuffles = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_parquet(writer, path):
        shuffles.extend(get_shuffled_columns(writer._df))
        original_parquet(writer, path)

    def run_job(job_name):
        shuffles.extend(
            get_shuffled_columns(discover_entry_points()[job_name](session, dirty_dir))
        )
        return lambda *columns: sum(shuffle.issuperset(columns) for shuffle in shuffles)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return run_job


def test_lookups_on_same_keys_shuffle_once_without_hash_column(strained_spark):
    df, first_df, second_df = (
        create_local_df(strained_spark, [("a", 1), ("b", 2)], f"key string, {name} int")
        for name in ("own", "first", "second")
    )
    shuffles = get_shuffled_columns(
        lookup_join(lookup_join(df, first_df, ["key"]), second_df, ["key"])
    )
    assert [columns for columns in shuffles if "own" in columns] == [{"key", "own"}]


def test_merge_joins_lines_and_headers_without_extra_shuffle(shuffles_of):
    count_shuffles = shuffles_of("merge_tender_lines")
    line_columns = ("lot_no", "line_amount")
    assert (
        count_shuffles(*line_columns)
        == count_shuffles(*line_columns, "tender_title")
        > 0
    )


def test_nulls_in_plain_offer_columns_are_counted_without_shuffle(shuffles_of):
    assert shuffles_of("curated_null_profile")("line_no", "offer_type") == 0


def test_offers_of_regular_products_are_not_expanded_before_shuffle(shuffles_of):
    count_shuffles = shuffles_of("market_report_build")
    assert count_shuffles("product_code", "tender_no", "supplier_id", "gid") == 0


def test_training_set_shuffles_offers_only_by_line_and_by_day(shuffles_of):
    assert shuffles_of("training_set")("offer_no", "line_no", "offered_on") == 2


def test_bid_comparison_and_outcome_lookup_share_one_shuffle(shuffles_of):
    count_shuffles = shuffles_of("supplier_features")
    assert (count_shuffles("supplier_id", "price"), count_shuffles("group_median")) == (
        1,
        0,
    )


def test_supplier_rivals_flags_outcomes_in_one_shuffle_and_pairs_bids_as_bitmasks(
    shuffles_of,
):
    count_shuffles = shuffles_of("supplier_rivals")
    assert count_shuffles("tender_no", "supplier_id", "won") == 0
    assert count_shuffles("supplier_id", "rival_id", "bits") == 1


def test_demand_panels_share_one_awards_join(shuffles_of):
    count_shuffles = shuffles_of("demand_dashboard_build")
    assert count_shuffles("tender_no", "line_no", "awarded_on") == 1


def test_supplier_dashboard_builds_catalogue_once(shuffles_of):
    assert shuffles_of("supplier_dashboard_build")("code") == 1


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_colocated_lookup_join_matches_only_equal_keys(strained_spark, how):
    lines = ["1", "01", "", "é", None, "2", "è", "10", "1"]
    keys = [(tender, line) for line in lines for tender in ("a", "b", None)]
    rows = [(*key, row_id) for row_id, key in enumerate(keys)]
    df = create_local_df(strained_spark, rows, "tender string, line string, own int")
    lookup_df = create_local_df(
        strained_spark, rows[:16], "tender string, line string, theirs int"
    )
    baseline_rows, colocated_rows = (
        sorted(
            lookup_join(df, lookup_df, ["tender", "line"], how, colocate).collect(),
            key=str,
        )
        for colocate in (False, True)
    )
    assert colocated_rows == baseline_rows


def test_owner_count_is_consistent_across_regular_and_hot_groups(strained_spark):
    bids = [("1", "a"), ("1", "a"), ("1", None), ("2", None), (None, "a")]
    bids += [("3", owner) for owner in ("a", "b", None)] * 10
    df = create_local_df(strained_spark, bids, "line string, owner string")
    counts_df = (
        with_owner_count(df, ["line"], "owner", near=True)
        .groupBy("line", "owners")
        .count()
    )
    assert sorted(counts_df.collect()) == [("1", 1, 3), ("2", 0, 1), ("3", 2, 30)]


def test_colocation_requires_combined_rows_to_fit_in_one_task(strained_spark):
    df = strained_spark.range(100).selectExpr("if(id < 50, string(id), NULL) AS key")
    assert can_colocate(["key"], df)
    assert not can_colocate(["key"], df, df)


def test_header_deduplication_reuses_line_join_shuffle(shuffles_of):
    count_shuffles = shuffles_of("supplier_features")
    assert (
        count_shuffles("offer_no", "max")
        == count_shuffles("tender_no", "line_no", "max")
        == 0
    )
    assert (
        count_shuffles("_other_offer_no")
        == count_shuffles("_other_line_no", "line_amount")
        == 0
    )


def test_winner_aggregation_reuses_bid_join_shuffle(shuffles_of):
    assert shuffles_of("profile_size_association")("_all") == 0


def test_only_nonstandard_codes_need_catalogue_lookup_for_segment(spark):
    expected_segments = {
        "4300000000000001": (43, 43),
        " 0700000000000002 ": (7, 7),
        "700000000000002": (None, 7),
        "004300000000000001": (None, 43),
        "430000000000000100000009": (None, None),
        "43": (None, None),
        None: (None, None),
    }
    codes_df = create_local_df(spark, zip(expected_segments), "product_code string")
    star = DerivedStar(spark, lambda name: codes_df)
    result_df = star.with_product(codes_df, "segment").withColumn(
        "evident", star.evident_segment()
    )
    actual_segments = {
        row.product_code: (row.evident, row.segment) for row in result_df.collect()
    }
    assert actual_segments == expected_segments


def test_quantiles_shuffle_only_keys_and_values(strained_spark):
    df = create_local_df(
        strained_spark, [("a", 1.0), ("a", 2.0)], "key string, price double"
    )
    shuffles = get_shuffled_columns(
        compute_quantiles(df, ["key"], "price", {"median": 0.5})
    )
    assert [columns for columns in shuffles if "_value" in columns] == [
        {"key", "_value"}
    ]


def test_supplier_tender_count_reuses_buyer_join_shuffle(shuffles_of):
    # One shuffle each for staged offers, staged winners, the bid comparison and the buyer join.
    assert shuffles_of("supplier_matrix")("supplier_id", "tender_no") == 4


def test_hot_group_is_detected_without_counting_every_small_group(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "if(id < 1001, -1, if(id < 2001, -2, id)) AS key"
    )
    count_dfs, original_count = [], GroupedData.count

    def spy_count(grouped_data):
        count_dfs.append(original_count(grouped_data))
        return count_dfs[-1]

    monkeypatch.setattr(GroupedData, "count", spy_count)
    regular_df, hot_df = split_hot_groups(df, ["key"], 1_000)
    assert (regular_df.count(), hot_df.count()) == (18_999, 1_001)
    assert sum(count_df.count() for count_df in count_dfs) < 1_000
