"""Test the regular and hot-key paths of the skew-safe operators against brute-force results."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tenderlake.operators import hot_groups
from tenderlake.operators.joins import (
    null_safe_join,
    lookup_join,
    with_match_flag,
    distinct_with_match_flag,
)
from tenderlake.operators.latest import get_latest_records
from tenderlake.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    top_per_group,
)
from tenderlake.operators.peers import (
    with_membership_flags,
    with_group_median,
    with_peer_median,
)
from tenderlake.operators.quantiles import compute_quantiles
from tenderlake.session import configure
from tenderlake.sources.scratch import create_local_df
from tests.compare import assert_same_rows

SCHEMA = "id bigint, key string, owner string, value double"
QUANTILE_LEVELS = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}


def _rows():
    rng = random.Random(3)
    values = [None, 0.0, -0.0, 1.0, 1.0, 1.0, -4.5, 1e-300, 1e300]
    rows = [
        (
            rng.choice(["hot"] * 12 + [None] * 3 + [f"k{i}" for i in range(30)]),
            rng.choice(["big", "big", "big", None, "a", "b", "c", "d"]),
            rng.choice([*values, rng.uniform(-5, 50), rng.uniform(-5, 50)]),
        )
        for _ in range(400)
    ]
    rows += [("narrow", f"o{i % 9}", 1 + i * 1e-7) for i in range(60)]
    rows += [("monopoly", "big", float(i)) for i in range(20)]
    rows += [("unpriced", "a", None), ("single", "a", 3.0)]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


ROWS = _rows()


@pytest.fixture(params=["spark", "strained_spark"])
def rows(request):
    return create_local_df(request.getfixturevalue(request.param), ROWS, SCHEMA)


def median(values):
    non_null = [value for value in values if value is not None]
    return statistics.median(non_null) if non_null else None


@pytest.mark.parametrize("keys", [["key"], []])
def test_quantiles_are_exact(rows, keys):
    groups = {}
    for _, key, _, value in ROWS:
        if value is not None:
            groups.setdefault((key,) * len(keys), []).append(value)
    expected = [
        (
            *key,
            len(values),
            *np.quantile(values, list(QUANTILE_LEVELS.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_quantiles(rows, keys, "value", QUANTILE_LEVELS).collect(), expected
    )


def test_peer_median_excludes_all_rows_with_same_owner(rows):
    expected = []
    for row_id, key, owner, value in ROWS:
        group = [row for row in ROWS if key and row[1] == key and row[2]]
        peer_values = [
            row[3] for row in group if row[2] != owner and owner and value is not None
        ]
        expected.append(
            (row_id, key and len({row[2] for row in group}), median(peer_values))
        )
    result_df = with_peer_median(rows, ["key"], "owner", "value")
    assert_same_rows(
        result_df.select("id", "owners", "rival_median").collect(), expected
    )


def test_group_median_includes_current_row(rows):
    expected = []
    for row_id, key, _, _ in ROWS:
        values = [row[3] for row in ROWS if key and row[1] == key]
        expected.append((row_id, len(values) or None, median(values)))
    result_df = with_group_median(rows, ["key"], "value")
    assert_same_rows(
        result_df.select("id", "group_rows", "group_median").collect(), expected
    )


def test_membership_flags_are_set_in_regular_and_hot_groups(rows):
    member_pairs = [row[1:3] for row in ROWS if row[0] % 3 == 0 and row[1]]
    expected = [
        (
            row_id,
            bool(owner) and (key, owner) in member_pairs,
            key in dict(member_pairs),
        )
        for row_id, key, owner, _ in ROWS
    ]
    members_df = rows.filter("id % 3 = 0").select("key", "owner")
    result_df = with_membership_flags(rows, members_df, ["key"], "member", "known")
    assert_same_rows(result_df.select("id", "member", "known").collect(), expected)


def test_row_numbers_are_contiguous_across_partitions(rows):
    expected = []
    for row_id, key, _, _ in ROWS:
        group = [row[0] for row in ROWS if row[1] == key]
        expected.append(
            (row_id, sum(other_id >= row_id for other_id in group), len(group))
        )
    result_df = with_row_numbers(rows, ["key"], [desc("id")])
    assert_same_rows(
        result_df.select("id", "position", "group_rows").collect(), expected
    )


def test_running_totals_accumulate_across_partitions(rows):
    total = sum(range(len(ROWS)))
    expected = [
        (row_id, row_id * (row_id + 1) // 2, total) for row_id in range(len(ROWS))
    ]
    assert_same_rows(
        with_running_totals(rows.select("id"), [], ["id"], ["id"]).collect(), expected
    )


def test_split_hot_groups_falls_back_to_join_above_list_limit(
    strained_spark, monkeypatch
):
    df = create_local_df(strained_spark, ROWS, SCHEMA)
    split_by_list = hot_groups.split_hot_groups(df, ["key"])
    monkeypatch.setattr(hot_groups, "MAX_LISTED_GROUPS", 1)
    split_by_join = hot_groups.split_hot_groups(df, ["key"])
    assert {"hot", None} <= {row.key for row in split_by_join[1].collect()}
    for list_df, join_df in zip(split_by_list, split_by_join, strict=True):
        assert_same_rows(list_df.collect(), join_df.collect())


def test_latest_records_rank_by_period_then_columns_with_nulls_lowest(spark):
    versions = [
        ("a", "z", "z", "202501"),
        ("a", None, None, "202502"),
        ("b", None, "z", "202501"),
        ("b", "10", "y", "202501"),
        ("b", "2", "x", "202501"),
        (None, "1", "1", "202501"),
        (None, "1", "2", "202501"),
    ]
    df = create_local_df(
        spark, versions, "key string, first string, second string, period string"
    )
    expected = [("a", None, None), ("b", "2", "x"), (None, "1", "2")]
    assert_same_rows(get_latest_records(df, ["key"]).drop("period").collect(), expected)
    assert_same_rows(
        get_latest_records(df, ["key"], ["first"]).collect(),
        [row[:2] for row in expected],
    )


def test_null_keys_match_in_null_safe_join_but_not_in_match_flag(spark):
    left = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    right = create_local_df(spark, [("a", 1), (None, 2)], "key string, found int")
    assert dict(with_match_flag(left, right, ["key"], "flag").collect()) == {
        "a": 1,
        "b": 0,
        None: 0,
    }
    assert dict(null_safe_join(left, right, ["key"]).collect()) == {
        "a": 1,
        "b": None,
        None: 2,
    }


def test_lookup_against_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = configure(session).range(0, 90_000, numPartitions=8)
    df = ids_df.withColumn("key", when(col("id") % 3 == 0, 0).otherwise(col("id")))
    totals_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), F.sum("id")
    )
    assert totals_df.collect()[0][0] == 30_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_latest_records_with_headers_use_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = configure(session).range(0, 90_000, numPartitions=8)
    df = ids_df.selectExpr(
        "id DIV 2 AS line", "IF(line % 3 = 0, 0, line) AS key", "id AS period"
    )
    lines_df = get_latest_records(
        df, ["key", "line"], headers=df.groupBy("key").count()
    )
    totals_df = lines_df.agg(count("*"), F.max("count"), F.sum("period"))
    assert totals_df.collect() == [(45_000, 30_000, 45_000**2)]
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_single_shuffle_match_flags_do_not_match_nulls_or_add_keys(spark, capsys):
    schema = "key string, value int, period string"
    versions = [
        ("a", 1, "202601"),
        ("a", 1, "202602"),
        ("b", None, "202601"),
        (None, 3, "202601"),
    ]
    df = create_local_df(spark, versions, schema)
    lookup_df = create_local_df(spark, [("a",), ("a",), ("c",), (None,)], "key string")
    expected = [("a", 1, True), ("b", None, False), (None, 3, False)]
    for flagged_df in (
        distinct_with_match_flag(df.drop("period"), lookup_df, ["key"], "flag"),
        get_latest_records(df, ["key"], ["value"], flag=lookup_df),
    ):
        flagged_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert_same_rows(flagged_df.collect(), expected)
    assert dict(get_latest_records(df, ["key"], [], flag=lookup_df).collect()) == {
        "a": 1,
        "b": 0,
        None: 0,
    }
