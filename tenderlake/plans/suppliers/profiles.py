"""Summary statistics and quality metrics for a supplier segmentation.

All functions take `members`: the established suppliers of a `SupplierMatrix` with one of the four
profiles each. Summaries per profile and variable therefore have a few dozen rows at most.
"""

import math

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.stat import Statistics
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tenderlake.operators.cluster_validity import (
    CELLS_PER_CLUSTER,
    adjusted_rand,
    compute_compactness,
    with_silhouette,
)
from tenderlake.operators.joins import lookup_join
from tenderlake.operators.ordering import with_running_totals, share_of_total
from tenderlake.operators.quantiles import compute_quantiles
from tenderlake.plans.suppliers.matrix import DIMENSIONS, VARIABLES, explode_variables
from tenderlake.plans.suppliers.segmentation import (
    PROFILES,
    assign_profiles,
    compute_profile_centroids,
)
from tenderlake.sources.schemas import SUPPLIER_SIZES
from tenderlake.sources.scratch import materialize, create_local_df

BOX_PLOT_VARIABLES = ("success", "rivals", "lines", "ticket")
# These are plotted on a log axis, so only positive values are included.
LOG_AXIS_VARIABLES = ("lines", "ticket")
BENCHMARK_VARIABLES = tuple(name for name in VARIABLES if name != "price")
WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
_GROUP_KEYS = ["profile", "variable"]


def summarize_profiles(members: DataFrame) -> DataFrame:
    """Return each profile's supplier count, variable medians and share of the awarded amount."""
    medians = (
        compute_quantiles(
            explode_variables(members, "raw"), _GROUP_KEYS, "raw", {"median": 0.5}
        )
        .groupBy("profile")
        .pivot("variable", list(VARIABLES))
        .agg(F.max("median"))
    )
    totals = members.groupBy("profile").agg(
        F.count("*").alias("suppliers"), F.sum("awarded_amount").alias("awarded_amount")
    )
    return totals.join(medians, "profile").select(
        "profile",
        array_position(lit(list(PROFILES)), col("profile"))
        .cast("int")
        .alias("position"),
        "suppliers",
        *(col(name).alias(f"median_{name}") for name in VARIABLES),
        "awarded_amount",
        share_of_total("awarded_amount").alias("amount_share"),
    )


def compute_mean_z_scores(members: DataFrame) -> DataFrame:
    """Compute the mean z-score and mean transformed value per profile and variable."""
    return (
        explode_variables(members, "z", "transformed")
        .groupBy(*_GROUP_KEYS)
        .agg(avg("z").alias("mean_z"), avg("transformed").alias("centre"))
    )


def compute_box_statistics(members: DataFrame) -> DataFrame:
    """Compute quartiles and whiskers per profile and variable.

    Groups in which fewer than half of the values can be plotted are omitted.
    """
    is_plottable = ~col("variable").isin(*LOG_AXIS_VARIABLES) | (col("raw") > 0)
    values = (
        explode_variables(members, "raw")
        .filter(col("variable").isin(*BOX_PLOT_VARIABLES))
        .select(*_GROUP_KEYS, when(is_plottable, col("raw")).alias("value"))
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    inlier_value = when(value.between(q1 - fence_offset, q3 + fence_offset), value)
    return (
        values.join(
            broadcast(compute_quantiles(values, _GROUP_KEYS, "value", quartiles)),
            _GROUP_KEYS,
        )
        .groupBy(*_GROUP_KEYS, *quartiles)
        .agg(
            F.count("*").alias("members"),
            F.count("value").alias("suppliers"),
            least(F.min(inlier_value), q1).alias("low_whisker"),
            greatest(F.max(inlier_value), q3).alias("high_whisker"),
        )
        .filter(2 * col("suppliers") >= col("members"))
        .select(*_GROUP_KEYS, "suppliers", "low_whisker", *quartiles, "high_whisker")
    )


def benchmarks(members: DataFrame) -> DataFrame:
    """Return each supplier's values and profile medians, with percentiles across all members."""
    values = (
        explode_variables(members, "raw")
        .filter(col("variable").isin(*BENCHMARK_VARIABLES))
        .select("supplier_id", *_GROUP_KEYS, col("raw").alias("value"))
    )
    value_counts = values.groupBy("variable", "value").count()
    percentiles = with_running_totals(
        value_counts, ["variable"], ["value"], ["count"]
    ).select(
        "variable",
        "value",
        (col("count_through") / col("count_total")).alias("percentile"),
    )
    medians = compute_quantiles(values, _GROUP_KEYS, "value", {"profile_median": 0.5})
    count_up_to_median = count_if(col("value") <= col("profile_median"))
    median_percentiles = (
        values.drop("profile")
        .join(broadcast(medians), "variable")
        .groupBy(*_GROUP_KEYS, "profile_median")
        .agg((count_up_to_median / F.count("*")).alias("median_percentile"))
    )
    return (
        lookup_join(values, percentiles, ["variable", "value"], "inner")
        .join(broadcast(median_percentiles), _GROUP_KEYS)
        .select(
            "supplier_id",
            "variable",
            "profile",
            "value",
            "profile_median",
            "percentile",
            "median_percentile",
        )
    )


def compute_size_distribution(members: DataFrame) -> DataFrame:
    """Compute supplier counts and shares per profile for each size in `SUPPLIER_SIZES`."""
    size = col("supplier_size")
    counts = [
        struct(
            lit(name).alias("supplier_size"), count_if(size == name).alias("suppliers")
        )
        for name in SUPPLIER_SIZES
    ]
    return (
        members.filter(size.isNotNull())
        .groupBy("profile")
        .agg(
            array(*counts).alias("sizes"),
            F.count("*").alias("known"),
            count_if(size.isin(*SUPPLIER_SIZES)).alias("regular"),
        )
        .select("*", inline("sizes"))
        .select(
            "profile",
            "supplier_size",
            "suppliers",
            try_divide("suppliers", "known").alias("share_of_known"),
            try_divide("suppliers", "regular").alias("share_of_regular"),
        )
    )


def compute_size_chi_square(members: DataFrame) -> DataFrame:
    """Return one row with Pearson's chi-square independence test of profile and company size."""
    size_counts = (
        members.filter(col("supplier_size").isin(*SUPPLIER_SIZES))
        .groupBy("profile")
        .agg(*(count_if(col("supplier_size") == name) for name in SUPPLIER_SIZES))
        .drop("profile")
    )
    crosstab = np.reshape(
        [tuple(row) for row in size_counts.collect()], (-1, len(SUPPLIER_SIZES))
    )
    crosstab, supplier_count = crosstab[:, crosstab.any(axis=0)], int(crosstab.sum())
    stats = [None] * 4
    if min(crosstab.shape) >= 2:
        result = Statistics.chiSqTest(
            Matrices.dense(*crosstab.shape, crosstab.ravel(order="F"))
        )
        cramers_v = math.sqrt(
            result.statistic / (supplier_count * (min(crosstab.shape) - 1))
        )
        stats = [result.statistic, result.degreesOfFreedom, result.pValue, cramers_v]
    schema = "suppliers bigint, chi_square double, degrees int, p_value double, cramers_v double"
    return create_local_df(members.sparkSession, [(supplier_count, *stats)], schema)


def compute_quality_scores(members: DataFrame) -> DataFrame:
    """Return one row of cluster quality metrics, or no rows with fewer than two profiles."""
    centroids = compute_profile_centroids(members)
    rows = []
    if len(centroids) >= 2:
        reassigned = assign_profiles(
            members.withColumnRenamed("profile", "given"), centroids
        )
        contingency = reassigned.groupBy("given", "profile").count().collect()
        ari = adjusted_rand(
            {(label, predicted): count for label, predicted, count in contingency}
        )
        rows.append(
            (*compute_compactness(_with_cluster_columns(members), DIMENSIONS)[0], ari)
        )
    schema = (
        "profiles int, smallest_group bigint, inertia double, davies_bouldin double, "
        "adjusted_rand double"
    )
    return create_local_df(members.sparkSession, rows, schema)


def compute_profile_silhouettes(
    members: DataFrame, resolution: int = CELLS_PER_CLUSTER
) -> DataFrame:
    """Return each supplier's silhouette score, or no rows with fewer than two profiles."""
    if len(compute_profile_centroids(members)) >= 2:
        scored = with_silhouette(
            _with_cluster_columns(members), "supplier_id", DIMENSIONS, resolution
        )
    else:
        scored = members.withColumn("silhouette", lit(0.0)).limit(0)
    scored = materialize(scored.select("supplier_id", "profile", "silhouette"))
    profile_stats = scored.groupBy("profile").agg(
        avg("silhouette").alias("profile_mean"),
        (count_if(col("silhouette") < 0) / F.count("*")).alias("negative_share"),
    )
    return scored.join(broadcast(profile_stats), "profile").select(
        *scored.columns, *profile_stats.columns[1:]
    )


def _with_cluster_columns(members: DataFrame) -> DataFrame:
    return members.withColumns({"grouping": lit(0), "group": col("profile")})
