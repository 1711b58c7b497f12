"""Entry points of the supplier analysis. `data_dir` is an export or a warehouse.

Profile reports use rule-based profiles unless `profiles_dir` points to a warehouse in which
`supplier_segmentation` has published its clusters. Silhouette scores are exact for clusters of up
to `resolution` members; in larger clusters, all members are aggregated into that many cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from tenderlake.operators.cluster_validity import CELLS_PER_CLUSTER
from tenderlake.plans.curated.star import filter_by_supplier, open_star
from tenderlake.plans.suppliers import (
    diagnostics,
    features,
    profiles,
    rivals,
    segmentation,
)
from tenderlake.plans.suppliers.dashboard import build_dashboard
from tenderlake.plans.suppliers.matrix import SupplierMatrix, explode_variables
from tenderlake.sources.scratch import materialize
from tenderlake.sources.warehouse import Warehouse


def supplier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidder's volume, breadth, success, competition, pricing and awarded amount."""
    star = open_star(spark, data_dir)
    return features.build_supplier_features(
        star, "supplier_size", "supplier_type", "geo_zone"
    )


def supplier_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the numeric supplier features, to show their long tails."""
    return features.summarize_measures(
        features.build_supplier_features(open_star(spark, data_dir))
    )


def supplier_population_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers that have enough history to be segmented with occasional suppliers."""
    return features.summarize_population_split(
        features.compute_bidding_volume(open_star(spark, data_dir))
    )


def supplier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each established supplier's raw, transformed and scaled clustering variables."""
    array_cols = ("raw", "transformed", "z")
    values = explode_variables(_build_matrix(spark, data_dir).established, *array_cols)
    return values.select("supplier_id", "variable", *array_cols)


def supplier_variable_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of the clustering variables before and after the log transforms."""
    return diagnostics.compute_skewness(_build_matrix(spark, data_dir))


def supplier_variable_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the clustering variables, to identify redundant ones."""
    return diagnostics.compute_correlations(_build_matrix(spark, data_dir))


def supplier_variable_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the four long-tailed variables before and after the log transform."""
    return diagnostics.compute_histograms(_build_matrix(spark, data_dir))


def supplier_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the first two principal components of supplier behaviour."""
    return diagnostics.compute_pca_loadings(_build_matrix(spark, data_dir))


def supplier_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each established supplier onto the first two principal components."""
    return diagnostics.compute_pca_projection(_build_matrix(spark, data_dir))


def supplier_segmentation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the established suppliers into four named profiles and publish the table."""
    profiles_df = segmentation.cluster_profiles(
        _build_matrix(spark, data_dir, "supplier_size")
    )
    return Warehouse(spark, warehouse_dir).publish(
        segmentation.PROFILE_TABLE, profiles_df
    )


def cluster_count_selection(
    spark: SparkSession, data_dir: str, resolution: int = CELLS_PER_CLUSTER
) -> DataFrame:
    """Compare k = 2 to 8 by inertia, silhouette, Davies-Bouldin index and stability."""
    return segmentation.compare_cluster_counts(
        _build_matrix(spark, data_dir), resolution
    )


def assign_new_suppliers(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Assign suppliers with little history to the nearest profile, without reclustering."""
    matrix = _build_matrix(spark, data_dir)
    centroids = segmentation.compute_profile_centroids(
        _with_profile(matrix, profiles_dir)
    )
    assigned = segmentation.assign_profiles(matrix.newcomers, centroids)
    return assigned.select("supplier_id", "profile", "distance")


def refine_supplier_profiles(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Update a segmentation on current data, reassigning suppliers until convergence."""
    return segmentation.refine_profiles(
        _load_profile_members(spark, data_dir, profiles_dir)
    )


def supplier_silhouette(
    spark: SparkSession,
    data_dir: str,
    profiles_dir: str | None = None,
    resolution: int = CELLS_PER_CLUSTER,
) -> DataFrame:
    """Return supplier silhouette scores, with the mean and share of negative scores per profile."""
    return profiles.compute_profile_silhouettes(
        _load_profile_members(spark, data_dir, profiles_dir), resolution
    )


def profile_quality_scores(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Score a segmentation's compactness and its agreement with nearest-centroid assignment."""
    return profiles.compute_quality_scores(
        _load_profile_members(spark, data_dir, profiles_dir)
    )


def profile_summary(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Return each profile's supplier count, variable medians and share of the awarded amount."""
    return profiles.summarize_profiles(
        _load_profile_members(spark, data_dir, profiles_dir)
    )


def profile_z_means(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Return the mean z-score per profile and variable."""
    return profiles.compute_mean_z_scores(
        _load_profile_members(spark, data_dir, profiles_dir)
    )


def profile_size_mix(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Return the company size distribution within each profile, as counts and shares."""
    return profiles.compute_size_distribution(
        _load_profile_members(spark, data_dir, profiles_dir, "supplier_size")
    )


def profile_size_association(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Test the association of company size and profile: chi-square, p-value and Cramer's V."""
    return profiles.compute_size_chi_square(
        _load_profile_members(spark, data_dir, profiles_dir, "supplier_size")
    )


def profile_box_statistics(
    spark: SparkSession, data_dir: str, profiles_dir: str | None = None
) -> DataFrame:
    """Return quartiles and whiskers of four key variables, to show how much profiles overlap."""
    return profiles.compute_box_statistics(
        _load_profile_members(spark, data_dir, profiles_dir)
    )


def supplier_vs_profile(
    spark: SparkSession,
    data_dir: str,
    profiles_dir: str | None = None,
    supplier_id: str | None = None,
) -> DataFrame:
    """Compare one or all established suppliers with profile medians, by value and percentile."""
    return filter_by_supplier(
        profiles.benchmarks(_load_profile_members(spark, data_dir, profiles_dir)),
        supplier_id,
    )


def supplier_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    supplier_id: str | None = None,
) -> DataFrame:
    """Publish the supplier dashboard and return the benchmarks for one or all suppliers.

    Reuses the warehouse's profiles, and runs clustering first only if there are none.
    """
    benchmarks = build_dashboard(
        open_star(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return filter_by_supplier(benchmarks, supplier_id)


def supplier_rivals(
    spark: SparkSession, data_dir: str, supplier_id: str | None = None
) -> DataFrame:
    """Return the top ten rivals by shared lines, with win counts, for one or all suppliers."""
    return filter_by_supplier(
        rivals.get_top_rivals(open_star(spark, data_dir)), supplier_id
    )


def _build_matrix(
    spark: SparkSession, data_dir: str, *registry_cols: str
) -> SupplierMatrix:
    return SupplierMatrix.of(
        features.build_supplier_features(open_star(spark, data_dir), *registry_cols)
    )


def _load_profile_members(
    spark: SparkSession, data_dir: str, profiles_dir: str | None, *registry_cols: str
) -> DataFrame:
    return _with_profile(_build_matrix(spark, data_dir, *registry_cols), profiles_dir)


def _with_profile(matrix: SupplierMatrix, profiles_dir: str | None) -> DataFrame:
    suppliers = matrix.established
    if profiles_dir is None:
        return suppliers.withColumn("profile", segmentation.rule_based_profile())
    published = Warehouse(suppliers.sparkSession, profiles_dir).read(
        segmentation.PROFILE_TABLE
    )
    return materialize(
        suppliers.join(published.select("supplier_id", "profile"), "supplier_id")
    )
