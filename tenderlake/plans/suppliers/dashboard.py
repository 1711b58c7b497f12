"""Supplier dashboard: cluster profiles and benchmarks of each supplier against its profile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tenderlake.plans.curated.star import StarSchema
from tenderlake.plans.market.competition import opportunity_map
from tenderlake.plans.suppliers import features, profiles
from tenderlake.plans.suppliers.matrix import SupplierMatrix
from tenderlake.plans.suppliers.segmentation import PROFILE_TABLE, cluster_profiles
from tenderlake.session import map_concurrently
from tenderlake.sources.published import new_release
from tenderlake.sources.scratch import materialize
from tenderlake.sources.warehouse import Warehouse

DASHBOARD_FOLDER = "supplier_dashboard"


def build_dashboard(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Publish benchmarks and four panel tables from one segmentation, and return the benchmarks."""
    star.keep(dim_products=["product_code", "segment", "segment_name"])
    matrix = SupplierMatrix.of(
        features.build_supplier_features(star, "supplier_size", "supplier_name")
    )
    published_profiles = warehouse.published(PROFILE_TABLE)
    if published_profiles is None:
        published_profiles = warehouse.publish(PROFILE_TABLE, cluster_profiles(matrix))
    assignments = published_profiles.select("supplier_id", "profile")
    members = materialize(matrix.established.join(assignments, "supplier_id"))
    table_builders = {
        "benchmarks": lambda: _build_benchmarks(members),
        "profile_summary": lambda: profiles.summarize_profiles(members),
        "profile_size_mix": lambda: profiles.compute_size_distribution(members),
        "profile_size_association": lambda: profiles.compute_size_chi_square(members),
        "market_opportunity_map": lambda: opportunity_map(star),
    }
    with new_release(star.spark, warehouse.folder(DASHBOARD_FOLDER)) as release:

        def write_table(name: str) -> DataFrame:
            return release.write(name, table_builders[name]())

        return map_concurrently(star.spark, write_table, table_builders)[0]


def _build_benchmarks(members: DataFrame) -> DataFrame:
    detail_columns = ["supplier_name", "supplier_size", "awarded_amount"]
    # Safe to broadcast: there are only four profiles and four regular supplier sizes.
    profile_counts = broadcast(members.groupBy("profile").count())
    size_distribution = broadcast(profiles.compute_size_distribution(members))
    return (
        profiles.benchmarks(members)
        .join(members.select("supplier_id", *detail_columns), "supplier_id")
        .join(profile_counts, "profile")
        .join(size_distribution, ["profile", "supplier_size"], "left")
        .select(
            "supplier_id",
            "variable",
            *detail_columns,
            "profile",
            "value",
            "percentile",
            "profile_median",
            "median_percentile",
            col("count").alias("profile_suppliers"),
            col("share_of_regular").alias("size_share"),
        )
    )
