"""Entry points that build curated tables from the staging tables in `data_dir`.

Each writes its result to `warehouse_dir`, overwriting the previous version, and reads it back.
Tables built individually are stored under their own names. Reports read only the consistent
six-table snapshot that `curated_rebuild` publishes and `star_incremental_refresh` updates.
"""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans.curated import incremental
from tenderlake.plans.curated.star import DerivedStar
from tenderlake.sources.warehouse import Export, Warehouse, open_staging


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each distinct product code with its most frequent description and its segment."""
    return _publish("dim_products", spark, data_dir, warehouse_dir)


def fact_tender_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish tender lines with their header columns, amounts in colones and `awarded` flag."""
    return _publish("fact_tender_lines", spark, data_dir, warehouse_dir)


def fact_offer_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish offer lines with comparisons to the buyer's budget and other suppliers' prices."""
    return _publish("fact_offer_lines", spark, data_dir, warehouse_dir)


def fact_award_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the winners of awarded lines, with amounts in colones."""
    return _publish("fact_award_lines", spark, data_dir, warehouse_dir)


def dim_institutions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each buyer's latest record with its count of distinct awarded suppliers."""
    return _publish("dim_institutions", spark, data_dir, warehouse_dir)


def dim_suppliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each supplier's latest record with success rate and offer, win and product counts."""
    return _publish("dim_suppliers", spark, data_dir, warehouse_dir)


def merge_tender_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest month into the tender-line fact table and return the changed lines."""
    staging = open_staging(spark, data_dir)
    period = incremental.get_latest_period(staging)
    table = incremental.get_or_create_fact_table(
        Warehouse(spark, warehouse_dir), staging, before=period
    )
    return incremental.merge_period(table, staging, period).select(
        "tender_no",
        "line_no",
        "change",
        "tender_status",
        "quantity",
        "line_amount",
        "awarded",
    )


def _publish(
    table_name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    star = DerivedStar(spark, open_staging(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish(table_name, star.table(table_name))
