"""Entry points for the data quality audits. `data_dir` is an export or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans.curated.star import open_star
from tenderlake.plans.quality import parsing_audits, star_audits
from tenderlake.sources.warehouse import open_staging


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats used each month and the number of values that fail to parse."""
    return parsing_audits.audit_date_formats(open_staging(spark, data_dir))


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and non-positive amounts, quantities and rates per month."""
    return parsing_audits.audit_number_formats(open_staging(spark, data_dir))


def currency_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and reportable amounts per fact table and currency."""
    return star_audits.audit_currency_rules(open_star(spark, data_dir))


def curated_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each curated column's type and null count. A spike in nulls indicates format drift."""
    return star_audits.null_profile(open_star(spark, data_dir))


def link_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations, such as awards without a recorded offer."""
    return star_audits.audit_referential_integrity(open_star(spark, data_dir))


def offer_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tenders with offers per month, to distinguish missing data from a lack of bidders."""
    return star_audits.compute_offer_coverage(open_star(spark, data_dir))


def decision_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer-to-award lag quantiles, the basis for the 90-day abandoned tender threshold."""
    return star_audits.compute_decision_lag(open_star(spark, data_dir))
