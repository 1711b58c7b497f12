"""Star schema audits: null counts, currencies, referential integrity and offer coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_format,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tenderlake.functions.calendar import DECISION_DAYS
from tenderlake.functions.money import AMOUNT_COLUMNS, reportable
from tenderlake.operators.joins import null_safe_join, with_match_flag, union_by_name
from tenderlake.operators.quantiles import compute_day_quantiles, compute_quantiles
from tenderlake.plans.curated.star import COLUMNS, FACTS, BASE_OFFER_COLUMNS, StarSchema
from tenderlake.sources.schemas import AWARD_LINE, TENDER_LINE


def null_profile(star: StarSchema) -> DataFrame:
    """Report the data type and null count of every column in the six tables."""
    star.keep(**{name: COLUMNS[name] for name in FACTS})
    # Profile the base offer columns separately to keep them out of the offer comparison shuffle.
    comparison_columns = [
        name for name in COLUMNS["fact_offer_lines"] if name not in BASE_OFFER_COLUMNS
    ]
    column_groups = {name: [columns] for name, columns in COLUMNS.items()}
    column_groups["fact_offer_lines"] = [BASE_OFFER_COLUMNS, comparison_columns]
    return union_by_name(
        _count_nulls(name, star.table(name, *group))
        for name in column_groups
        for group in column_groups[name]
    )


def audit_currency_rules(star: StarSchema) -> DataFrame:
    """Compare stored and reportable amounts per fact table and currency."""
    star.keep(**dict.fromkeys(FACTS, AMOUNT_COLUMNS))
    lines = union_by_name(
        star.table(name, *AMOUNT_COLUMNS).withColumn("table_name", lit(name))
        for name in FACTS
    )
    group_keys = ["table_name", "currency"]
    totals = lines.groupBy(*group_keys).agg(
        count("*").alias("lines"),
        (count("*") - count_if(col("fx_rate") > 0)).alias("without_rate"),
        F.sum("line_amount").alias("stored_total"),
        count(reportable("line_amount")).alias("reportable_lines"),
        F.sum(reportable("line_amount")).alias("reportable_total"),
    )
    median_rates = compute_quantiles(lines, group_keys, "fx_rate", {"median_rate": 0.5})
    row_counts = broadcast(
        lines.groupBy("table_name").agg(count("*").alias("all_lines"))
    )
    return null_safe_join(
        totals.join(row_counts, "table_name"), median_rates, group_keys
    ).select(
        *group_keys,
        "lines",
        (col("lines") / col("all_lines")).alias("line_share"),
        "without_rate",
        "median_rate",
        "stored_total",
        "reportable_lines",
        "reportable_total",
    )


def audit_referential_integrity(star: StarSchema) -> DataFrame:
    """Count unmatched rows for each of seven relationships between the tables."""
    star.keep(
        fact_tender_lines=[*TENDER_LINE, "institution_id", "product_code", "awarded"],
        fact_offer_lines=[*AWARD_LINE, "supplier_id"],
        fact_award_lines=AWARD_LINE,
    )
    lines = star.tender_lines(*TENDER_LINE, "institution_id", "product_code", "awarded")
    offers = star.offer_lines(*AWARD_LINE, "supplier_id")
    awards = star.award_lines(*AWARD_LINE)
    buyers = star.table("dim_institutions", "institution_id")
    suppliers = star.table("dim_suppliers", "supplier_id")

    line_flags = with_match_flag(lines, buyers, ["institution_id"], "tender_buyer")
    line_flags = with_match_flag(line_flags, awards, TENDER_LINE, "has_award")
    line_flags = star.with_product(line_flags, "segment").select(
        "tender_buyer",
        col("segment").isNotNull().alias("tender_product"),
        when(col("awarded"), col("has_award")).alias("flag_award"),
    )
    offer_flags = with_match_flag(offers, lines, TENDER_LINE, "offer_tender_line")
    offer_flags = with_match_flag(
        offer_flags, suppliers, ["supplier_id"], "offer_supplier"
    )
    award_flags = with_match_flag(awards, lines, TENDER_LINE, "award_tender_line")
    award_flags = with_match_flag(award_flags, offers, AWARD_LINE, "award_offer")
    return union_by_name(
        _count_unmatched(match_flags)
        for match_flags in (
            line_flags,
            offer_flags.drop(*offers.columns),
            award_flags.drop(*AWARD_LINE),
        )
    )


def compute_offer_coverage(star: StarSchema) -> DataFrame:
    """Compute the share of tenders with at least one recorded offer per publication month."""
    tenders = star.tender_lines("tender_no", "published_on").distinct()
    monthly_counts = (
        with_match_flag(
            tenders, star.offer_lines("tender_no"), ["tender_no"], "has_offers"
        )
        .groupBy(date_format("published_on", "yyyy-MM").alias("month"))
        .agg(count("*").alias("tenders"), count_if("has_offers").alias("with_offers"))
    )
    # The unpartitioned window holds only one row per calendar month.
    global_window = Window.partitionBy()
    overall_coverage = F.sum("with_offers").over(global_window) / F.sum("tenders").over(
        global_window
    )
    return monthly_counts.withColumns(
        {
            "coverage": col("with_offers") / col("tenders"),
            "overall_coverage": overall_coverage,
        }
    )


def compute_decision_lag(star: StarSchema) -> DataFrame:
    """Compute quantiles of the number of days between a winning offer and its award."""
    winning_offers = star.award_lines(*AWARD_LINE, "awarded_on").join(
        star.offer_lines(*AWARD_LINE, "offered_on"), list(AWARD_LINE)
    )
    lag_counts = winning_offers.groupBy(
        datediff("awarded_on", "offered_on").alias("days")
    ).count()
    late_count = F.sum(when(col("days") > DECISION_DAYS, col("count")).otherwise(0))
    return compute_day_quantiles(
        lag_counts.filter(col("days") >= 0),
        [],
        {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99},
        (late_count / F.sum("count")).alias(f"share_over_{DECISION_DAYS}"),
    ).withColumnRenamed("count", "awards")


def _count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(len(COLUMNS[table_name])).alias("column_count"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        )
        for column, data_type in df.dtypes
    ]
    counts = df.agg(array(*column_stats).alias("columns"))
    return counts.select(lit(table_name).alias("table_name"), inline("columns"))


def _count_unmatched(match_flags: DataFrame) -> DataFrame:
    """Return one row of checked and unmatched counts per flag column, ignoring null flags."""
    checks = [
        struct(
            lit(name).alias("check_name"),
            count(name).alias("checked"),
            count_if(~col(name)).alias("unmatched"),
        )
        for name in match_flags.columns
    ]
    counts = match_flags.agg(array(*checks).alias("checks")).select(inline("checks"))
    return counts.withColumn("share", try_divide("unmatched", "checked"))
