"""The three dimension tables: products, buyers and suppliers."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    substring,
    trim,
    try_divide,
)

from tenderlake.functions.parsing import parse_catalogue_code
from tenderlake.operators.joins import distinct_with_match_flag, union_by_name
from tenderlake.sources.warehouse import Staging

MAX_DESCRIPTION_LENGTH = 500
CODE_SOURCES = ("stg_tender_lines", "stg_offer_lines", "stg_awards", "stg_award_lines")


def products(staging: Staging, columns: Collection[str]) -> DataFrame:
    """Return one row per 16-digit product code in staging; its first two digits are the segment."""
    raw_codes = union_by_name(
        staging(name).select("product_code") for name in CODE_SOURCES
    )
    codes = raw_codes.select(parse_catalogue_code("product_code").alias("code"))
    # With `distinct`, the null filter would be pushed down to the scans, parsing every code twice.
    df = (
        codes.groupBy("code")
        .agg(F.max("code").alias("product_code"))
        .drop("code")
        .dropna()
    )
    if "description" in columns:
        df = df.join(
            _get_most_frequent_descriptions(staging("stg_tender_lines")),
            "product_code",
            "left",
        )
    df = df.withColumn("segment", expr(f"CAST(product_code DIV {10**14} AS INT)"))
    if "segment_name" in columns:
        # Safe to broadcast: segment codes are unique and have two digits, so at most 100 rows.
        segment_names = staging("segment_names").select(
            col("segment_code").try_cast("int").alias("segment"), "segment_name"
        )
        df = df.join(broadcast(segment_names), "segment", "left")
    return df


def with_awarded_suppliers(institutions: DataFrame, awards: DataFrame) -> DataFrame:
    """Add `awarded_suppliers`, the all-time count of distinct suppliers awarded by each buyer."""
    counts = awards.groupBy("institution_id").agg(
        count_distinct("supplier_id").alias("awarded_suppliers")
    )
    return institutions.join(counts, "institution_id", "left").fillna(
        0, "awarded_suppliers"
    )


def with_track_record(
    suppliers: DataFrame, offers: DataFrame, awards: DataFrame
) -> DataFrame:
    """Add each supplier's all-time offer count, win count, success rate and distinct product count.

    These metrics reflect the supplier's current state. They would leak future data into the
    features of past offers, so the award model uses the point-in-time history instead.
    """
    offer_key = ["offer_no", "supplier_id"]
    offer_counts = (
        distinct_with_match_flag(offers.select(*offer_key), awards, offer_key, "won")
        .groupBy("supplier_id")
        .agg(count("*").alias("offers_made"), count_if("won").alias("offers_won"))
    )
    product_counts = offers.groupBy("supplier_id").agg(
        count_distinct("product_code").alias("products_offered")
    )
    return (
        suppliers.join(offer_counts, "supplier_id", "left")
        .join(product_counts, "supplier_id", "left")
        .withColumn("success_rate", try_divide("offers_won", "offers_made"))
        .fillna(0, ["offers_made", "offers_won", "products_offered"])
    )


def _get_most_frequent_descriptions(lines: DataFrame) -> DataFrame:
    """Return the most frequent description per product code, breaking ties by ascending text."""
    descriptions = lines.select(
        parse_catalogue_code("product_code").alias("product_code"),
        trim("description").alias("text"),
    )
    counts = (
        descriptions.filter(col("text") != "").groupBy("product_code", "text").count()
    )
    most_frequent = F.min(struct(-col("count"), "text"))["text"]
    return counts.groupBy("product_code").agg(
        substring(most_frequent, 1, MAX_DESCRIPTION_LENGTH).alias("description")
    )
