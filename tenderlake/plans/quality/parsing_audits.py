"""Monthly audits of date and number parsing in the staging tables.

Unparseable values silently become null in the star schema, so only these audits reveal a source
format change. Each table is scanned once for all its audited columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tenderlake.functions.parsing import (
    parse_day_first_date,
    read_number,
    parse_year_first_date,
)
from tenderlake.operators.joins import union_by_name
from tenderlake.sources.schemas import DATE_COLUMNS, NUMBER_COLUMNS, SOURCES
from tenderlake.sources.warehouse import Staging

_GROUP_KEYS = ("table_name", "column_name", "period")


def audit_date_formats(staging: Staging) -> DataFrame:
    """Report value counts by format and the parsed date range, per date column and period."""
    parsed = _unpivot_audited_columns(staging, DATE_COLUMNS).withColumns(
        {
            "year_first": parse_year_first_date("text"),
            "day_first": parse_day_first_date("text"),
        }
    )
    parsed_date = coalesce("year_first", "day_first")
    return parsed.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("row_count"),
        (count("*") - count("text")).alias("nulls"),
        count("year_first").alias("year_first"),
        count("day_first").alias("day_first"),
        (count("text") - count(parsed_date)).alias("unreadable"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )


def audit_number_formats(staging: Staging) -> DataFrame:
    """Report null, unparseable and non-positive counts and min/max per numeric column and period."""
    parsed = _unpivot_audited_columns(staging, NUMBER_COLUMNS).withColumn(
        "number", read_number("text")
    )
    return parsed.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("row_count"),
        (count("*") - count("text")).alias("nulls"),
        (count("text") - count("number")).alias("unreadable"),
        count_if(col("number") <= 0).alias("not_positive"),
        count_if(col("number") > 0).alias("positive"),
        F.min("number").alias("smallest"),
        F.max("number").alias("largest"),
    )


def _unpivot_audited_columns(
    staging: Staging, audited_columns: Collection[str]
) -> DataFrame:
    return union_by_name(
        staging(table)
        .unpivot("period", columns, "column_name", "text")
        .withColumn("table_name", lit(table))
        for table, source in SOURCES.items()
        if (columns := [name for name in source.columns if name in audited_columns])
    )
