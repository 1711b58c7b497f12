"""The exploratory market report: five complete, ranked tables and four summaries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from tenderlake.operators.joins import union_by_name
from tenderlake.operators.ordering import with_row_numbers
from tenderlake.plans.curated.star import COLUMNS, FACTS, StarSchema
from tenderlake.plans.market import overview, supply
from tenderlake.plans.quality.star_audits import null_profile
from tenderlake.session import map_concurrently
from tenderlake.sources.published import new_release
from tenderlake.sources.warehouse import Warehouse

REPORT_FOLDER = "market_report"


class RankingSpec(NamedTuple):
    """Source columns for a report entry's item and total, and its optional label and suppliers."""

    item: str
    total: str
    label: str = "NULL"
    suppliers: str = "NULL"


RANKINGS = {
    "buyers": RankingSpec("institution_id", "tenders", "institution_name", "suppliers"),
    "products": RankingSpec("product_code", "offers", "label", "suppliers"),
    "segments": RankingSpec("segment", "offers", "segment_name", "suppliers"),
    "supplier_size": RankingSpec("category", "row_count"),
    "procedure_type": RankingSpec("category", "row_count"),
}
SUMMARIES = {
    "curated_null_profile": null_profile,
    "market_overview": overview.totals,
    "offer_size_statistics": overview.offer_sizes,
    "product_popularity_buckets": supply.popularity_buckets,
}


def build_report(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Publish all nine tables in a single release and return the entries of the ranked tables."""
    star.keep(**{name: COLUMNS[name] for name in (*FACTS, "dim_products")})
    category_counts = overview.count_by_category(star)
    tables = {
        "buyers": overview.institution_activity(star),
        "products": supply.summarize_products(star),
        "segments": supply.summarize_by_segment(star),
        **{
            name: category_counts.filter(col("breakdown") == name)
            for name in overview.BREAKDOWNS
        },
    }

    with new_release(star.spark, warehouse.folder(REPORT_FOLDER)) as release:

        def write_table(name: str) -> DataFrame:
            if name in SUMMARIES:
                return release.write(name, SUMMARIES[name](star))
            return _to_report_entries(
                name, release.write(name, _with_rank(tables[name], RANKINGS[name]))
            )

        return union_by_name(
            map_concurrently(star.spark, write_table, [*SUMMARIES, *RANKINGS])[
                len(SUMMARIES) :
            ]
        )


def _with_rank(df: DataFrame, spec: RankingSpec) -> DataFrame:
    order_by = [
        desc_nulls_last(spec.total),
        col(spec.item).cast("string").asc_nulls_last(),
    ]
    return with_row_numbers(df, [], order_by, "rank").select("rank", *df.columns)


def _to_report_entries(name: str, ranked: DataFrame) -> DataFrame:
    item, total, label, suppliers = RANKINGS[name]
    return ranked.selectExpr(
        f"'{name}' AS report",
        "rank",
        f"CAST({item} AS STRING) AS item",
        f"CAST({label} AS STRING) AS label",
        f"{total} AS total",
        f"CAST({suppliers} AS BIGINT) AS suppliers",
    )
