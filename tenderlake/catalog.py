"""Catalog of the jobs and reports that can be run by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

PACKAGES = (
    "plans.staging",
    "streaming",
    "plans.curated",
    "plans.quality",
    "plans.demand",
    "plans.market",
    "plans.awards",
    "plans.suppliers",
    "plans.daily",
)

# Column to sort by, descending, when displaying reports that have no rank column.
_DESCENDING_SORT_COLUMNS = {
    "institution_activity": "tenders",
    "offers_by_segment": "offers",
    "market_opportunity_map": "lines_published",
    "ranked_open_offers": "probability",
    "score_open_offers": "probability",
    "daily_refresh": "probability",
    "supplier_open_offer_summary": "open_offers",
}
# Columns treated as a rank's partition keys when they precede the rank column.
_RANK_PARTITION_COLUMNS = ("report", "breakdown", "term", "segment", "supplier_id")


def discover_entry_points(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public `queries` functions by name. Each takes `(spark, data_dir, **options)`."""
    modules = [import_module(f"tenderlake.{package}.queries") for package in packages]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def sort_for_display(name: str, df: DataFrame) -> DataFrame:
    """Sort an entry point's result by its main metric or rank, if any, then by all columns."""
    sort_keys = (
        [desc_nulls_last(_DESCENDING_SORT_COLUMNS[name])]
        if name in _DESCENDING_SORT_COLUMNS
        else []
    )
    if rank_column := next(
        (column for column in ("rank", "position") if column in df.columns), None
    ):
        leading_columns = df.columns[: df.columns.index(rank_column)]
        sort_keys += [
            asc_nulls_last(column)
            for column in leading_columns
            if column in _RANK_PARTITION_COLUMNS
        ] + [rank_column]
    return df.orderBy(*sort_keys, *map(asc_nulls_last, df.columns))
