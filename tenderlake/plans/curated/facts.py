"""The three fact tables: the latest version of every line, typed and with amounts in colones.

Each builder takes the columns its caller needs and reads only the staging data required to compute
them. The result may include extra columns. Setting `gather` checks for hot keys first; if there are
none, lines and headers are deduplicated and joined with one shuffle each.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from tenderlake.functions.money import CURRENCY_COLUMNS, in_colones
from tenderlake.functions.parsing import read_date, read_number
from tenderlake.operators.hot_groups import can_colocate
from tenderlake.operators.latest import get_latest_records
from tenderlake.operators.peers import with_owner_count, with_peer_median
from tenderlake.sources.schemas import (
    AWARD_LINE,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    OFFER_LINE,
    TENDER_LINE,
)
from tenderlake.sources.warehouse import Staging

_MONEY_COLUMNS = frozenset({"estimated_amount", "unit_price", "line_amount"})


def parse_staged_columns(rows: DataFrame) -> DataFrame:
    """Parse the staged date and numeric columns that are still strings."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    dates = {name: read_date(name) for name in string_columns if name in DATE_COLUMNS}
    numbers = {
        name: read_number(name) for name in string_columns if name in NUMBER_COLUMNS
    }
    return rows.withColumns(dates | numbers)


def current(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Collection[str],
    near: bool = False,
    **join_tables: DataFrame,
) -> DataFrame:
    """Return the latest staged record per key, with dates and numbers parsed.

    `join_tables` holds the header and flag tables passed to `get_latest_records`.
    """
    return parse_staged_columns(
        get_latest_records(rows, keys, columns, near=near, **join_tables)
    )


def tender_lines(staging: Staging, columns: Collection[str]) -> DataFrame:
    """Build the tender fact table: one row per tender line with a matching header."""
    required = _include_currency_columns(columns)
    if "line_amount" in required:
        required.add("reserved_amount")
    flags = {"awarded": staging("stg_award_lines")} if "awarded" in required else {}
    headers = current(staging("stg_tenders"), ["tender_no"], required)
    lines = current(
        staging("stg_tender_lines"), TENDER_LINE, required, headers=headers, **flags
    )
    return _convert_to_colones(
        lines.withColumnRenamed("reserved_amount", "line_amount")
    )


def offer_lines(
    staging: Staging, columns: Collection[str], gather: bool = False
) -> DataFrame:
    """Build the offer fact table: one row per offer line with a matching header.

    Budget and competition metrics are added separately.
    """
    required = _include_currency_columns(columns)
    if "line_amount" in required:
        required |= {"quantity", "unit_price"}
    offers = staging("stg_offers")
    line_versions = staging("stg_offer_lines")
    colocate = gather and can_colocate(["offer_no"], offers, line_versions)
    headers = current(offers, ["offer_no"], required, colocate)
    lines = _convert_to_colones(
        current(line_versions, OFFER_LINE, required, colocate, headers=headers)
    )
    return with_line_amount(lines) if "line_amount" in required else lines


def award_lines(
    staging: Staging, columns: Collection[str], gather: bool = False
) -> DataFrame:
    """Build the award fact table: one row per winner of a line, each with the full line amount."""
    required = _include_currency_columns(columns)
    awards = staging("stg_awards")
    line_versions = staging("stg_award_lines")
    colocate = gather and can_colocate(TENDER_LINE, awards, line_versions)
    headers = current(awards, TENDER_LINE, required - {"product_code"}, colocate)
    return _convert_to_colones(
        current(line_versions, AWARD_LINE, required, colocate, headers=headers)
    )


def with_line_amount(offers: DataFrame) -> DataFrame:
    """Set `line_amount` to the offered quantity times the unit price."""
    return offers.withColumn("line_amount", col("quantity") * col("unit_price"))


def budget_ratio() -> Column:
    """Divide the tender line's `budget` by the offered `line_amount`; above 1 is under budget."""
    return try_divide("budget", "line_amount")


def with_bidders(offers: DataFrame, near: bool = False) -> DataFrame:
    """Add `bidders`, the distinct supplier count per tender line. The line key must be non-null."""
    with_counts = with_owner_count(offers, TENDER_LINE, "supplier_id", near)
    return with_counts.withColumnRenamed("owners", "bidders")


def with_competition(offers: DataFrame) -> DataFrame:
    """Add `bidders` and `relative_price`, the unit price divided by the other suppliers' median.

    An offer with a null or zero quantity is not a valid bid, so it gets no relative price and is
    excluded from the median. Every offer must have a non-null tender line key.
    """
    bid_price = when(col("quantity") != 0, col("unit_price"))
    with_median = with_peer_median(
        offers, TENDER_LINE, "supplier_id", bid_price, keyless=False
    )
    return with_median.withColumns(
        {
            "bidders": col("owners"),
            "relative_price": try_divide(bid_price, "rival_median"),
        }
    )


def _include_currency_columns(columns: Collection[str]) -> set[str]:
    return {
        *columns,
        *(CURRENCY_COLUMNS if _MONEY_COLUMNS.intersection(columns) else ()),
    }


def _convert_to_colones(rows: DataFrame) -> DataFrame:
    """Convert the already parsed monetary columns to colones."""
    return rows.withColumns(
        {name: in_colones(name) for name in rows.columns if name in _MONEY_COLUMNS}
    )
