"""The lookback window for all demand metrics: recently published tender lines and their segment."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, greatest, lit, months_between, trunc

from tenderlake.functions.calendar import period_months_before
from tenderlake.functions.money import PRICE_COLUMNS, comparable_price
from tenderlake.operators.joins import lookup_join
from tenderlake.plans.curated.star import StarSchema
from tenderlake.session import map_concurrently
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.scratch import materialize

DEFAULT_MONTHS = 12
# Columns that offers and awards get from the join to their tender line.
LINE_ATTRIBUTES = (
    "published_on",
    "window_end",
    "institution_id",
    "product_code",
    "estimated_price",
)


class DemandWindow:
    """Tender lines in catalogued segments published in the last `months` months.

    The window ends at the latest publication date in the data rather than today, so a stale feed
    does not leave the dashboard empty. All segments are included unless `segment` is specified.
    """

    def __init__(
        self, star: StarSchema, months: int = DEFAULT_MONTHS, segment: int | None = None
    ):
        self.star = star
        self.months = months
        self.segment = segment
        self._stored: dict[str, DataFrame] = {}

    def lines(self, *columns: str) -> DataFrame:
        """Return the window's tender lines with their key, `segment` and the requested columns."""
        lines = (
            self._stored["lines"]
            if self._has("lines", columns)
            else self._select(columns)
        )
        return lines.select(*TENDER_LINE, "segment", *columns)

    def stored_lines(self, *columns: str) -> DataFrame:
        """Materialize and return `lines`. Later panels reuse the result if it has their columns."""
        if not self._has("lines", columns):
            self._stored["lines"] = materialize(self.lines(*columns))
        return self.lines(*columns)

    def offers(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Inner join offers to the given lines from this window, regardless of offer date."""
        return self._recent.offers_on(lines, *columns)

    def awards(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Inner join awards to the given lines from this window, regardless of award date."""
        return lookup_join(
            self._recent.award_lines(*TENDER_LINE, *columns),
            lines,
            TENDER_LINE,
            "inner",
        )

    def all_offers(self, *columns: str) -> DataFrame:
        """Return offers for all lines in the window. `columns` may include `LINE_ATTRIBUTES`."""
        return self._on_all_lines("offers", self.offers, columns)

    def all_awards(self, *columns: str) -> DataFrame:
        """Return awards for all lines in the window. `columns` may include `LINE_ATTRIBUTES`."""
        return self._on_all_lines("awards", self.awards, columns)

    def keep(self, offers: Sequence[str], awards: Sequence[str]) -> None:
        """Materialize the given offer and award columns, joined to their lines, for panel reuse."""
        joined_dfs = {
            "offers": self.all_offers(*offers),
            "awards": self.all_awards(*awards),
        }
        materialized_dfs = map_concurrently(
            self.star.spark, materialize, joined_dfs.values()
        )
        self._stored.update(zip(joined_dfs, materialized_dfs, strict=True))

    def shortened(self, months: int) -> "DemandWindow":
        """Return a shorter window that reuses this window's materialized DataFrames.

        Those DataFrames must include `published_on`.
        """
        subwindow = DemandWindow(self.star, months, self.segment)
        in_window = col("published_on") >= add_months(self._last_day(), -months)
        subwindow._stored = {
            name: df.filter(in_window) for name, df in self._stored.items()
        }
        return subwindow

    @cached_property
    def _end(self) -> date | None:
        return self.star.newest_publication()

    @cached_property
    def _recent(self) -> StarSchema:
        return self.star.since(period_months_before(self._end or date.min, self.months))

    def _last_day(self) -> Column:
        # Use a literal so the window start filter is pushed down to the scan.
        return lit(self._end and self._end.isoformat()).cast("date")

    def _has(self, name: str, columns: Sequence[str]) -> bool:
        return name in self._stored and set(columns) <= set(self._stored[name].columns)

    def _on_all_lines(
        self, name: str, join_fn: Callable, columns: Sequence[str]
    ) -> DataFrame:
        if self._has(name, columns):
            return self._stored[name].select(*TENDER_LINE, "segment", *columns)
        lines = self.lines(*(column for column in columns if column in LINE_ATTRIBUTES))
        return join_fn(
            lines, *(column for column in columns if column not in LINE_ATTRIBUTES)
        )

    def _select(self, columns: Sequence[str]) -> DataFrame:
        dependencies = {
            "segment_name": (),
            "window_end": (),
            "estimated_price": PRICE_COLUMNS,
        }
        line_columns = [
            source for name in columns for source in dependencies.get(name, [name])
        ]
        line_columns = [*TENDER_LINE, "published_on", "product_code", *line_columns]
        self.star.keep(
            fact_tender_lines=line_columns,
            dim_products=["product_code", "segment", "segment_name"],
        )
        lines = self._recent.tender_lines(*line_columns)
        window_end = self._last_day()
        recent_lines = lines.filter(
            col("published_on") >= add_months(window_end, -self.months)
        )
        lines = self.star.with_product(recent_lines, "segment", "segment_name")
        lines = lines.filter(col("segment_name").isNotNull())
        if self.segment is not None:
            lines = lines.filter(col("segment") == self.segment)
        if "estimated_price" in columns:
            lines = lines.withColumn("estimated_price", comparable_price())
        return lines.withColumn("window_end", window_end)


def min_window_months() -> Column:
    """Return the length in months of the shortest window that contains a tender line."""
    window_end = col("window_end")
    published_on = col("published_on")
    month_diff = months_between(
        trunc(window_end, "month"), trunc(published_on, "month")
    ).cast("int")
    return greatest(
        month_diff + (published_on < add_months(window_end, -month_diff)).cast("int"),
        lit(1),
    )
