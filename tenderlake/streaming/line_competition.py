"""Maintain competition metrics per tender line from a stream of possibly late or revised offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from tenderlake.functions.money import PRICE_COLUMNS, comparable_price
from tenderlake.operators.joins import lookup_join, union_by_name
from tenderlake.plans.curated import facts
from tenderlake.session import run_concurrently
from tenderlake.sources.schemas import OFFER_LINE, SOURCES, TENDER_LINE
from tenderlake.sources.scratch import materialize
from tenderlake.sources.warehouse import Warehouse
from tenderlake.streaming.batches import UpsertTable

FOLDER = "line_competition"

_HEADERS = SOURCES["stg_offers"].schema
_LINES = SOURCES["stg_offer_lines"].schema
# Index of every tender that each offer has ever referenced, used to look up offers by tender.
_BIDS_SCHEMA = StructType(
    [_HEADERS[name] for name in ("tender_no", "offer_no", "period")]
)
# Here `period` is the ID of the batch that computed the metrics.
_METRICS_SCHEMA = (
    "tender_no string, line_no string, offers bigint, bidders bigint, lowest_price double, "
    "last_offered_on date, period bigint"
)


def union_offer_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union offer headers and offer lines into one stream so that they share a checkpoint."""
    return union_by_name(
        [
            headers.withColumn("is_header", lit(True)),
            lines.withColumn("is_header", lit(False)),
        ]
    )


class CompetitionTracker:
    """Tracks the offer headers and lines seen so far and the competition metrics derived from them.

    A revision can withdraw the lowest price or move an offer to another tender, which a running
    aggregate cannot retract. Metrics are therefore recomputed for every tender a batch affects.
    """

    def __init__(self, warehouse: Warehouse):
        metrics_schema = StructType.fromDDL(_METRICS_SCHEMA)
        self._headers = UpsertTable(
            warehouse, f"{FOLDER}/offers", _HEADERS, ["offer_no"]
        )
        self._lines = UpsertTable(
            warehouse, f"{FOLDER}/offer_lines", _LINES, OFFER_LINE
        )
        self._bids = UpsertTable(
            warehouse, f"{FOLDER}/bids", _BIDS_SCHEMA, ["tender_no", "offer_no"]
        )
        self._figures = UpsertTable(
            warehouse, f"{FOLDER}/figures", metrics_schema, TENDER_LINE
        )

    def competition(self) -> DataFrame:
        """Return the current metrics for every tender line that has offers."""
        return self._figures.read().filter(col("offers") > 0).drop("period")

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from `union_offer_events`. Every step is idempotent.

        Headers are written last: until the metrics are committed, a replayed batch needs the old
        headers to find the tenders that its offers previously belonged to.
        """
        events = events.filter(col("offer_no").isNotNull())
        new_headers = events.filter("is_header").select(*_HEADERS.names)
        old_headers = self._headers.versions(events.select("offer_no").distinct())
        affected_tenders, *_ = run_concurrently(
            events.sparkSession,
            lambda: materialize(
                union_by_name([old_headers, new_headers]).select("tender_no").distinct()
            ),
            lambda: self._lines.upsert(
                events.filter("NOT is_header").select(*_LINES.names)
            ),
            lambda: self._bids.upsert(new_headers.select(*_BIDS_SCHEMA.names)),
        )

        # A tombstone (null metrics) clears a line with no offers left; a recomputed row overrides it.
        tombstones = self._figures.versions(affected_tenders).select(*TENDER_LINE)
        metrics = union_by_name(
            [self._compute(new_headers, affected_tenders), tombstones]
        )
        self._figures.upsert(metrics.withColumn("period", lit(batch_id).cast("bigint")))
        self._headers.upsert(new_headers)

    def _compute(self, new_headers: DataFrame, tenders: DataFrame) -> DataFrame:
        """Compute metrics for `tenders`, reading only the offers that ever referenced them."""
        offers = materialize(self._bids.versions(tenders).select("offer_no").distinct())
        staging_tables = {
            "stg_offers": union_by_name([self._headers.versions(offers), new_headers]),
            "stg_offer_lines": self._lines.versions(offers),
        }
        lines = facts.offer_lines(
            staging_tables.get,
            ["tender_no", "supplier_id", "offered_on", *PRICE_COLUMNS],
        )
        return (
            lookup_join(
                lines.filter(col("line_no").isNotNull()), tenders, ["tender_no"], "semi"
            )
            .groupBy(*TENDER_LINE)
            .agg(
                count("*").alias("offers"),
                count_distinct("supplier_id").alias("bidders"),
                F.min(comparable_price()).alias("lowest_price"),
                F.max("offered_on").alias("last_offered_on"),
            )
        )
