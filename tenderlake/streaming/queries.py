"""Entry points for the streaming jobs.

Each job streams tables from the export at `data_dir`, processes the files that have arrived since
its last run on the same `warehouse_dir`, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans.curated.facts import parse_staged_columns
from tenderlake.sources.warehouse import Export, Warehouse
from tenderlake.streaming.batches import UpsertTable, process_available_batches
from tenderlake.streaming.drop_loader import load_batch
from tenderlake.streaming.line_competition import CompetitionTracker, union_offer_events

REGISTER_TABLE = "supplier_register"


def stream_supplier_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each supplier into the supplier register."""
    warehouse = Warehouse(spark, warehouse_dir)
    suppliers = Export(spark, data_dir).stream("stg_suppliers", files_per_batch)
    # The register stores dates as strings because deduplication breaks ties on the raw strings.
    register = UpsertTable(warehouse, REGISTER_TABLE, suppliers.schema, ["supplier_id"])
    process_available_batches(
        suppliers, lambda batch, _: register.upsert(batch), warehouse, REGISTER_TABLE
    )
    return parse_staged_columns(register.read())


def stream_line_competition(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each tender line's offer count, bidder count, lowest price and latest offer date."""
    export = Export(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = union_offer_events(
        export.stream("stg_offers", files_per_batch),
        export.stream("stg_offer_lines", files_per_batch),
    )
    tracker = CompetitionTracker(warehouse)
    process_available_batches(events, tracker.apply, warehouse, "line_competition")
    return tracker.competition()
