"""Incremental monthly merges into the tender-line fact table, avoiding a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tenderlake.operators.joins import lookup_join, union_by_name
from tenderlake.plans.curated import facts
from tenderlake.plans.curated.changes import changed_rows, touched_months, with_changes
from tenderlake.plans.curated.star import COLUMNS, MONTH_COLUMN, with_month
from tenderlake.sources.published import PartitionedTable
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.warehouse import Staging, Warehouse, filter_staging

_INPUT_TABLES = ("stg_tenders", "stg_tender_lines", "stg_award_lines")
_OPEN_TENDERS_KEY = "open_tenders"
_OPEN_MONTHS_KEY = "open_months"
_FACT_COLUMNS = COLUMNS["fact_tender_lines"]


def get_latest_period(staging: Staging) -> str:
    """Return the latest period in the input tables, or an empty string if they have no rows."""
    periods = union_by_name(staging(name).select("period") for name in _INPUT_TABLES)
    return periods.agg(F.max("period")).first()[0] or ""


def get_or_create_fact_table(
    warehouse: Warehouse, staging: Staging, before: str
) -> PartitionedTable:
    """Return the fact table, partitioned by publication month.

    If the table does not exist, build it from the periods earlier than `before`.
    """
    initial_df = _build_fact(filter_staging(staging, col("period") < before))
    path = warehouse.folder("merged/fact_tender_lines")
    table = PartitionedTable(warehouse.spark, path, initial_df.schema, MONTH_COLUMN)
    if not table.exists:
        table.write(initial_df, notes={"open_period": before, _OPEN_MONTHS_KEY: []})
    return table


def merge_period(table: PartitionedTable, staging: Staging, period: str) -> DataFrame:
    """Merge staged data through `period` and return the inserted, updated and deleted lines.

    Tenders that appear in the open periods, or did at the last merge, are recomputed from all their
    versions. This propagates header updates to existing lines, matches late-arriving headers to
    orphaned lines, and deletes rows missing from a reloaded month. Only the publication month
    partitions of those tenders are read, and only the changed partitions are overwritten.
    Reloading a month earlier than the open period requires a full rebuild instead.
    """
    open_period = table.notes["open_period"]
    if period < open_period:
        raise ValueError(
            f"cannot merge {period}: the table already holds {open_period}"
        )
    in_batch = col("period").between(open_period, period)
    state_store = Warehouse(table.spark, table.path.rpartition("/")[0])
    batch_keys = union_by_name(
        staging(name).filter(in_batch).select("tender_no") for name in _INPUT_TABLES
    ).distinct()
    # Until the merge completes, the saved state must include both previous and new tender keys.
    prev_keys = state_store.published(_OPEN_TENDERS_KEY)
    affected_keys = state_store.publish(
        _OPEN_TENDERS_KEY,
        batch_keys.union(prev_keys).distinct() if prev_keys else batch_keys,
    )

    def filter_affected_tenders(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_keys, ["tender_no"], "semi").select(*df.columns)

    def read_versions(name: str) -> DataFrame:
        return filter_affected_tenders(staging(name).filter(col("period") <= period))

    # An existing line is in the partition of a header that is staged now or was at the last merge.
    publication_months = _collect_publication_months(read_versions("stg_tenders"))
    existing_df = table.read(
        {*publication_months, *table.notes.get(_OPEN_MONTHS_KEY, table.folders)}
    )
    changes = changed_rows(
        filter_affected_tenders(existing_df), _build_fact(read_versions), TENDER_LINE
    )
    changed_months = touched_months(changes)
    if changed_months or period != open_period:
        merged_df = with_changes(table.read(changed_months), changes, TENDER_LINE)
        table.write(
            merged_df,
            replace=changed_months,
            notes={"open_period": period, _OPEN_MONTHS_KEY: publication_months},
        )
    if prev_keys:
        state_store.publish(_OPEN_TENDERS_KEY, batch_keys)
    lines = changes.select(coalesce("new", "old").alias("line"), "change")
    return lines.select(*(f"line.{name}" for name in _FACT_COLUMNS), "change")


def _collect_publication_months(headers: DataFrame) -> list[str]:
    months = (
        with_month(facts.parse_staged_columns(headers.select("published_on")))
        .select(MONTH_COLUMN)
        .distinct()
    )
    return sorted(month for (month,) in months.collect())


def _build_fact(staging: Staging) -> DataFrame:
    return with_month(facts.tender_lines(staging, _FACT_COLUMNS).select(*_FACT_COLUMNS))
