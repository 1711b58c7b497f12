"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException
from tenderlake.sources.published import PartitionedTable
from tenderlake.streaming import batches, queries
from tenderlake.streaming.line_competition import CompetitionTracker
from tests import made_up
from tests.compare import assert_same_table, run_reference_query


def scatter_rows_across_files(folder, table_name, rows, files):
    """Distribute rows across the given number of files in random order."""
    rows = random.Random(5).sample(rows, len(rows))
    for file_index in range(files):
        made_up.add_file(folder, table_name, rows[file_index::files])


@pytest.fixture(params=[1, batches.MAX_LAYERS], ids=["merged at once", "in layers"])
def layers(request, monkeypatch):
    monkeypatch.setattr(batches, "MAX_LAYERS", request.param)


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that injects a single failure right after the nth write to a table."""

    def inject_failure(table_name, writes):
        original_write = PartitionedTable.write
        lock = Lock()
        completed_writes = []

        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if table.path.endswith(f"/{table_name}"):
                with lock:
                    completed_writes.append(table)
                    if len(completed_writes) == writes:
                        raise InterruptedError

        monkeypatch.setattr(PartitionedTable, "write", write_then_fail)

    return inject_failure


@pytest.mark.usefixtures("layers")
def test_supplier_upsert_keeps_latest_records_after_restart(
    spark, dirty_dir, tmp_path, stop_after
):
    export = str(tmp_path / "export")
    warehouse = str(tmp_path / "warehouse")
    scatter_rows_across_files(
        export, "stg_suppliers", made_up.read_rows(dirty_dir, "stg_suppliers"), files=3
    )
    stop_after("supplier_register", writes=2)
    with pytest.raises(StreamingQueryException):
        queries.stream_supplier_upsert(spark, export, warehouse, files_per_batch=1)
    register_df = queries.stream_supplier_upsert(
        spark, export, warehouse, files_per_batch=1
    )
    assert_same_table(
        register_df, run_reference_query("stream_supplier_upsert", dirty_dir)
    )


@pytest.mark.usefixtures("layers")
def test_line_competition_matches_batch_metrics(spark, dirty_dir, tmp_path):
    for table_name, num_files in (("stg_offers", 3), ("stg_offer_lines", 2)):
        scatter_rows_across_files(
            tmp_path, table_name, made_up.read_rows(dirty_dir, table_name), num_files
        )
    metrics_df = queries.stream_line_competition(
        spark, str(tmp_path), files_per_batch=1
    )
    assert_same_table(
        metrics_df, run_reference_query("stream_line_competition", dirty_dir)
    )


@pytest.mark.usefixtures("layers")
@pytest.mark.parametrize("last_written", ["figures", "offers"])
def test_reassigned_offer_is_removed_from_old_tender(
    spark, tmp_path, stop_after, last_written
):
    export = str(tmp_path / "export")
    warehouse = str(tmp_path / "warehouse")
    line = ("F1", "1", None, "1", "80", "CRC", None, "202601")
    made_up.add_file(export, "stg_offer_lines", [line])
    made_up.add_file(export, "stg_offers", [("T1", "F1", "S1", None, None, "202601")])
    initial_df = queries.stream_line_competition(spark, export, warehouse)
    assert initial_df.collect() == [("T1", "1", 1, 1, 80.0, None)]

    made_up.add_file(export, "stg_offers", [("T2", "F1", None, None, None, "202602")])
    stop_after(last_written, writes=1)
    with pytest.raises(StreamingQueryException):
        queries.stream_line_competition(spark, export, warehouse)
    updated_df = queries.stream_line_competition(spark, export, warehouse)
    assert updated_df.collect() == [("T2", "1", 1, 0, 80.0, None)]


@pytest.mark.usefixtures("layers")
def test_single_offer_update_reads_and_rewrites_one_bucket_per_table(
    spark, tmp_path, monkeypatch
):
    def ingest_offers(numbers, period):
        headers = [
            (f"T{number}", f"F{number}", period, None, None, period)
            for number in numbers
        ]
        lines = [
            (f"F{number}", "1", None, "1", "80", "CRC", None, period)
            for number in numbers
        ]
        made_up.add_file(export, "stg_offers", headers)
        made_up.add_file(export, "stg_offer_lines", lines)
        queries.stream_line_competition(spark, export, str(warehouse))
        return set(warehouse.glob("line_competition/*/*/bucket=*"))

    def spy_read_folders(table, folders):
        accessed.update(
            (table.path.rpartition("/")[2], name.partition("/")[2]) for name in folders
        )
        return original_read(table, folders)

    export = str(tmp_path / "export")
    warehouse = tmp_path / "warehouse"
    accessed = set()
    old_buckets = ingest_offers(range(60), "202601")
    original_read = PartitionedTable.read_folders
    monkeypatch.setattr(PartitionedTable, "read_folders", spy_read_folders)
    monkeypatch.setattr(CompetitionTracker, "competition", lambda _: None)
    new_buckets = ingest_offers([7], "202602") - old_buckets
    accessed.update((folder.parent.parent.name, folder.name) for folder in new_buckets)
    assert sorted(table for table, _ in accessed) == [
        "bids",
        "figures",
        "offer_lines",
        "offers",
    ]
