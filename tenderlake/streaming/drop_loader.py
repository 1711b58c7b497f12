"""Incrementally load staging tables from a stream of downloaded file chunks."""

from pyspark.sql import DataFrame

from tenderlake.plans.staging import loading
from tenderlake.plans.staging.notices import record_notices, warn_about
from tenderlake.sources.csv_drops import with_target
from tenderlake.sources.warehouse import Export, Warehouse


def load_batch(
    batch_df: DataFrame, batch_id: int, export: Export, warehouse: Warehouse
) -> None:
    """Load one micro-batch of the export's file chunks, which may arrive out of order.

    Chunks of a newer download overwrite their month, further chunks of the loaded download are
    appended, and older ones are ignored. Each table commits the batch ID together with its rows,
    so a replayed batch is applied only once. If a batch job loaded the download, the stream cannot
    tell which chunks that job included, so it reloads the download in full.
    """
    chunks = with_target(batch_df)
    loaded = {
        (file.target, file.period): file
        for file in loading.loaded_deliveries(warehouse)
    }
    to_overwrite = []
    to_append = []
    reload_keys = set()
    for file in loading.newest_deliveries(chunks):
        metadata = warehouse.staging(file.target).notes
        existing = loaded.get((file.target, file.period))
        loaded_by_stream = file.period in metadata.get("streamed", ())
        if existing and file.fetched == existing.fetched and not loaded_by_stream:
            reload_keys.add(file[:3])
        elif metadata.get("batch") == batch_id:
            continue
        elif existing is None or file.fetched > existing.fetched:
            to_overwrite.append(file)
        elif file.fetched == existing.fetched:
            to_append.append(file._replace(pieces=existing.pieces + file.pieces))

    if deliveries := to_overwrite + to_append:
        records = loading.read_deliveries(chunks, deliveries)
        loading.store_deliveries(records, deliveries, warehouse, to_append, batch_id)
        warn_about(record_notices(records))
    if reload_keys:
        all_chunks = with_target(export.downloads())
        to_reload = [
            file
            for file in loading.newest_deliveries(all_chunks)
            if file[:3] in reload_keys
        ]
        loading.store_deliveries(
            loading.read_deliveries(all_chunks, to_reload), to_reload, warehouse
        )
