"""Write a tokenized corpus as bit-packed shard files and read it back.

A corpus is a directory of shards (see `bit_packing`) plus a Parquet `manifest` table that lists
them in order. Tasks access it through `pyarrow.fs`: a shared mount, HDFS or an object store.
"""

from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from tenderlake.llm.arrays import balanced_slices, from_lists, to_blobs
from tenderlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_text_batches,
    select_texts,
)
from tenderlake.llm.bit_packing import ShardReader, ShardWriter, min_bit_width
from tenderlake.llm.vocabulary import Vocabulary
from tenderlake.sources.files import Folder

SHARD_DOCUMENTS = 25_000
MANIFEST = "manifest"
_MANIFEST_NUMERIC_COLUMNS = ("shard", "n_tokens", "first_doc_id", "last_doc_id")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_documents: int = SHARD_DOCUMENTS,
) -> None:
    """Write each document's token ids plus `end_id`, sorted by `doc_id`, at the minimum bit width.

    Each task attempt writes a uniquely named file, and the manifest lists only the attempts that
    Spark committed, so a lost executor cannot leave a partial or duplicate shard in the corpus.
    Raises `FileExistsError` if the folder already has a manifest.

    A null or empty text is written as just `end_id`. Rows with a duplicate `doc_id` are all kept,
    ordered by text, and rows with a null `doc_id` come last. Extra columns are ignored. Empty input
    produces a corpus with no shards.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{folder} already holds a corpus")
    vocabulary = Vocabulary.load(tokenizer_path)
    uri = target.uri
    bit_width = min_bit_width(max(vocabulary.size, end_id + 1))

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid4().hex}.tokens"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as sink:
            encoder = vocabulary.encoder()
            writer = ShardWriter(sink, bit_width)
            for batch in chain([first_batch], batches):
                offsets, ids = from_lists(encoder.encode(batch["text"]))
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                writer.add(batch["doc_id"], np.diff(offsets) + 1, terminated_ids)
            stats = {"shard": shard_id} | writer.finish()
        stat_arrays = {
            column: pa.array([stats[column]], pa.int64())
            for column in _MANIFEST_NUMERIC_COLUMNS
        }
        yield pa.record_batch({"file": [file_name]} | stat_arrays)

    texts_df = select_texts(documents)
    sort_order = asc_nulls_last("doc_id")
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-texts_df.count() // shard_documents)
    )
    sorted_df = texts_df.repartitionByRange(
        num_shards, sort_order
    ).sortWithinPartitions(sort_order, "text")
    schema = ", ".join(
        ["file string", *(f"{column} long" for column in _MANIFEST_NUMERIC_COLUMNS)]
    )
    # The unpartitioned window is safe because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest_df = map_text_batches(sorted_df, write_shard, schema).withColumn(
        "start", start_offset
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a corpus as rows of `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_id_range` is given as an inclusive
    (min, max) pair, only the shards and blocks that overlap it are read.
    """
    uri = Folder(spark, folder).uri
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    if doc_id_range:
        min_id, max_id = doc_id_range
        manifest_df = manifest_df.filter(
            (manifest_df.last_doc_id >= min_id) & (manifest_df.first_doc_id <= max_id)
        )

    def read_shards(batches: Batches) -> Batches:
        fs, path = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as source:
                yield from _read_shard_documents(
                    ShardReader(source), shard["start"], doc_id_range
                )

    shards_df = manifest_df.select("file", "start").repartition(
        max(1, manifest_df.count())
    )
    return map_batches(
        shards_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard_documents(
    reader: ShardReader, start_offset: int, doc_id_range: tuple[int, int] | None
) -> Batches:
    null_ids = pa.nulls(len(reader.offsets) - 1 - len(reader.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(reader.doc_ids), null_ids])
    offsets = reader.offsets
    if doc_id_range:
        first = np.searchsorted(reader.doc_ids, doc_id_range[0])
        stop = max(first, np.searchsorted(reader.doc_ids, doc_id_range[1], "right"))
        doc_ids = doc_ids[first:stop]
        offsets = offsets[first : stop + 1]
    for batch_slice in balanced_slices(offsets, BATCH_BYTES // 4):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_slice],
                "start": start_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_blobs(bounds - bounds[0], reader.ids(bounds[0], bounds[-1])),
            }
        )
