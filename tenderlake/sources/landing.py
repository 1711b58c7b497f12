"""Read extracted CSV downloads from the landing zone, which has one folder per month."""

import re
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pandas_udf,
    regexp_extract,
    sequence,
    substring_index,
    xxhash64,
)

from tenderlake.sources.csv_drops import FIELD_PATTERN
from tenderlake.sources.files import Folder

CHUNK_BYTES = 16 << 20
_MONTH_FOLDER_GLOB = "[0-9]" * 6
# Match a record and its line terminator. Fails if the text ends inside a quoted field.
_COMPLETE_FIELD_PATTERN = rf'(?!"(?:[^"]++|"")*+\Z){FIELD_PATTERN}'
_RECORD_PATTERN = (
    rf"{_COMPLETE_FIELD_PATTERN}(?:;{_COMPLETE_FIELD_PATTERN})*+\r?\n".encode()
)
_HEADER_RE = re.compile(rb"(?:\xef\xbb\xbf)?+(?:\r?\n)*+" + _RECORD_PATTERN)
_RECORDS_RE = re.compile(rb'(?:[^"\n]*+\n|' + _RECORD_PATTERN + rb")*+")


def read_landing_folder(
    spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read `<path>/<yyyyMM>/**/*.csv` into a DataFrame with the `drop_files` schema.

    Each month folder is one download, timestamped by its latest file. Files with the same name in
    different subfolders are chunks of one file. Files larger than `piece_bytes` are split into
    chunks of about that size, each with the header, and read in parallel through `pyarrow.fs`.
    """
    root_depth = urlsplit(Folder(spark, path).uri).path.rstrip("/").count("/")
    period_pattern = rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/(\d{{6}})/"
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True)
        .load(f"{path}/{_MONTH_FOLDER_GLOB}")
        .withColumn("period", regexp_extract("path", period_pattern, 1))
    )
    small_files = files.where(col("length") <= piece_bytes)
    unsplit = small_files.select("period", "path", lit(0).alias("piece"), "content")
    chunks = unsplit.union(
        _split_files(files.where(col("length") > piece_bytes), piece_bytes)
    )
    # Broadcast one row per month to avoid shuffling the file contents.
    downloads = files.groupBy("period").agg(
        F.max("modificationTime").alias("fetched_at")
    )
    return chunks.join(broadcast(downloads), "period").select(
        xxhash64("path", "piece").alias("file_id"),
        "period",
        "fetched_at",
        substring_index("path", "/", -1).alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def _split_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split files into chunks, shuffling only byte offsets.

    No file is opened if the content column is pruned.
    """

    @pandas_udf("array<long>")
    def find_offsets(paths: pd.Series) -> pd.Series:
        return paths.map(lambda path: _find_split_offsets(path, piece_bytes))

    @pandas_udf("binary")
    def read_chunks(paths: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [_read_chunk(path, *span) for path, span in zip(paths, spans, strict=True)]
        )

    chunk_indices = sequence(
        lit(0), expr(f"CAST((length - 1) DIV {piece_bytes} AS INT)")
    )
    offsets = col("cuts")
    chunk_index = col("piece")
    chunks = files.withColumn("cuts", find_offsets("path")).withColumn(
        "piece", explode(chunk_indices)
    )
    span = array(offsets[0], offsets[chunk_index], offsets[chunk_index + 1]).alias(
        "span"
    )
    repartitioned = chunks.select("period", "path", "piece", span).repartition(
        max(1, chunks.count())
    )
    return repartitioned.select("period", "path", "piece", read_chunks("path", "span"))


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return filesystem.open_input_file(fs_path)


def _find_split_offsets(path: str, piece_bytes: int) -> list[int]:
    """Return the end offsets of the header and of the last complete record per `piece_bytes` block.

    Quoted fields can contain newlines, so a single task scans the file sequentially, block by block.
    """
    with _open_input_file(path) as source:
        header = _HEADER_RE.match(source.read_at(min(CHUNK_BYTES, source.size()), 0))
        offsets = [header.end() if header else source.size()]
        for end in range(piece_bytes, source.size(), piece_bytes):
            block = source.read_at(max(0, end - offsets[-1]), offsets[-1])
            offsets.append(offsets[-1] + _RECORDS_RE.match(block).end())
        return [*offsets, source.size()]


def _read_chunk(path: str, header_end: int, start: int, end: int) -> bytes:
    with _open_input_file(path) as source:
        return source.read_at(header_end, 0) + source.read_at(end - start, start)
