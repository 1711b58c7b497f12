"""Intermediate tables in the cluster's shared folder."""

import tempfile
from collections.abc import Iterable, Sequence
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake.sources.files import Folder

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary one that ends with it.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"{tempfile.gettempdir()}/tenderlake-{uuid4().hex}"
        Folder(spark, folder).create_for_this_run()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application exits."""
    return f"{_get_or_create_run_folder(spark)}/{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse in an iterative job, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back for reuse.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the planner
    an actual size for choosing broadcast joins. It is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a small set of rows, such as model scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _get_or_create_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    with _run_folders_lock:
        if run_key not in _run_folders:
            path = f"{shared_folder}/scratch-{uuid4().hex}"
            Folder(spark, path).create_for_this_run()
            _run_folders[run_key] = path
        return _run_folders[run_key]
