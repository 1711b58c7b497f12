"""Input and output storage for jobs.

An *export* is a read-only folder of plain `<table>.parquet` inputs. A *warehouse* holds the job
outputs: staging tables, the star schema, models and published reports.
"""

import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tenderlake.session import configure, map_concurrently
from tenderlake.sources.files import Folder
from tenderlake.sources.landing import read_landing_folder
from tenderlake.sources.published import (
    PartitionedTable,
    get_current_release,
    new_release,
)
from tenderlake.sources.schemas import DROP_FILES_SCHEMA, SEGMENT_NAMES_SCHEMA, SOURCES
from tenderlake.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Reads one of the eight staging tables, or `segment_names`, by name.
Staging = Callable[[str], DataFrame]

_EXPORT_SCHEMAS = {
    **{name: source.schema for name, source in SOURCES.items()},
    "drop_files": DROP_FILES_SCHEMA,
    "segment_names": SEGMENT_NAMES_SCHEMA,
}


class Export:
    """A folder of input tables, each stored as a Parquet file or a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the export contains the given table."""
        return Folder(self.spark, self.path).has(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(_EXPORT_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def downloads(self) -> DataFrame:
        """Read CSV downloads from `drop_files`, falling back to the month folders in `landing`."""
        if self.has("drop_files"):
            return self.read("drop_files")
        return read_landing_folder(self.spark, f"{self.path}/landing")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(_EXPORT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a folder, whereas a glob can also match a single file.
        return reader.parquet(f"{self.path}/{{{name}}}.parquet")


class Warehouse:
    """The output folder for jobs. Defaults to a new location in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure(spark)
        if path is None:
            path = f"{get_shared_folder(spark)}/warehouse-{uuid4().hex}"
            log.info("writing to the new warehouse %s", path)
        self.path = str(path).rstrip("/")

    def folder(self, name: str) -> str:
        """Return the path of a warehouse subfolder."""
        return f"{self.path}/{name}"

    def staging(self, name: str) -> PartitionedTable:
        """Return the current version of a staging table, partitioned by period."""
        path = self.folder(f"staging/{name}")
        return PartitionedTable(self.spark, path, SOURCES[name].schema, "period")

    def staged_folders(self) -> dict[str, list[str]]:
        """Return the current folders of each staging table. Their contents are immutable."""
        return {name: sum(self.staging(name).folders.values(), []) for name in SOURCES}

    def read(self, name: str) -> DataFrame:
        """Read the current version of a staging or published table."""
        df = self.staging(name).read() if name in SOURCES else self.published(name)
        if df is None:
            raise FileNotFoundError(f"{name} has not been published in {self.path}")
        return df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, replacing any previous version, and read it back."""
        with new_release(self.spark, self.folder(name)) as release:
            return release.write(name, df)

    def publish_together(
        self, name: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Like `publish`, but replace a set of tables in one atomic commit."""
        with new_release(self.spark, self.folder(name)) as release:
            published_dfs = map_concurrently(
                self.spark, lambda item: release.write(*item), tables.items()
            )
        return dict(zip(tables, published_dfs, strict=True))

    def published(self, name: str) -> DataFrame | None:
        """Return the latest published version of a table, or None if there is none."""
        release = get_current_release(self.spark, self.folder(name))
        return release and release.read(name)


def open_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Return a reader for the staging tables in a warehouse or an export."""
    if Folder(spark, str(data_dir)).has("staging"):
        return Warehouse(spark, data_dir).read
    return Export(spark, data_dir).read


def filter_staging(staging: Staging, condition: Column) -> Staging:
    """Return a reader that filters staging tables by `condition`; `segment_names` is unfiltered."""
    return lambda name: (
        staging(name).filter(condition) if name in SOURCES else staging(name)
    )
