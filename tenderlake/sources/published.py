"""Atomic replacement of Parquet tables.

A job writes to a new `version=...` folder, then commits by adding a small numbered pointer file
that lists the current folders. Readers follow the latest pointer, so they never see a partial
write, an interrupted job changes nothing, and a job can read the table it replaces. This module
never deletes data: a retention policy can use `list_superseded_folders` to find unreferenced
folders. Each path supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderlake.sources.files import Folder


class _VersionPointer:
    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_current")
        names = [name for name in self._folder.names() if name.endswith(".json")]
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.content = json.loads(self._folder.read_text(names[-1])) if names else None

    def advance(self, folders: Mapping[str, list[str]], notes: Mapping) -> None:
        content = {"folders": dict(folders), "notes": dict(notes)}
        self._folder.add_text(
            f"{self._number + 1:010d}.json", json.dumps(content, indent=1)
        )
        self._number, self.content = self._number + 1, content


def _new_version() -> str:
    return f"version=v{uuid4().hex}"


class Release:
    """A set of tables, other files and metadata (`notes`) published and replaced atomically."""

    def __init__(
        self, spark: SparkSession, path: str, folders: dict[str, list[str]], notes: dict
    ):
        self.spark = spark
        self.folder = f"{path}/{folders['release'][0]}"
        self.notes = notes
        self._path = path
        self._folders = folders

    def partitions(self, name: str) -> list[str]:
        """Return a table's partition values."""
        return [_parse_partition_value(part) for part in self._folders.get(name, [])]

    def read(self, name: str, predicate: Callable[[str], bool] = bool) -> DataFrame:
        """Read a table. If it is partitioned, read only partition values matching `predicate`."""
        if name not in self._folders:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        schema = StructType.fromJson(self.notes[f"{name}.schema"])
        paths = [
            f"{self._path}/{part}"
            for part in self._folders[name]
            if predicate(_parse_partition_value(part))
        ]
        if not paths:
            return _create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table to the release and read it back."""
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def write_partitions(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> DataFrame:
        """Like `write`, but partition the table by a non-null string column."""
        rebalanced = rows.hint("rebalance", partition_col).withColumn(
            "part", rows[partition_col]
        )
        rebalanced.write.partitionBy("part").parquet(f"{self.folder}/{name}")
        table_dir = f"{self._folders['release'][0]}/{name}"
        new_folders = [
            f"{table_dir}/{part}"
            for part in _list_subfolders(self.spark, f"{self._path}/{table_dir}")
        ]
        self._folders.setdefault(name, []).extend(new_folders)
        self.notes[f"{name}.schema"] = rows.schema.jsonValue()
        return self.read(name)

    def inherit(self, name: str, previous: "Release", without: Collection[str]) -> None:
        """Reuse a previous release's table partitions without copying, except those in `without`."""
        inherited = [
            part
            for part in previous._folders[name]
            if _parse_partition_value(part) not in without
        ]
        self._folders.setdefault(name, []).extend(inherited)


@contextmanager
def new_release(spark: SparkSession, path: str) -> Iterator[Release]:
    """Yield a new release, which replaces the current one at `path` if the block succeeds."""
    pointer = _VersionPointer(spark, path)
    folders = {"release": [_new_version()]}
    notes = {}
    yield Release(spark, path, folders, notes)
    pointer.advance(folders, notes)


def get_current_release(spark: SparkSession, path: str) -> Release | None:
    """Return the latest committed release at `path`, or None if there is none."""
    content = _VersionPointer(spark, path).content
    return content and Release(spark, path, **content)


class PartitionedTable:
    """A table with a declared schema whose partitions are replaced independently.

    `notes` holds metadata committed atomically with the rows, such as which download a month was
    loaded from. The partition column must be a non-null string.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._pointer = _VersionPointer(spark, path)

    @property
    def exists(self) -> bool:
        """Whether any write has been committed, even an empty one."""
        return self._pointer.content is not None

    @property
    def notes(self) -> dict:
        """The metadata committed so far."""
        return self._pointer.content["notes"] if self.exists else {}

    @property
    def folders(self) -> dict[str, list[str]]:
        """The folders of each non-empty partition, one per write that appended to it."""
        return self._pointer.content["folders"] if self.exists else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all). An unwritten table reads as empty."""
        selected = [
            name for name in self.folders if partitions is None or name in partitions
        ]
        return self.read_folders(
            [folder for name in selected for folder in self.folders[name]]
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read `folders`, which may belong to the current version or to earlier ones."""
        if not folders:
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*self.schema.names)

    def write(
        self,
        rows: DataFrame,
        replace: Collection[str] = (),
        notes: Mapping | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically truncate the partitions in `replace`, append `rows` and update `notes`.

        Rebalancing keeps the file count per partition low while still spreading large partitions
        over many tasks. That shuffle can be skipped if the rows are already grouped by partition.
        """
        version = _new_version()
        rows = rows.select(*self.schema.names)
        if rebalance:
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.partitionBy(self.partition_by).parquet(f"{self.path}/{version}")

        folders = {
            key: list(paths)
            for key, paths in self.folders.items()
            if key not in replace
        }
        for name in _list_subfolders(self.spark, f"{self.path}/{version}"):
            folders.setdefault(_parse_partition_value(name), []).append(
                f"{version}/{name}"
            )
        self._pointer.advance(folders, {**self.notes, **(notes or {})})


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List unreferenced table folders at or below `path`. Call only while no job is running."""
    names = _list_subfolders(spark, path)
    versions = [name for name in names if name.startswith("version=")]
    if not versions:
        return [
            stale
            for name in names
            for stale in list_superseded_folders(spark, f"{path}/{name}")
        ]

    content = _VersionPointer(spark, path).content or {"folders": {}}
    referenced = {
        folder for folders in content["folders"].values() for folder in folders
    }

    def find_unreferenced(folder: str) -> list[str]:
        if folder in referenced:
            return []
        if not any(ref.startswith(f"{folder}/") for ref in referenced):
            return [f"{path}/{folder}"]
        subfolders = _list_subfolders(spark, f"{path}/{folder}")
        return [
            stale
            for name in subfolders
            for stale in find_unreferenced(f"{folder}/{name}")
        ]

    return sorted(stale for version in versions for stale in find_unreferenced(version))


def _parse_partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.rpartition("=")[2])


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def _list_subfolders(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in Folder(spark, path).names(folders=True)
        if not name.startswith("_")
    ]
