"""Small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._to_path = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._file_system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Hadoop's default file system."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._file_system.exists(self._to_path(self._path, name))

    def names(self, folders: bool = False) -> list[str]:
        """List sorted file names, or subfolder names if `folders`; empty if the path is missing."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file. The target must not exist."""
        target_path = self._to_path(self._path, name)
        temp_path = self._to_path(self._path, f".draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )

    def create_for_this_run(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self._file_system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
