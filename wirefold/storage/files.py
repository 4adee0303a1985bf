"""File operations on any Hadoop-compatible file system, using the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wirefold.session import scoped_conf

_MOVE_THREADS = 16
_MAX_FILE_AGE = "100000d"


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def parent_path(path: str) -> str:
    """Return the path without its last component."""
    return path.rpartition("/")[0]


def basename(path: str) -> str:
    """Return the last component of the path."""
    return path.rpartition("/")[2]


class FileEntry(NamedTuple):
    """A file or folder, with its size in bytes."""

    path: str
    size: int


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._store.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._store.makeQualified(self._path(path)).toUri().toASCIIString()

    def find(self, folder: str, pattern: str) -> list[FileEntry]:
        """List the entries in a folder that match a glob pattern, sorted by path."""
        statuses = (
            self._store.globStatus(self._path(f"{glob_escape(folder)}/{pattern}")) or ()
        )
        return sorted(
            FileEntry(status.getPath().toString(), status.getLen())
            for status in statuses
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they are missing."""
        if not self._store.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file."""
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Rename files concurrently, since each rename on an object store is a copy."""
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(pool.map(self.move, source_to_target, source_to_target.values()))

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self._store.exists(self._path(path)):
            return None
        with closing(self._store.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._store.create(self._path(temp_path))) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._store.setTimes(self._path(path), epoch_millis, -1)

    def remove(self, path: str) -> None:
        """Delete a folder recursively. Use this only on folders created by the current run."""
        self._store.delete(self._path(path), True)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that picks up new files regardless of their modification time.

    By default Spark ignores files over a week older than the newest, and moving a file preserves its modification time.
    """
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def write_files(
    rows: DataFrame,
    folder: str,
    *partition_by: str,
    file_format: str = "parquet",
    append: bool = False,
    **options: str | int,
) -> None:
    """Write rows to a new folder, or ``append`` to an existing one, and add a ``_SUCCESS`` marker on completion."""
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
    # The default timestamp encoding (INT96) has no statistics, which prevents row group skipping on time filters.
    with scoped_conf(
        rows.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        writer = (
            rows.write.format(file_format).options(**options).partitionBy(*partition_by)
        )
        writer.save(folder, mode="append" if append else "errorifexists")


class StagingArea:
    """A hidden folder where each load is fully written before its files are moved to their destination.

    A load's emptied staging folder is kept as an idempotency marker. A retry therefore skips the write and only
    needs to move any files left behind by an interrupted attempt.
    """

    def __init__(self, filesystem: FileSystem, location: str):
        self._files = filesystem
        self._folder = f"{location}/_incoming"
        self._own_receipts: dict[str, str] = {}

    def stage(
        self, load_id: str, write_func: Callable[[str], None]
    ) -> tuple[str, bool]:
        """Stage a load unless it is already staged. Return its folder and whether ``write_func`` was called."""
        if success_markers := self._files.find(
            self._folder, f"{glob_escape(load_id)}.*/_SUCCESS"
        ):
            return parent_path(success_markers[0].path), False
        folder = f"{self._folder}/{load_id}.{uuid.uuid4().hex}"
        write_func(folder)
        self._own_receipts[load_id] = folder
        return folder, True

    def forget(self, load_id: str) -> None:
        """Remove the idempotency marker of a load that this run staged and that will not be retried."""
        if load_id in self._own_receipts:
            self._files.remove(self._own_receipts.pop(load_id))


def written(rows: DataFrame, folder: str) -> DataFrame:
    """Materialise rows as Parquet in a new folder and return a DataFrame that reads them back."""
    write_files(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(glob_escape(folder))
