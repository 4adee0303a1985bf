"""Partitioned Parquet or ORC tables in the session catalog, with writes that are safe to interrupt and retry.

These are ordinary external tables that any engine can read through the catalog. Neither of Spark's usual write
paths is suitable: the streaming file sink keeps a metadata log that hides later rewrites from readers, and
``INSERT OVERWRITE`` loses a partition if it is interrupted between deleting the old files and moving in the new ones.

Instead, an append moves staged files into the partition folder, and a rewrite writes to a new folder and then
updates the partition location with ``ALTER TABLE``. Each table supports a single writer at a time, and a rewrite
fails if it detects a concurrent write.

Formats with their own transaction log, such as Delta, do not need this and are written through their connectors.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StructField,
    StructType,
    TimestampType,
)

from wirefold.functions.times import utc_date
from wirefold.operators.columns import conform
from wirefold.operators.joins import join_summary
from wirefold.schemas import RAW_PACKETS, TRAFFIC_STATS
from wirefold.session import cached, scoped_conf
from wirefold.storage.files import (
    FileEntry,
    FileSystem,
    StagingArea,
    file_stream,
    glob_escape,
    basename,
    parent_path,
    write_files,
)

Partition = date | int | None

FILE_FORMATS = ("parquet", "orc")
_APPENDED_PREFIX = "append-"
_EXTERNAL_METADATA_GLOB = "{_spark_metadata,_delta_log,metadata}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PUBLISHED_MARKER = "_PUBLISHED"


class ConcurrentWriteError(RuntimeError):
    """Raised when a partition changes during a rewrite. The table is left as the other writer left it."""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column (date or integer), the expression that derives it, and the file sort order."""

    column: str
    data_type: DateType | IntegerType
    value: Callable[[], Column]
    order: tuple[str, ...] = ()

    def parse(self, folder: str) -> Partition:
        """Parse the partition value from a folder named ``column=value``."""
        raw_value = folder.rpartition("=")[2]
        if raw_value in (_NULL_PARTITION, "null"):
            return None
        return (
            date.fromisoformat(raw_value)
            if isinstance(self.data_type, DateType)
            else int(raw_value)
        )

    def folder(self, partition: Partition) -> str:
        """Return the Hive-style folder name for a partition."""
        return f"{self.column}={_NULL_PARTITION if partition is None else partition}"

    def clause(self, partition: Partition) -> str:
        """Return the SQL ``PARTITION`` clause for a partition."""
        return f"PARTITION ({self.column} = {'NULL' if partition is None else _quote_literal(str(partition))})"


def by_date(time_column: str | None = None) -> Partitioning:
    """Partition by ``event_date``, using the UTC date of ``time_column`` if given, or else the existing column."""
    if time_column is None:
        return Partitioning("event_date", DateType(), partial(F.col, "event_date"))
    return Partitioning(
        "event_date", DateType(), partial(utc_date, time_column), (time_column,)
    )


def by_hash(key: str, num_buckets: int) -> Partitioning:
    """Partition by ``bucket``, a hash of the key column modulo ``num_buckets``."""
    return Partitioning(
        "bucket", IntegerType(), lambda: F.pmod(F.hash(key), F.lit(num_buckets)), (key,)
    )


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _folder_key(folder: str) -> str:
    """Return the ``version/name`` key that uniquely identifies a partition folder within its table."""
    return f"{basename(parent_path(folder))}/{basename(folder)}"


class CatalogTable:
    """An external table in any format, created if it does not exist. Obtain instances from :class:`Database`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partitioning: Partitioning,
        table_format: str,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = StructType(
            [
                StructField(field.name, field.dataType)
                for field in schema
                if field.name != partitioning.column
            ]
        )
        self.partitioning = partitioning
        self.table_format = table_format
        self._files = FileSystem(spark, location)
        if spark.catalog.tableExists(name):
            self._verify()
        else:
            self._create()

    def _verify(self) -> None:
        """Raise ValueError if the existing table does not match the expected schema."""
        df = self.read().drop(self.partitioning.column)
        if (
            df.columns != self.schema.fieldNames()
            or df.dtypes != conform(df, self.schema).dtypes
        ):
            raise ValueError(
                f"{self.name} exists with other columns than {self.schema.simpleString()}"
            )

    def _create(self) -> None:
        partition_col = self.partitioning.column
        full_schema = StructType(
            [*self.schema, StructField(partition_col, self.partitioning.data_type)]
        )
        self._files.make_folder(self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({full_schema.toDDL()}) USING {self.table_format} "
            f"PARTITIONED BY ({partition_col}) LOCATION {_quote_literal(self.location)}"
        )

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, with the partition column last."""
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        partition_col = F.col(self.partitioning.column)
        partition_filter = partition_col.isin(
            [partition for partition in partitions if partition is not None]
        )
        return df.filter(
            partition_filter | partition_col.isNull()
            if None in partitions
            else partition_filter
        )

    def stream(
        self, at_first_start: Callable[[str, Callable[[], Any]], Any]
    ) -> DataFrame:
        """Stream a snapshot of the table as of the stream's first start, followed by appended rows."""
        return conform(file_stream(self.spark).table(self.name), self.schema)


class Table(CatalogTable):
    """A plain Parquet or ORC table whose appends and rewrites are managed by this class."""

    def __init__(self, *args: Any):
        super().__init__(*args)
        self._inbox = StagingArea(self._files, self.location)
        self._own_unpublished: set[str] = set()

    def _verify(self) -> None:
        if self._files.find(self.location, _EXTERNAL_METADATA_GLOB):
            raise ValueError(
                f"{self.name} keeps a log of its files and must be written through its own format"
            )
        super()._verify()

    def _create(self) -> None:
        """Create the table and recover any partitions published at its location through another catalog."""
        super()._create()
        folders = [
            parent_path(entry.path)
            for entry in self._files.find(self.location, f"v*/*/{_PUBLISHED_MARKER}")
        ]
        latest_folders = {self.partitioning.parse(folder): folder for folder in folders}
        self._add(
            {
                partition: folder
                for partition, folder in latest_folders.items()
                if self.files_in(folder)
            }
        )

    def _add(self, folders: Mapping[Partition, str]) -> None:
        clauses = [
            f"{self.partitioning.clause(key)} LOCATION {_quote_literal(folder)}"
            for key, folder in folders.items()
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return conform(
            rows, self.schema, self.partitioning.value().alias(self.partitioning.column)
        )

    def _new_version(self) -> str:
        return f"{self.location}/v{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def _new_folders(self, partitions: Iterable[Partition]) -> dict[Partition, str]:
        version_path = self._new_version()
        return {
            partition: f"{version_path}/{self.partitioning.folder(partition)}"
            for partition in partitions
        }

    def _write(
        self, rows: DataFrame, folder: str, rebalance: bool = True, append: bool = False
    ) -> None:
        partition_col = self.partitioning.column
        conformed_df = self._conform(rows)
        output_df = (
            conformed_df.hint("rebalance", partition_col) if rebalance else conformed_df
        )
        # Stateful streaming disables adaptive query execution, which is required to split large partitions.
        with scoped_conf(rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            sorted_df = output_df.sortWithinPartitions(
                partition_col, *self.partitioning.order
            )
            write_files(
                sorted_df,
                folder,
                partition_col,
                file_format=self.table_format,
                append=append,
            )

    def stream(
        self, at_first_start: Callable[[str, Callable[[], Any]], Any]
    ) -> DataFrame:
        """Stream a snapshot of the table as of the stream's first start, followed by appended rows.

        ``at_first_start`` is the stream runner's method of the same name. Later rewrites are not re-emitted.
        """

        def snapshot_folder_keys() -> list[list[str]]:
            return [
                list(map(_folder_key, paths))
                for paths in (self.folders().values(), self.retired_folders())
            ]

        active_keys, retired_keys = at_first_start(
            f"{basename(self.location)}_folders", snapshot_folder_keys
        )
        folder_key = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)
        is_appended = F.col("_metadata.file_name").startswith(_APPENDED_PREFIX)
        reader = file_stream(self.spark).schema(self.schema).format(self.table_format)
        df = reader.load(glob_escape(self.location), recursiveFileLookup=True)
        return df.filter(
            folder_key.isin(active_keys)
            | (is_appended & ~folder_key.isin(retired_keys))
        )

    def partitions(self) -> list[Partition]:
        """List the partitions registered in the catalog."""
        return [
            self.partitioning.parse(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def folder_of(self, partition: Partition) -> str:
        """Return a partition's current location."""
        details_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {self.partitioning.clause(partition)}"
        )
        return next(
            row.data_type for row in details_df.collect() if row.col_name == "Location"
        )

    def folders(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, str]:
        """Return the location of each existing partition, optionally limited to ``partitions``."""
        existing = self.partitions()
        return {
            key: self.folder_of(key)
            for key in (
                existing if partitions is None else set(partitions) & set(existing)
            )
        }

    def files_in(self, folder: str) -> list[FileEntry]:
        """List the data files in a partition folder."""
        return self._files.find(folder, f"*.{self.table_format}")

    def files(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, list[FileEntry]]:
        """List the data files of each partition, optionally limited to ``partitions``."""
        return {
            partition: self.files_in(folder)
            for partition, folder in self.folders(partitions).items()
        }

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read only the given data files, with the partition column last."""
        df = (
            self.spark.read.schema(self.schema)
            .format(self.table_format)
            .load(list(map(glob_escape, paths)))
        )
        partition = F.regexp_extract(
            "_metadata.file_path", "=([^/]+)/[^/]+$", 1
        ).try_cast(self.partitioning.data_type)
        return df.withColumn(self.partitioning.column, partition)

    def retired_folders(self) -> list[str]:
        """List data folders that are no longer referenced by any partition. They must be deleted manually."""
        folders = [
            entry.path
            for entry in self._files.find(self.location, "v*/*=*")
            if self.files_in(entry.path)
        ]
        active_keys = set(map(_folder_key, self.folders().values()))
        return [folder for folder in folders if _folder_key(folder) not in active_keys]

    def write_version(
        self,
        rows: DataFrame,
        rebalance: bool = True,
        copied: Sequence[str] = (),
        split_bytes: int = 512 << 20,
    ) -> dict[Partition, str]:
        """Write rows to new partition folders, which are not visible to readers until published.

        ``rebalance`` adds a shuffle to produce evenly sized files. Rows that come straight from a scan do not need it.
        The data files in ``copied`` are also written to the new folders, one per task, and are split only if they
        exceed ``split_bytes``.
        """
        version_path = self._new_version()
        self._write(rows, version_path, rebalance)
        if copied:
            # Set the file open cost to the split size so that no two files share a task.
            file_per_task_conf = {
                "spark.sql.files.maxPartitionBytes": str(split_bytes),
                "spark.sql.files.openCostInBytes": str(split_bytes),
            }
            with scoped_conf(self.spark, file_per_task_conf):
                self._write(
                    self.read_files(copied), version_path, rebalance=False, append=True
                )
        folders = {
            self.partitioning.parse(entry.path): entry.path
            for entry in self._files.find(version_path, "*=*")
        }
        self._own_unpublished.update(folders.values())
        if not folders:
            self._files.remove(version_path)
        return folders

    def discard_unpublished(self) -> None:
        """Delete the folders that this instance wrote but did not publish."""
        while self._own_unpublished:
            self._remove_own(self._own_unpublished.pop())

    def publish(self, folders: Mapping[Partition, str]) -> None:
        """Set each partition's location to the given folder, adding partitions that do not exist yet."""
        existing = set(self.partitions())
        self._own_unpublished.difference_update(folders.values())
        for partition, folder in folders.items():
            self._files.make_folder(f"{folder}/{_PUBLISHED_MARKER}")
            if partition in existing:
                clause = self.partitioning.clause(partition)
                self.spark.sql(
                    f"ALTER TABLE {self.name} {clause} SET LOCATION {_quote_literal(folder)}"
                )
        self._add(
            {
                partition: folder
                for partition, folder in folders.items()
                if partition not in existing
            }
        )

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the table, leaving an empty published folder as a tombstone for each."""
        folders = self._new_folders(partitions)
        for folder in folders.values():
            self._files.make_folder(f"{folder}/{_PUBLISHED_MARKER}")
        if folders:
            clauses = ", ".join(map(self.partitioning.clause, folders))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def append_once(self, rows: DataFrame, load_id: str) -> bool:
        """Append ``rows`` exactly once per ``load_id``. Return whether this call read ``rows``.

        The load is rebalanced first; otherwise each task would write a file to every partition it has rows for.
        """
        staging_path, is_new = self._inbox.stage(load_id, partial(self._write, rows))
        partition_by_file = {
            entry.path: self.partitioning.parse(parent_path(entry.path))
            for entry in self._files.find(staging_path, f"*=*/*.{self.table_format}")
        }
        if partition_by_file:
            affected = set(partition_by_file.values())
            existing = set(self.partitions())
            folders = self._new_folders(affected - existing)
            if folders:
                self.publish(folders)
            folders |= {
                partition: self.folder_of(partition)
                for partition in affected & existing
            }
            self._files.move_all(
                {
                    path: f"{folders[key]}/{_APPENDED_PREFIX}{basename(path)}"
                    for path, key in partition_by_file.items()
                }
            )
            self.spark.catalog.refreshTable(self.name)
        return is_new

    def forget_load(self, load_id: str) -> None:
        """Clear the staging state of a load that will not be retried."""
        self._inbox.forget(load_id)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        load_id = uuid.uuid4().hex
        self.append_once(rows, load_id)
        self.forget_load(load_id)

    def replace(
        self, rows: DataFrame, emptied: Sequence[Partition] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``.

        ``emptied`` lists the source partitions that ``rows`` is derived from. Those that receive no rows are dropped.
        If any of them changes during the write, nothing is replaced and :class:`ConcurrentWriteError` is raised.
        """
        files_before = self.files(emptied)
        self.spark.catalog.refreshTable(self.name)
        folders = self.write_version(rows, rebalance)
        if self.files(emptied) != files_before:
            self.discard_unpublished()
            raise ConcurrentWriteError(
                f"{self.name} was written to during a rewrite; stop its writer and try again"
            )
        self.publish(folders)
        self.drop(set(files_before) - set(folders))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key. Key comparison is null-safe.

        Rows that do not satisfy ``keep`` act as deletes. The keys must determine the partition, because only the
        partitions present in ``rows`` are read and rewritten. The operation is idempotent.
        """
        with cached(self._conform(rows)) as changes:
            affected = [
                row[0]
                for row in changes.select(self.partitioning.column).distinct().collect()
            ]
            unmatched = join_summary(
                self.read(affected), changes.select(*keys), keys, "anti"
            )
            self.replace(
                (changes if keep is None else changes.filter(keep)).unionByName(
                    unmatched
                ),
                emptied=affected,
            )

    def _remove_own(self, folder: str) -> None:
        """Delete a folder created by :meth:`write_version`, and its version folder if no partitions remain in it."""
        self._files.remove(folder)
        if not self._files.find(parent_path(folder), "*=*"):
            self._files.remove(parent_path(folder))


class Database:
    """A catalog database, created if it does not exist. Its tables are stored in folders under its location.

    New tables use ``table_format`` (Parquet by default). Tables that already contain data keep their format.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        raw_table: str = "raw_packets",
        stats_table: str = "traffic_stats",
        table_format: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.raw_table = raw_table
        self.stats_table = stats_table
        self.table_format = table_format and table_format.lower()
        location_sql = (
            f" LOCATION {_quote_literal(FileSystem(spark, location).qualify(location))}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_sql}"
        )
        details = spark.sql(f"DESCRIBE DATABASE {_quote_identifier(name)}").collect()
        self.location = next(
            row.info_value for row in details if row.info_name == "Location"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view, excluding any partition column."""
        return self.spark.table(self.qualified(name)).drop("event_date", "bucket")

    def _format_of(self, name: str) -> str:
        """Resolve a table's format. An empty external table in another format is dropped so it can be recreated."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return self.table_format or FILE_FORMATS[0]
        details = dict(
            row[:2]
            for row in self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(name)}"
            ).collect()
        )
        existing_format = details["Provider"].lower()
        location = details["Location"]
        if (
            self.table_format in (None, existing_format)
            or details["Type"] != "EXTERNAL"
        ):
            return existing_format
        if FileSystem(self.spark, location).find(location, "*"):
            raise ValueError(
                f"{self.qualified(name)} is stored as {existing_format}, not as {self.table_format}"
            )
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        return self.table_format

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning
    ) -> Table | CatalogTable:
        """Get or create a table with the given columns, followed by its partition column."""
        table_format = self._format_of(name)
        cls = Table if table_format in FILE_FORMATS else CatalogTable
        return cls(
            self.spark,
            self.qualified(name),
            f"{self.location}/{name}",
            schema,
            partitioning,
            table_format,
        )

    def raw_packets(self) -> Table | CatalogTable:
        """Get or create the table of labelled packets, partitioned by event date."""
        return self.table(self.raw_table, RAW_PACKETS, by_date("packet_timestamp"))

    def traffic_stats(self) -> Table | CatalogTable:
        """Get or create the table of per-minute flow stats, partitioned by event date."""
        return self.table(self.stats_table, TRAFFIC_STATS, by_date("window_start"))

    def written_tables(self) -> dict[str, Table]:
        """Return all Parquet or ORC tables that jobs have written here, regardless of schema, keyed by name."""
        markers = FileSystem(self.spark, self.location).find(
            self.location, f"*/v*/*/{_PUBLISHED_MARKER}"
        )
        names = sorted({entry.path.split("/")[-4] for entry in markers})
        return {
            name: self._reopened(name)
            for name in names
            if self.spark.catalog.tableExists(self.qualified(name))
        }

    def _reopened(self, name: str) -> Table:
        schema = self.spark.table(self.qualified(name)).schema
        key = schema[-1]
        ts_cols = (field.name for field in schema if field.dataType == TimestampType())
        return self.table(
            name,
            schema,
            Partitioning(
                key.name, key.dataType, partial(F.col, key.name), (*ts_cols,)[:1]
            ),
        )
